"""Analytics without exact SQL: checked against brute force or stated error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from rulepipe.plans import analytics as A
from rulepipe.queries import analytics as Q
from rulepipe.queries import table


def brute_force_parents(rows):
    """rows: (borrower_id, version_key, parent) -> {borrower: ultimate parent} by walking links."""
    latest = {}
    for b, v, p in rows:
        if b not in latest or v > latest[b][0]:
            latest[b] = (v, p)
    known = set(latest)
    link = {b: p for b, (v, p) in latest.items() if p is not None and p != b and p in known}
    out = {}
    for b in known:
        path, x = [], b
        while x in link and x not in path:
            path.append(x)
            x = link[x]
        if x in link:
            cycle = path[path.index(x):]
            out[b] = min(cycle)
        else:
            out[b] = x
    return out


def test_ultimate_parents_on_chains_and_cycles(spark):
    rows = [(1, "1", None), (2, "1", 1), (3, "1", 2), (4, "1", 3), (5, "1", 5), (6, "1", 99),
            (7, "1", 8), (8, "1", 9), (9, "1", 7), (10, "1", 8), (11, "1", 10), (2, "0", None)]
    b = spark.createDataFrame(rows, "borrower_id bigint, version_key string, parent_borrower_id bigint")
    got = {r.borrower_id: r.ultimate_parent_id for r in A.ultimate_parents(b).collect()}
    assert got == brute_force_parents(rows)
    assert got[4] == 1 and got[11] == 7 and got[5] == 5 and got[6] == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_borrower_group_exposure_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    b = table(spark, folder, "borrowers").select("borrower_id", "version_key", "parent_borrower_id").collect()
    parents = brute_force_parents([tuple(r) for r in b])
    e = table(spark, folder, "exposures")
    v = e.agg(F.max("version_key")).first()[0]
    rows = {tuple(r) for r in e.where(F.col("version_key") == v).where(F.col("borrower_id").isNotNull()).collect()}
    cols = e.columns
    expect = defaultdict(lambda: [set(), set(), None])
    for r in rows:
        d = dict(zip(cols, r))
        top = parents.get(d["borrower_id"], d["borrower_id"])
        g = expect[top]
        g[0].add(d["borrower_id"])
        g[1].add(d["facility_id"])
        if d["exposure_amount"] is not None:
            g[2] = d["exposure_amount"] if g[2] is None else g[2] + d["exposure_amount"]
    got = {r.ultimate_parent_id: (r.borrowers, r.facilities, r.drawn) for r in Q.borrower_group_exposure(spark, folder).collect()}
    assert got == {k: (len(g[0]), len(g[1]), g[2]) for k, g in expect.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pd_percentiles_within_rank_tolerance(spark, scale):
    folder = data_dir(scale)
    e = table(spark, folder, "exposures")
    vals = defaultdict(list)
    for r in e.select(F.upper(F.trim("stress_test_model")).alias("m"), "pd").collect():
        if r.m is not None and r.pd is not None and 0 <= r.pd <= 1:
            vals[r.m].append(r.pd)
    for row in Q.pd_percentiles_approx(spark, folder).collect():
        xs = sorted(vals[row.model])
        n = len(xs)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= max(1, 0.001 * n), (row.model, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_borrowers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    e = table(spark, folder, "exposures")
    exact = {r.version_key: (r.b, r.n) for r in e.groupBy("version_key").agg(
        F.countDistinct("borrower_id").alias("b"), F.count(F.lit(1)).alias("n")).collect()}
    got = Q.distinct_borrowers_approx(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        b, n = exact[r.version_key]
        assert r.rows == n
        assert abs(r.borrowers - b) <= (1 if b < 20 else 0.05 * b)


def test_cache_named_registers_and_releases(spark, data_root):
    from rulepipe.operators.cache import is_cached, release, release_all
    from rulepipe.queries.writes import cache_named

    df = cache_named(spark, data_dir("sf0.001"))
    assert is_cached(spark, "Latest_Exposures")
    before = sorted(map(str, df.collect()))
    release(spark, "latest_exposures")
    assert not spark.catalog.tableExists("Latest_Exposures")
    assert sorted(map(str, df.collect())) == before
    cache_named(spark, data_dir("sf0.001"))
    release_all(spark)
    assert not is_cached(spark, "Latest_Exposures")


def test_conform_schema_query_reports(spark):
    from rulepipe.operators.columns import conform_schema
    from rulepipe.queries.columns import CONFORM_TARGET

    res = conform_schema(table(spark, data_dir("sf0.01"), "exposures"), CONFORM_TARGET)
    assert res.missing == ("run_note",)
    assert "book" in res.dropped and "facility_id" not in res.dropped
    assert [f.simpleString() for f in res.df.schema.fields] == [
        "facility_id:bigint", "as_of_date:date", "exposure_amount:double", "pd:decimal(9,6)", "rating:string", "run_note:string"]
