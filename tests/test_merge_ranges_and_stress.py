"""Merged tables, refreshed models, compaction by name, range joins and stress searches on small made-up rows."""

import datetime as dt
import itertools
import os
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulepipe.operators.compaction import compaction_report, run_requests
from rulepipe.operators.ranges import range_join
from rulepipe.plans.stress import reverse_stress_multiplier, stressed_rating_migration
from rulepipe.sinks.merge import merge_by_key, read_merged

SCHEMA = "id long, Name string, at string"
DELIVERIES = (
    [(1, "a", "1"), (2, "b", "1"), (None, "n", "1"), (3, "only here", None)],
    [(1, None, "2"), (4, "d", "2"), (1, None, "2")],
    [(1, "late", "0"), (2, "c", "3"), (None, "m", "3"), (3, "stamped", "0")],
)
MERGED = {(1, None, "2"), (2, "c", "3"), (None, "m", "3"), (3, "stamped", "0"), (4, "d", "2")}


def test_merges_give_the_same_table_in_any_order_and_twice(spark, scratch):
    for n, order in enumerate([*itertools.permutations(range(3)), (2, 0, 0, 1, 2)]):
        for at in order:
            merged = merge_by_key(spark.createDataFrame(DELIVERIES[at], SCHEMA), f"{scratch}/{n}", ["id"], "at")
        rows = list(map(tuple, merged.collect()))
        assert len(rows) == len(MERGED) and set(rows) == MERGED


def test_a_failed_merge_leaves_the_table_readable(spark, scratch):
    with pytest.raises(LookupError):
        read_merged(spark, scratch)
    merge_by_key(spark.createDataFrame(DELIVERIES[0], SCHEMA), scratch, ["id"], "at")
    broken = spark.createDataFrame(DELIVERIES[1], SCHEMA).withColumn("Name", F.when(F.col("id") == 4, F.raise_error(F.lit("broken"))).otherwise(F.col("Name")))
    with pytest.raises(Exception, match="broken"):
        merge_by_key(broken, scratch, ["id"], "at")
    assert set(map(tuple, read_merged(spark, scratch).collect())) == set(DELIVERIES[0])
    merge_by_key(spark.createDataFrame(DELIVERIES[1], SCHEMA), scratch, ["id"], "at")
    assert read_merged(spark, scratch).count() == 5


EXPOSURES = (
    "facility_id long, borrower_id long, stress_test_model string, version_key string, as_of_date date, sector_code string, currency string, "
    "exposure_amount decimal(19,4), undrawn_amount decimal(19,4), pd double, lgd double, is_active string"
)


def exposure(i, model, pd=0.1, lgd=0.5, amount=100, active="Y"):
    return (i, i, model, "20250131000000000000", dt.date(2025, 1, 31), "S", "USD", Decimal(amount), None, pd, lgd, active)


def test_requests_compact_tables_by_name_and_survive_a_missing_one(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS many_files")
    rows = spark.range(60).select("id", (F.col("id") % 3).cast("int").alias("part"), F.lit(dt.date(2025, 1, 1)).alias("day"))
    rows.repartition(5).write.partitionBy("part", "day").option("path", f"{scratch}/t").saveAsTable("many_files")
    before = {r.partition_name: r.file_count for r in compaction_report(spark, f"{scratch}/t", 1 << 20).collect()}
    requests = spark.createDataFrame(
        [("no_such_table", None, "Y"), ("many_files", "id > 3", "Y"), ("many_files", "part = 1", "y"), ("many_files", None, "N")],
        "table_name string, partition_filter string, is_active string",
    )
    found = run_requests(spark, requests, 1 << 20, f"{scratch}/status").collect()
    assert [(r.table_name, r.partition_value, r.row_count, r.status) for r in found] == [
        ("no_such_table", None, None, "failed"), ("many_files", None, None, "failed"), ("many_files", "1/2025-01-01", 20, "done"),
    ]
    assert all(r.error for r in found[:2]) and spark.read.parquet(f"{scratch}/status").count() == 3
    after = {r.partition_name: r.file_count for r in compaction_report(spark, f"{scratch}/t", 1 << 20).collect()}
    assert after == before | {"part=1/day=2025-01-01": 1} and min(before.values()) > 1
    assert sorted(r.id for r in spark.table("many_files").collect()) == list(range(60))


@pytest.mark.parametrize("scale", [1.0, 1e-6, 1e9])
def test_range_join_equals_brute_force_without_comparing_all(spark, scale):
    draw = np.random.default_rng(1)
    values = [(i, None if i % 17 == 0 else float(x) * scale, i % 2) for i, x in enumerate(draw.integers(-50, 50, 90))]
    starts = [(i, float(a) * scale, float(a + n) * scale, i % 2) for i, (a, n) in enumerate(zip(draw.integers(-60, 60, 50), draw.choice([-1, 0, 0, 2, 7, 100], 50)))]
    left = spark.createDataFrame(values, "v long, x double, k int")
    right = spark.createDataFrame([*starts, (99, None, 1.0, 1)], "r long, a double, b double, k int").withColumnRenamed("k", "other")

    def hit(v, r, keyed):
        return v[1] is not None and r[1] <= v[1] <= r[2] and (not keyed or v[2] == r[3])

    for keyed in (False, True):
        other = right.withColumnRenamed("other", "k") if keyed else right
        joined = range_join(left, other, F.col("x"), F.col("a"), F.col("b"), on=["k"] if keyed else [])
        assert sorted((r.v, r.r) for r in joined.collect()) == sorted((v[0], r[0]) for v in values for r in starts if hit(v, r, keyed))
        anti = range_join(left, other, F.col("x"), F.col("a"), F.col("b"), "left_anti", ["k"] if keyed else [])
        assert sorted(r.v for r in anti.collect()) == [v[0] for v in values if not any(hit(v, r, keyed) for r in starts)]
        outer = range_join(left, other, F.col("x"), F.col("a"), F.col("b"), "left", ["k"] if keyed else [])
        assert outer.count() == joined.count() + anti.count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert range_join(left, right.limit(0), F.col("x"), F.col("a"), F.col("b")).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.05, 0.2, 0.4, 0.9])
def test_reverse_stress_reaches_the_share(spark, share):
    draw = np.random.default_rng(2)
    rows = [exposure(i, "AV", float(p), float(q), int(a)) for i, (p, q, a) in enumerate(zip(draw.choice([0, 1, 1e-6, *draw.random(40) / 20], 200), draw.random(200), draw.integers(1, 900, 200)))]
    rows += [exposure(900, "OG", 0.0), exposure(901, "MM", 0.25, None), exposure(902, "MM", -1.0), exposure(903, "MM", 0.5, 0.5, -5)]
    rates = spark.createDataFrame([("USD", dt.date(2025, 1, 30), 1.0)], "currency string, rate_date date, usd_rate double")
    found = {r.model: r for r in reverse_stress_multiplier(spark.createDataFrame(rows, EXPOSURES), rates, share).collect()}
    e, p, q = (np.array([r[at] for r in rows[:200]], float) for at in (7, 9, 10))

    def loss(m):
        return (e * np.minimum(1, p * m) * q).sum()

    at, target = found["AV"].multiplier, share * e.sum()
    assert np.isclose(found["AV"].ead_usd, e.sum()) and np.isclose(found["AV"].base_loss, loss(1))
    if loss(1e300) < target:
        assert at is None
    elif loss(1) >= target:
        assert at == 1
    else:
        assert loss(at * (1 + 1e-6)) >= target > loss(at * (1 - 1e-6))
    assert found["OG"].multiplier is None
    assert found["MM"].multiplier is None if share > 0.45 else np.isclose(found["MM"].multiplier, max(1, share / 0.45 / 0.25))


def test_rating_migration_counts_a_facility_once_per_grade_it_reaches(spark):
    draw = np.random.default_rng(3)
    bands = [("A", 0.0, 0.01), ("B", 0.01, 0.1), ("C", 0.1, 0.6)]
    factors = [(1, s, 2030, sector, "pd_multiplier", m, None) for s, sector, m in (("up", "S", 3.0), ("far", "S", 40.0), ("down", "S", 0.2), ("up", "T", 3.0), ("far", "T", None))]
    factors += [(1, "up", 2030, "S", "pd_multiplier", 2.0, None), (1, "old", 2030, "S", "pd_multiplier", 9.0, dt.date(2025, 1, 1)), (1, "plain", 2030, "S", "carbon_price", 5.0, None)]
    rows = []
    for i in [*range(60), None] * 4:
        sector = ["S", " t", "other", None][(i or 0) % 4]
        pd, rating = draw.choice([None, 0.0, 0.004, 0.03, 0.2, 0.5, 0.9, 1.0, 7.0]), draw.choice(["A", "b ", "C", "none", None], p=[0.1, 0.1, 0.1, 0.35, 0.35])
        rows += [(i, ["AV", "og"][(i or 0) % 2], "1", dt.date(2025, 1, 31), sector, "USD", Decimal(int(draw.integers(1, 900))), None, pd, rating, "Y")] * int(draw.integers(1, 3))

    def grade(p):
        return next((g for g, _, upper in bands if p is not None and upper >= p), None)

    ids, amounts = defaultdict(set), defaultdict(float)
    for i, model, _, _, sector, _, amount, _, pd, rating, _ in set(rows):
        own = next((b for b in bands if b[0] == (rating or "").strip().upper()), None)
        base = (pd if pd is not None and own[1] < pd <= own[2] else (own[1] + own[2]) / 2) if own else pd if pd is not None and pd <= 1 else None
        for scenario in ("up", "far", "down", "plain"):
            m = max((f[5] for f in factors if f[1] == scenario and f[3] == (sector or "").strip().upper() and f[4] == "pd_multiplier" and f[5] and not f[6]), default=1.0)
            key = (1, scenario, 2030, model.upper(), own and own[0], grade(None if base is None else min(1.0, base * m)))
            ids[key] |= {(sector, i)} if i is not None else set()
            amounts[key] += float(amount)

    found = stressed_rating_migration(
        spark.createDataFrame(rows, "facility_id long, stress_test_model string, version_key string, as_of_date date, sector_code string, currency string, exposure_amount decimal(19,4), undrawn_amount decimal(19,4), pd double, rating string, is_active string"),
        spark.createDataFrame(bands, "grade string, pd_lower double, pd_upper double"),
        spark.createDataFrame(factors, "scenario_set_id int, scenario_id string, horizon_year int, sector_code string, variable string, value double, valid_to date"),
        spark.createDataFrame([("USD", dt.date(2025, 1, 30), 1.0)], "currency string, rate_date date, usd_rate double"),
    )
    assert {tuple(r)[:6]: (r.facilities, round(r.ead_usd)) for r in found.collect()} == {k: (len(ids[k]), round(a)) for k, a in amounts.items()}
    # rows per facility and multiplier are many times the input, so they may not be shuffled
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("facility_id" in keys and "multiplier" in keys for keys in shuffles)
