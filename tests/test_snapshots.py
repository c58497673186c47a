import pytest
from pyspark.sql import functions as F

from rulepipe.operators import snapshots as S


@pytest.fixture
def snapshots(spark):
    return spark.createDataFrame(
        [(1, "a", "01", "open"), (2, "a", "02", "shut"), (3, "a", "02", "shut"), (4, "b", "03", "open"), (5, "c", None, "open")],
        "id int, book string, version_key string, state string",
    )


def ids(df):
    return sorted(r.id for r in df.collect())


def test_latest_is_one_table_wide_maximum(snapshots):
    assert ids(S.latest_version(snapshots)) == [4]


def test_latest_per_group_and_per_key(spark, snapshots):
    assert ids(S.latest_version_per(snapshots, F.col("book"))) == [2, 3, 4]
    facts = spark.createDataFrame([(1, "01", 5), (1, "02", 6), (2, "01", 7), (3, None, 8)], "k int, version_key string, v int")
    out = sorted(tuple(r) for r in S.latest_row_per_key(facts, ["k"]).collect())
    assert out == [(1, "02", 6), (2, "01", 7)]


def test_two_latest_versions(snapshots):
    assert S.two_latest_versions(snapshots) == ("02", "03")


def test_distinct_rows_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A")], "k int, t string")
    assert S.distinct_rows(df).count() == 3


def test_latest_version_per_any_number_of_groups(spark):
    rows = spark.range(6000).selectExpr("id % 3000 as g", "lpad(cast(id as string), 20, '0') as version_key")
    kept = S.latest_version_per(rows, F.col("g"))
    assert kept.count() == 3000 and kept.agg(F.min("version_key")).first()[0] == "3000".zfill(20)
