import os

import pytest

from rulepipe.sinks.catalog import insert_table


def test_insert_table_replaces_only_input_partitions(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS sink_target")
    spark.sql(f"CREATE TABLE sink_target (v int, p int) USING parquet PARTITIONED BY (p) LOCATION '{scratch}/t'")
    spark.sql("INSERT INTO sink_target VALUES (1, 1), (2, 2)")
    res = insert_table(spark.createDataFrame([(2, "9", "x")], "p int, v string, extra string"), "sink_target", "overwrite")
    assert res.dropped == ("extra",)
    assert sorted(tuple(r) for r in spark.table("sink_target").collect()) == [(1, 1), (9, 2)]


def test_bucketed_tables_join_without_a_shuffle(spark, scratch):
    from rulepipe.sinks.catalog import save_table

    for name in ("bucket_a", "bucket_b"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        df = spark.range(1000).selectExpr("id AS k", f"id * 2 AS v_{name}")
        save_table(df, name, "overwrite", bucket_by=["k"], num_buckets=4, path=os.path.join(scratch, name))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("bucket_a").join(spark.table("bucket_b"), "k")
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    from rulepipe.storage import run_folder, shared_root

    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(shared_root(spark))
