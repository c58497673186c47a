"""Plan checks: pruning and pushdown reach the scan, lookups broadcast, no Python in the hot path."""

import importlib
import os

import pytest

from compare import data_dir
from rulepipe.operators.snapshots import latest_version
from rulepipe.queries import analytics, joins, table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "snap")
    table(spark, data_dir("sf0.001"), "exposures").write.partitionBy("version_key").parquet(path)
    df = latest_version(spark.read.schema(table(spark, data_dir("sf0.001"), "exposures").schema).parquet(path))
    text = plan(df.select("facility_id", "exposure_amount"))
    assert "PartitionFilters: [isnotnull(version_key" in text
    assert "ReadSchema: struct<facility_id:bigint,exposure_amount:decimal(19,4)>" in text


def test_filters_and_columns_reach_the_scan(spark):
    df = analytics.stressed_loss_by_facility(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(version_key), GreaterThanOrEqual(version_key," in text
    assert "comments" not in text.split("ReadSchema")[1].split("\n")[0]


def test_small_lookups_are_broadcast(spark):
    text = plan(joins.join_broadcast(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_k_limits_before_the_shuffle(spark):
    text = plan(analytics.top_exposures_per_model(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


QUERY_MODULES = ("analytics", "columns", "joins", "reading", "rules")


@pytest.mark.parametrize("module", QUERY_MODULES)
def test_no_python_evaluation_in_plans(spark, module):
    mod = importlib.import_module(f"rulepipe.queries.{module}")
    for name in dir(mod):
        fn = getattr(mod, name)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and name != "configured_rules":
            df = fn(spark, data_dir("sf0.001"))
            text = plan(df)
            assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_asof_fx_never_shuffles_the_exposures(spark):
    text = plan(analytics.fx_asof_conversion(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    top_join = text.split("BroadcastHashJoin", 1)[1]
    exposures_branch = top_join.split("BroadcastExchange", 1)[0]
    assert "Exchange hashpartitioning" not in exposures_branch


def test_group_exposure_pre_aggregates_before_shuffling_on_the_borrower(spark):
    text = plan(analytics.borrower_group_exposure(spark, data_dir("sf0.001")))
    assert "partial_count" in text and "partial_sum" in text
