"""Snapshot reading queries: partition filter, latest version, row filter, configured dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.operators import snapshots as S
from rulepipe.plans.control import dataset_spec
from rulepipe.queries import table
from rulepipe.sources.dataset import apply_dataset_filters, read_dataset
from rulepipe.specs import DatasetSpec

MODEL_PREDICATE = "upper(trim(stress_test_model)) = upper('{model}')"


def filter_partition(spark: SparkSession, folder: str) -> DataFrame:
    return S.filter_partition(table(spark, folder, "exposures"), MODEL_PREDICATE, {"model": "mm"})


FILTER_PARTITION_SQL = "SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'MM'"


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_version(table(spark, folder, "exposures"))


LATEST_VERSION_SQL = "SELECT * FROM exposures WHERE version_key = (SELECT max(version_key) FROM exposures)"


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    spec = DatasetSpec(
        "av_active", partition_filter="upper(trim(stress_test_model)) = 'AV'", latest_version=True, row_filter="is_active = 'Y'"
    )
    return apply_dataset_filters(table(spark, folder, "exposures"), spec)


FILTER_ROWS_SQL = """
WITH p AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'AV')
SELECT * FROM p WHERE version_key = (SELECT max(version_key) FROM p) AND is_active = 'Y'
"""


def read_dataset_query(spark: SparkSession, folder: str) -> DataFrame:
    cfg = table(spark, folder, "dataset_config").where(
        (F.upper(F.trim("stress_test_model")) == "OG") & (F.lower(F.trim("ds_name")) == "exposures_base")
    )
    spec = dataset_spec(cfg.first().asDict())
    return read_dataset(spark, spec, {"stress_model": "OG"}, override=table(spark, folder, "exposures"))


READ_DATASET_SQL = """
WITH p AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'OG')
SELECT facility_id, borrower_id, stress_test_model, version_key, as_of_date, book, sector_code, country_code, currency,
       exposure_amount, undrawn_amount, pd, lgd, rating
FROM p WHERE version_key = (SELECT max(version_key) FROM p) AND is_active IN ('Y', 'y')
"""
