"""Write queries: each writes to a new folder under the session's shared checkpoint folder and
returns what was written, read back the way a consumer of the target would read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.functions.risk import clean_code, exposure_at_default, is_active
from rulepipe.operators.cache import cache_named as cache_as
from rulepipe.plans.analytics import model_latest
from rulepipe.plans.jobs import TR_INPUT_COLUMNS, refresh_models, write_results
from rulepipe.queries import table
from rulepipe.sinks.catalog import insert_table as insert_into
from rulepipe.sinks.files import overwrite_partitions as replace_partitions
from rulepipe.sinks.files import write_files as write_folder
from rulepipe.sinks.files import write_single_csv
from rulepipe.specs import TargetSpec
from rulepipe.storage import run_folder

AUGUST_LOAD = "20250831221926831402"

#: Stamp under which the transition-risk inputs of all models are refreshed.
REFRESH_RUN_STAMP = "20250901000000000000"

#: Layout of the catalog table that receives conformed exposures.
TR_EXPOSURE_DDL = (
    "facility_id bigint, as_of_date date, exposure_amount double, pd decimal(9,6), model string, version_key string"
)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned folder with the partition columns typed by `schema`, not inferred."""
    return spark.read.schema(schema).parquet(path)


def write_files(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "write_files")
    cols = ["collateral_id", "facility_id", "market_value", "currency"]
    collateral = table(spark, folder, "collateral")
    write_folder(collateral, path, "parquet", "overwrite", cols)
    write_folder(collateral, path, "parquet", "append", cols)
    return spark.read.parquet(path)


WRITE_FILES_SQL = """
SELECT collateral_id, facility_id, market_value, currency FROM collateral
UNION ALL SELECT collateral_id, facility_id, market_value, currency FROM collateral
"""


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "write_partitioned")
    e = table(spark, folder, "exposures")
    write_folder(e, path, "parquet", "errorifexists", ["facility_id", "exposure_amount"], ["version_key"])
    return read_partitioned(spark, path, e.select("facility_id", "exposure_amount", "version_key").schema)


WRITE_PARTITIONED_SQL = "SELECT facility_id, exposure_amount, version_key FROM exposures"


def overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "overwrite_partitions")
    e = table(spark, folder, "exposures")
    write_folder(e, path, "parquet", "errorifexists", (), ["version_key"])
    update = e.where((F.col("version_key") == AUGUST_LOAD) & (F.col("is_active") == "Y"))
    replace_partitions(update, path, ["version_key"])
    replace_partitions(update, path, ["version_key"])
    return read_partitioned(spark, path, e.schema).select(*e.columns)


OVERWRITE_PARTITIONS_SQL = f"""
SELECT * FROM exposures WHERE version_key IS DISTINCT FROM '{AUGUST_LOAD}'
UNION ALL SELECT * FROM exposures WHERE version_key = '{AUGUST_LOAD}' AND is_active = 'Y'
"""


def insert_table(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "tr_exposure")
    spark.sql("DROP TABLE IF EXISTS tr_exposure")
    spark.sql(f"CREATE TABLE tr_exposure ({TR_EXPOSURE_DDL}) USING parquet PARTITIONED BY (version_key) LOCATION '{path}'")
    insert_into(table(spark, folder, "exposures"), "tr_exposure", mode="overwrite")
    return spark.table("tr_exposure")


INSERT_TABLE_SQL = """
SELECT facility_id, as_of_date, CAST(exposure_amount AS DOUBLE) AS exposure_amount, TRY_CAST(pd AS DECIMAL(9,6)) AS pd,
       CAST(NULL AS VARCHAR) AS model, version_key
FROM exposures
"""


def csv_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "power_extract")
    rows = model_latest(table(spark, folder, "exposures"), ["Power"]).where(is_active())
    extract = rows.select("facility_id", "sector_code", exposure_at_default().alias("ead"))
    write_single_csv(extract, path)
    write_single_csv(extract, path)
    return spark.read.option("header", True).schema("facility_id bigint, sector_code string, ead decimal(22,5)").csv(path)


CSV_EXTRACT_JOB_SQL = """
WITH p AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'POWER')
SELECT facility_id, nullif(sector_code, '') AS sector_code,
       coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS ead
FROM p WHERE version_key = (SELECT max(version_key) FROM p) AND is_active IN ('Y', 'y')
"""


def refresh_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "tr_input")
    e = table(spark, folder, "exposures")
    refresh_models(e, path, REFRESH_RUN_STAMP)
    refresh_models(e, path, REFRESH_RUN_STAMP)
    out = spark.read.schema(
        "facility_id bigint, borrower_id bigint, version_key string, as_of_date date, sector_code string, currency string, "
        "exposure_amount decimal(19,4), undrawn_amount decimal(19,4), pd double, lgd double, model string, run_stamp string"
    ).parquet(path)
    return out.select(*TR_INPUT_COLUMNS, "model", "run_stamp")


REFRESH_MODEL_INPUTS_SQL = f"""
WITH e AS (SELECT *, upper(trim(stress_test_model)) AS m FROM exposures WHERE upper(trim(stress_test_model)) IN ('POWER', 'OG', 'AV', 'MM')),
mv AS (SELECT m, max(version_key) AS v FROM e GROUP BY m)
SELECT facility_id, borrower_id, version_key, as_of_date, sector_code, currency, exposure_amount, undrawn_amount, pd, lgd,
       CASE e.m WHEN 'POWER' THEN 'Power' ELSE e.m END AS model, '{REFRESH_RUN_STAMP}' AS run_stamp
FROM e JOIN mv ON e.m = mv.m AND e.version_key = mv.v WHERE is_active IN ('Y', 'y')
"""


def write_csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "collateral_extract")
    write_single_csv(table(spark, folder, "collateral"), path)
    return spark.read.option("header", True).schema(table(spark, folder, "collateral").schema).csv(path)


WRITE_CSV_EXTRACT_SQL = "SELECT * FROM collateral"


def sector_totals(df: DataFrame) -> DataFrame:
    """Rows and drawn exposure per cleaned sector code."""
    return df.groupBy(clean_code("sector_code").alias("sector_code")).agg(
        F.count(F.lit(1)).alias("facility_rows"), F.sum("exposure_amount").alias("drawn")
    )


def write_job_results(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "power_results")
    shared = model_latest(table(spark, folder, "exposures"), ["Power"]).where(is_active()).drop("model")
    targets = {
        "main": (TargetSpec("HDFS", path=f"{root}/main", mode="overwrite"), None),
        "by_sector": (TargetSpec("HDFS", path=f"{root}/by_sector", mode="overwrite"), sector_totals),
    }
    write_results(shared, targets)
    return spark.read.parquet(f"{root}/by_sector")


WRITE_JOB_RESULTS_SQL = """
WITH p AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'POWER'),
s AS (SELECT * FROM p WHERE version_key = (SELECT max(version_key) FROM p) AND is_active IN ('Y', 'y'))
SELECT upper(trim(sector_code)) AS sector_code, count(*) AS facility_rows, sum(exposure_amount) AS drawn
FROM s GROUP BY 1
"""


def cache_named(spark: SparkSession, folder: str) -> DataFrame:
    rows = table(spark, folder, "exposures").where(F.col("version_key") == AUGUST_LOAD)
    return cache_as(rows, "Latest_Exposures")


CACHE_NAMED_SQL = f"SELECT * FROM exposures WHERE version_key = '{AUGUST_LOAD}'"
