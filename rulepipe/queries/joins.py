"""Lookup join queries over the exposure, borrower, sector, scenario, FX and collateral tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.operators.joins import join_stages, join_step
from rulepipe.operators.snapshots import latest_version
from rulepipe.queries import table
from rulepipe.sources.dataset import read_dataset
from rulepipe.specs import DatasetSpec, JoinSpec

#: The load used where a query works on one fixed snapshot.
AUGUST_LOAD = "20250831221926831402"

#: Validity-interval lookup of one scenario factor, evaluated inside the join condition.
PD_MULTIPLIER_WINDOW = (
    "scenario_set_id = 102 AND scenario_id = 'EARLY' AND horizon_year = 2030 AND variable = 'pd_multiplier' "
    "AND valid_from <= as_of_date AND (valid_to IS NULL OR as_of_date <= valid_to)"
)

FX_SAME_DAY_JOIN_TEXT = (
    "SELECT expo.*, fx.usd_rate FROM expo LEFT JOIN fx ON upper(expo.currency) = fx.currency "
    "AND fx.rate_date = expo.as_of_date"
)


def _exposures(spark, folder, *cols, version=None):
    e = table(spark, folder, "exposures")
    if version is not None:
        e = e.where(F.col("version_key") == version)
    return e.select(*cols)


def join_using(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "version_key", "sector_code")
    right = table(spark, folder, "sectors").select("sector_code", "sector_name", "carbon_band")
    return join_step(left, right, JoinSpec(left_keys=("sector_code",), right_keys=("sector_code",), how="left"))


JOIN_USING_SQL = """
SELECT e.facility_id, e.version_key, e.sector_code, s.sector_name, s.carbon_band
FROM exposures e LEFT JOIN sectors s ON e.sector_code = s.sector_code
"""


def join_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "version_key", "sector_code")
    right = table(spark, folder, "sectors").select("sector_code", "sector_name")
    spec = JoinSpec(left_keys=("sector_code",), right_keys=("sector_code",), prefix="sec", how="left")
    return join_step(left, right, spec)


JOIN_NULL_SAFE_SQL = """
SELECT e.facility_id, e.version_key, e.sector_code, s.sector_code AS sec_sector_code, s.sector_name AS sec_sector_name
FROM exposures e LEFT JOIN sectors s ON e.sector_code IS NOT DISTINCT FROM s.sector_code
"""


def join_residual(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "version_key", "as_of_date", "sector_code")
    spec = JoinSpec(
        left_keys=("sector_code",), right_keys=("sector_code",), how="left", broadcast=True, condition=PD_MULTIPLIER_WINDOW,
        right_cols=("scenario_set_id", "scenario_id", "horizon_year", "variable", "value", "valid_from", "valid_to"),
    )
    out = join_step(left, table(spark, folder, "scenario_factors"), spec)
    return out.select("facility_id", "version_key", "as_of_date", "sector_code", F.col("value").alias("pd_multiplier"))


JOIN_RESIDUAL_SQL = f"""
SELECT e.facility_id, e.version_key, e.as_of_date, e.sector_code, f.value AS pd_multiplier
FROM exposures e LEFT JOIN scenario_factors f ON e.sector_code = f.sector_code AND {PD_MULTIPLIER_WINDOW}
"""


def join_outer(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "exposure_amount", version=AUGUST_LOAD)
    right = table(spark, folder, "collateral").select("facility_id", "collateral_id", "market_value")
    return join_step(left, right, JoinSpec(left_keys=("facility_id",), right_keys=("facility_id",), how="full"))


JOIN_OUTER_SQL = f"""
WITH e AS (SELECT facility_id, exposure_amount FROM exposures WHERE version_key = '{AUGUST_LOAD}')
SELECT coalesce(e.facility_id, c.facility_id) AS facility_id, e.exposure_amount, c.collateral_id, c.market_value
FROM e FULL OUTER JOIN collateral c ON e.facility_id = c.facility_id
"""


def join_semi_anti(spark: SparkSession, folder: str, how: str = "left_anti") -> DataFrame:
    spec = JoinSpec(left_keys=("facility_id",), right_keys=("facility_id",), right_cols=("facility_id",), distinct=True, how=how)
    return join_step(table(spark, folder, "collateral"), table(spark, folder, "exposures"), spec)


JOIN_SEMI_ANTI_SQL = """
SELECT * FROM collateral c WHERE NOT EXISTS (SELECT 1 FROM exposures e WHERE e.facility_id = c.facility_id)
"""


def join_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "sector_code", "exposure_amount")
    right = table(spark, folder, "sectors").select("sector_code", "carbon_band")
    spec = JoinSpec(left_keys=("sector_code",), right_keys=("sector_code",), how="inner", broadcast=True)
    return join_step(left, right, spec)


JOIN_BROADCAST_SQL = """
SELECT e.facility_id, e.sector_code, e.exposure_amount, s.carbon_band
FROM exposures e JOIN sectors s ON e.sector_code = s.sector_code
"""


def join_prefixed(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "version_key", "borrower_id")
    right = latest_version(table(spark, folder, "borrowers"))
    spec = JoinSpec(
        left_keys=("borrower_id",), right_keys=("borrower_id",), right_cols=("borrower_id", "borrower_name", "rating"),
        prefix="b", how="left",
    )
    return join_step(left, right, spec)


JOIN_PREFIXED_SQL = """
WITH b AS (SELECT * FROM borrowers WHERE version_key = (SELECT max(version_key) FROM borrowers))
SELECT e.facility_id, e.version_key, e.borrower_id, b.borrower_id AS b_borrower_id, b.borrower_name AS b_borrower_name,
       b.rating AS b_rating
FROM exposures e LEFT JOIN b ON e.borrower_id IS NOT DISTINCT FROM b.borrower_id
"""


def join_projected(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "borrower_id", version=AUGUST_LOAD)
    spec = JoinSpec(
        left_keys=("borrower_id",), right_keys=("borrower_id",), right_cols=("borrower_id", "rating"), how="left",
        distinct=distinct,
    )
    return join_step(left, table(spark, folder, "borrowers"), spec)


JOIN_PROJECTED_SQL = f"""
SELECT e.facility_id, e.borrower_id, b.rating
FROM (SELECT facility_id, borrower_id FROM exposures WHERE version_key = '{AUGUST_LOAD}') e
LEFT JOIN borrowers b ON e.borrower_id = b.borrower_id
"""


def join_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return join_projected(spark, folder, distinct=True)


JOIN_DISTINCT_SQL = f"""
SELECT e.facility_id, e.borrower_id, b.rating
FROM (SELECT facility_id, borrower_id FROM exposures WHERE version_key = '{AUGUST_LOAD}') e
LEFT JOIN (SELECT DISTINCT borrower_id, rating FROM borrowers) b ON e.borrower_id = b.borrower_id
"""


def join_aliased(spark: SparkSession, folder: str) -> DataFrame:
    b = table(spark, folder, "borrowers")
    spec = JoinSpec(
        how="inner", left_alias="c", right_alias="p",
        condition="c.parent_borrower_id = p.borrower_id AND c.version_key = p.version_key",
    )
    out = join_step(b, b, spec)
    return out.select(
        F.col("c.borrower_id").alias("borrower_id"),
        F.col("c.version_key").alias("version_key"),
        F.col("c.parent_borrower_id").alias("parent_borrower_id"),
        F.col("p.borrower_name").alias("parent_name"),
        F.col("p.rating").alias("parent_rating"),
    )


JOIN_ALIASED_SQL = """
SELECT c.borrower_id, c.version_key, c.parent_borrower_id, p.borrower_name AS parent_name, p.rating AS parent_rating
FROM borrowers c JOIN borrowers p ON c.parent_borrower_id = p.borrower_id AND c.version_key = p.version_key
"""


def join_sql(spark: SparkSession, folder: str) -> DataFrame:
    left = _exposures(spark, folder, "facility_id", "version_key", "as_of_date", "currency", "exposure_amount")
    spec = JoinSpec(exec_type="QUERY", left_alias="expo", right_alias="fx", query=FX_SAME_DAY_JOIN_TEXT)
    return join_step(left, table(spark, folder, "fx_rates"), spec)


JOIN_SQL_SQL = """
WITH expo AS (SELECT facility_id, version_key, as_of_date, currency, exposure_amount FROM exposures),
fx AS (SELECT * FROM fx_rates)
""" + FX_SAME_DAY_JOIN_TEXT


#: Three stages of lookups for the join_stages query; stage 2 is intentionally empty.
LOOKUP_STAGES = (
    JoinSpec(right_ds="sector_ref", left_keys=("sector_code",), right_keys=("sector_code",),
             right_cols=("sector_code", "carbon_band"), how="left", priority=1, sequence=1),
    JoinSpec(right_ds="borrower_ref", left_keys=("borrower_id",), right_keys=("borrower_id",),
             right_cols=("borrower_id", "rating"), prefix="b", how="left", priority=1, sequence=2),
    JoinSpec(right_ds="fx_ref", left_keys=("currency", "as_of_date"), right_keys=("currency", "rate_date"),
             prefix="fx", how="left", priority=3, sequence=1),
)


def join_stages_query(spark: SparkSession, folder: str) -> DataFrame:
    datasets = {
        "sector_ref": (DatasetSpec("sector_ref"), table(spark, folder, "sectors")),
        "borrower_ref": (DatasetSpec("borrower_ref", latest_version=True), table(spark, folder, "borrowers")),
        "fx_ref": (DatasetSpec("fx_ref"), table(spark, folder, "fx_rates")),
    }

    def read(name: str) -> DataFrame:
        spec, source = datasets[name]
        return read_dataset(spark, spec, override=source)

    left = _exposures(spark, folder, "facility_id", "borrower_id", "sector_code", "currency", "as_of_date")
    return join_stages(left, LOOKUP_STAGES, 1, 3, read)


JOIN_STAGES_SQL = """
WITH b AS (SELECT * FROM borrowers WHERE version_key = (SELECT max(version_key) FROM borrowers))
SELECT e.facility_id, e.borrower_id, e.sector_code, e.currency, e.as_of_date, s.carbon_band,
       b.borrower_id AS b_borrower_id, b.rating AS b_rating,
       f.currency AS fx_currency, f.rate_date AS fx_rate_date, f.usd_rate AS fx_usd_rate
FROM exposures e
LEFT JOIN sectors s ON e.sector_code = s.sector_code
LEFT JOIN b ON e.borrower_id IS NOT DISTINCT FROM b.borrower_id
LEFT JOIN fx_rates f ON e.currency IS NOT DISTINCT FROM f.currency AND e.as_of_date IS NOT DISTINCT FROM f.rate_date
"""


def join_supplied(spark: SparkSession, folder: str) -> DataFrame:
    totals = (
        table(spark, folder, "collateral")
        .dropDuplicates(["collateral_id"])
        .groupBy("facility_id")
        .agg(F.sum("market_value").alias("total_value"))
    )
    left = _exposures(spark, folder, "facility_id", "exposure_amount", version=AUGUST_LOAD)
    step = JoinSpec(right_ds="collateral_totals", left_keys=("facility_id",), right_keys=("facility_id",), how="left")
    return join_stages(left, [step], 1, 1, supplied=totals)


JOIN_SUPPLIED_SQL = f"""
WITH t AS (SELECT facility_id, sum(market_value) AS total_value FROM (SELECT DISTINCT * FROM collateral) GROUP BY facility_id)
SELECT e.facility_id, e.exposure_amount, t.total_value
FROM (SELECT facility_id, exposure_amount FROM exposures WHERE version_key = '{AUGUST_LOAD}') e
LEFT JOIN t ON e.facility_id = t.facility_id
"""
