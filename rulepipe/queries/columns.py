"""Column operator queries over the collateral, borrower and exposure tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.operators import columns as C
from rulepipe.queries import table

#: Target layout used to show conforming: casts, a missing column and dropped extras.
CONFORM_TARGET = "facility_id bigint, as_of_date date, exposure_amount double, pd decimal(9,6), rating string, run_note string"

VALUE_BAND_CASE = (
    "CASE WHEN market_value IS NULL THEN 'unknown' WHEN market_value >= 10000000 THEN 'large' "
    "WHEN market_value >= 1000000 THEN 'medium' ELSE 'small' END"
)


def prefix_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.prefix_columns(table(spark, folder, "borrowers"), "b")


PREFIX_COLUMNS_SQL = """
SELECT borrower_id AS b_borrower_id, borrower_name AS b_borrower_name, parent_borrower_id AS b_parent_borrower_id,
       sector_code AS b_sector_code, country_code AS b_country_code, rating AS b_rating,
       annual_revenue AS b_annual_revenue, emissions_tco2e AS b_emissions_tco2e, version_key AS b_version_key,
       updated_at AS b_updated_at
FROM borrowers
"""


def decimals_to_double(spark: SparkSession, folder: str) -> DataFrame:
    return C.decimals_to_double(table(spark, folder, "collateral"))


DECIMALS_TO_DOUBLE_SQL = """
SELECT collateral_id, facility_id, collateral_type, CAST(market_value AS DOUBLE) AS market_value, currency,
       valuation_date, haircut
FROM collateral
"""


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_schema(table(spark, folder, "exposures"), CONFORM_TARGET).df


CONFORM_SCHEMA_SQL = """
SELECT facility_id, as_of_date, CAST(exposure_amount AS DOUBLE) AS exposure_amount, TRY_CAST(pd AS DECIMAL(9,6)) AS pd,
       rating, CAST(NULL AS VARCHAR) AS run_note
FROM exposures
"""


def with_columns(spark: SparkSession, folder: str) -> DataFrame:
    recognised = (F.col("market_value") * (1 - F.coalesce(F.col("haircut"), F.lit(0.0)))).cast("double")
    return C.with_columns(
        table(spark, folder, "collateral"),
        [("collateral_type", F.lower(F.col("collateral_type"))), ("recognised_value", recognised)],
    )


WITH_COLUMNS_SQL = """
SELECT collateral_id, facility_id, market_value, currency, valuation_date, haircut, lower(collateral_type) AS collateral_type,
       CAST(market_value AS DOUBLE) * (1 - coalesce(haircut, 0)) AS recognised_value
FROM collateral
"""


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.rename_columns(
        table(spark, folder, "collateral"),
        [("collateral_id", "facility_id"), ("facility_id", "collateral_id"), ("currency", "value_currency")],
    )


RENAME_COLUMNS_SQL = """
SELECT collateral_type, market_value, valuation_date, haircut, collateral_id AS facility_id,
       facility_id AS collateral_id, currency AS value_currency
FROM collateral
"""


def copy_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.copy_columns(table(spark, folder, "collateral"), [("currency_orig", "currency"), ("value_copy", "market_value")])


COPY_COLUMNS_SQL = "SELECT *, currency AS currency_orig, market_value AS value_copy FROM collateral"


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.constant_columns(table(spark, folder, "collateral"), [("feed", "collateral"), ("haircut", 0.1)])


CONSTANT_COLUMNS_SQL = """
SELECT collateral_id, facility_id, collateral_type, market_value, currency, valuation_date,
       'collateral' AS feed, 0.1 AS haircut
FROM collateral
"""


def expr_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.expr_columns(
        table(spark, folder, "collateral"), [("haircut", "coalesce(haircut, 0) + 0.05"), ("net_share", "1 - haircut")]
    )


EXPR_COLUMNS_SQL = """
SELECT collateral_id, facility_id, collateral_type, market_value, currency, valuation_date,
       coalesce(haircut, 0) + 0.05 AS haircut, 1 - haircut AS net_share
FROM collateral
"""


def case_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.case_columns(table(spark, folder, "collateral"), [("value_band", VALUE_BAND_CASE)])


CASE_COLUMNS_SQL = f"SELECT *, {VALUE_BAND_CASE} AS value_band FROM collateral"


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_columns(table(spark, folder, "collateral"), ["HAIRCUT", "Valuation_Date", "no_such_col"])


DROP_COLUMNS_SQL = "SELECT collateral_id, facility_id, collateral_type, market_value, currency FROM collateral"


def enrich_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.enrich_columns(
        table(spark, folder, "collateral"),
        renames=[("currency", "ccy")],
        copies=[("type_raw", "collateral_type")],
        constants=[("feed", "collateral")],
        exprs=[("collateral_type", "lower(trim(collateral_type))")],
        cases=[("has_value", "CASE WHEN market_value IS NULL THEN 'N' ELSE 'Y' END")],
        drops=["haircut"],
    )


ENRICH_COLUMNS_SQL = """
SELECT collateral_id, facility_id, market_value, valuation_date, currency AS ccy, collateral_type AS type_raw,
       'collateral' AS feed, lower(trim(collateral_type)) AS collateral_type,
       CASE WHEN market_value IS NULL THEN 'N' ELSE 'Y' END AS has_value
FROM collateral
"""


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return C.blank_to_null(table(spark, folder, "exposures"))


BLANK_TO_NULL_SQL = """
SELECT facility_id, borrower_id, nullif(stress_test_model, '') AS stress_test_model, nullif(version_key, '') AS version_key,
       as_of_date, nullif(book, '') AS book, nullif(sector_code, '') AS sector_code, nullif(country_code, '') AS country_code,
       nullif(currency, '') AS currency, exposure_amount, undrawn_amount, pd, lgd, nullif(rating, '') AS rating,
       maturity_date, nullif(is_active, '') AS is_active, loaded_at, nullif(comments, '') AS comments
FROM exposures
"""


def drop_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_by_prefix(table(spark, folder, "borrowers"), ["annual", "emis", "Updated"])


DROP_BY_PREFIX_SQL = """
SELECT borrower_id, borrower_name, parent_borrower_id, sector_code, country_code, rating, version_key, updated_at
FROM borrowers
"""


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.select_columns(table(spark, folder, "exposures"), ["facility_id", "version_key", "pd"])


SELECT_COLUMNS_SQL = "SELECT facility_id, version_key, pd FROM exposures"


#: Columns of a database extract table that exposures are aligned to before an append.
EXTRACT_TABLE_COLUMNS = ("facility_id", "currency", "exposure_amount", "note")


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.align_columns(table(spark, folder, "exposures"), EXTRACT_TABLE_COLUMNS).df


ALIGN_COLUMNS_SQL = "SELECT facility_id, currency, exposure_amount FROM exposures"


def pivot_max(spark: SparkSession, folder: str) -> DataFrame:
    from rulepipe.operators.reshape import pivot_max as pivot

    return pivot(
        table(spark, folder, "scenario_factors"),
        ["scenario_set_id", "scenario_id", "sector_code", "horizon_year"],
        "variable",
        "value",
        ["carbon_price", "demand_shock", "lgd_addon", "pd_multiplier"],
    )


PIVOT_MAX_SQL = """
SELECT scenario_set_id, scenario_id, sector_code, horizon_year,
       max(value) FILTER (WHERE variable = 'carbon_price') AS carbon_price,
       max(value) FILTER (WHERE variable = 'demand_shock') AS demand_shock,
       max(value) FILTER (WHERE variable = 'lgd_addon') AS lgd_addon,
       max(value) FILTER (WHERE variable = 'pd_multiplier') AS pd_multiplier
FROM scenario_factors GROUP BY scenario_set_id, scenario_id, sector_code, horizon_year
"""
