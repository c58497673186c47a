"""Rule stage queries: configured rules on exposures and staged rules on collateral."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.config import is_flag
from rulepipe.operators import rules as R
from rulepipe.plans.control import rule_spec
from rulepipe.queries import table
from rulepipe.specs import RuleSpec

#: Staged collateral rules: clean the haircut, value the collateral, then band it.
COLLATERAL_STAGES = (
    RuleSpec("haircut", "coalesce(haircut, 0.2)", priority=1),
    RuleSpec("value_ccy", "upper(currency)", priority=1),
    RuleSpec("recognised", "CAST(market_value * (1 - haircut) AS DOUBLE)", priority=2),
    RuleSpec("band", "CASE WHEN recognised >= 1000000 THEN 'large' ELSE 'small' END", priority=4),
)

#: The same rules written to only add columns, for a single chained query.
ADDITIVE_STAGES = (
    RuleSpec("hc", "coalesce(haircut, 0.2)", priority=1),
    RuleSpec("value_ccy", "upper(currency)", priority=1),
    RuleSpec("recognised", "CAST(market_value * (1 - hc) AS DOUBLE)", priority=2),
    RuleSpec("band", "CASE WHEN recognised >= 1000000 THEN 'large' ELSE 'small' END", priority=3),
)


def configured_rules(spark: SparkSession, folder: str, model: str, job: str, priority: int) -> list[RuleSpec]:
    """Active rules of one model, job and priority from the rule configuration table."""
    cfg = table(spark, folder, "rule_config").where(
        (F.upper(F.trim("stress_test_model")) == model.upper())
        & (F.lower(F.trim("job_name")) == job.lower())
        & (F.col("priority") == priority)
    )
    return [rule_spec(r.asDict()) for r in cfg.collect() if is_flag(r["is_active"])]


def rule_stage(spark: SparkSession, folder: str) -> DataFrame:
    rules = configured_rules(spark, folder, "Power", "tr_input", 1)
    return R.rule_stage(table(spark, folder, "exposures"), rules)


RULE_STAGE_SQL = """
SELECT facility_id, borrower_id, version_key, as_of_date, sector_code, country_code, currency, exposure_amount,
       undrawn_amount, lgd, rating, maturity_date, is_active, loaded_at, comments, book AS book_code,
       coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS ead,
       CASE WHEN pd IS NULL OR pd < 0 OR pd > 1 THEN NULL ELSE pd END AS pd,
       upper(trim(stress_test_model)) AS stress_test_model
FROM exposures
"""


def rule_rename(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_stage(table(spark, folder, "exposures"), [RuleSpec("book_code", " Book ", kind="Rename")])


RULE_RENAME_SQL = """
SELECT facility_id, borrower_id, stress_test_model, version_key, as_of_date, sector_code, country_code, currency,
       exposure_amount, undrawn_amount, pd, lgd, rating, maturity_date, is_active, loaded_at, comments, book AS book_code
FROM exposures
"""


def rule_drop(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_stage(table(spark, folder, "exposures"), [RuleSpec(None, "COMMENTS, loaded_at , Is_Active", kind="drop")])


RULE_DROP_SQL = """
SELECT facility_id, borrower_id, stress_test_model, version_key, as_of_date, book, sector_code, country_code, currency,
       exposure_amount, undrawn_amount, pd, lgd, rating, maturity_date
FROM exposures
"""


def rule_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_sequence(table(spark, folder, "collateral"), COLLATERAL_STAGES, 1, 4)


RULE_SEQUENCE_SQL = """
WITH s1 AS (SELECT collateral_id, facility_id, collateral_type, market_value, currency, valuation_date,
                   coalesce(haircut, 0.2) AS haircut, upper(currency) AS value_ccy FROM collateral),
s2 AS (SELECT *, CAST(market_value * (1 - haircut) AS DOUBLE) AS recognised FROM s1)
SELECT *, CASE WHEN recognised >= 1000000 THEN 'large' ELSE 'small' END AS band FROM s2
"""


def rule_chain_additive(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_chain_additive(table(spark, folder, "collateral"), ADDITIVE_STAGES, 1, 3)


RULE_CHAIN_ADDITIVE_SQL = """
WITH s1 AS (SELECT *, coalesce(haircut, 0.2) AS hc, upper(currency) AS value_ccy FROM collateral),
s2 AS (SELECT *, CAST(market_value * (1 - hc) AS DOUBLE) AS recognised FROM s1)
SELECT *, CASE WHEN recognised >= 1000000 THEN 'large' ELSE 'small' END AS band FROM s2
"""
