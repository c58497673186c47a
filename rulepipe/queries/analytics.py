"""Portfolio analytics queries over a folder of tables, with reference SQL where a result is exact.

The `*_SQL` constants state each result in plain SQL over the tables as views of the same name;
tests compare the Spark plans with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulepipe.operators.snapshots import distinct_rows
from rulepipe.plans import analytics as A
from rulepipe.plans import stress
from rulepipe.queries import table

#: Scenario set and borrower used by the single-borrower stress run.
STRESS_SCENARIO_SET = 101
STRESS_BORROWER = 500000000001
STRESS_MODEL = "Power"


def exposure_rollup_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return A.exposure_rollup_by_sector(table(spark, folder, "exposures"))


EXPOSURE_ROLLUP_BY_SECTOR_SQL = """
WITH r AS (
  SELECT upper(trim(stress_test_model)) AS model, upper(trim(sector_code)) AS sector_code, facility_id, exposure_amount
  FROM exposures WHERE version_key = (SELECT max(version_key) FROM exposures))
SELECT CASE grouping(model, sector_code) WHEN 0 THEN 'sector' WHEN 1 THEN 'model' ELSE 'total' END AS grouping_level,
       model, sector_code, count(*) AS row_count, count(DISTINCT facility_id) AS facility_count,
       sum(exposure_amount) AS drawn
FROM r GROUP BY ROLLUP (model, sector_code)
"""


def top_exposures_per_model(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_exposures_per_model(table(spark, folder, "exposures"))


TOP_EXPOSURES_PER_MODEL_SQL = """
WITH e AS (SELECT *, upper(trim(stress_test_model)) AS model FROM exposures
           WHERE upper(trim(stress_test_model)) IN ('POWER', 'OG', 'AV', 'MM')),
mv AS (SELECT model, max(version_key) AS v FROM e GROUP BY model),
d AS (SELECT DISTINCT e.model, facility_id, borrower_id, exposure_amount FROM e JOIN mv
      ON e.model = mv.model AND e.version_key = mv.v WHERE exposure_amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY exposure_amount DESC, facility_id) AS rk FROM d)
SELECT model, CAST(rk AS INTEGER) AS rank, facility_id, borrower_id, exposure_amount FROM r WHERE rk <= 10
"""


def borrower_group_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return A.borrower_group_exposure(table(spark, folder, "exposures"), table(spark, folder, "borrowers"))


def borrower_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.borrower_rating_history(table(spark, folder, "borrowers"))


BORROWER_RATING_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT borrower_id, version_key, rating FROM borrowers),
l AS (SELECT *, lag(rating) OVER (PARTITION BY borrower_id ORDER BY version_key) AS prev,
             row_number() OVER (PARTITION BY borrower_id ORDER BY version_key) AS rn FROM d),
s AS (SELECT borrower_id, version_key, rating FROM l WHERE rn = 1 OR prev IS DISTINCT FROM rating)
SELECT borrower_id, version_key AS valid_from, rating,
       lead(version_key) OVER (PARTITION BY borrower_id ORDER BY version_key) AS valid_to
FROM s
"""


def exposure_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.exposure_month_over_month(table(spark, folder, "exposures"))


EXPOSURE_MONTH_OVER_MONTH_SQL = """
WITH d AS (SELECT DISTINCT facility_id, version_key, exposure_amount FROM exposures WHERE version_key IS NOT NULL)
SELECT facility_id, version_key, exposure_amount,
       lag(version_key) OVER w AS prev_version_key,
       lag(exposure_amount) OVER w AS prev_exposure,
       exposure_amount - lag(exposure_amount) OVER w AS change
FROM d WINDOW w AS (PARTITION BY facility_id ORDER BY version_key)
"""


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.data_quality_profile(table(spark, folder, "exposures"))


DATA_QUALITY_PROFILE_SQL = """
WITH dr AS (SELECT version_key, count(*) AS n FROM (SELECT DISTINCT * FROM exposures) GROUP BY version_key)
SELECT e.version_key, count(*) AS rows, any_value(dr.n) AS distinct_rows,
       count(*) FILTER (WHERE borrower_id IS NULL) AS null_borrower,
       count(*) FILTER (WHERE pd < 0 OR pd > 1) AS bad_pd,
       count(*) FILTER (WHERE exposure_amount < 0) AS negative_drawn,
       count(*) FILTER (WHERE stress_test_model IS NULL OR stress_test_model NOT IN ('Power', 'OG', 'AV', 'MM')) AS nonstandard_model,
       CASE WHEN e.version_key IS NULL THEN NULL ELSE count(*) FILTER (
         WHERE (loaded_at AT TIME ZONE 'UTC') > strptime(e.version_key, '%Y%m%d%H%M%S%f') + INTERVAL 24 HOUR) END AS late_rows
FROM exposures e JOIN dr ON e.version_key IS NOT DISTINCT FROM dr.version_key
GROUP BY e.version_key
"""


def pd_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.pd_percentiles_approx(table(spark, folder, "exposures"))


def distinct_borrowers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_borrowers_approx(table(spark, folder, "exposures"))


def distinct_exposure_rows(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(table(spark, folder, "exposures"))


DISTINCT_EXPOSURE_ROWS_SQL = "SELECT DISTINCT * FROM exposures"


def borrower_stress_run(spark: SparkSession, folder: str) -> DataFrame:
    return A.borrower_stress_run(
        table(spark, folder, "exposures"), table(spark, folder, "scenario_factors"), STRESS_BORROWER, STRESS_SCENARIO_SET
    )


BORROWER_STRESS_RUN_SQL = """
WITH mv AS (SELECT upper(trim(stress_test_model)) AS model, max(version_key) AS v FROM exposures
            WHERE upper(trim(stress_test_model)) IS NOT NULL GROUP BY 1),
r AS (SELECT e.*, mv.model FROM exposures e JOIN mv ON upper(trim(e.stress_test_model)) = mv.model AND e.version_key = mv.v
      WHERE e.borrower_id = 500000000001 AND e.is_active IN ('Y', 'y')),
f AS (SELECT sector_code, max(CASE WHEN variable = 'pd_multiplier' THEN value END) AS mult,
             max(CASE WHEN variable = 'lgd_addon' THEN value END) AS addon
      FROM scenario_factors WHERE scenario_set_id = 101 AND scenario_id = 'EARLY' AND horizon_year = 2030
        AND valid_to IS NULL GROUP BY sector_code),
s AS (SELECT r.model, r.facility_id,
             coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS ead,
             CASE WHEN pd >= 0 AND pd <= 1 THEN least(1.0, pd * coalesce(f.mult, 1.0)) END AS spd,
             least(1.0, coalesce(lgd, 0.45) + coalesce(f.addon, 0.0)) AS slgd
      FROM r LEFT JOIN f ON upper(trim(r.sector_code)) = f.sector_code)
SELECT model, count(DISTINCT facility_id) AS facilities, sum(ead) AS ead_total,
       sum(CAST(ead AS DOUBLE) * spd * slgd) AS el_total
FROM s GROUP BY model
"""


def borrower_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return A.borrower_concentration(table(spark, folder, "exposures"))


BORROWER_CONCENTRATION_SQL = """
WITH r AS (SELECT upper(trim(stress_test_model)) AS model, borrower_id, exposure_amount FROM exposures
           WHERE version_key = (SELECT max(version_key) FROM exposures) AND borrower_id IS NOT NULL
             AND exposure_amount IS NOT NULL AND upper(trim(stress_test_model)) IS NOT NULL),
b AS (SELECT model, borrower_id, sum(exposure_amount) AS drawn FROM r GROUP BY 1, 2),
t AS (SELECT model, sum(drawn) AS total FROM b GROUP BY 1),
k AS (SELECT b.*, row_number() OVER (PARTITION BY b.model ORDER BY drawn DESC, borrower_id) AS rk,
             CAST(drawn AS DOUBLE) / CAST(t.total AS DOUBLE) AS share FROM b JOIN t USING (model))
SELECT model, CAST(rk AS INTEGER) AS rank, borrower_id, drawn, share FROM k WHERE rk <= 20
"""


def fx_asof_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return A.fx_asof_conversion(table(spark, folder, "exposures"), table(spark, folder, "fx_rates"))


FX_ASOF_CONVERSION_SQL = """
WITH fx AS (SELECT DISTINCT currency, rate_date, usd_rate FROM fx_rates)
SELECT e.facility_id, e.version_key, e.as_of_date, e.currency, e.exposure_amount, f.rate_date, f.usd_rate,
       CAST(e.exposure_amount AS DOUBLE) * f.usd_rate AS exposure_usd
FROM exposures e ASOF LEFT JOIN fx f ON upper(trim(e.currency)) = f.currency AND e.as_of_date >= f.rate_date
"""


def stressed_loss_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return A.stressed_loss_by_facility(
        table(spark, folder, "exposures"),
        table(spark, folder, "scenario_factors"),
        table(spark, folder, "fx_rates"),
        STRESS_MODEL,
        STRESS_SCENARIO_SET,
    )


STRESSED_LOSS_BY_FACILITY_SQL = """
WITH r AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'POWER' AND is_active IN ('Y', 'y')
             AND version_key = (SELECT max(version_key) FROM exposures WHERE upper(trim(stress_test_model)) = 'POWER')),
f AS (SELECT sector_code, max(CASE WHEN variable = 'pd_multiplier' THEN value END) AS mult,
             max(CASE WHEN variable = 'lgd_addon' THEN value END) AS addon
      FROM scenario_factors WHERE scenario_set_id = 101 AND scenario_id = 'EARLY' AND horizon_year = 2030
        AND valid_to IS NULL GROUP BY sector_code),
fx AS (SELECT DISTINCT currency, rate_date, usd_rate FROM fx_rates),
s AS (SELECT r.facility_id, r.version_key, r.as_of_date, r.sector_code, r.currency,
             coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS ead,
             CASE WHEN pd >= 0 AND pd <= 1 THEN least(1.0, pd * coalesce(f.mult, 1.0)) END AS stressed_pd,
             least(1.0, coalesce(lgd, 0.45) + coalesce(f.addon, 0.0)) AS stressed_lgd, fx.usd_rate
      FROM r LEFT JOIN f ON upper(trim(r.sector_code)) = f.sector_code
             LEFT JOIN fx ON upper(r.currency) = fx.currency AND r.as_of_date = fx.rate_date)
SELECT facility_id, version_key, as_of_date, sector_code, currency, ead, stressed_pd, stressed_lgd,
       CAST(ead AS DOUBLE) * stressed_pd * stressed_lgd AS stressed_el, usd_rate,
       CAST(ead AS DOUBLE) * stressed_pd * stressed_lgd * usd_rate AS stressed_el_usd
FROM s
"""


def collateral_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return A.collateral_coverage(
        table(spark, folder, "exposures"), table(spark, folder, "collateral"), table(spark, folder, "fx_rates")
    )


COLLATERAL_COVERAGE_SQL = """
WITH v AS (SELECT max(version_key) AS v FROM exposures),
e AS (SELECT DISTINCT * FROM exposures WHERE version_key = (SELECT v FROM v)),
d AS (SELECT max(as_of_date) AS d FROM e),
fx AS (SELECT DISTINCT currency, rate_date, usd_rate FROM fx_rates),
rt AS (SELECT currency, arg_max(usd_rate, rate_date) AS rate FROM fx WHERE rate_date <= (SELECT d FROM d) GROUP BY currency),
dr AS (SELECT e.facility_id, sum(CAST(e.exposure_amount AS DOUBLE) * rt.rate) AS drawn_usd
       FROM e LEFT JOIN rt ON upper(trim(e.currency)) = rt.currency GROUP BY e.facility_id),
c AS (SELECT DISTINCT * FROM collateral),
cv AS (SELECT c.facility_id, sum(CAST(c.market_value AS DOUBLE) * (1 - coalesce(c.haircut, 0)) * rt.rate) AS cv
       FROM c LEFT JOIN rt ON upper(trim(c.currency)) = rt.currency GROUP BY c.facility_id)
SELECT dr.facility_id, dr.drawn_usd,
       CASE WHEN cv.facility_id IS NULL THEN 0.0 ELSE cv.cv END AS collateral_usd,
       CASE WHEN dr.drawn_usd > 0 THEN (CASE WHEN cv.facility_id IS NULL THEN 0.0 ELSE cv.cv END) / dr.drawn_usd END AS coverage
FROM dr LEFT JOIN cv ON dr.facility_id = cv.facility_id
"""


def latest_snapshot_per_facility(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_snapshot_per_facility(table(spark, folder, "exposures"))


LATEST_SNAPSHOT_PER_FACILITY_SQL = """
WITH m AS (SELECT facility_id, max(version_key) AS v FROM exposures WHERE version_key IS NOT NULL GROUP BY 1)
SELECT DISTINCT e.* FROM exposures e JOIN m ON e.facility_id = m.facility_id AND e.version_key = m.v
"""


def snapshot_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.snapshot_change_report(table(spark, folder, "exposures"))


SNAPSHOT_CHANGE_REPORT_SQL = """
WITH vs AS (SELECT DISTINCT version_key AS v FROM exposures WHERE version_key IS NOT NULL ORDER BY v DESC LIMIT 2),
v2 AS (SELECT max(v) AS v FROM vs), v1 AS (SELECT min(v) AS v FROM vs WHERE v < (SELECT v FROM v2)),
a AS (SELECT DISTINCT facility_id, exposure_amount, undrawn_amount, rating FROM exposures WHERE version_key = (SELECT v FROM v1)),
b AS (SELECT DISTINCT facility_id, exposure_amount, undrawn_amount, rating FROM exposures WHERE version_key = (SELECT v FROM v2))
SELECT coalesce(a.facility_id, b.facility_id) AS facility_id,
       CASE WHEN a.facility_id IS NULL THEN 'new' WHEN b.facility_id IS NULL THEN 'closed'
            WHEN a.exposure_amount IS NOT DISTINCT FROM b.exposure_amount AND a.undrawn_amount IS NOT DISTINCT FROM b.undrawn_amount
                 AND a.rating IS NOT DISTINCT FROM b.rating THEN 'unchanged' ELSE 'changed' END AS status,
       a.exposure_amount AS old_exposure, b.exposure_amount AS new_exposure
FROM a FULL OUTER JOIN b ON a.facility_id = b.facility_id
"""


def scenario_loss_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return A.scenario_loss_by_sector(table(spark, folder, "exposures"), table(spark, folder, "scenario_factors"), STRESS_MODEL)


SCENARIO_LOSS_BY_SECTOR_SQL = """
WITH p AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'POWER'),
r AS (SELECT * FROM p WHERE version_key = (SELECT max(version_key) FROM p) AND is_active IN ('Y', 'y')),
cur AS (SELECT * FROM scenario_factors WHERE horizon_year = 2030 AND valid_to IS NULL),
sc AS (SELECT DISTINCT scenario_set_id, scenario_id FROM cur),
f AS (SELECT scenario_set_id, scenario_id, sector_code, max(CASE WHEN variable = 'pd_multiplier' THEN value END) AS mult,
             max(CASE WHEN variable = 'lgd_addon' THEN value END) AS addon
      FROM cur GROUP BY 1, 2, 3),
x AS (SELECT sc.scenario_set_id, sc.scenario_id, upper(trim(r.sector_code)) AS sector_code, r.facility_id,
             coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS ead,
             CASE WHEN pd >= 0 AND pd <= 1 THEN least(1.0, pd * coalesce(f.mult, 1.0)) END AS spd,
             least(1.0, coalesce(lgd, 0.45) + coalesce(f.addon, 0.0)) AS slgd
      FROM r CROSS JOIN sc
      LEFT JOIN f ON f.scenario_set_id = sc.scenario_set_id AND f.scenario_id = sc.scenario_id
                 AND f.sector_code = upper(trim(r.sector_code)))
SELECT scenario_set_id, scenario_id, sector_code, count(DISTINCT facility_id) AS facilities, sum(ead) AS ead_total,
       sum(CAST(ead AS DOUBLE) * spd * slgd) AS el_total
FROM x GROUP BY 1, 2, 3
"""


def facility_stress_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    return A.facility_stress_by_scenario(table(spark, folder, "exposures"), table(spark, folder, "scenario_factors"), STRESS_MODEL)


FACILITY_STRESS_BY_SCENARIO_SQL = """
WITH p AS (SELECT * FROM exposures WHERE upper(trim(stress_test_model)) = 'POWER'),
r AS (SELECT * FROM p WHERE version_key = (SELECT max(version_key) FROM p) AND is_active IN ('Y', 'y')),
cur AS (SELECT * FROM scenario_factors WHERE horizon_year = 2030 AND valid_to IS NULL),
sc AS (SELECT DISTINCT scenario_set_id, scenario_id FROM cur),
f AS (SELECT scenario_set_id, scenario_id, sector_code, max(CASE WHEN variable = 'pd_multiplier' THEN value END) AS mult,
             max(CASE WHEN variable = 'lgd_addon' THEN value END) AS addon
      FROM cur GROUP BY 1, 2, 3),
x AS (SELECT sc.scenario_set_id, sc.scenario_id, r.facility_id, r.version_key, upper(trim(r.sector_code)) AS sector_code,
             coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS ead,
             CASE WHEN pd >= 0 AND pd <= 1 THEN least(1.0, pd * coalesce(f.mult, 1.0)) END AS stressed_pd,
             least(1.0, coalesce(lgd, 0.45) + coalesce(f.addon, 0.0)) AS stressed_lgd
      FROM r CROSS JOIN sc
      LEFT JOIN f ON f.scenario_set_id = sc.scenario_set_id AND f.scenario_id = sc.scenario_id
                 AND f.sector_code = upper(trim(r.sector_code)))
SELECT *, CAST(ead AS DOUBLE) * stressed_pd * stressed_lgd AS stressed_el FROM x
"""


def rating_migration_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return A.rating_migration_matrix(table(spark, folder, "borrowers"))


RATING_MIGRATION_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT borrower_id, version_key, rating FROM borrowers),
m AS (SELECT borrower_id, lag(rating) OVER w AS from_rating, rating AS to_rating, row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY borrower_id ORDER BY version_key))
SELECT from_rating, to_rating, count(*) AS transitions, count(DISTINCT borrower_id) AS borrowers
FROM m WHERE n > 1 GROUP BY 1, 2
"""


def sector_carbon_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return A.sector_carbon_exposure(
        table(spark, folder, "exposures"), table(spark, folder, "borrowers"), table(spark, folder, "sectors"),
        table(spark, folder, "fx_rates"),
    )


SECTOR_CARBON_EXPOSURE_SQL = """
WITH e AS (SELECT DISTINCT * FROM exposures WHERE version_key = (SELECT max(version_key) FROM exposures)),
fx AS (SELECT DISTINCT currency, rate_date, usd_rate FROM fx_rates),
u AS (SELECT upper(trim(e.sector_code)) AS sector_code, e.borrower_id, e.facility_id,
             CAST(e.exposure_amount AS DOUBLE) * f.usd_rate AS drawn_usd
      FROM e ASOF LEFT JOIN fx f ON upper(trim(e.currency)) = f.currency AND e.as_of_date >= f.rate_date),
pb AS (SELECT sector_code, borrower_id, count(*) AS facilities, sum(drawn_usd) AS drawn_usd FROM u GROUP BY 1, 2),
lb AS (SELECT borrower_id, annual_revenue AS revenue, emissions_tco2e AS emissions
       FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id ORDER BY version_key DESC) AS rn FROM borrowers)
       WHERE rn = 1),
a AS (SELECT borrower_id, CASE WHEN revenue > 0 THEN emissions / CAST(revenue AS DOUBLE) END AS intensity FROM lb)
SELECT s.carbon_band, pb.sector_code, sum(pb.facilities) AS facilities, count(pb.borrower_id) AS borrowers,
       sum(pb.drawn_usd) AS drawn_usd, sum(pb.drawn_usd * a.intensity) AS financed_tco2e
FROM pb LEFT JOIN a ON pb.borrower_id = a.borrower_id LEFT JOIN sectors s ON pb.sector_code = s.sector_code
GROUP BY 1, 2
"""


def rating_pd_bands(spark: SparkSession, folder: str) -> DataFrame:
    return A.rating_pd_bands(table(spark, folder, "exposures"), table(spark, folder, "rating_bands"))


RATING_PD_BANDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM exposures),
r AS (SELECT version_key, grade, pd_lower, pd_upper, CASE WHEN pd >= 0 AND pd <= 1 THEN pd END AS pd
      FROM e LEFT JOIN rating_bands ON upper(trim(rating)) = grade)
SELECT version_key, grade, pd_lower, pd_upper, count(*) AS facility_rows,
       count(*) FILTER (pd IS NULL) AS invalid,
       count(*) FILTER (pd IS NOT NULL AND grade IS NULL) AS unrated,
       count(*) FILTER (pd <= pd_lower) AS below,
       count(*) FILTER (pd > pd_lower AND pd <= pd_upper) AS within,
       count(*) FILTER (pd > pd_lower AND pd > pd_upper) AS above,
       min(pd) AS lowest_pd, max(pd) AS highest_pd
FROM r GROUP BY ALL
"""


def expected_loss_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return A.expected_loss_bridge(table(spark, folder, "exposures"), table(spark, folder, "fx_rates"))


EXPECTED_LOSS_BRIDGE_SQL = """
WITH d AS (SELECT max(as_of_date) AS d2, (SELECT max(as_of_date) FROM exposures WHERE as_of_date < (SELECT max(as_of_date) FROM exposures)) AS d1 FROM exposures),
fx AS (SELECT currency, arg_max(usd_rate, rate_date) AS rate FROM fx_rates, d WHERE rate_date <= d2 GROUP BY currency),
e AS (SELECT DISTINCT * FROM exposures WHERE is_active IN ('Y', 'y')),
x AS (SELECT facility_id, as_of_date, upper(trim(stress_test_model)) AS model,
             CAST(coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS DOUBLE) * coalesce(rate, 0) AS e,
             CASE WHEN pd >= 0 AND pd <= 1 THEN pd ELSE 0 END AS p, coalesce(lgd, 0.45) AS l
      FROM e LEFT JOIN fx ON upper(trim(e.currency)) = fx.currency),
o AS (SELECT x.* FROM x, d WHERE as_of_date = d1),
n AS (SELECT x.* FROM x, d WHERE as_of_date = d2)
SELECT CASE WHEN n.facility_id IS NULL THEN o.model ELSE n.model END AS model,
       coalesce(sum(o.e * o.p * o.l), 0) AS opening,
       coalesce(sum(n.e * n.p * n.l) FILTER (o.facility_id IS NULL), 0) AS new_facilities,
       coalesce(-sum(o.e * o.p * o.l) FILTER (n.facility_id IS NULL), 0) AS closed_facilities,
       coalesce(sum((n.e - o.e) * o.p * o.l), 0) AS exposure_effect,
       coalesce(sum(n.e * (n.p - o.p) * o.l), 0) AS pd_effect,
       coalesce(sum(n.e * n.p * (n.l - o.l)), 0) AS lgd_effect,
       coalesce(sum(n.e * n.p * n.l), 0) AS closing
FROM o FULL JOIN n ON o.facility_id = n.facility_id GROUP BY 1
"""


LOSS_SHARE = 0.1


def reverse_stress_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    return stress.reverse_stress_multiplier(table(spark, folder, "exposures"), table(spark, folder, "fx_rates"), LOSS_SHARE)


#: Each model's latest active rows once, with ead in USD.
ACTIVE_ROWS_SQL = """
e AS (SELECT DISTINCT *, upper(trim(stress_test_model)) AS model FROM exposures WHERE stress_test_model IS NOT NULL),
a AS (SELECT *, upper(trim(currency)) AS ccy FROM e
      WHERE is_active IN ('Y', 'y') AND version_key = (SELECT max(version_key) FROM e AS o WHERE o.model = e.model)),
fx AS (SELECT DISTINCT * FROM fx_rates),
r AS (SELECT a.*, CAST(coalesce(exposure_amount, 0) + 0.5 * coalesce(undrawn_amount, 0) AS DOUBLE) * usd_rate AS ead
      FROM a ASOF LEFT JOIN fx ON a.ccy = fx.currency AND a.as_of_date >= fx.rate_date)
"""

REVERSE_STRESS_MULTIPLIER_SQL = f"""
WITH {ACTIVE_ROWS_SQL},
v AS (SELECT model, ead, pd, coalesce(lgd, 0.45) AS l FROM r WHERE ead > 0 AND pd BETWEEN 0 AND 1 AND coalesce(lgd, 0.45) BETWEEN 0 AND 1),
t AS (SELECT model, sum(ead) AS ead_usd, sum(ead * pd * l) AS base_loss, {LOSS_SHARE} * sum(ead) AS target FROM v GROUP BY model),
b AS (SELECT model, 1 / pd AS bend, sum(ead * l) AS full_loss, sum(ead * pd * l) AS slope FROM v WHERE pd > 0 GROUP BY ALL),
s AS (SELECT *, sum(full_loss) OVER w - full_loss AS before, sum(slope) OVER (PARTITION BY model ORDER BY bend DESC) AS slopes
      FROM b WINDOW w AS (PARTITION BY model ORDER BY bend)),
m AS (SELECT model, arg_min((target - before) / slopes, bend) AS multiplier FROM s JOIN t USING (model)
      WHERE before + full_loss + bend * (slopes - slope) >= target GROUP BY model)
SELECT model, ead_usd, base_loss, CASE WHEN base_loss >= target THEN 1 ELSE multiplier END AS multiplier FROM t LEFT JOIN m USING (model)
"""


def stressed_rating_migration(spark: SparkSession, folder: str) -> DataFrame:
    return stress.stressed_rating_migration(*[table(spark, folder, t) for t in ("exposures", "rating_bands", "scenario_factors", "fx_rates")])


STRESSED_RATING_MIGRATION_SQL = f"""
WITH {ACTIVE_ROWS_SQL},
p AS (SELECT model, facility_id, ead, upper(trim(sector_code)) AS sector, grade AS from_grade,
             CASE WHEN grade IS NULL THEN CASE WHEN pd BETWEEN 0 AND 1 THEN pd END
                  WHEN pd > pd_lower AND pd <= pd_upper THEN pd ELSE (pd_lower + pd_upper) / 2 END AS base_pd
      FROM r LEFT JOIN rating_bands ON upper(trim(rating)) = grade),
c AS (SELECT * FROM scenario_factors WHERE valid_to IS NULL),
s AS (SELECT DISTINCT scenario_set_id, scenario_id, horizon_year FROM c),
f AS (SELECT scenario_set_id, scenario_id, horizon_year, sector_code AS sector, max(value) AS mult FROM c WHERE variable = 'pd_multiplier' GROUP BY ALL),
x AS (SELECT s.*, p.*, least(1, base_pd * coalesce(mult, 1)) AS stressed FROM p CROSS JOIN s LEFT JOIN f USING (scenario_set_id, scenario_id, horizon_year, sector)),
g AS (SELECT x.*, CASE WHEN base_pd IS NOT NULL THEN (SELECT min((pd_upper, grade)) FROM rating_bands WHERE pd_upper >= stressed) END AS band FROM x)
SELECT scenario_set_id, scenario_id, horizon_year, model, from_grade, band[2] AS to_grade, count(DISTINCT facility_id) AS facilities, sum(ead) AS ead_usd
FROM g GROUP BY ALL
"""


def double_booked_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return stress.double_booked_facilities(table(spark, folder, "exposures"), table(spark, folder, "fx_rates"))


DOUBLE_BOOKED_FACILITIES_SQL = """
WITH e AS (SELECT DISTINCT facility_id, as_of_date, maturity_date, exposure_amount, upper(trim(currency)) AS ccy FROM exposures
           WHERE as_of_date = (SELECT max(as_of_date) FROM exposures) AND exposure_amount > 0 AND maturity_date IS NOT NULL),
fx AS (SELECT DISTINCT * FROM fx_rates),
r AS (SELECT facility_id, maturity_date, CAST(exposure_amount AS DOUBLE) * usd_rate AS usd FROM e ASOF JOIN fx ON e.ccy = fx.currency AND e.as_of_date >= fx.rate_date),
t AS (SELECT a.*, b.facility_id AS other, abs(a.usd - b.usd) AS apart, abs(a.maturity_date - b.maturity_date) AS days
      FROM r AS a JOIN r AS b ON a.facility_id <> b.facility_id AND abs(a.maturity_date - b.maturity_date) <= 5 AND greatest(a.usd, b.usd) <= 1.005 * least(a.usd, b.usd))
SELECT facility_id, usd, maturity_date, count(*) AS twins, arg_min(other, (apart, days, other)) AS closest_facility_id FROM t GROUP BY ALL
"""
