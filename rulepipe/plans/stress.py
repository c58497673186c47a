"""Stress tests of the portfolio's ratings and losses, and a search for loans that are booked twice.

All work on each model's latest active rows, in US dollars at the fixing of the business date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulepipe.functions.risk import DEFAULT_LGD, clean_code, exposure_at_default, is_active, valid_pd
from rulepipe.operators.ranges import range_join
from rulepipe.operators.sizing import checked_broadcast
from rulepipe.operators.snapshots import distinct_rows
from rulepipe.plans.analytics import asof_rates, model_latest

#: Multipliers are first narrowed down to a thousandth, then to a ten-millionth of themselves.
COARSE, FINE = 1e-3, 1e-7


def in_usd(rows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add usd_rate, the latest fixing of the row's currency up to its business date, or null."""
    rates = asof_rates(rows, fx_rates).select("__ccy", "__date", "usd_rate")
    keyed = rows.withColumn("__ccy", clean_code("currency")).withColumn("__date", F.col("as_of_date"))
    return keyed.join(rates, ["__ccy", "__date"], "left").drop("__ccy", "__date")


def active_rows(exposures: DataFrame, fx_rates: DataFrame, *columns: str) -> DataFrame:
    """Each model's latest active rows once, with `columns` and ead_usd."""
    needed = ("facility_id", "model", "as_of_date", "currency", "exposure_amount", "undrawn_amount")
    rows = distinct_rows(model_latest(exposures).where(is_active()).select(*needed, *columns))
    return in_usd(rows, fx_rates).withColumn("ead_usd", exposure_at_default().cast("double") * F.col("usd_rate"))


def _narrowed(bends: DataFrame, width: float) -> DataFrame:
    """For each model, the first bin at whose upper end the loss reaches the target.

    `bends` has one row per facility at the logarithm of the multiplier that makes its default certain:
    its loss from there on (full) and per unit of multiplier until then (slope). `before` and `after` are
    sums of the two over facilities below and above all these. The result has them for the bin found,
    where `open` is `after` and the bin's own slope together.
    """
    place = ("model", "target", "before", "after", "start")
    bins = bends.groupBy(*place, F.floor((F.col("bend") - F.col("start")) / width).alias("bin")).agg(F.sum("full").alias("full"), F.sum("slope").alias("slope"))
    up_to = Window.partitionBy("model").orderBy("bin")
    onward = up_to.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    summed = bins.select(
        "model", "target", "bin", "full", "slope",
        (F.col("start") + F.col("bin") * width).alias("start"),
        (F.col("before") + F.sum("full").over(up_to)).alias("until"),
        (F.col("after") + F.sum("slope").over(onward)).alias("open"),
    )
    after = F.col("open") - F.col("slope")
    reached = summed.where(F.col("until") + F.exp(F.col("start") + width) * after >= F.col("target"))
    found = F.struct("target", "bin", "start", (F.col("until") - F.col("full")).alias("before"), "open", after.alias("after"))
    return reached.groupBy("model").agg(F.min_by(found, "bin").alias("found")).select("model", "found.*")


def reverse_stress_multiplier(exposures: DataFrame, fx_rates: DataFrame, loss_share: float) -> DataFrame:
    """How far each model's default probabilities must rise before expected loss is `loss_share` of its exposure.

    A facility's loss grows with the multiplier until its default is certain, which happens at one over its
    probability. So the total is a line that bends at these points. They are summed up in bins, first
    coarse ones, then fine ones within the coarse bin where the loss reaches the target; running sums over
    the bins give the loss at each. No list of facilities is ever sorted or gathered. `multiplier` is 1
    where the loss is that high already, and null where it can't be reached.
    """
    lgd = F.coalesce("lgd", F.lit(DEFAULT_LGD))
    rows = active_rows(exposures, fx_rates, "pd", "lgd").where((F.col("ead_usd") > 0) & valid_pd().isNotNull() & lgd.between(0, 1))
    rows = rows.select("model", "ead_usd", "pd", (F.col("ead_usd") * lgd).alias("full"), (F.col("ead_usd") * F.col("pd") * lgd).alias("slope"))
    totals = rows.groupBy("model").agg(F.sum("ead_usd").alias("ead_usd"), F.sum("slope").alias("base_loss"))
    totals = totals.withColumn("target", F.col("ead_usd") * loss_share)

    none = F.lit(0.0)
    bends = rows.where("pd > 0").select("model", (-F.log("pd")).alias("bend"), "full", "slope")
    start = {"before": none, "after": none, "start": none}
    coarse = _narrowed(bends.join(totals.select("model", "target"), "model").withColumns(start), COARSE).drop("open")
    inside = bends.withColumn("bin", F.floor(F.col("bend") / COARSE)).join(coarse, ["model", "bin"])
    # the target may only be reached behind the last bend of the bin, so that its end needs a row too
    end = coarse.withColumns({"bend": F.col("start") + COARSE, "full": none, "slope": none})
    fine = _narrowed(inside.unionByName(end), FINE)
    solved = fine.select("model", F.least((F.col("target") - F.col("before")) / F.col("open"), F.exp(F.col("start") + FINE)).alias("multiplier"))
    multiplier = F.when(F.col("base_loss") >= F.col("target"), 1.0).otherwise(F.greatest(F.lit(1.0), "multiplier"))
    return totals.join(solved, "model", "left").select(
        "model", "ead_usd", "base_loss", F.when((F.col("base_loss") >= F.col("target")) | F.col("multiplier").isNotNull(), multiplier).alias("multiplier")
    )


def stressed_rating_migration(exposures: DataFrame, bands: DataFrame, factors: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Which rating grades each scenario moves facilities and exposure to, per model and horizon.

    A default probability outside the band of the facility's grade is replaced by the band's middle, then
    multiplied as the scenario says for the sector. Scenarios share most of their multipliers, so each
    row is stressed once per distinct multiplier of its sector, and summed up before the scenarios are joined.

    A facility with several rows counts once per grade it reaches. A higher probability never reaches a better
    grade, so in order of probability the rows that reach one grade follow each other, and the first of them
    counts. That order is made before the rows are multiplied, which keeps the multiplied rows out of shuffles.
    """
    scale = bands.select("grade", "pd_lower", "pd_upper")
    rows = active_rows(exposures, fx_rates, "sector_code", "rating", "pd")
    graded = rows.join(scale, clean_code("rating") == F.col("grade"), "left")
    inside = (F.col("pd") > F.col("pd_lower")) & (F.col("pd") <= F.col("pd_upper"))
    base = F.when(F.col("grade").isNull(), valid_pd()).when(inside, F.col("pd")).otherwise((F.col("pd_lower") + F.col("pd_upper")) / 2)

    current = factors.where("valid_to IS NULL")
    scenarios = current.select("scenario_set_id", "scenario_id", "horizon_year").distinct()
    multipliers = current.where("variable = 'pd_multiplier'").groupBy("scenario_set_id", "scenario_id", "horizon_year", F.col("sector_code").alias("sector")).agg(F.max("value").alias("multiplier"))
    multipliers = multipliers.where("multiplier IS NOT NULL")
    # the null sector stands for all sectors without multipliers
    sectors = multipliers.select("sector").union(scenarios.select(F.lit(None).cast("string"))).distinct()
    # every scenario for every sector: the list of scenarios is short enough for one row
    listed = F.collect_list(F.struct(*scenarios.columns)).alias("s")
    each = sectors.withColumn("one", F.lit(1)).join(scenarios.groupBy(F.lit(1).alias("one")).agg(listed), "one").select("sector", F.inline("s"))
    same = [F.col("e.sector") == F.col("m.sector"), *[F.col(f"e.{c}") == F.col(f"m.{c}") for c in scenarios.columns]]
    planned = each.alias("e").join(multipliers.alias("m"), same, "left").select("e.*", F.coalesce("multiplier", F.lit(1.0)).alias("multiplier")).checkpoint()

    ladder = scale.orderBy("pd_upper", "grade").collect()

    def reached(probability: str) -> Column:
        stressed = F.when(F.col(probability).isNotNull(), F.least(F.lit(1.0), F.col(probability) * F.col("multiplier")))
        return F.coalesce(*[F.when(F.lit(band["pd_upper"]) >= stressed, band["grade"]) for band in ladder], F.lit(None).cast("string"))

    by_sector = graded.select("model", clean_code("sector_code").alias("__sector"), "grade", "facility_id", base.alias("base"), "ead_usd")
    # rows without a probability reach no grade, as those beyond the last band do, and come next to them
    in_order = Window.partitionBy("model", "__sector", "grade", "facility_id").orderBy(F.col("base").asc_nulls_last())
    ordered = by_sector.withColumns({"place": F.row_number().over(in_order), "previous": F.lag("base").over(in_order)})
    distinct = checked_broadcast(planned.select("sector", "multiplier").distinct())
    stressed = ordered.join(distinct, F.col("__sector") == F.col("sector"), "left").withColumn("multiplier", F.coalesce("multiplier", F.lit(1.0)))
    first = (F.col("place") == 1) | ~reached("previous").eqNullSafe(reached("base"))
    summed = stressed.groupBy("model", "sector", "multiplier", F.col("grade").alias("from_grade"), reached("base").alias("to_grade")).agg(
        F.count(F.when(first, F.col("facility_id"))).alias("facilities"), F.sum("ead_usd").alias("ead_usd")
    )
    match = summed["sector"].eqNullSafe(planned["sector"]) & (summed["multiplier"] == planned["multiplier"])
    return summed.join(planned, match).groupBy(*scenarios.columns, "model", "from_grade", "to_grade").agg(
        F.sum("facilities").alias("facilities"), F.sum("ead_usd").alias("ead_usd")
    )


def double_booked_facilities(exposures: DataFrame, fx_rates: DataFrame, days: int = 5, share: float = 0.005) -> DataFrame:
    """Facilities of the latest business date that may be one loan booked twice, with their closest twin.

    Twins have maturities at most `days` apart, and the greater drawn amount in USD is at most `share` above
    the smaller. Nothing else needs to agree, so there is no key to join on: amounts are dealt to steps of
    that share, and a range join finds the maturities near each other within neighbouring steps.
    """
    latest = exposures.agg(F.max("as_of_date")).first()[0]
    drawn = exposures.where((F.col("as_of_date") == F.lit(latest)) & (F.col("exposure_amount") > 0) & F.col("maturity_date").isNotNull())
    rows = in_usd(distinct_rows(drawn.select("facility_id", "as_of_date", "currency", "exposure_amount", "maturity_date")), fx_rates)
    rows = rows.select("facility_id", (F.col("exposure_amount").cast("double") * F.col("usd_rate")).alias("usd"), "maturity_date").where("usd > 0")
    step = F.floor(F.log("usd") / math.log1p(share))
    others = rows.select(F.explode(F.sequence(step - 1, step + 1)).alias("step"), *[F.col(c).alias(f"other_{c}") for c in rows.columns])
    usd, other, day = F.col("usd"), F.col("other_usd"), F.unix_date("other_maturity_date")
    twins = range_join(
        rows.withColumn("step", step), others, F.unix_date("maturity_date"), day - days, day + days, on=["step"],
        condition=(F.col("facility_id") != F.col("other_facility_id")) & (F.greatest(usd, other) <= F.least(usd, other) * (1 + share)),
    )
    apart = F.struct(F.abs(usd - other).alias("usd"), F.abs(F.datediff("maturity_date", "other_maturity_date")).alias("days"), F.col("other_facility_id").alias("id"))
    return twins.groupBy("facility_id", "usd", "maturity_date").agg(F.count("*").alias("twins"), F.min(apart)["id"].alias("closest_facility_id"))
