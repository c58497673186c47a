"""Portfolio analytics over the snapshot tables of a transition-risk stress test.

Each function takes DataFrames and returns a lazy DataFrame. Scalars such as the latest load
stamp are computed first and applied as literals so the scan is pruned; everything else is
declarative DataFrame work. Skew is expected: one group parent holds a large share of all rows,
so grouped sums rely on map-side partial aggregation, top-k lists use a window group limit that
is applied before the shuffle, and lookups are joined without hints: the planner broadcasts a
side only when its size estimate is under `spark.sql.autoBroadcastJoinThreshold`, and adaptive
execution re-plans from the real shuffle sizes, so the large side is not shuffled for a small
lookup while a lookup that turns out large still gets a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulepipe.functions.risk import (
    DEFAULT_LGD,
    MODELS,
    clean_code,
    exposure_at_default,
    is_active,
    model_code,
    stressed_lgd,
    stressed_pd,
    valid_pd,
    version_instant,
)
from rulepipe.operators.sizing import checked_broadcast
from rulepipe.operators.snapshots import (
    distinct_rows,
    greatest_version,
    latest_row_per_key,
    latest_version_per,
    two_latest_versions,
)
from rulepipe.storage import shared_root


def _at_version(df: DataFrame, version: str | None) -> DataFrame:
    return df.where(F.col("version_key") == F.lit(version)) if version is not None else df.where(F.lit(False))


def latest_snapshot(exposures: DataFrame) -> DataFrame:
    """Rows of the table-wide greatest non-null version_key."""
    return _at_version(exposures, greatest_version(exposures))


def model_latest(exposures: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Rows of each model at that model's greatest non-null version, with a `model` column.

    model = trimmed, upper-cased stress_test_model; rows of other or NULL models are dropped.
    """
    e = exposures.withColumn("model", model_code())
    if models is not None:
        e = e.where(F.col("model").isin([m.upper() for m in models]))
    return latest_version_per(e, F.col("model"))


def exposure_rollup_by_sector(exposures: DataFrame) -> DataFrame:
    """Drawn exposure of the latest load by model and sector, with model subtotals and a total."""
    rows = latest_snapshot(exposures).select(
        model_code().alias("model"), clean_code("sector_code").alias("sector_code"), "facility_id", "exposure_amount"
    )
    agg = rows.rollup("model", "sector_code").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("facility_id").alias("facility_count"),
        F.sum("exposure_amount").alias("drawn"),
    )
    level = F.when(F.col("gid") == 0, "sector").when(F.col("gid") == 1, "model").otherwise("total")
    return agg.select(level.alias("grouping_level"), "model", "sector_code", "row_count", "facility_count", "drawn")


def top_exposures_per_model(exposures: DataFrame, k: int = 10, models: Sequence[str] = MODELS) -> DataFrame:
    """The k largest drawn exposures of each model in its latest load (copies once).

    A dense rank limited to k is computed per map partition before the shuffle (window group
    limit), so each model's final task sees at most k rows per input partition.
    """
    rows = (
        model_latest(exposures, models)
        .where(F.col("exposure_amount").isNotNull())
        .select("model", "facility_id", "borrower_id", "exposure_amount")
    )
    order = Window.partitionBy("model").orderBy(F.col("exposure_amount").desc(), F.col("facility_id").asc())
    candidates = rows.withColumn("__dr", F.dense_rank().over(order)).where(F.col("__dr") <= k)
    once = candidates.dropDuplicates(["model", "facility_id"]).drop("__dr")
    ranked = once.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("model", "rank", "facility_id", "borrower_id", "exposure_amount")


def borrower_links(borrowers: DataFrame) -> DataFrame:
    """(id, link): each borrower's parent from its latest delivery.

    The link is dropped when NULL, equal to the borrower itself, or not a known borrower.
    """
    known = borrowers.select(F.col("borrower_id").alias("pid")).distinct()
    latest = latest_row_per_key(borrowers.select("borrower_id", "version_key", "parent_borrower_id"), ["borrower_id"])
    joined = latest.join(known, F.col("parent_borrower_id") == F.col("pid"), "left")
    link = F.when(
        F.col("pid").isNotNull() & (F.col("parent_borrower_id") != F.col("borrower_id")), F.col("parent_borrower_id")
    )
    return joined.select(F.col("borrower_id").alias("id"), link.alias("link"))


def ultimate_parents(borrowers: DataFrame) -> DataFrame:
    """(borrower_id, ultimate_parent_id) by following parent links to the top of each group.

    Pointer doubling: every round each unresolved borrower jumps to its ancestor's ancestor and
    keeps the smallest id passed, so a chain of depth d resolves in about log2(d) joins. Each
    lookup entry also says whether its ancestor is already a group top, so a borrower leaves the
    working set the moment it reaches a top: later rounds shuffle only the deep or cyclic rest,
    and no round gathers a whole group on its top's key in one task. A group that ends in a cycle
    resolves to the smallest id on the cycle once the jump length covers every borrower. Each
    round is a reliable checkpoint in the session's checkpoint folder, so lineage stays one round
    long.
    """
    shared_root(borrowers.sparkSession)
    links = borrower_links(borrowers)
    nodes = links.select(
        "id",
        F.col("link").isNull().alias("is_root"),
        F.coalesce("link", "id").alias("anc"),
        F.col("link").isNull().alias("anc_root"),
        F.least(F.col("id"), F.coalesce("link", "id")).alias("mn"),
    ).checkpoint()
    rounds = max(1, math.ceil(math.log2(max(nodes.count(), 2)))) + 1
    cols = ["id", "is_root", "anc", "anc_root", "mn"]

    def as_lookup(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).alias(f"t_{c}") for c in cols])

    def finished(df: DataFrame, top: str) -> DataFrame:
        return df.select(F.col("id").alias("borrower_id"), F.col(top).alias("ultimate_parent_id"))

    def settle(df: DataFrame, top: str) -> DataFrame:
        return df.select("id", F.lit(False).alias("is_root"), F.col(top).alias("anc"), F.lit(True).alias("anc_root"),
                         F.col(top).alias("mn"))

    roots = nodes.where(F.col("is_root"))
    resolved = [finished(roots, "id")]
    settled = roots
    pending = nodes.where(~F.col("is_root"))
    for _ in range(rounds):
        step = pending.join(as_lookup(settled.unionByName(pending)), F.col("anc") == F.col("t_id")).checkpoint()
        at_top = step.where(F.col("t_is_root"))
        next_top = step.where(~F.col("t_is_root") & F.col("t_anc_root"))
        resolved += [finished(at_top, "anc"), finished(next_top, "t_anc")]
        settled = settled.unionByName(settle(at_top, "anc")).unionByName(settle(next_top, "t_anc"))
        pending = step.where(~F.col("t_is_root") & ~F.col("t_anc_root")).select(
            "id", "is_root", F.col("t_anc").alias("anc"), F.lit(False).alias("anc_root"), F.least("mn", "t_mn").alias("mn")
        )
        if pending.isEmpty():
            break
    else:
        cycles = pending.join(as_lookup(settled.unionByName(pending)), F.col("anc") == F.col("t_id"))
        resolved.append(cycles.select(F.col("id").alias("borrower_id"), F.col("t_mn").alias("ultimate_parent_id")))
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out


def borrower_group_exposure(exposures: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Latest-load drawn exposure per ultimate group parent.

    Exposures are first reduced to one row per (borrower, facility) and then per borrower, both
    with map-side partial aggregation, so the hot group parent is pre-aggregated before any
    shuffle by borrower; only one row per borrower meets the parent map.
    """
    rows = latest_snapshot(exposures).where(F.col("borrower_id").isNotNull())
    per_facility = rows.groupBy("borrower_id", "facility_id").agg(F.first("exposure_amount").alias("amount"))
    per_borrower = per_facility.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("amount").alias("drawn")
    )
    parents = ultimate_parents(borrowers)
    joined = per_borrower.join(parents, "borrower_id", "left").withColumn(
        "ultimate_parent_id", F.coalesce("ultimate_parent_id", "borrower_id")
    )
    # A sum of per-borrower sums is typed wider than one sum over the rows; keep the one-sum type.
    drawn_type = rows.schema["exposure_amount"].dataType
    total_type = f"decimal({min(38, drawn_type.precision + 10)},{drawn_type.scale})"
    return joined.groupBy("ultimate_parent_id").agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.sum("facilities").alias("facilities"),
        F.sum("drawn").cast(total_type).alias("drawn"),
    )


def borrower_rating_history(borrowers: DataFrame) -> DataFrame:
    """Rating validity ranges per borrower, one per run of unchanged rating across deliveries."""
    d = distinct_rows(borrowers.select("borrower_id", "version_key", "rating"))
    w = Window.partitionBy("borrower_id").orderBy("version_key")
    starts = d.withColumn("__prev", F.lag("rating").over(w)).withColumn("__n", F.row_number().over(w)).where(
        (F.col("__n") == 1) | ~F.col("rating").eqNullSafe(F.col("__prev"))
    )
    return starts.select(
        "borrower_id",
        F.col("version_key").alias("valid_from"),
        "rating",
        F.lead("version_key").over(w).alias("valid_to"),
    )


def exposure_month_over_month(exposures: DataFrame) -> DataFrame:
    """Each facility's drawn exposure change against its previous load (one shuffle by facility)."""
    d = (
        exposures.where(F.col("version_key").isNotNull())
        .select("facility_id", "version_key", "exposure_amount")
        .repartition("facility_id")
        .dropDuplicates(["facility_id", "version_key"])
    )
    w = Window.partitionBy("facility_id").orderBy("version_key")
    prev = F.lag("exposure_amount").over(w)
    return d.select(
        "facility_id",
        "version_key",
        "exposure_amount",
        F.lag("version_key").over(w).alias("prev_version_key"),
        prev.alias("prev_exposure"),
        (F.col("exposure_amount") - prev).alias("change"),
    )


#: Rows of `exposures` equal on these columns are copies, so counting them counts distinct rows.
EXPOSURE_IDENTITY = ("facility_id", "as_of_date")


def data_quality_profile(exposures: DataFrame, identical_on: Sequence[str] = EXPOSURE_IDENTITY) -> DataFrame:
    """Per load: rows, distinct rows, missing borrowers, invalid pd, negative amounts, odd model names, late rows.

    Distinct rows are counted on `identical_on`, the columns that determine a snapshot row.
    """
    late = F.col("loaded_at") > version_instant() + F.expr("INTERVAL 24 HOURS")
    agg = exposures.groupBy("version_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(*identical_on).alias("distinct_rows"),
        F.count_if(F.col("borrower_id").isNull()).alias("null_borrower"),
        F.count_if((F.col("pd") < 0) | (F.col("pd") > 1)).alias("bad_pd"),
        F.count_if(F.col("exposure_amount") < 0).alias("negative_drawn"),
        F.count_if(~F.coalesce(F.col("stress_test_model").isin(*MODELS), F.lit(False))).alias("nonstandard_model"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )
    return agg.withColumn("late_rows", F.when(F.col("version_key").isNotNull(), F.col("late_rows")))


def pd_percentiles_approx(exposures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of valid pd per model (mergeable sketches)."""
    rows = exposures.select(model_code().alias("model"), "pd").where(
        F.col("model").isNotNull() & (F.col("pd") >= 0) & (F.col("pd") <= 1)
    )
    agg = rows.groupBy("model").agg(
        F.percentile_approx("pd", [0.5, 0.95, 0.99], accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("model", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "n")


def distinct_borrowers_approx(exposures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct borrowers per load, with the exact row count."""
    return exposures.groupBy("version_key").agg(
        F.approx_count_distinct("borrower_id", rsd).alias("borrowers"), F.count(F.lit(1)).alias("rows")
    )


def scenario_lookup(factors: DataFrame, scenario_set_id: int, scenario: str = "EARLY", horizon: int = 2030) -> DataFrame:
    """(sector_code, mult, addon): current pd multiplier and lgd add-on of one scenario per sector."""
    f = factors.where(
        (F.col("scenario_set_id") == scenario_set_id)
        & (F.col("scenario_id") == scenario)
        & (F.col("horizon_year") == horizon)
        & F.col("valid_to").isNull()
    )
    return f.groupBy("sector_code").agg(
        F.max(F.when(F.col("variable") == "pd_multiplier", F.col("value"))).alias("mult"),
        F.max(F.when(F.col("variable") == "lgd_addon", F.col("value"))).alias("addon"),
    )


def fixings(fx_rates: DataFrame) -> DataFrame:
    """FX fixings with repeated deliveries once."""
    return fx_rates.select("currency", "rate_date", "usd_rate").dropDuplicates(["currency", "rate_date"])


def stressed_rows(rows: DataFrame, factors: DataFrame, scenario_set_id: int) -> DataFrame:
    """Add ead, stressed_pd, stressed_lgd and stressed_el under one scenario set."""
    lookup = scenario_lookup(factors, scenario_set_id).withColumnRenamed("sector_code", "__sector")
    j = rows.join(lookup, clean_code("sector_code") == F.col("__sector"), "left")
    return (
        j.withColumn("ead", exposure_at_default())
        .withColumn("stressed_pd", stressed_pd(F.col("mult")))
        .withColumn("stressed_lgd", stressed_lgd(F.col("addon")))
        .withColumn("stressed_el", F.col("ead") * F.col("stressed_pd") * F.col("stressed_lgd"))
        .drop("__sector", "mult", "addon")
    )


def stressed_loss_by_facility(
    exposures: DataFrame, factors: DataFrame, fx_rates: DataFrame, model: str, scenario_set_id: int
) -> DataFrame:
    """Exposure at default and stressed expected loss (also in USD) of one model's latest active load."""
    rows = model_latest(exposures, [model]).where(is_active())
    s = stressed_rows(rows, factors, scenario_set_id)
    fx = fixings(fx_rates).toDF("__ccy", "__date", "usd_rate")
    j = s.join(fx, (F.upper(F.col("currency")) == F.col("__ccy")) & (F.col("as_of_date") == F.col("__date")), "left")
    return j.select(
        "facility_id",
        "version_key",
        "as_of_date",
        "sector_code",
        "currency",
        "ead",
        "stressed_pd",
        "stressed_lgd",
        "stressed_el",
        "usd_rate",
        (F.col("stressed_el") * F.col("usd_rate")).alias("stressed_el_usd"),
    )


def borrower_stress_run(exposures: DataFrame, factors: DataFrame, borrower_id: int, scenario_set_id: int) -> DataFrame:
    """Stress totals of one borrower per model, each model at its latest load."""
    rows = model_latest(exposures).where((F.col("borrower_id") == F.lit(borrower_id)) & is_active())
    s = stressed_rows(rows, factors, scenario_set_id)
    return s.groupBy("model").agg(
        F.countDistinct("facility_id").alias("facilities"),
        F.sum("ead").alias("ead_total"),
        F.sum(F.col("ead") * F.col("stressed_pd") * F.col("stressed_lgd")).alias("el_total"),
    )


def borrower_concentration(exposures: DataFrame, k: int = 20) -> DataFrame:
    """The k borrowers with the largest share of each model's latest-load drawn exposure."""
    rows = latest_snapshot(exposures).select(model_code().alias("model"), "borrower_id", "exposure_amount").where(
        F.col("model").isNotNull() & F.col("borrower_id").isNotNull() & F.col("exposure_amount").isNotNull()
    )
    per = rows.groupBy("model", "borrower_id").agg(F.sum("exposure_amount").alias("drawn"))
    totals = per.groupBy("model").agg(F.sum("drawn").alias("__total"))
    order = Window.partitionBy("model").orderBy(F.col("drawn").desc(), F.col("borrower_id").asc())
    top = per.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    j = top.join(totals, "model")
    return j.select(
        "model", "rank", "borrower_id", "drawn", F.try_divide(F.col("drawn").cast("double"), F.col("__total").cast("double")).alias("share")
    )


def asof_rates(rows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """(__ccy, __date, rate_date, usd_rate): the latest fixing on or before each day on which a currency occurs in `rows`.

    The distinct pairs of currency and business date are few, however many rows share them. They are
    put in order with the fixings, and each takes the last fixing before it.
    """
    shared_root(rows.sparkSession)
    pairs = rows.select(clean_code("currency").alias("__ccy"), F.col("as_of_date").alias("__date")).dropna().distinct()
    fx = fixings(fx_rates).select(F.col("currency").alias("__ccy"), F.col("rate_date").alias("__date"), "rate_date", "usd_rate")
    both = fx.unionByName(pairs, allowMissingColumns=True)
    last = Window.partitionBy("__ccy").orderBy("__date", F.col("rate_date").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(
        "__ccy",
        "__date",
        F.col("rate_date").isNull().alias("__asked"),
        F.last("rate_date", ignorenulls=True).over(last).alias("rate_date"),
        F.last("usd_rate", ignorenulls=True).over(last).alias("usd_rate"),
    )
    return checked_broadcast(found.where("__asked").drop("__asked").checkpoint())


def fx_asof_conversion(exposures: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each exposure in USD at the latest fixing on or before its business date."""
    rates = asof_rates(exposures, fx_rates)
    e = exposures.withColumn("__ccy", clean_code("currency")).withColumn("__date", F.col("as_of_date"))
    j = e.join(rates, ["__ccy", "__date"], "left")
    return j.select(
        "facility_id",
        "version_key",
        "as_of_date",
        "currency",
        "exposure_amount",
        "rate_date",
        "usd_rate",
        (F.col("exposure_amount") * F.col("usd_rate")).alias("exposure_usd"),
    )


def collateral_coverage(exposures: DataFrame, collateral: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Drawn exposure against haircut collateral value, both in USD, per facility of the latest load.

    Amounts are converted first (the per-currency rate table is broadcast by the planner), so the
    de-duplication and the sums aggregate numbers only, with hash aggregation and map-side
    partial steps.
    """
    v = greatest_version(exposures)
    rows = _at_version(exposures, v)
    d = rows.agg(F.max("as_of_date")).first()[0]
    fx = fixings(fx_rates).where(F.col("rate_date") <= F.lit(d))
    rates = fx.groupBy("currency").agg(F.max_by("usd_rate", "rate_date").alias("rate")).withColumnRenamed("currency", "__ccy")
    drawn = (
        rows.join(rates, clean_code("currency") == F.col("__ccy"), "left")
        .select("facility_id", "as_of_date", (F.col("exposure_amount") * F.col("rate")).alias("usd"))
        .dropDuplicates()
        .groupBy("facility_id")
        .agg(F.sum("usd").alias("drawn_usd"))
    )
    value = F.col("market_value") * (1 - F.coalesce(F.col("haircut"), F.lit(0.0))) * F.col("rate")
    coll = (
        collateral.join(rates, clean_code("currency") == F.col("__ccy"), "left")
        .select("collateral_id", "facility_id", value.alias("usd"))
        .dropDuplicates()
        .groupBy("facility_id")
        .agg(F.sum("usd").alias("cv"), F.count(F.lit(1)).alias("items"))
    )
    j = drawn.join(coll, "facility_id", "left")
    cusd = F.when(F.col("items").isNull(), F.lit(0.0)).otherwise(F.col("cv"))
    return j.select(
        "facility_id",
        "drawn_usd",
        cusd.alias("collateral_usd"),
        F.when(F.col("drawn_usd") > 0, cusd / F.col("drawn_usd")).alias("coverage"),
    )


def latest_snapshot_per_facility(exposures: DataFrame) -> DataFrame:
    """Each facility's row from its own latest load."""
    return latest_row_per_key(exposures, ["facility_id"])


def snapshot_change_report(exposures: DataFrame) -> DataFrame:
    """new / closed / changed / unchanged per facility between the two latest loads (one aggregation)."""
    old, new = two_latest_versions(exposures)
    rows = exposures.where(F.col("version_key").isin([x for x in (old, new) if x is not None]))

    def at(v, c):
        return F.first(F.when(F.col("version_key") == F.lit(v), F.col(c)), True)

    agg = rows.groupBy("facility_id").agg(
        F.max(F.col("version_key") == F.lit(old)).alias("in_old"),
        F.max(F.col("version_key") == F.lit(new)).alias("in_new"),
        at(old, "exposure_amount").alias("old_exposure"),
        at(new, "exposure_amount").alias("new_exposure"),
        at(old, "undrawn_amount").alias("old_undrawn"),
        at(new, "undrawn_amount").alias("new_undrawn"),
        at(old, "rating").alias("old_rating"),
        at(new, "rating").alias("new_rating"),
    )
    in_old = F.coalesce(F.col("in_old"), F.lit(False))
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    same = (
        F.col("old_exposure").eqNullSafe(F.col("new_exposure"))
        & F.col("old_undrawn").eqNullSafe(F.col("new_undrawn"))
        & F.col("old_rating").eqNullSafe(F.col("new_rating"))
    )
    status = (
        F.when(in_new & ~in_old, "new").when(in_old & ~in_new, "closed").when(same, "unchanged").otherwise("changed")
    )
    return agg.select(
        "facility_id",
        status.alias("status"),
        F.when(in_old, F.col("old_exposure")).alias("old_exposure"),
        F.when(in_new, F.col("new_exposure")).alias("new_exposure"),
    )


def scenario_definitions(factors: DataFrame, horizon: int = 2030) -> list[tuple[int, str]]:
    """The (scenario set, scenario) pairs with current factors at a horizon.

    Read from the scenario table, which holds one row per set, scenario, model, sector, horizon
    and variable: its size does not grow with the portfolio, so the pairs are few.
    """
    rows = (
        factors.where((F.col("horizon_year") == horizon) & F.col("valid_to").isNull())
        .select("scenario_set_id", "scenario_id")
        .distinct()
        .orderBy("scenario_set_id", "scenario_id")
        .collect()
    )
    return [(r[0], r[1]) for r in rows]


def stressed_under_scenarios(exposures: DataFrame, factors: DataFrame, model: str, horizon: int = 2030) -> DataFrame:
    """One row per active latest-load row of a model and per scenario definition, stressed.

    Each row is paired with every scenario definition by exploding a short literal list (the
    definitions come from the fixed-size scenario table, so the multiplier is bounded), then
    looked up against the per-scenario sector factors, which the planner broadcasts.
    """
    pairs = scenario_definitions(factors, horizon)
    rows = model_latest(exposures, [model]).where(is_active())
    if pairs:
        scen = F.array(*[F.struct(F.lit(s).alias("set"), F.lit(c).alias("scenario")) for s, c in pairs])
        rows = rows.withColumn("__s", F.explode(scen))
    else:
        empty = F.struct(F.lit(None).cast("int").alias("set"), F.lit(None).cast("string").alias("scenario"))
        rows = rows.where(F.lit(False)).withColumn("__s", empty)
    f = factors.where((F.col("horizon_year") == horizon) & F.col("valid_to").isNull())
    lookup = f.groupBy(
        F.col("scenario_set_id").alias("__set"), F.col("scenario_id").alias("__scenario"), F.col("sector_code").alias("__sector")
    ).agg(
        F.max(F.when(F.col("variable") == "pd_multiplier", F.col("value"))).alias("mult"),
        F.max(F.when(F.col("variable") == "lgd_addon", F.col("value"))).alias("addon"),
    )
    keyed = rows.select(
        F.col("__s.set").alias("scenario_set_id"),
        F.col("__s.scenario").alias("scenario_id"),
        "facility_id",
        "version_key",
        clean_code("sector_code").alias("sector_code"),
        exposure_at_default().alias("ead"),
        "pd",
        "lgd",
    )
    cond = (
        (F.col("scenario_set_id") == F.col("__set"))
        & (F.col("scenario_id") == F.col("__scenario"))
        & (F.col("sector_code") == F.col("__sector"))
    )
    j = keyed.join(lookup, cond, "left")
    spd, slgd = stressed_pd(F.col("mult")), stressed_lgd(F.col("addon"))
    return j.select(
        "scenario_set_id", "scenario_id", "facility_id", "version_key", "sector_code", "ead",
        spd.alias("stressed_pd"), slgd.alias("stressed_lgd"), (F.col("ead") * spd * slgd).alias("stressed_el"),
    )


def scenario_loss_by_sector(exposures: DataFrame, factors: DataFrame, model: str, horizon: int = 2030) -> DataFrame:
    """Stressed expected loss of one model's latest active load under every scenario, per sector
    (sums with map-side partial aggregation)."""
    rows = stressed_under_scenarios(exposures, factors, model, horizon)
    return rows.groupBy("scenario_set_id", "scenario_id", "sector_code").agg(
        F.countDistinct("facility_id").alias("facilities"),
        F.sum("ead").alias("ead_total"),
        F.sum("stressed_el").alias("el_total"),
    )


def facility_stress_by_scenario(exposures: DataFrame, factors: DataFrame, model: str, horizon: int = 2030) -> DataFrame:
    """Stressed pd, lgd and expected loss per facility row and scenario, for drill-down."""
    return stressed_under_scenarios(exposures, factors, model, horizon)


def rating_migration_matrix(borrowers: DataFrame) -> DataFrame:
    """Counts of moves between ratings from each borrower delivery to the borrower's next one."""
    d = distinct_rows(borrowers.select("borrower_id", "version_key", "rating"))
    w = Window.partitionBy("borrower_id").orderBy("version_key")
    moves = d.select("borrower_id", F.col("rating").alias("to_rating"), F.lag("rating").over(w).alias("from_rating"),
                     F.row_number().over(w).alias("__n"))
    return (
        moves.where(F.col("__n") > 1)
        .groupBy("from_rating", "to_rating")
        .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("borrower_id").alias("borrowers"))
    )


def sector_carbon_exposure(
    exposures: DataFrame, borrowers: DataFrame, sectors: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Latest-load drawn exposure in USD and financed emissions per carbon band and sector.

    Financed emissions attribute each borrower's yearly emissions (latest delivery) to the
    portfolio by drawn USD exposure over annual revenue (USD); borrowers without positive revenue
    or emissions add no emissions. Exposures are converted at the latest fixing on or before
    their business date and summed per (borrower, sector) with map-side partial aggregation
    before they meet the borrower attributes, so a large group parent never crosses a join row
    by row. Sector codes are trimmed and upper-cased; unknown sectors have a NULL band.
    """
    needed = ("facility_id", "as_of_date", "borrower_id", "sector_code", "currency", "exposure_amount")
    rows = distinct_rows(latest_snapshot(exposures).select(*needed))
    rates = asof_rates(rows, fx_rates)
    usd = (
        rows.withColumn("__ccy", clean_code("currency"))
        .withColumn("__date", F.col("as_of_date"))
        .join(rates, ["__ccy", "__date"], "left")
        .select(clean_code("sector_code").alias("sector_code"), "borrower_id", "facility_id",
                (F.col("exposure_amount") * F.col("usd_rate")).alias("drawn_usd"))
    )
    per_borrower = usd.groupBy("sector_code", "borrower_id").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("drawn_usd").alias("drawn_usd")
    )
    attrs = latest_row_per_key(
        borrowers.select("borrower_id", "version_key", "annual_revenue", "emissions_tco2e"), ["borrower_id"]
    ).select(
        "borrower_id",
        F.when(F.col("annual_revenue") > 0, F.col("emissions_tco2e") / F.col("annual_revenue").cast("double")).alias("intensity"),
    )
    bands = sectors.select(F.col("sector_code").alias("__sector"), "carbon_band")
    j = per_borrower.join(attrs, "borrower_id", "left").join(bands, F.col("sector_code") == F.col("__sector"), "left")
    return j.groupBy("carbon_band", "sector_code").agg(
        F.sum("facilities").alias("facilities"),
        F.count("borrower_id").alias("borrowers"),
        F.sum("drawn_usd").alias("drawn_usd"),
        F.sum(F.col("drawn_usd") * F.col("intensity")).alias("financed_tco2e"),
    )


def rating_pd_bands(exposures: DataFrame, bands: DataFrame) -> DataFrame:
    """How each load's default probabilities lie to the band of their rating grade.

    One row per load and grade; blank, missing and unknown ratings have a NULL grade. Each distinct
    facility row counts as invalid (no probability between 0 and 1), unrated, below, within or above.
    """
    rows = distinct_rows(exposures.select("facility_id", "as_of_date", "version_key", "rating", "pd"))
    graded = rows.join(bands.select("grade", "pd_lower", "pd_upper"), clean_code("rating") == F.col("grade"), "left")
    pd, low, high = valid_pd(), F.col("pd_lower"), F.col("pd_upper")
    place = (
        F.when(pd.isNull(), "invalid").when(F.col("grade").isNull(), "unrated").when(pd <= low, "below").when(pd > high, "above").otherwise("within")
    )
    return graded.withColumn("place", place).groupBy("version_key", "grade", "pd_lower", "pd_upper").agg(
        F.count(F.lit(1)).alias("facility_rows"),
        *[F.count_if(F.col("place") == name).alias(name) for name in ("invalid", "unrated", "below", "within", "above")],
        F.min(pd).alias("lowest_pd"),
        F.max(pd).alias("highest_pd"),
    )


def expected_loss_bridge(exposures: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """What moved each model's expected loss (USD) between the two latest business dates.

    The opening loss plus the effects of new and closed facilities, exposure, default probability and
    loss given default is the closing loss. Effects are taken in that order, each with the later ones
    still at their old value. Both dates use the fixings of the later one, so currencies have no effect.
    """
    dates = [r[0] for r in exposures.select("as_of_date").distinct().orderBy(F.desc("as_of_date")).limit(2).collect()]
    new_date, old_date = (*dates, None, None)[:2]
    rates = fixings(fx_rates).where(F.col("rate_date") <= F.lit(new_date)).groupBy(clean_code("currency").alias("__ccy")).agg(
        F.max_by("usd_rate", "rate_date").alias("usd_rate")
    )
    rows = exposures.where(F.col("as_of_date").isin(dates) & is_active()).withColumn("__ccy", clean_code("currency")).join(rates, "__ccy", "left")
    state = F.struct(
        model_code().alias("model"),
        (exposure_at_default().cast("double") * F.coalesce("usd_rate", F.lit(0.0))).alias("e"),
        F.coalesce(valid_pd(), F.lit(0.0)).alias("p"),
        F.coalesce("lgd", F.lit(DEFAULT_LGD)).alias("l"),
    )
    # a facility's rows of one date are copies, so the greatest is any of them
    both = rows.groupBy("facility_id").agg(
        *[F.max(F.when(F.col("as_of_date") == F.lit(date), state)).alias(name) for name, date in (("old", old_date), ("new", new_date))]
    )
    old, new = F.col("old"), F.col("new")
    opening, closing = old["e"] * old["p"] * old["l"], new["e"] * new["p"] * new["l"]
    parts = {
        "opening": opening,
        "new_facilities": F.when(old.isNull(), closing),
        "closed_facilities": F.when(new.isNull(), -opening),
        "exposure_effect": (new["e"] - old["e"]) * old["p"] * old["l"],
        "pd_effect": new["e"] * (new["p"] - old["p"]) * old["l"],
        "lgd_effect": new["e"] * new["p"] * (new["l"] - old["l"]),
        "closing": closing,
    }
    model = F.when(new.isNotNull(), new["model"]).otherwise(old["model"])
    return both.groupBy(model.alias("model")).agg(*[F.coalesce(F.sum(x), F.lit(0.0)).alias(name) for name, x in parts.items()])


def facility_limit_use(exposures: DataFrame, limits: DataFrame) -> DataFrame:
    """How much of its limit each facility of the latest business date has drawn, and whether that is too much.

    `limits` holds one row per facility_id with its limit_amount. Amounts are compared as they stand. A
    facility without a limit is reported as such, before one whose drawn amount is unknown.
    """
    latest = exposures.agg(F.max("as_of_date")).first()[0]
    drawn = exposures.where(F.col("as_of_date") == F.lit(latest)).select("facility_id", F.col("exposure_amount").alias("drawn")).dropDuplicates(["facility_id"])
    status = (
        F.when(F.col("limit_amount").isNull(), "no limit")
        .when(F.col("drawn").isNull(), "unknown")
        .when(F.col("drawn") > F.col("limit_amount"), "breach")
        .otherwise("ok")
    )
    used = F.try_divide(F.col("drawn").cast("double"), F.col("limit_amount").cast("double"))
    return drawn.join(limits.select("facility_id", "limit_amount"), "facility_id", "left").select("facility_id", "drawn", "limit_amount", used.alias("used"), status.alias("status"))
