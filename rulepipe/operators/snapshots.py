"""Versioned snapshot tables: filters, the latest load, and per-key history.

A snapshot table holds several loads told apart by `version_key`, a 20-digit stamp
`yyyyMMddHHmmssSSSSSS` that sorts in time order as text (it overflows bigint, so it is a string).

The latest load is found with one aggregate and applied as a literal filter, so on a table
partitioned by version the scan is pruned to that one partition. Per-group latest loads are joined
with the groups' greatest versions, whatever their number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulepipe.operators.columns import col
from rulepipe.operators.sizing import checked_broadcast
from rulepipe.params import render
from rulepipe.storage import shared_root

VERSION = "version_key"


def filter_partition(df: DataFrame, predicate: str | None, params: Mapping[str, object] | None = None) -> DataFrame:
    """Keep rows matching a parameterised predicate, before the latest version is chosen."""
    return df if not predicate or not predicate.strip() else df.where(render(predicate, params))


def filter_rows(df: DataFrame, predicate: str | None, params: Mapping[str, object] | None = None) -> DataFrame:
    """Keep rows matching a parameterised predicate, after the latest version is chosen."""
    return filter_partition(df, predicate, params)


def greatest_version(df: DataFrame, version_col: str = VERSION):
    """The greatest non-null version of the (already filtered) table, or None."""
    return df.agg(F.max(col(version_col))).first()[0]


def latest_version(df: DataFrame, version_col: str = VERSION) -> DataFrame:
    """Keep every row with the table-wide greatest version; ties all stay.

    One maximum for the whole table, not one per key. If every version is NULL nothing is
    filtered; otherwise rows with a NULL version go.
    """
    top = greatest_version(df, version_col)
    return df if top is None else df.where(col(version_col) == F.lit(top))


def latest_version_per(df: DataFrame, group: Column, version_col: str = VERSION) -> DataFrame:
    """Keep rows whose version equals the greatest non-null version of their group.

    Rows whose group is NULL are dropped. The per-group maxima are computed once and joined, sent
    to every task if their count proves them small. No group's maximum lies below the least of
    them, so that one value also prunes the scan.
    """
    keyed = df.withColumn("__group", group)
    tops = keyed.where(F.col("__group").isNotNull()).groupBy("__group").agg(F.max(col(version_col)).alias("__top"))
    shared_root(df.sparkSession)
    tops = tops.where(F.col("__top").isNotNull()).checkpoint()
    least = tops.agg(F.min("__top")).first()[0]
    recent = keyed.where(F.lit(False) if least is None else col(version_col) >= F.lit(least))
    joined = recent.join(checked_broadcast(tops), "__group").where(col(version_col) == F.col("__top"))
    return joined.drop("__group", "__top")


def two_latest_versions(df: DataFrame, version_col: str = VERSION) -> tuple[str | None, str | None]:
    """The two greatest distinct non-null versions (older, newer); None where absent."""
    rows = (
        df.select(col(version_col).alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .orderBy(F.col("v").desc())
        .limit(2)
        .collect()
    )
    vs = [r["v"] for r in rows]
    if not vs:
        return None, None
    return (vs[1] if len(vs) > 1 else None), vs[0]


def latest_row_per_key(df: DataFrame, keys: Sequence[str], version_col: str = VERSION) -> DataFrame:
    """Each key's row from its own greatest non-null version (keys absent if all versions NULL).

    A row number per key, newest version first, limited to 1: Spark applies the limit inside each
    map partition before the shuffle (window group limit), so at most one row per key and input
    partition is shuffled. Assumes rows equal in key and version are copies, as snapshot loads are.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(version_col).desc())
    ranked = df.where(col(version_col).isNotNull()).withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == 1).drop("__rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, NULL equal to NULL, text compared exactly.

    Grouping on every column keeps the aggregation hash-based with a map-side partial step,
    which is cheaper than de-duplicating on a key subset (that keeps the other columns with
    `first`, which falls back to sort-based aggregation for text).
    """
    return df.dropDuplicates()
