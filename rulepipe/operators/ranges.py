"""Joins on a value that lies in a range, without any equal key.

A join on `value BETWEEN low AND high` alone would compare every row with every other. Here both sides
are dealt to buckets of one width: a value falls into one bucket, a range into all that it touches. An
ordinary join on the bucket finds the candidates and the exact condition decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_width(low: Column, high: Column, ranges: DataFrame) -> float:
    """The mean length of the ranges, or their mean distance if that is more.

    With it, the ranges touch no more than three buckets on average, however long single ones are.
    """
    length, start, end, n = ranges.where(low <= high).agg(F.avg(high - low), F.min(low), F.max(high), F.count("*")).first()
    return max(length, (end - start) / n) or 1.0 if n else 1.0


def range_join(
    left: DataFrame,
    right: DataFrame,
    value: Column,
    low: Column,
    high: Column,
    how: str = "inner",
    on: Sequence[str] = (),
    condition: Column | None = None,
    width: float | None = None,
) -> DataFrame:
    """Join the rows of `left` with those of `right` whose range [low, high] holds the left row's value.

    `value` is computed on the left side, `low` and `high` on the right one; all are compared as doubles
    and must be finite. Nulls match nothing, nor do ranges that end before they start. `on` names columns
    that must be equal too, which both sides have; `condition` is a further one. `how` may be inner,
    left, left_semi or left_anti. The result has the columns of `on` once, then those of left and right.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a range join can't be {how!r}")
    low, high = low.cast("double"), high.cast("double")
    width = width or bucket_width(low, high, right)
    values = left.withColumn("__value", value.cast("double")).withColumn("__bucket", F.floor(F.col("__value") / width))
    ends = right.withColumn("__low", low).withColumn("__high", high).where("__low <= __high")
    touched = F.sequence(F.floor(F.col("__low") / width), F.floor(F.col("__high") / width))
    ranges = ends.withColumn("__touched", F.explode(touched))
    for name in on:
        ranges = ranges.withColumnRenamed(name, f"__on_{name}")
    within = (F.col("__bucket") == F.col("__touched")) & F.col("__value").between(F.col("__low"), F.col("__high"))
    for name in on:
        within &= F.col(name) == F.col(f"__on_{name}")
    joined = values.join(ranges, within if condition is None else within & condition, how)
    return joined.drop("__value", "__bucket", "__low", "__high", "__touched", *[f"__on_{name}" for name in on])
