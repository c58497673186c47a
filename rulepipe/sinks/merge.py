"""Tables that keep one current row per key and take in deliveries in any order.

A merged table is a folder. Every merge writes a whole new copy of the table below `data` and then
publishes it by adding one row to the log in `published`. Readers follow the last published row, so
they see the table before or after a merge, and a merge that fails leaves no trace but unread files.
Older copies stay until the owner of the table removes them. One merge at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulepipe.operators.columns import col

PUBLISHED = "version long, folder string"


def _last_published(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the current copy; (0, None) for a table that has none."""
    try:
        last = spark.read.schema(PUBLISHED).parquet(f"{path}/published").agg(F.max(F.struct("version", "folder"))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last["version"], last["folder"]) if last else (0, None)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table as the last successful merge left it."""
    version, folder = _last_published(spark, path)
    if not version:
        raise LookupError(f"nothing has been merged into {path}")
    return spark.read.parquet(f"{path}/data/{folder}")


def newest_rows(rows: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """The row with the greatest stamp of each key; a missing stamp is the least."""
    others = [c for c in rows.columns if c not in (*keys, stamp)]
    newest = rows.groupBy(*[col(k) for k in keys]).agg(F.max(F.struct(col(stamp), *[col(c) for c in others])).alias("__row"))
    return newest.select(*[col(c) if c in keys else F.col("__row")[c].alias(c) for c in rows.columns])


def merge_by_key(delivery: DataFrame, path: str, keys: Sequence[str], stamp: str) -> DataFrame:
    """Merge a delivery into the table at `path` and return the table.

    A key new to the table is added. A row of a known key is replaced as a whole, nulls included, if the
    delivery's stamp is greater. Everything else stays, so deliveries may come late, twice or in any
    order. Rows with equal key and stamp are taken for copies. Null keys are a key like any other.

    Of the table, only keys and stamps are joined with the delivery in full; its rows are passed on where
    they lie whenever Spark finds the delivery small enough to send to them.
    """
    spark = delivery.sparkSession
    version, folder = _last_published(spark, path)
    merged = newest_rows(delivery, keys, stamp)
    if folder:
        table = spark.read.parquet(f"{path}/data/{folder}")

        def other(rows: DataFrame) -> DataFrame:
            return rows.select(*[col(c).alias(f"__{c}") for c in (*keys, stamp)])

        same = reduce(and_, [col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
        here, there = F.struct(col(stamp).alias("stamp")), F.struct(F.col(f"__{stamp}").alias("stamp"))
        kept = table.join(other(merged), same & _greater(there, here), "left_anti")
        added = merged.join(other(table), same & ~_greater(here, there), "left_anti")
        merged = kept.unionByName(added)
    written = uuid.uuid4().hex
    merged.write.parquet(f"{path}/data/{written}")
    spark.createDataFrame([(version + 1, written)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{path}/published")
    return read_merged(spark, path)


def _greater(one: Column, other: Column) -> Column:
    """Whether one stamp, wrapped in a struct so that a missing one is the least, is greater than another."""
    return one > other
