"""Catalog table sink: conform to the table's definition, then insert by position."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulepipe.operators.columns import Conformed, conform_schema

log = logging.getLogger(__name__)
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_HIVE_DYNAMIC = {"hive.exec.dynamic.partition": "true", "hive.exec.dynamic.partition.mode": "nonstrict"}
_lock = threading.Lock()


def insert_table(df: DataFrame, table: str, mode: str = "append", on_error: str = "null") -> Conformed:
    """Conform df to an existing catalog table, then append or overwrite by position.

    Overwrite replaces only the partitions present in the input. `insertInto` ignores the
    per-write option, so the session setting is switched to dynamic for the write and restored;
    Hive-format tables also get non-strict dynamic partitioning for the write.
    Returns what conforming reported (missing and dropped columns).
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    conformed = conform_schema(df, target, on_error)
    overwrite = (mode or "append").strip().lower() == "overwrite"
    settings = {_OVERWRITE_MODE: "dynamic", **_HIVE_DYNAMIC}
    with _lock:
        previous = {k: spark.conf.get(k, None) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            conformed.df.write.insertInto(table, overwrite=overwrite)
        finally:
            for k, v in previous.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
    return conformed


def save_table(
    df: DataFrame,
    table: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    bucket_by: Sequence[str] = (),
    num_buckets: int = 0,
    path: str | None = None,
) -> None:
    """Create a catalog table from df (or write to it with the given save mode).

    With `bucket_by` the rows are hashed into `num_buckets` files per partition on those
    columns; later joins and aggregations of two tables bucketed alike on the join keys read
    without a shuffle. `path` makes the table external, stored at that location.
    """
    w = df.write.mode(mode).format(file_format)
    if path:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        if num_buckets <= 0:
            raise ValueError("bucketing needs a positive number of buckets")
        w = w.bucketBy(num_buckets, *bucket_by).sortBy(*bucket_by)
    w.saveAsTable(table)
