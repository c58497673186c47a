"""Named caching of intermediate tables through the catalog.

A cached table is registered as a temporary view and cached by name, so any later query that
reads the name, or the same plan, uses the cache. Names compare ignoring case, as catalog
identifiers do.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def cache_named(df: DataFrame, name: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Cache df under `name` (memory and disk by default) and return the cached table."""
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name, level)
    return spark.table(name)


def is_cached(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.isCached(name)
    except Exception:
        return False


def release(spark: SparkSession, name: str) -> None:
    """Release one cached name, ignoring case; unknown names are ignored."""
    if spark.catalog.tableExists(name):
        spark.catalog.uncacheTable(name)
        spark.catalog.dropTempView(name)


def release_all(spark: SparkSession) -> None:
    """Release every cached table of the session."""
    spark.catalog.clearCache()
