"""Ready-to-run queries: each function takes (spark, folder) and returns a DataFrame.

`folder` holds one Parquet dataset per table, named `<table>.parquet`. The functions read the
whole tables and hand them to the plans and operators of the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
