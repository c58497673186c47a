"""Size checks that guard broadcast joins.

A broadcast copies one side of a join to every task, so it is only safe for data with a known
bound. `checked_broadcast` counts the candidate's rows, which sends one number per partition to the
driver, and compares them with a byte budget over the schema's row width. Beyond the bound the side is
left to a shuffle join, where adaptive execution can still switch to a broadcast from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BYTES = 64 * 1024 * 1024

_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def row_width(schema: T.StructType) -> int:
    """A rough in-memory width of one row, 32 bytes per string or nested value."""
    return 8 + sum(_WIDTH.get(type(f.dataType), 32) for f in schema.fields)


def fits(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> bool:
    """True when df has at most max_bytes / row_width rows."""
    max_rows = max(1, max_bytes // row_width(df.schema))
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Mark df for broadcast if it is proven small enough; otherwise return it unchanged."""
    return F.broadcast(df) if fits(df, max_bytes) else df
