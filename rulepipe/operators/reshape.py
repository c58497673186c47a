"""Long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulepipe.operators.columns import col


def pivot_max(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    values: Sequence[object] | None = None,
) -> DataFrame:
    """One row per group, one column per pivot value holding the group's greatest value (NULL if absent).

    Pass `values` to skip the extra job that discovers them (and its cap on distinct values). A NULL
    pivot value gives a column named 'null'. Works for any ordered type, strings included.
    """
    grouped = df.groupBy(*[col(c) for c in group_cols])
    pivoted = grouped.pivot(pivot_col, list(values)) if values is not None else grouped.pivot(pivot_col)
    return pivoted.agg(F.max(col(value_col)))
