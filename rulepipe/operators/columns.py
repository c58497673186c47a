"""Column operators: add, rename, copy, set, compute and drop columns in one projection.

All of them compile to a single `select`, so Catalyst keeps the work inside one whole-stage
codegen span and prunes columns down to the scan. Every computed column reads the *input* row:
`a = a + 1` and `d = a * 10` in one call give `d` from the old `a`. A replaced column moves to
the end of the output, after the untouched input columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulepipe.config import fold

log = logging.getLogger(__name__)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that treats dots and spaces in the name literally."""
    return F.col(_q(name))


def enrich_columns(
    df: DataFrame,
    with_cols: Sequence[tuple[str, Column]] = (),
    renames: Sequence[tuple[str, str]] = (),
    copies: Sequence[tuple[str, str]] = (),
    constants: Sequence[tuple[str, object]] = (),
    exprs: Sequence[tuple[str, str]] = (),
    cases: Sequence[tuple[str, str]] = (),
    drops: Iterable[str] = (),
) -> DataFrame:
    """Apply all column changes in one projection.

    renames are (old, new) pairs, copies (new, source) pairs, constants (name, value), exprs and
    cases (name, SQL text), with_cols (name, Column). drops names input columns, matched ignoring
    case; unknown names are ignored, and a dropped column may still feed the computed columns.
    Output: untouched input columns in input order, then with, rename, copy, constant, expression
    and case outputs in that order. Two outputs with one name, or an output onto a column that
    stays untouched, raise ValueError.
    """
    by_fold = {c.lower(): c for c in df.columns}

    def resolve(name: str) -> str:
        found = by_fold.get(fold(name))
        if found is None:
            raise ValueError(f"column {name!r} not found among {df.columns}")
        return found

    outputs: list[tuple[str, Column]] = []
    outputs += [(n, c) for n, c in with_cols]
    outputs += [(new, col(resolve(old))) for old, new in renames]
    outputs += [(new, col(resolve(src))) for new, src in copies]
    outputs += [(n, F.lit(v)) for n, v in constants]
    outputs += [(n, F.expr(e)) for n, e in exprs]
    outputs += [(n, F.expr(e)) for n, e in cases]

    removed = {fold(old) for old, _ in renames}
    removed |= {fold(d) for d in drops if fold(d) in by_fold}
    clash = [new for _, new in renames if fold(new) in by_fold and fold(new) not in removed]
    if clash:
        raise ValueError(f"renaming onto columns that remain in the output: {clash}")
    out_names = [fold(n) for n, _ in outputs]
    dupes = sorted({n for n in out_names if out_names.count(n) > 1})
    if dupes:
        raise ValueError(f"more than one output column named {dupes}")
    replaced = set(out_names)
    kept = [c for c in df.columns if c.lower() not in removed and c.lower() not in replaced]
    return df.select(*[col(c) for c in kept], *[c.alias(n) for n, c in outputs])


def with_columns(df: DataFrame, pairs: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add or replace columns from Column objects; replaced columns move to the end."""
    return enrich_columns(df, with_cols=pairs)


def rename_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename (old, new) pairs at once, so names can be swapped."""
    return enrich_columns(df, renames=pairs)


def copy_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Copy (new, source) pairs, keeping the source columns."""
    return enrich_columns(df, copies=pairs)


def constant_columns(df: DataFrame, pairs: Sequence[tuple[str, object]]) -> DataFrame:
    """Set (name, value) columns to a literal on every row; this is not a null fill."""
    return enrich_columns(df, constants=pairs)


def expr_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add or replace (name, SQL expression) columns evaluated on the input row."""
    return enrich_columns(df, exprs=pairs)


def case_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add or replace (name, CASE expression) columns evaluated on the input row."""
    return enrich_columns(df, cases=pairs)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop input columns by name, ignoring case and unknown names."""
    gone = {fold(n) for n in names}
    return df.select(*[col(c) for c in df.columns if c.lower() not in gone])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; an empty list keeps all. Unknown names raise."""
    if not names:
        return df
    missing = [n for n in names if fold(n) not in {c.lower() for c in df.columns}]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.select(*[col(n) for n in names])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every string column, without trimming; other columns are unchanged."""
    return df.select(
        *[
            F.nullif(col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else col(f.name)
            for f in df.schema.fields
        ]
    )


def drop_by_prefix(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Drop every column whose name starts with one of the prefixes; the match is case-sensitive."""
    prefixes = tuple(prefixes)
    return df.select(*[col(c) for c in df.columns if not c.startswith(prefixes)])


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to `<prefix>_<name>`."""
    return df.toDF(*[f"{prefix}_{c}" for c in df.columns])


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast top-level decimal columns to double, keeping names and order."""
    return df.select(
        *[
            col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else col(f.name)
            for f in df.schema.fields
        ]
    )


class Conformed(NamedTuple):
    """A conformed DataFrame and what conforming changed."""

    df: DataFrame
    missing: tuple[str, ...]
    dropped: tuple[str, ...]


def _as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.DataType.fromDDL(schema)


def conform_schema(df: DataFrame, schema: T.StructType | str, on_error: str = "null") -> Conformed:
    """Cast to the target's types and order; fill missing columns with NULL; drop extra columns.

    Names match ignoring case. With on_error='null' a value that cannot be represented in the
    target type becomes NULL (try_cast); with 'raise' the cast fails the query. Conforming twice
    equals conforming once.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    target = _as_schema(schema)
    by_fold = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    missing: list[str] = []
    for f in target.fields:
        src = by_fold.get(f.name.lower())
        if src is None:
            missing.append(f.name)
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(col(src).alias(f.name))
        elif on_error == "null":
            cols.append(col(src).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(col(src).cast(f.dataType).alias(f.name))
    wanted = {f.name.lower() for f in target.fields}
    dropped = [c for c in df.columns if c.lower() not in wanted]
    if missing or dropped:
        log.warning("conform: missing columns filled with NULL %s; extra columns dropped %s", missing, dropped)
    return Conformed(df.select(*cols), tuple(missing), tuple(dropped))


def align_columns(df: DataFrame, target_columns: Sequence[str]) -> Conformed:
    """Keep the columns shared with a target, in the target's order, without casting or filling.

    Used for database sinks, where a column left out takes the table's default.
    """
    by_fold = {c.lower(): c for c in df.columns}
    shared = [by_fold[t.lower()] for t in target_columns if t.lower() in by_fold]
    missing = tuple(t for t in target_columns if t.lower() not in by_fold)
    dropped = tuple(c for c in df.columns if c.lower() not in {t.lower() for t in target_columns})
    if dropped or missing:
        log.warning("align: columns left out %s; target columns not supplied %s", dropped, missing)
    return Conformed(df.select(*[col(c) for c in shared]), missing, dropped)
