"""Frozen descriptions of datasets, join steps, column rules, targets and jobs.

Specs are immutable, so parameters are bound into new strings at run time and never stored back.
`rulepipe.plans.control` builds them from the control tables; callers may also build them directly.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSpec:
    """Where a dataset lives and which rows and columns to keep.

    kind: 'HIVE' (catalog table or Spark SQL), 'HDFS' (files) or 'MARIADB' (JDBC).
    Reading applies, in order: partition_filter, latest version, row_filter, select_cols.
    A database table or query is read in num_partitions ranges of its numeric partition_column, or in
    one task if it has none.
    """

    name: str
    kind: str = "HDFS"
    table: str | None = None
    path: str | None = None
    file_format: str = "parquet"
    delimiter: str | None = None
    partition_filter: str | None = None
    row_filter: str | None = None
    latest_version: bool = False
    select_cols: tuple[str, ...] = ()
    query: str | None = None
    version_col: str = "version_key"
    merge_schema: bool = False
    partition_column: str | None = None
    num_partitions: int = 8
    options: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class JoinSpec:
    """One lookup join step.

    With exec_type 'QUERY' the step runs `query` over the two inputs named left_alias and
    right_alias and ignores every keyed option. Otherwise the right side is projected to
    right_cols plus keys ('*' or empty keeps all), de-duplicated if asked, prefixed, optionally
    broadcast, and joined on the keys plus an optional extra predicate. `null_safe=None` keeps the
    convention that same-name keys never match NULLs while differently named keys do.
    """

    right_ds: str | None = None
    left_keys: tuple[str, ...] = ()
    right_keys: tuple[str, ...] = ()
    right_cols: tuple[str, ...] = ()
    prefix: str | None = None
    how: str = "left"
    broadcast: bool = False
    distinct: bool = False
    condition: str | None = None
    left_alias: str | None = None
    right_alias: str | None = None
    query: str | None = None
    exec_type: str = "JOIN"
    priority: int = 1
    sequence: int = 1
    null_safe: bool | None = None
    description: str | None = None


@dataclass(frozen=True)
class RuleSpec:
    """One column rule: an SQL expression, a rename (rule = old name) or a drop (rule = name list)."""

    target: str | None
    rule: str
    kind: str = "expr"
    priority: int = 1
    sequence: int | None = None
    description: str | None = None


@dataclass(frozen=True)
class TargetSpec:
    """Where and how a result is written. kind: 'HIVE', 'HDFS' or 'MARIADB' (any case)."""

    kind: str
    path: str | None = None
    table: str | None = None
    mode: str = "append"
    file_format: str = "parquet"
    partition_cols: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()
    overwrite_condition: str | None = None
    delimiter: str | None = None
    primary_key_cols: tuple[str, ...] = ()
    date_cols: tuple[str, ...] = ()


@dataclass(frozen=True)
class JobSpec:
    """A whole job for one model: base dataset, lookups, staged joins and rules, targets."""

    model: str
    name: str
    base: str
    datasets: dict = field(default_factory=dict)
    joins: tuple[JoinSpec, ...] = ()
    rules: tuple[RuleSpec, ...] = ()
    target: TargetSpec | None = None
    results: dict = field(default_factory=dict)
    lookups: tuple[str, ...] = ()
