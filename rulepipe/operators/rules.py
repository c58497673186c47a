"""Staged SQL column rules.

A rule is an SQL expression with an output name, a rename (the rule text is the old name) or a
drop (the rule text lists columns, comma separated). Rules sharing a priority form a stage and
all read the stage's input row; later stages see earlier results. A stage compiles to one
`select`, so a run of stages is a short chain of projections that Catalyst collapses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulepipe.config import fold, split_names
from rulepipe.operators.columns import col
from rulepipe.params import render
from rulepipe.specs import RuleSpec

EXPR, RENAME, DROP = "expr", "rename", "drop"


def rule_kind(kind: str | None) -> str:
    """'Drop' and 'Rename' in any case are themselves; every other type is an expression."""
    k = (kind or "").strip().lower()
    return k if k in (RENAME, DROP) else EXPR


def _order_key(rule: RuleSpec) -> tuple:
    seq = rule.sequence if rule.sequence is not None else 0
    return (seq, fold(rule.target or ""))


def rule_stage(df: DataFrame, rules: Iterable[RuleSpec], params: Mapping[str, object] | None = None) -> DataFrame:
    """Evaluate one stage of rules in one projection.

    Output: untouched input columns in input order, then the rule outputs ordered by optional
    sequence and then by name. An output replaces the input column of that name. Two outputs with
    one name, or a rename onto a column that stays, raise ValueError.
    """
    by_fold = {c.lower(): c for c in df.columns}
    dropped: set[str] = set()
    renamed_to: list[str] = []
    outputs = []
    for r in sorted(rules, key=_order_key):
        kind = rule_kind(r.kind)
        if kind == DROP:
            dropped |= {fold(n) for n in split_names(r.rule)}
            continue
        if not r.target or not r.target.strip():
            raise ValueError(f"rule {r.rule!r} has no target column")
        if kind == RENAME:
            old = by_fold.get(fold(r.rule))
            if old is None:
                raise ValueError(f"rename rule source {r.rule!r} not found")
            dropped.add(old.lower())
            renamed_to.append(fold(r.target))
            outputs.append((r.target.strip(), col(old)))
        else:
            outputs.append((r.target.strip(), F.expr(render(r.rule, params))))
    names = [fold(n) for n, _ in outputs]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"more than one rule writes {dupes}")
    clash = [n for n in renamed_to if n in by_fold and n not in dropped]
    if clash:
        raise ValueError(f"rename onto columns that remain in the output: {clash}")
    kept = [c for c in df.columns if c.lower() not in dropped and c.lower() not in set(names)]
    return df.select(*[col(c) for c in kept], *[c.alias(n) for n, c in outputs])


def stages_in_range(rules: Iterable[RuleSpec], start: int, end: int) -> list[tuple[int, list[RuleSpec]]]:
    """Group rules by priority within start..end inclusive; missing priorities are skipped."""
    groups: dict[int, list[RuleSpec]] = {}
    for r in rules:
        if start <= r.priority <= end:
            groups.setdefault(r.priority, []).append(r)
    return sorted(groups.items())


def rule_sequence(
    df: DataFrame, rules: Iterable[RuleSpec], start: int, end: int, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Apply stages start..end in order, skipping gaps; each stage reads the previous one's output."""
    for _, stage in stages_in_range(rules, start, end):
        df = rule_stage(df, stage, params)
    return df


def rule_chain_additive(
    df: DataFrame, rules: Sequence[RuleSpec], start: int, end: int, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Evaluate stages start..end as one chained query that only adds columns.

    Equal to `rule_sequence` on the same rules, but it rejects renames, drops and any output
    name that already exists, so every stage is a plain `select('*', ...)`.
    """
    seen = {c.lower() for c in df.columns}
    stages = stages_in_range(rules, start, end)
    for _, stage in stages:
        for r in stage:
            if rule_kind(r.kind) != EXPR:
                raise ValueError(f"additive rule chains accept only expressions, got {r.kind!r}")
            name = fold(r.target or "")
            if not name or name in seen:
                raise ValueError(f"additive rule output {r.target!r} is empty or already exists")
            seen.add(name)
    for _, stage in stages:
        ordered = sorted(stage, key=_order_key)
        df = df.select("*", *[F.expr(render(r.rule, params)).alias(r.target.strip()) for r in ordered])
    return df
