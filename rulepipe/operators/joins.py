"""Configured lookup joins.

`join_step` runs one step: keyed joins with optional projection, de-duplication, prefixing,
broadcast and an extra predicate inside `ON`, or free SQL over two named inputs. `join_stages`
folds steps stage by stage into a left-deep chain.

NULL matching follows the key names: same-name keys never match NULL (plain equality) and
differently named keys do (`<=>`), unless `null_safe` says otherwise. Equality and null-safe
equality both stay equi-join keys for Catalyst, so the planner still picks hash or sort-merge
joins and adaptive execution still splits skewed keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulepipe.config import fold, norm_kind
from rulepipe.operators.columns import col, prefix_columns
from rulepipe.operators.sizing import checked_broadcast
from rulepipe.params import escape_braces, render
from rulepipe.specs import JoinSpec

_HOW = {
    "inner": "inner",
    "left": "left",
    "leftouter": "left",
    "left_outer": "left",
    "right": "right",
    "rightouter": "right",
    "right_outer": "right",
    "full": "full",
    "outer": "full",
    "fullouter": "full",
    "full_outer": "full",
    "semi": "left_semi",
    "leftsemi": "left_semi",
    "left_semi": "left_semi",
    "anti": "left_anti",
    "leftanti": "left_anti",
    "left_anti": "left_anti",
    "cross": "cross",
}


def join_type(how: str | None) -> str:
    key = (how or "inner").strip().lower()
    if key not in _HOW:
        raise ValueError(f"unsupported join type {how!r}")
    return _HOW[key]


def _resolve(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == fold(name):
            return c
    raise ValueError(f"column {name!r} not found among {df.columns}")


def _qualified(alias: str, name: str) -> Column:
    return F.col(f"`{alias}`.`{name}`")


def sql_join(left: DataFrame, right: DataFrame, text: str, left_name: str, right_name: str,
             params: Mapping[str, object] | None = None) -> DataFrame:
    """Run free SQL over two DataFrames bound to the names the text uses.

    The inputs are bound as common table expressions over DataFrame arguments, so the text runs
    unchanged; parameters are filled by name and literal braces are kept.
    """
    body = escape_braces(render(text, params))
    ctes = f"`{left_name}` AS (SELECT * FROM {{left_input}}), `{right_name}` AS (SELECT * FROM {{right_input}})"
    m = re.match(r"\s*WITH\s", body, re.IGNORECASE)
    full = f"WITH {ctes}, {body[m.end():]}" if m else f"WITH {ctes} {body}"
    return left.sparkSession.sql(full, left_input=left, right_input=right)


def join_step(left: DataFrame, right: DataFrame, spec: JoinSpec, params: Mapping[str, object] | None = None) -> DataFrame:
    """Join `left` with `right` as one configured step describes."""
    if norm_kind(spec.exec_type) == "QUERY":
        if not spec.query:
            raise ValueError("a QUERY join step needs query text")
        return sql_join(left, right, spec.query, spec.left_alias or "left_input", spec.right_alias or "right_input", params)

    how = join_type(spec.how)
    r = right
    wanted = [] if any(c.strip() == "*" for c in spec.right_cols) else list(spec.right_cols)
    if wanted:
        extra = [k for k in spec.right_keys if fold(k) not in {fold(c) for c in wanted}]
        r = r.select(*[col(_resolve(r, c)) for c in [*wanted, *extra]])
    if spec.distinct:
        r = r.dropDuplicates()
    rkeys = list(spec.right_keys)
    if spec.prefix:
        r = prefix_columns(r, spec.prefix)
        names = {c.lower() for c in r.columns}
        rkeys = [k if fold(k) in names else f"{spec.prefix}_{k}" for k in rkeys]
    if spec.broadcast:
        r = checked_broadcast(r)
    lkeys = [_resolve(left, k) for k in spec.left_keys]
    rkeys = [_resolve(r, k) for k in rkeys]
    if len(lkeys) != len(rkeys):
        raise ValueError(f"left keys {lkeys} and right keys {rkeys} differ in length")
    condition = render(spec.condition, params)
    if not lkeys and not condition:
        raise ValueError("a join step needs keys or a condition")

    same_names = bool(lkeys) and [k.lower() for k in lkeys] == [k.lower() for k in rkeys]
    null_safe = (not same_names) if spec.null_safe is None else spec.null_safe
    la, ra = spec.left_alias or "__left", spec.right_alias or "__right"
    L, R = left.alias(la), r.alias(ra)
    cond: Column | None = None
    for lk, rk in zip(lkeys, rkeys):
        lc, rc = _qualified(la, lk), _qualified(ra, rk)
        term = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = term if cond is None else cond & term
    if condition:
        cond = F.expr(condition) if cond is None else cond & F.expr(condition)
    joined = L.join(R, cond, "inner" if how == "cross" else how)
    if how in ("left_semi", "left_anti") or not same_names:
        return joined

    merged = {}
    for lk, rk in zip(lkeys, rkeys):
        lc, rc = _qualified(la, lk), _qualified(ra, rk)
        merged[lk.lower()] = (rc if how == "right" else F.coalesce(lc, rc) if how == "full" else lc).alias(lk)
    right_skip = {k.lower() for k in rkeys}
    out = [merged.get(c.lower(), _qualified(la, c)) for c in left.columns]
    out += [_qualified(ra, c) for c in r.columns if c.lower() not in right_skip]
    return joined.select(*out)


def stage_steps(joins: Iterable[JoinSpec], start: int, end: int) -> list[JoinSpec]:
    """Steps of stages start..end inclusive, by priority then sequence; missing stages are skipped."""
    picked = [j for j in joins if start <= j.priority <= end]
    return sorted(picked, key=lambda j: (j.priority, j.sequence))


def join_stages(
    df: DataFrame,
    joins: Iterable[JoinSpec],
    start: int,
    end: int,
    read_right: Callable[[str], DataFrame] | None = None,
    supplied: DataFrame | None = None,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Fold the join steps of stages start..end into a left-deep chain.

    Each right side is `supplied` when given (it replaces the right side of every step in the
    range), else `read_right(step.right_ds)`. A step with neither fails.
    """
    for spec in stage_steps(joins, start, end):
        if supplied is not None:
            right = supplied
        elif read_right is not None and spec.right_ds:
            right = read_right(spec.right_ds)
        else:
            raise ValueError(f"join step {spec.description or spec.right_ds!r} has no right side")
        df = join_step(df, right, spec, params)
    return df
