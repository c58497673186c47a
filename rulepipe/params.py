"""Binding of `{name}` parameters in configured SQL text.

Configured predicates, rules and queries carry holes such as `{stress_model}`. Values are never
pasted in raw:

* a hole that is a whole quoted string, `'{name}'`, becomes the value escaped for the dialect;
* a bare hole, `{name}`, becomes a SQL literal (string, number, boolean, date or NULL);
* a hole inside a longer string or identifier only accepts letters, digits and underscores.

Only identifier-shaped holes are parameters, so regex quantifiers such as `{3}` pass through.
`{{` and `}}` stand for literal braces. An unknown parameter name raises KeyError.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
import re
from collections.abc import Mapping

_HOLE = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")
_SAFE = re.compile(r"^[A-Za-z0-9_]*$")
_WORD = re.compile(r"[A-Za-z0-9_]")

SPARK = "spark"
ANSI = "ansi"
MYSQL = "mysql"  # and MariaDB: a backslash escapes, and backticks quote names


def url_dialect(url: str) -> str:
    """The SQL dialect of the database behind a JDBC URL."""
    return MYSQL if url.lower().startswith(("jdbc:mysql:", "jdbc:mariadb:")) else ANSI


def _escape(value: str, dialect: str) -> str:
    if dialect == SPARK:
        return value.replace("\\", "\\\\").replace("'", "\\'")
    if dialect == MYSQL:
        value = value.replace("\\", "\\\\")
    return value.replace("'", "''")


def sql_literal(value: object, dialect: str = SPARK) -> str:
    """Render a Python value as a SQL literal for the dialect."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, _decimal.Decimal)):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    return "'" + _escape(str(value), dialect) + "'"


def render(text: str | None, params: Mapping[str, object] | None = None, dialect: str = SPARK) -> str | None:
    """Fill the `{name}` holes of `text` from `params` as described in the module docstring."""
    if text is None:
        return None
    params = params or {}
    out: list[str] = []
    i, n = 0, len(text)
    quote: str | None = None
    while i < n:
        ch = text[i]
        if text.startswith("{{", i) or text.startswith("}}", i):
            out.append(ch)
            i += 2
            continue
        if ch == "{":
            m = _HOLE.match(text, i)
            if m:
                name = m.group(1)
                if name not in params:
                    raise KeyError(f"unknown parameter {name!r} in SQL text")
                value = params[name]
                end = m.end()
                if quote is not None:
                    whole = i > 0 and text[i - 1] == quote and end < n and text[end] == quote
                    if whole:
                        out.append(_escape("" if value is None else str(value), dialect))
                    else:
                        out.append(_checked_fragment(name, value))
                else:
                    glued = (i > 0 and _WORD.match(text[i - 1])) or (end < n and _WORD.match(text[end]))
                    out.append(_checked_fragment(name, value) if glued else sql_literal(value, dialect))
                i = end
                continue
            out.append(ch)
            i += 1
            continue
        if quote is None:
            if ch in ("'", '"', "`"):
                quote = ch
        elif ch == "\\" and dialect in (SPARK, MYSQL) and quote != "`":
            out.append(text[i : i + 2])
            i += 2
            continue
        elif ch == quote:
            if i + 1 < n and text[i + 1] == quote:
                out.append(ch * 2)
                i += 2
                continue
            quote = None
        out.append(ch)
        i += 1
    return "".join(out)


def _checked_fragment(name: str, value: object) -> str:
    text = "" if value is None else str(value)
    if not _SAFE.match(text):
        raise ValueError(f"parameter {name!r} is used inside a name or string and must be letters, digits or _")
    return text


def escape_braces(text: str) -> str:
    """Double literal braces so that text survives `str.format`-style substitution."""
    return text.replace("{", "{{").replace("}", "}}")
