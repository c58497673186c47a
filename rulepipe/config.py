"""Small parsers for the conventions of configuration rows.

Lists are comma-separated and trimmed; NULL or '' is the empty list. Flags are true when 'Y' in
either case. Kinds and modes are compared ignoring case.
"""

from __future__ import annotations


def split_names(text: str | None) -> tuple[str, ...]:
    """Split a comma-separated name list, trimming each entry and dropping empty ones."""
    if text is None:
        return ()
    return tuple(p.strip() for p in str(text).split(",") if p.strip())


def is_flag(value: object) -> bool:
    """True when a configuration flag reads 'Y' (any case, surrounding spaces ignored)."""
    return value is not None and str(value).strip().upper() == "Y"


def norm_kind(value: str | None) -> str:
    return "" if value is None else str(value).strip().upper()


def fold(name: str) -> str:
    """Case-folded column name, used for case-insensitive matching."""
    return name.strip().lower()
