"""Column expressions of the stress-test domain, all built-in Spark functions (codegen, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The stress-test models, as spelt in clean configuration.
MODELS = ("Power", "OG", "AV", "MM")

#: Credit conversion factor applied to undrawn amounts in exposure at default.
UNDRAWN_CCF = "0.5"

#: Loss given default assumed where a facility has none.
DEFAULT_LGD = 0.45


def model_code(c: Column | str = "stress_test_model") -> Column:
    """Model name as matched across feeds: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def clean_code(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def is_active(c: str = "is_active") -> Column:
    """Active flag: 'Y' or 'y'."""
    return F.col(c).isin("Y", "y")


def exposure_at_default(drawn: str = "exposure_amount", undrawn: str = "undrawn_amount") -> Column:
    """Drawn plus half the undrawn amount, in exact decimal arithmetic (NULL amounts count as 0)."""
    return F.coalesce(F.col(drawn), F.lit(0)) + F.expr(UNDRAWN_CCF) * F.coalesce(F.col(undrawn), F.lit(0))


def valid_pd(c: str = "pd") -> Column:
    """The probability of default if it lies in [0, 1], else NULL (drops sentinels and percentages)."""
    return F.when((F.col(c) >= 0) & (F.col(c) <= 1), F.col(c))


def stressed_pd(multiplier: Column, c: str = "pd") -> Column:
    """least(1, pd x multiplier) for a valid pd (a missing multiplier counts as 1), else NULL."""
    return F.when(valid_pd(c).isNotNull(), F.least(F.lit(1.0), F.col(c) * F.coalesce(multiplier, F.lit(1.0))))


def stressed_lgd(addon: Column, c: str = "lgd") -> Column:
    """least(1, lgd + add-on), with the default LGD where none is given and a missing add-on as 0."""
    return F.least(F.lit(1.0), F.coalesce(F.col(c), F.lit(DEFAULT_LGD)) + F.coalesce(addon, F.lit(0.0)))


def version_instant(c: str = "version_key") -> Column:
    """The UTC instant that a `yyyyMMddHHmmssSSSSSS` stamp spells; NULL if it is not one."""
    s = F.col(c)
    ok = s.rlike(r"^\d{20}$")
    secs = (F.substring(s, 13, 2).cast("int") + F.substring(s, 15, 6).cast("int") / F.lit(1_000_000)).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 11, 2).cast("int"),
        secs,
        F.lit("UTC"),
    )
    return F.when(ok, ts)
