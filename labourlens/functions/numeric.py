"""Rounding and ratio helpers shared by every report.

Shares are rounded in exact integer arithmetic and medians are reported through a
decimal step, so that floating-point noise never moves a printed figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(n: Column | str, d: Column | str) -> Column:
    """100 * n / d rounded to one decimal, halves away from zero; null when d is 0.

    Computed as ``((2000 * n + d) div (2 * d)) / 10`` on integers, so 23 of 80 gives
    28.8 where ``round(23 / 80 * 100, 1)`` would give 28.7. Inputs are counts (n >= 0,
    d >= 0).
    """
    n, d = _col(n).cast("bigint"), _col(d).cast("bigint")
    num = F.lit(2000) * n + d
    den = F.lit(2) * d
    quotient = (num - F.pmod(num, den)) / den
    return F.when(d != 0, quotient / F.lit(10.0)).cast("double")


def ratio(n: Column | str, d: Column | str, empty: float | None = 0.0) -> Column:
    """n / d as a double, or ``empty`` when d is 0."""
    n, d = _col(n), _col(d)
    out = F.when(d != 0, n.cast("double") / d.cast("double"))
    if empty is not None:
        out = out.otherwise(F.lit(float(empty)))
    return out


def percent(n: Column | str, d: Column | str, empty: float | None = 0.0) -> Column:
    """100 * n / d unrounded, or ``empty`` when d is 0."""
    n, d = _col(n), _col(d)
    out = F.when(d != 0, F.lit(100.0) * n.cast("double") / d.cast("double"))
    if empty is not None:
        out = out.otherwise(F.lit(float(empty)))
    return out


def whole(x: Column | str) -> Column:
    """A money figure as a whole number: 15 significant digits, then halves away from zero.

    The value is printed with 15 significant digits (which absorbs noise such as
    58499.99999999999), read back as a decimal and rounded half-up to 0 places.
    """
    x = _col(x)
    text = F.format_string("%.14e", x)
    dec = text.try_cast("decimal(38,15)")
    return F.when(x.isNotNull(), F.round(dec, 0).try_cast("bigint"))
