"""Text-to-number coercion and null-safe arithmetic.

Statistical extracts mark missing cells with codes such as ``(NA)`` and ``(D)``
and surveys use negative sentinels. Everything that is not a plain decimal number
becomes SQL NULL; NaN and infinities never enter a computation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number_text(col: Column | str) -> Column:
    return F.coalesce(_c(col).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(col: Column | str, negative_is_null: bool = False) -> Column:
    """Plain decimal text to double; codes, junk and null give null.

    ``try_cast`` alone would accept ``NaN`` and ``1d``, so the text is matched
    against a strict pattern first.
    """
    c = _c(col)
    value = F.when(is_number_text(c), c.try_cast("double"))
    if negative_is_null:
        value = F.when(value >= 0, value)
    return value


def nan_to_null(col: Column | str) -> Column:
    """NaN and infinities become null, so comparisons treat them as missing."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that gives null on a zero or missing denominator."""
    return F.try_divide(_c(num), _c(den))


def clamp(col: Column | str, lo: Column | float | None, hi: Column | float | None) -> Column:
    """``least(greatest(x, lo), hi)`` that keeps a missing value missing."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(c.isNotNull(), out)


def log_growth(start: Column | str, end: Column | str, years: float) -> Column:
    """(ln end - ln start) / years, for positive endpoints only."""
    s, e = _c(start), _c(end)
    return F.when((s > 0) & (e > 0), (F.log(e) - F.log(s)) / F.lit(float(years)))
