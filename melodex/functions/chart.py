"""Cleaning raw chart fields.

Raw chart rows arrive as text. A value is *blank* when it is null or holds
only characters U+0000 to U+0020. Numbers must be plain decimal text,
optionally signed and in exponent form, and finite; ``n/a``, ``NaN`` and
``Infinity`` are not numbers here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from melodex.functions.text import is_blank

# Signed decimal integer, as a date's year or month field must be.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Decimal number: digits with an optional fraction, or a bare fraction,
# then an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

GLOBAL_COUNTRY = "GLOBAL"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(c: Column | str) -> Column:
    """The integer written by the text, or null when it is not an integer."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def finite_or_null(c: Column | str) -> Column:
    """The finite double written by the text, or null."""
    col = _col(c)
    value = F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def year_of(date: Column | str) -> Column:
    """Characters 1-4 of a date as an integer (no calendar check)."""
    return integer_or_null(F.substring(_col(date), 1, 4))


def month_of(date: Column | str) -> Column:
    """Characters 6-7 of a date as an integer (no calendar check)."""
    return integer_or_null(F.substring(_col(date), 6, 2))


def country_or_global(c: Column | str) -> Column:
    """A blank country means the global chart."""
    col = _col(c)
    return F.when(is_blank(col), F.lit(GLOBAL_COUNTRY)).otherwise(col)


def clean_title(c: Column | str, drop_hash: bool = True) -> Column:
    """The title with every ``#`` removed; a null title reads as empty."""
    col = F.coalesce(_col(c), F.lit(""))
    return F.translate(col, "#", "") if drop_hash else col


def six_decimals(c: Column | str) -> Column:
    """Format with exactly six decimals, rounding half away from zero."""
    return F.format_string("%.6f", F.round(_col(c), 6))


def reject_reason(date: Column | str, score: Column | str) -> Column:
    """Why a chart row is unusable, checked in order; null for usable rows."""
    d, s = _col(date), _col(score)
    return (F.when(is_blank(d), "blank_date")
            .when(is_blank(s), "blank_score")
            .when(F.length(d) < 7, "short_date")
            .when(year_of(d).isNull() | month_of(d).isNull(), "bad_date")
            .when(finite_or_null(s).isNull(), "bad_score"))
