"""Numeric expressions: rounding, percentages, parsing survey values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from painel.codes import SURVEY_SENTINELS

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round like pandas ``Series.round``: scale, round half to even, unscale.

    ``0.125 -> 0.12``, ``2.665 -> 2.66``, ``8.345 -> 8.35``.  Adding ``0.0``
    turns a negative zero into zero.
    """
    scale = float(10**digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio_pct(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``; null when either side is null or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double")) * F.lit(100.0)


def gap_pct(male: Column | str, female: Column | str) -> Column:
    """Wage gap relative to the female wage, in percent, unrounded."""
    return ratio_pct(_c(male) - _c(female), female)


def growth_pct(new: Column | str, base: Column | str) -> Column:
    """``(new / base - 1) * 100``; null when either is null or ``base`` is 0."""
    return (F.try_divide(_c(new).cast("double"), _c(base).cast("double")) - F.lit(1.0)) * F.lit(100.0)


def parse_survey_value(col: Column | str, decimal_comma: bool = True) -> Column:
    """Read a survey cell value as a double.

    The text is trimmed; the "no value" sentinels give null; with
    ``decimal_comma`` a comma is read as the decimal point.  Anything that is
    not then a plain decimal number (thousands separators, exponents, letters,
    ``NaN``) gives null, so a stray value can never become NaN or infinity.
    """
    text = F.trim(_c(col))
    if decimal_comma:
        text = F.regexp_replace(text, ",", ".")
    return F.when(
        ~F.trim(_c(col)).isin(SURVEY_SENTINELS) & text.rlike(PLAIN_NUMBER),
        text.try_cast("double"),
    )
