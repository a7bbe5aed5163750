"""Numeral recognition and parsing for text columns that mix numbers and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormgauge.functions.text import strip

# A decimal numeral: optional sign, digits with an optional fraction or a
# fraction alone, and an optional exponent.  Words such as NaN or inf fail.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integral numeral, possibly written with a zero fraction such as 123.0.
_INTEGRAL = r"^([+-]?[0-9]+)(\.0*)?$"


def is_numeral(c: Column) -> Column:
    """True when the stripped text is a decimal numeral (null gives false)."""
    return F.coalesce(strip(c).rlike(NUMERAL), F.lit(False))


def to_number(c: Column, non_negative: bool = False) -> Column:
    """The number written in the text, else null; ``non_negative`` also nulls values below zero."""
    s = strip(c)
    value = F.when(s.rlike(NUMERAL), s.try_cast("double"))
    if non_negative:
        value = F.when(value >= 0, value)
    return value


def to_integer_id(c: Column) -> Column:
    """A bigint id from its text: ``'123'`` and ``'123.0'`` both give 123; other text gives null.

    Integral numerals are read digit for digit, so ids beyond 2**53 stay exact;
    other numerals with an integral value (``'1.23e2'``) go through decimal.
    """
    s = strip(c)
    direct = F.regexp_extract(s, _INTEGRAL, 1).try_cast("bigint")
    via_decimal = s.try_cast("decimal(38,10)")
    integral_decimal = F.when(via_decimal == F.floor(via_decimal), via_decimal.try_cast("bigint"))
    return F.when(s.rlike(_INTEGRAL), direct).when(s.rlike(NUMERAL), integral_decimal)


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into null."""
    return F.when(~F.isnan(c), c)


def clamp(c: Column, lower: float | Column | None = None, upper: float | Column | None = None) -> Column:
    """Clamp to ``[lower, upper]`` keeping nulls null (either bound may be omitted)."""
    out = c
    if lower is not None:
        out = F.when(out < lower, F.lit(lower) if not isinstance(lower, Column) else lower).otherwise(out)
    if upper is not None:
        out = F.when(out > upper, F.lit(upper) if not isinstance(upper, Column) else upper).otherwise(out)
    return out
