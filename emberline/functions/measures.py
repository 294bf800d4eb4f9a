"""Lenient numeric coercion: anything that is not a plain decimal number is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional surrounding spaces, sign, fraction and
# exponent ('1000.', '.5', '1e3', ' 3 ').  Thousands separators, currency
# signs, words, hexadecimal and Java suffixes such as '1d' do not match.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_number(c: Column) -> Column:
    """True when the text is a decimal number (null for null text)."""
    return c.rlike(NUMBER_PATTERN)


def coerce_double(c: Column) -> Column:
    """The text as a double, 0.0 when missing or not a number; never null."""
    return F.coalesce(F.when(is_number(c), F.trim(c).try_cast("double")), F.lit(0.0))


def coerce_count(c: Column) -> Column:
    """The text as a bigint truncated toward zero ('2.9' -> 2, '-1.7' -> -1),
    0 when missing, not a number or out of range; never null."""
    text = F.trim(c)
    exact = text.try_cast("bigint")
    truncated = text.try_cast("double").try_cast("bigint")
    return F.coalesce(F.when(is_number(c), F.coalesce(exact, truncated)), F.lit(0).cast("bigint"))
