"""Coordinates from point text or from separate coordinate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.measures import coerce_double

# The first two tokens after the first '(' (tokens are runs of characters other
# than white space and brackets, separated by white space).
POINT_PATTERN = r"^[^(]*\(\s*([^\s()]+\s+[^\s()]+)"
# One token that is a finite decimal number.
DECIMAL_TOKEN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def point_tokens(point: Column) -> Column:
    """The longitude and latitude texts of a point, an empty list if the text
    has no two tokens after its first '('.  Compute once per row, then pass
    to ``coordinates_from_tokens``."""
    pair = F.regexp_extract(point, POINT_PATTERN, 1)
    return F.when(pair != "", F.split(pair, r"\s+", 2)).otherwise(F.array().cast("array<string>"))


def _number(token: Column) -> Column:
    value = F.when(token.rlike(DECIMAL_TOKEN), token.try_cast("double"))
    finite = value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value)


def coordinates_from_tokens(tokens: Column) -> tuple[Column, Column, Column]:
    """(longitude, latitude, readable) from ``point_tokens``.  When either
    number is unreadable both are 0.0 and ``readable`` is false."""
    lon, lat = _number(F.get(tokens, 0)), _number(F.get(tokens, 1))
    readable = lon.isNotNull() & lat.isNotNull()
    return (
        F.when(readable, lon).otherwise(F.lit(0.0)),
        F.when(readable, lat).otherwise(F.lit(0.0)),
        readable,
    )


def point_is_readable(point: Column) -> Column:
    """True when the point text yields two finite numbers (false for null)."""
    return F.coalesce(coordinates_from_tokens(point_tokens(point))[2], F.lit(False))


def point_coordinates(point: Column) -> tuple[Column, Column]:
    """(longitude, latitude) read from ``POINT (lon lat)`` text.

    Extra tokens, a missing ')' or 'POINT' word are ignored.  When either
    number is unreadable (or the text is null) both are 0.0; never null.
    """
    lon, lat, _ = coordinates_from_tokens(point_tokens(point))
    return lon, lat


def coerce_coordinate(c: Column) -> Column:
    """A separate latitude or longitude column: a finite decimal number, else 0.0."""
    value = coerce_double(c)
    return F.when(F.abs(value) < F.lit(float("inf")), value).otherwise(F.lit(0.0))
