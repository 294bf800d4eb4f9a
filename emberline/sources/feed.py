"""The raw incident feed as a table: one row per exported line, all text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.schemas import FEED_TEXT_COLUMNS

POSITION = "src_row"

# Extra source columns a feed may carry instead of the point text.
COORDINATE_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class Feed:
    """Feed rows plus which expected columns the source really had.

    ``rows`` always has ``src_row`` and every expected text column (absent
    ones as null text); ``absent`` lists the expected columns the source
    lacked, in the documented order, so a load can report them and apply the
    per-column fallbacks.
    """

    rows: DataFrame
    absent: tuple[str, ...]
    has_coordinates: bool = False

    def present(self, column: str) -> bool:
        return column not in self.absent


def as_feed(df: DataFrame) -> Feed:
    """Wrap a DataFrame of feed rows, casting every expected column to text."""
    cols = set(df.columns)
    if POSITION not in cols:
        raise ValueError(f"feed rows need a {POSITION} position column")
    if "incident_number" not in cols:
        raise ValueError("feed rows need an incident_number column")
    absent = tuple(c for c in FEED_TEXT_COLUMNS if c not in cols)
    has_coords = all(c in cols for c in COORDINATE_COLUMNS)
    select = [F.col(POSITION).cast("bigint").alias(POSITION)]
    for c in FEED_TEXT_COLUMNS:
        select.append((F.col(c) if c in cols else F.lit(None)).cast("string").alias(c))
    if has_coords:
        select += [F.col(c).cast("string").alias(c) for c in COORDINATE_COLUMNS]
    return Feed(df.select(*select), absent, has_coords)


def read_feed(spark: SparkSession, path: str) -> Feed:
    """Read a feed table stored as Parquet (column types are read as text)."""
    return as_feed(spark.read.parquet(path))
