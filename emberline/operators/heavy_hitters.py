"""Approximate most frequent values with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` by Spark's
    frequent-items sketch: columns ``value`` (string) and ``est``.

    Each task keeps ``tracked`` counters at most, whatever the number of
    distinct values.  An estimate is off by less than 3.5 / ``tracked`` of the
    rows, and exact while the distinct values fit the counters."""
    values = df.select(F.col(column).cast("string").alias("value")).where("value IS NOT NULL")
    top = values.agg(F.expr(f"approx_top_k(value, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("value", "est")
