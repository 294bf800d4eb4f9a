"""Column profiles: null counts and distinct counts for every column, in one
pass over the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(df: DataFrame, name: str):
    """A text form of the column that keeps distinct values distinct (and
    equal values equal: -0.0 and 0.0 are one value)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column, in schema order: ``null_count``, ``null_pct``
    (0.0 on an empty table) and exact ``distinct_count`` of non-null values.
    Lists compare as ordered lists.

    Distinct values are counted on narrow (column position, value text) pairs:
    the pairs are deduplicated map-side and then counted per position, instead
    of expanding every wide row once per column."""
    cols = df.columns
    n = F.col("_n")
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_null_{i}") for i, c in enumerate(cols)])
    null_rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"_null_{i}").alias("null_count"),
                 F.when(n > 0, F.round(F.col(f"_null_{i}") * 100.0 / n, 2)).otherwise(F.lit(0.0)).alias("null_pct"))
        for i, c in enumerate(cols)
    ])))
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), as_text(df, c).alias("value")) for i, c in enumerate(cols)
    ]))).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    return null_rows.join(distinct, "position", "left").select(
        "column_name", "position", "null_count", "null_pct",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``column_profile`` with HyperLogLog++ estimates (relative standard
    deviation ``rsd``) instead of exact distinct counts.

    Every row is unpivoted into (column position, value text) pairs and one
    sketch is kept per column position, so the aggregation holds 25 sketches
    in total rather than 25 sketches in every aggregation buffer."""
    cols = df.columns
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_null_{i}")
                     for i, c in enumerate(cols)])
    null_rows = nulls.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"_null_{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])))
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), as_text(df, c).alias("value"))
        for i, c in enumerate(cols)
    ])))
    estimates = pairs.where(F.col("value").isNotNull()).groupBy("position").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return null_rows.join(estimates, "position", "left").select(
        "column_name", "position", "null_count",
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
    )
