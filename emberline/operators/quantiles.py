"""Exact and approximate quantiles without gathering values on one task.

Spark's ``percentile`` aggregate merges every distinct value into a single
task.  ``exact_quantiles`` instead counts each distinct value (combined
map-side, so one very frequent value costs one row per task), gives every
distinct value its range of sorted positions with a range-partitioned running
total, and reads the values at the wanted positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.ranking import ordered_running_total

_RESULT = T.StructType([
    T.StructField("quantile", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])


def exact_quantiles(df: DataFrame, column: str, quantiles: Sequence[float]) -> DataFrame:
    """One row per quantile q: the value at sorted position q * (n - 1)
    (0-based) of the non-null values, interpolated linearly between the two
    neighbouring values when the position is fractional; null when there are
    no values.  Same definition as SQL ``percentile_cont``."""
    spark = df.sparkSession
    counts = (
        df.select(F.col(column).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("v").agg(F.count(F.lit(1)).alias("w"))
        # counted once: the total and the ranking below both read this
        .checkpoint(eager=True)
    )
    n = counts.agg(F.sum("w")).first()[0] or 0
    if n == 0:
        return spark.createDataFrame([(float(q), None) for q in quantiles], _RESULT)
    positions: dict[int, None] = {}
    plan = []
    for q in quantiles:
        pos = float(q) * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        positions[lo] = None
        positions[hi] = None
        plan.append((float(q), pos, lo, hi))
    ranked = ordered_running_total(counts, "v", "w", "end")  # positions [end - w, end)
    wanted = F.array(*[F.lit(p).cast("bigint") for p in positions])
    hits = (
        ranked.select("v", "w", "end", F.explode(wanted).alias("pos"))
        .where((F.col("pos") >= F.col("end") - F.col("w")) & (F.col("pos") < F.col("end")))
        .select("pos", "v")
    )
    # one value per wanted position: a handful of rows
    at = {r["pos"]: r["v"] for r in hits.collect()}
    rows = []
    for q, pos, lo, hi in plan:
        value = at[lo] + (pos - lo) * (at[hi] - at[lo])
        rows.append((q, float(value)))
    return spark.createDataFrame(rows, _RESULT)


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile: a value of the column whose rank is within
    n / ``accuracy`` of q * n (Greenwald-Khanna summaries merged across tasks).
    Null when there are no values."""
    qs = [float(q) for q in quantiles]
    agg = df.agg(F.percentile_approx(F.col(column).cast("double"), qs, accuracy).alias("vals"))
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                  F.coalesce(F.col("vals"), F.array(*[F.lit(None).cast("double") for _ in qs])).alias("value")))
    ).select(F.col("col.quantile").alias("quantile"), F.col("col.value").alias("value"))
