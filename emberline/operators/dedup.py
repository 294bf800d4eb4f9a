"""First-copy deduplication and duplicate statistics.

The surviving row per key is the one with the smallest ordering value (file
position).  It is found with a single ``min_by`` aggregation: every map task
keeps only its own earliest copy per key before the shuffle, so a key that
holds a large share of all rows never sends more than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str, order: str | Sequence[str]) -> DataFrame:
    """One row per ``key``: the whole row with the smallest ``order`` value(s).

    Rows with a null key form one group, like any other value; filter them out
    first if they must be dropped.  ``order`` must be unique within a key for
    the result to be deterministic.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    order_expr: Column = (
        F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    )
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*others), order_expr).alias("_first"))
        .select(key, "_first.*")
    )


def key_copies(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per key: the first ordering value and the number of rows (copies)."""
    return df.groupBy(key).agg(
        F.min(order).alias(order), F.count(F.lit(1)).alias("copies")
    )


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: keys occurring in two or more rows, and the surplus rows they
    carry (rows beyond the first)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )
