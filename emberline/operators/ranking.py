"""Global ordering operators that never put the whole input on one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row to a single
partition.  Instead the input is range-partitioned on the ordering, each range
computes its own running total, and each range's offset is the total of the
ranges before it.  Only one row per range (a few hundred rows) is ever ordered
globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _as_columns(order: str | Column | Sequence[str | Column]) -> list[Column]:
    items = [order] if isinstance(order, (str, Column)) else list(order)
    return [F.col(o) if isinstance(o, str) else o for o in items]


def ordered_running_total(df: DataFrame, order: str | Column | Sequence[str | Column],
                          weight_col: str, out_col: str = "running_total",
                          num_ranges: int | None = None) -> DataFrame:
    """Add the inclusive running sum of ``weight_col`` along ``order``.

    ``order`` is one or more columns or sort expressions (``F.desc(...)``).
    Rows that tie on the whole ordering are summed in no defined order, so
    use a unique ordering when positions matter.  Intended for inputs with
    distinct or nearly distinct ordering values, such as the output of a
    ``groupBy``: one ordering value is never split across ranges.
    """
    order_cols = _as_columns(order)
    n = num_ranges or _range_partitions(df)
    # The range bounds come from a sample whose outcome depends on row arrival
    # order, so the ranged rows are checkpointed once: the running sums and the
    # range totals must see the very same assignment of rows to ranges.
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(weight_col).over(within))
    totals = ranged.groupBy("_range").agg(F.sum(weight_col).alias("_range_total"))
    # one row per range: ordering these globally is bounded by the range count
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


def global_row_number(df: DataFrame, order: str | Column | Sequence[str | Column],
                      out_col: str = "rank", out_type: str = "int") -> DataFrame:
    """Number the rows 1..n along a unique ``order``, distributed."""
    numbered = ordered_running_total(
        df.withColumn("_one", F.lit(1).cast("bigint")), order, "_one", out_col
    )
    return numbered.withColumn(out_col, F.col(out_col).cast(out_type)).drop("_one")


def dense_keys(values: DataFrame, value_col: str, key_col: str,
               key_type: str = "int") -> DataFrame:
    """Dense 1-based keys for the distinct non-null values of ``value_col``,
    in ascending binary (code-point) order of the value.  The same input gives
    the same keys on every run."""
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = global_row_number(distinct, value_col, key_col, key_type)
    return ranked.select(key_col, value_col)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered 1..k in ``rank_col``.

    Spark plans ``orderBy(...).limit(k)`` as a per-task top-k merged into at
    most k rows, so only k rows are ever ordered on one task.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *df.columns)
