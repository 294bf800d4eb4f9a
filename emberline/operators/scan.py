"""Running sums within groups that stay distributed for very large groups.

``Window.partitionBy(group).orderBy(pos)`` sorts a whole group on one task,
which fails when one group (one file, one key) holds a large share of all
rows.  Here positions are cut into fixed-size blocks: each block is summed
and scanned on its own task, and only one row per block takes part in the
per-group scan of block totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def grouped_running_sum(df: DataFrame, group: str, position: str, value: str, out: str,
                        inclusive: bool = True, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``group`` with a
    smaller ``position`` (plus the row itself when ``inclusive``).
    ``position`` must be a non-negative integer, unique within a group."""
    blk = F.floor(F.col(position) / F.lit(block_size)).cast("bigint")
    blocked = df.withColumn("_blk", blk)
    block_totals = blocked.groupBy(group, "_blk").agg(F.sum(value).alias("_bt"))
    earlier_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_totals.select(
        group, "_blk", F.coalesce(F.sum("_bt").over(earlier_blocks), F.lit(0)).alias("_boff")
    )
    upto = Window.partitionBy(group, "_blk").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = blocked.withColumn("_local", F.sum(value).over(upto))
    total = F.col("_boff") + F.col("_local")
    if not inclusive:
        total = total - F.col(value)
    return (
        local.join(block_offsets, [group, "_blk"])
        .withColumn(out, total)
        .drop("_blk", "_boff", "_local")
    )
