"""Column profiles of a growing table, kept load by load.

Each load stores, per column, its rows, its nulls and a sketch of its distinct
values.  Sketches merge, so the profile of the table after any load comes from
the stored profiles alone: no earlier load is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.profile import as_text
from emberline.sources import tables

#: log2 of a sketch's registers: a standard error of 0.9 %.
SKETCH_BITS = 13


def load_profiles(rows: DataFrame, load_col: str, loads: DataFrame) -> DataFrame:
    """Profile of each load's own rows, one row per load and column.

    ``load_col`` of ``rows`` names the load; ``loads`` (one column) lists all
    loads, as one that brought no row has a profile too.  The sketches are
    filled map-side, so a task sends one row per load."""
    columns = [c for c in rows.columns if c != load_col]
    measured = rows.groupBy(F.col(load_col).alias("load")).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns)],
        *[F.hll_sketch_agg(as_text(rows, c), SKETCH_BITS).alias(f"sketch_{i}") for i, c in enumerate(columns)])
    per_column = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
                 F.coalesce(f"nulls_{i}", F.lit(0)).alias("nulls"), F.col(f"sketch_{i}").alias("sketch"))
        for i, c in enumerate(columns)]))
    return loads.toDF("load").distinct().join(measured, "load", "left").select("load", per_column)


def profile_history(profiles: DataFrame) -> DataFrame:
    """The whole table's profile as it stood after each load, loads taken in
    order of their names: exact row and null counts, estimated distinct values."""
    so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return profiles.select(
        "load", "column_name", F.sum("rows").over(so_far).alias("total_rows"), F.sum("nulls").over(so_far).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_distinct"))


def record_profiles(profiles: DataFrame, table: str, first: bool = False) -> DataFrame:
    """Store the profiles of new loads next to the earlier ones (``first``
    starts a new history, as a full reload does); returns the history."""
    spark, run_id = profiles.sparkSession, tables.new_run_id()
    earlier = [] if first else tables.published_paths(spark, table)
    tables.publish(spark, table, run_id, [*earlier, tables.write_run(profiles, table, run_id)])
    return profile_history(tables.read_published(spark, table))
