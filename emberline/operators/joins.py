"""Dimension lookups, and a filter that spares wide rows a join.

Both sides are joined by plain equality: adaptive execution broadcasts a lookup
that turns out small enough in bytes, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter of ``mark_listed``, which are broadcast in words of 64:
#: half a million short rows at most, however many keys there are.
FILTER_BITS = 1 << 25


def unique_lookup(dim: DataFrame, value_col: str, id_col: str, value_as: str | None = None,
                  id_as: str | None = None) -> DataFrame:
    """One id per distinct value other than null and '': the smallest id when
    a value occurs more than once."""
    return (
        dim.where(F.col(value_col) != "")
        .groupBy(F.col(value_col).alias(value_as or value_col))
        .agg(F.min(id_col).alias(id_as or id_col))
    )


def attach_key(df: DataFrame, lookup: DataFrame, on_col: str, value_col: str, key_col: str) -> DataFrame:
    """Left-join a one-row-per-value ``lookup`` (``value_col``, ``key_col``)
    onto ``df`` by ``df[on_col] == lookup[value_col]``; every ``df`` row is
    kept once, with a null key when nothing matches."""
    right = lookup.select(F.col(value_col).alias("_lookup_value"), key_col)
    joined = df.join(right, F.col(on_col) == F.col("_lookup_value"), "left")
    return joined.drop("_lookup_value")


def mark_listed(df: DataFrame, key_col: str, keys: DataFrame, mark_col: str = "_listed") -> DataFrame:
    """``df`` with a boolean column that is false only if the row's key is null
    or not in ``keys``, a table of one column.

    Where a join concerns few of many wide rows, only the marked ones need it;
    the others stay where they are instead of being shuffled.  The mark comes
    from a Bloom filter with a single hash, so some rows are marked without
    need, about as many in a hundred as keys fill of its bits.
    """
    bit = F.pmod(F.xxhash64(key_col), F.lit(FILTER_BITS))
    words = keys.select(F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS)).alias("_bit")).groupBy(
        F.expr("_bit DIV 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, CAST(_bit % 64 AS INT)))").alias("_bits"))
    found = df.join(F.broadcast(words), F.shiftright(bit, 6) == F.col("_word"), "left")
    listed = F.col(key_col).isNotNull() & F.col("_bits").isNotNull() & (F.getbit("_bits", (bit % 64).cast("int")) == 1)
    return found.withColumn(mark_col, listed).drop("_word", "_bits")
