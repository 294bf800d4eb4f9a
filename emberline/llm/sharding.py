"""Sharding by longest-processing-time scheduling: groups of equal texts stay
together and, largest first, go to the shard that holds the least."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.work_tables import read_table, saved

#: Groups larger than 1 / LARGE of an even shard are scheduled on their own,
#: the others in so many bundles.  Together they bound what the driver holds.
LARGE, BUNDLES = 1024, 65_536
#: Parts that a large group's rows are numbered in.
SLOT_PARTS = 256


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: by falling size, to the least-loaded shard
    (ties: the lower number)."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, chosen[item] = heapq.heappop(loads)
        heapq.heappush(loads, (load + sizes[item], chosen[item]))
    return chosen


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to shards of nearly equal size in bytes.

    Returns one row per input row: (doc, size, crc32, shard, slot).  Size is
    the text's UTF-8 bytes plus one for the separator; a null text counts as an
    empty one.  Rows of equal texts share a shard, however many they are, so a
    text that fills more than an even share makes its shard larger.  Slots
    number a shard's rows from 0 without gaps.  Reruns agree but for the order
    of rows that repeat both id and text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("doc"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc32"),
        F.xxhash64(F.lit(1), text).alias("group"), F.xxhash64(F.lit(2), text).alias("check")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group", "check").agg(F.sum("size").alias("bytes"), F.count("*").alias("docs"))
    large = F.col("bytes") > total / (shards * LARGE)
    # bundles are numbered below BUNDLES, large groups by their two hashes
    groups = saved(groups.select("group", "check", "bytes", "docs", large.alias("large"),
                                 F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES))).alias("item"),
                                 F.when(large, F.col("check")).otherwise(0).alias("item_check")), "groups")
    key = ["large", "item", "item_check"]
    items = groups.groupBy(*key).agg(F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs")).orderBy(*key).collect()
    chosen, filled, plan = schedule([i["bytes"] for i in items], shards), [0] * shards, []
    for item, shard in zip(items, chosen):
        plan.append((item["large"], item["item"], item["item_check"], shard, filled[shard]))
        filled[shard] += item["docs"]
    plan = docs.sparkSession.createDataFrame(plan, "large boolean, item long, item_check long, shard int, first_slot long")

    placed = rows.join(groups.select("group", "check", *key), ["group", "check"]).withColumn(
        "part", F.when(F.col("large"), F.pmod(F.xxhash64("doc"), F.lit(SLOT_PARTS))).otherwise(0))
    by_part = Window.partitionBy(*key).orderBy("part")
    parts = placed.groupBy(*key, "part").agg(F.count("*").alias("docs")).withColumn(
        "before", F.sum("docs").over(by_part) - F.col("docs"))
    firsts = parts.join(plan, key).select(*key, "part", "shard", (F.col("first_slot") + F.col("before")).alias("first_slot"))
    order = Window.partitionBy(*key, "part").orderBy("group", "check", "doc")
    return placed.withColumn("place", F.row_number().over(order) - 1).join(firsts, [*key, "part"]).select(
        "doc", "size", "crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "size", F.col("crc32").alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
