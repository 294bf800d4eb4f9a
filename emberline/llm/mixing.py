"""Mixing sources to target weights by exact budgets.

Every source gets a budget of words.  Whole passes over the source fill most
of it; the rest is a subset-sum problem over the source's documents counted by
their exact length, solved by bounded-knapsack dynamic programming.  Which
documents of a length are taken follows a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.words import WORD_PATTERN
from emberline.llm.work_tables import read_table, saved
from emberline.operators.ranking import global_row_number

#: Budget that is left to the dynamic program at most, if documents are short enough.
EXACT_BUDGET = 1 << 16
#: Parts that the documents of one source and length are ranked in.
RANK_PARTS = 1024


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up to
    ``budget``, or to the nearest sum below it that the method finds.

    Each length first gives its even share, which keeps the mix of lengths.
    Long documents then bring the rest under EXACT_BUDGET, and an exact
    bounded knapsack closes it.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((taken * lengths).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        if left <= EXACT_BUDGET:
            break
        more = min(int(counts[i] - taken[i]), (left - EXACT_BUDGET // 2) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # last[s]: the length whose document completes the sum s; -1: not reached
    last = np.full(left + 1, -1, dtype=np.int64)
    last[0] = len(lengths)
    for i in order:
        if last[left] >= 0:
            break
        sums = np.flatnonzero(last >= 0)
        for _ in range(int(counts[i] - taken[i])):
            sums = sums + int(lengths[i])
            sums = sums[sums <= left]
            sums = sums[last[sums] < 0]
            if not len(sums):
                break
            last[sums] = i
    at = int(np.flatnonzero(last >= 0)[-1])
    while at:
        taken[last[at]] += 1
        at -= int(lengths[last[at]])
    return taken


def source_targets(sources: DataFrame, repeats: int = 3) -> DataFrame:
    """Share all words among sources by weight: (source_no, source_size, weight)
    in, the same with a double ``target`` out.  A target stops at ``repeats``
    times its source's size; the excess goes to the others by weight, until
    none is above.  Only single sums reach the driver."""
    level, capped = 0.0, -1
    limit = F.col("source_size").cast("double") * repeats
    while True:
        full = (F.col("weight") * F.lit(level) >= limit) & F.lit(capped >= 0)
        total, given, weight, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count(F.when(full, 1))).first()
        if now == capped or not weight:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))
        level, capped = (total - given) / weight, now


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document enters the mix.

    Sources in code-point order, null last, have the given weights in turn and
    share as many words as there are.  Returns one row per input row: (doc,
    source, size, source_size, target, copies).  ``copies`` is at most
    ``repeats``.  Documents without words (null and empty texts) have no
    copies.  The same rows give the same mix on every run; an empty table gives
    an empty one.
    """
    sizes = docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    sizes = saved(sizes.withColumn("part", F.pmod("draw", F.lit(RANK_PARTS)).cast("int")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = global_row_number(sources, [F.col("source").isNull(), F.col("source")], "source_no", "long")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = saved(source_targets(saved(numbered.withColumn("weight", turn), "sources"), repeats), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.round(F.col("target")) / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes.cast("long")).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))

    placed = saved(sizes.join(sources.select(F.col("source").alias("known"), "source_no"),
                              F.col("source").eqNullSafe(F.col("known"))).drop("known"), "sizes")
    parts = saved(placed.where("size > 0").groupBy("source_no", "size", "part").agg(F.count("*").alias("docs")), "length-counts")
    lengths = parts.groupBy("source_no", "size").agg(F.sum("docs").alias("docs")).join(sources.select("source_no", "rest"), "source_no")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        taken = fit_budget(rows["size"].to_numpy(), rows["docs"].to_numpy(), int(rows["rest"].iloc[0]))
        return rows[["source_no", "size"]].assign(wanted=taken)

    # a group is the counts of one source's distinct lengths, not its documents
    wanted = lengths.groupBy("source_no").applyInPandas(fit, "source_no long, size long, wanted long")
    by_part = Window.partitionBy("source_no", "size").orderBy("part")
    quota = parts.join(wanted, ["source_no", "size"]).withColumn("before", F.sum("docs").over(by_part) - F.col("docs")).select(
        "source_no", "size", "part", "docs", F.greatest(F.lit(0), F.least("docs", F.col("wanted") - F.col("before"))).alias("quota"))
    drawn = placed.join(saved(quota, "quotas"), ["source_no", "size", "part"], "left")
    split = F.coalesce((F.col("quota") > 0) & (F.col("quota") < F.col("docs")), F.lit(False))
    order = Window.partitionBy("source_no", "size", "part").orderBy("draw", "doc")
    ranked = drawn.where(split).withColumn("extra", (F.row_number().over(order) <= F.col("quota")).cast("int"))
    even = drawn.where(~split).withColumn("extra", (F.coalesce("quota", F.lit(0)) > 0).cast("int"))
    return even.unionByName(ranked).join(sources.select("source_no", "source_size", "target", "passes"), "source_no").select(
        "doc", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("passes") + F.col("extra")).otherwise(0).cast("int").alias("copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` decides."""
    copies = mix_sources(docs, id_col=id_col, **options).groupBy(F.col("doc").alias("_doc")).agg(F.max("copies").alias("_copies"))
    found = docs.join(copies.where("_copies > 0"), docs[id_col].eqNullSafe(F.col("_doc")))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words each document gives to a mix of all sources weighted 1, 2, 3 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))
