"""A Merkle manifest of a dataset: one root hash for all rows, and for each row
the proof that it belongs to the root.

Each source's rows make a tree, and the sources' roots make one more.  A
parent's children stand in slots: conditional aggregates over the run of
children spread their hashes into one column per slot.  Hashing the columns
together gives the parent, and leaving out a node's own column gives its
siblings.  BLOCK consecutive nodes are a subtree of LEVELS levels that one task
works through after a single shuffle, so even 10^11 rows need only a few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.work_tables import read_table, saved
from emberline.operators.ranking import global_row_number

FANOUT, LEVELS = 3, 6
BLOCK = FANOUT ** LEVELS
PATH = "array<struct<before:string,after:string>>"


def row_hash(values: list[Column]) -> Column:
    """SHA-256 over all values, each with its length in bytes, or '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The nodes with the hash at the ``top`` of their block and the ``path`` to
    it; a step of the path has the siblings before and after."""
    found = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("tree", "block")
    found = found.withColumns({"top": F.col("node"), "path": F.array().cast(PATH)})
    for level in range(LEVELS):
        slot = F.floor(F.col("place") / FANOUT ** level) % FANOUT
        run = Window.partitionBy("tree", "block", F.floor(F.col("place") / FANOUT ** (level + 1)))
        slots = [f"slot{k}" for k in range(FANOUT)]
        found = found.withColumns({s: F.coalesce(F.max(F.when(slot == k, F.col("top"))).over(run), F.lit("")) for k, s in enumerate(slots)})
        before = F.concat(*[F.when(slot > k, F.col(s)).otherwise("") for k, s in enumerate(slots)])
        after = F.concat(*[F.when(slot < k, F.col(s)).otherwise("") for k, s in enumerate(slots)])
        grows = F.col("size") > FANOUT ** level  # a tree ends where one node is left
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        found = found.withColumns({"path": F.when(grows, F.concat("path", step)).otherwise(F.col("path")),
                                   "top": F.when(grows, F.sha2(F.concat(*slots), 256)).otherwise(F.col("top"))}).drop(*slots)
    return found


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, those LEVELS levels up and so on, to the roots of all trees."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = _subtrees(levels[-1]).where(F.col("place") % BLOCK == 0)
        levels.append(saved(tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")), "manifest-nodes"))
    return levels


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first level's nodes with their path, subroot and root, found by going
    down from the trees' ``roots`` (tree, place, path, subroot, root)."""
    for nodes in reversed(levels[:-1]):
        above = saved(roots.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), "subroot", "root"), "manifest-paths")
        roots = _subtrees(nodes).join(above, ["tree", "block"]).select(
            *nodes.columns, F.concat("path", "rest").alias("path"), "subroot", "root")
    return roots


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``place`` in their tree, from 0, and the tree's ``size``."""
    ranked = global_row_number(rows, ["tree", *order], "number", "bigint")
    trees = saved(ranked.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size")), "manifest-trees")
    return saved(ranked.join(trees, "tree").withColumn("place", F.col("number") - F.col("first")).drop("number", "first"), "manifest-places")


def merkle_paths(leaves: DataFrame) -> DataFrame:
    """The way from every leaf to the manifest's root.

    ``leaves`` has columns (source string, doc, node) and any others but those
    named here; ``node`` is the row's hash.  A source's leaves ascend by ``doc``
    (null first, ties by hash), the sources by their bytes, null first.  Adds
    ``path`` (the siblings before and after the leaf on each level), ``subroot``
    (the source's root) and ``root``.  Rows that repeat are leaves of their own.
    """
    # a letter before each name keeps a null source apart from all others, and first
    trees = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    levels = _levels(_placed(trees, ["doc", "node"]))
    sources = _levels(_placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"]))
    root = sources[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    subroots = _paths(sources, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"), "root")
    return _paths(levels, subroots).drop("tree", "place", "size")


def proof_hash(path: Column) -> Column:
    """One hash over all siblings, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which half of
    the documents have lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = saved(docs.select("source", F.col("doc_id").alias("doc"), row_hash(columns).alias("node"), row_hash([*columns[:-1], joined]).alias("shown")), "manifest-hashes")
    checked = merkle_paths(leaves).withColumn("folded_root", folded(F.col("shown"), F.col("path")))
    return checked.select(F.col("doc").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
