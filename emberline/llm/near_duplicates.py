"""Near-duplicate documents: many universal hash minima of each document's
word shingles, banding, verification and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import connected_components
from emberline.llm.words import shingle_sets, slices
from emberline.llm.work_tables import read_table, saved
from emberline.operators.joins import mark_listed

#: Hash minima of a band, and bands.  Two documents of similarity 0.8 share a
#: band but for a chance of (1 - 0.8**6)**50, less than one in three million.
BAND_MINIMA, BANDS = 6, 50
#: A link needs its signatures to agree at this many points less than the
#: similarity asked for, at least: over eight standard deviations.
SIGNATURE_MARGIN = 0.2
#: Bits of the long signatures that tell apart the texts of crowded buckets,
#: and their margin: five standard deviations.
FINE_BITS, FINE_MARGIN = 4096, 0.047

_SKETCH = "doc {id}, size long, node long, bands array<long>, signature binary"


def _minima(hashes: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of a * x + b (mod 2**32) over the set, for each (a, b)."""
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(hashes), 512):
        part = (hashes[start:start + 512] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (factors[:, None] * part + shifts[:, None]).min(axis=1), out=least)
    return least


def _sketcher(width: int):
    rng = np.random.default_rng(20_240_229)
    count = BAND_MINIMA * BANDS
    factors = rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, count, dtype=np.uint32)
    mixers = rng.integers(0, 2**63, (BANDS, BAND_MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salt = np.uint64(0xD6E8FEB86659FD93)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sizes, nodes, bands, signatures = [], [], [], []
                for hashes in shingle_sets(piece.column("text"), width):
                    sizes.append(len(hashes))
                    nodes.append((((hashes ^ (hashes >> np.uint64(32))) * salt).sum(dtype=np.uint64)).astype(np.int64))
                    if len(hashes):
                        least = _minima(hashes, factors, shifts)
                        keys = (least.reshape(BANDS, BAND_MINIMA) * mixers).sum(axis=1, dtype=np.uint64)
                        bands.append((keys ^ (keys >> np.uint64(32))).astype(np.int64))
                        signatures.append((least & np.uint32(255)).astype(np.uint8).tobytes())
                    else:
                        bands.append(np.zeros(0, dtype=np.int64))
                        signatures.append(None)
                offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands))),
                    pa.array(signatures, pa.binary())], ["doc", "size", "node", "bands", "signature"])

    return sketch


def _set_reader(width: int, bits: int):
    rng = np.random.default_rng(20_240_301)
    factors = rng.integers(0, 2**31, bits, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, bits, dtype=np.uint32)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sets = list(shingle_sets(piece.column("text"), width))
                least = np.array([_minima(s, factors, shifts) for s in sets])
                odd = ((least ^ (least >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(bool)
                fine = np.packbits(odd, axis=1).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece.column("node"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).astype(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * fine.shape[1]), pa.array(fine.ravel())),
                ], ["node", "shingles", "fine"])

    return read


def _agreeing(pairs: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose signatures agree at ``least`` of all points."""
    @F.pandas_udf("double")
    def agreement(left, right):
        import pandas as pd
        both = [np.frombuffer(b"".join(s), dtype=np.uint8).reshape(len(s), -1) for s in (left, right)]
        return pd.Series((both[0] == both[1]).mean(axis=1))

    sides = [signatures.select(F.col("node").alias(n), F.col("signature").alias(f"of_{n}")) for n in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(agreement("of_a", "of_b") >= least).select("a", "b"))


def _sets(nodes: DataFrame, known: DataFrame, docs: DataFrame, width: int, bits: int = 64) -> DataFrame:
    """(node, shingles, fine): the full sets of the given nodes, from their
    texts, and signatures of so many bits."""
    wanted = saved(known.join(nodes, "node", "left_semi").select("doc", "node"), "wanted")
    texts = mark_listed(docs, "doc", wanted.select("doc")).where("_listed").join(wanted, "doc").select("node", "text")
    return saved(texts.mapInArrow(_set_reader(width, bits), "node long, shingles array<long>, fine array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b), those whose full shingle sets are similar enough."""
    sides = [sets.select(F.col("node").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").withColumn(
        "common", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return saved(both.where(F.col("common") * 100 >= union * percent).select("a", "b").distinct(), "links")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _unlinked_neighbours(open_buckets: DataFrame, sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a bucket and whose long
    signatures agree.  Both tests are part of the join, which gives each pair
    once, at the smallest bucket that the two share."""
    least = (1 + percent / 100 - FINE_MARGIN) / 2
    rows = (open_buckets.join(sets.select("node", "fine").dropDuplicates(["node"]), "node")
            .join(known.select("node", "bands"), "node"))
    left, right = (rows.select("bucket", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "fine", "bands")))
                   for side in "ab")
    differing = F.aggregate(F.zip_with("a_fine", "b_fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    return left.join(right, (left.bucket == right.bucket) & (F.col("a_component") < F.col("b_component"))
                     & (differing <= int(FINE_BITS * (1 - least)))
                     & (F.array_min(F.array_intersect("a_bands", "b_bands")) == left.bucket)
                     ).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))


def _central(shared: DataFrame) -> DataFrame:
    """For each bucket the member that meets the most documents over all its
    buckets.  In a group of copies that is the text they all derive from,
    which is similar to copies that aren't similar to each other."""
    met = shared.join(shared.groupBy("bucket").count(), "bucket").groupBy("node").agg(F.sum("count").alias("met"))
    best = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("best"))
    return best.select("bucket", F.col("best.node").alias("pivot"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, directly or through others.

    Returns (doc, size, component, kept), one row per input row: the id, the
    number of distinct shingles, the smallest id reachable and whether the
    document is that one.  Words are split at ASCII white space and A-Z is
    lower-cased.

    * Documents with equal sets are one node of the graph from the start.
    * Every band's bucket first links its documents to one of them, so a
      bucket of any size costs one pair per document.  Then documents of a
      bucket that are still in different components are compared, so no link
      is lost.
    * Every link is confirmed on the full sets.

    Null and wordless texts have size 0 and stay alone.  Rows that repeat an
    id with the same text repeat in the result; an id with several texts links
    them.  A row without an id has a null component and is kept.  An empty
    table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc"].dataType.simpleString()
    sketches = saved(docs.mapInArrow(_sketcher(width), _SKETCH.format(id=id_type)), "sketches")
    named = sketches.where("size > 0 AND doc IS NOT NULL")
    members = named.select("node", F.explode("bands").alias("bucket"))
    several = members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("last")).where("least != last")
    shared = saved(members.join(several.select("bucket"), "bucket").distinct(), "shared-buckets")
    shared = saved(shared.join(_central(shared), "bucket"), "shared-buckets")
    pairs = saved(shared.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    known = saved(named.join(_ends(pairs), "node", "left_semi").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "signatures")
    close = saved(_agreeing(pairs, known, percent / 100 - SIGNATURE_MARGIN), "pairs")
    links = _confirmed(close, _sets(_ends(close), known, docs, width), percent)
    groups = connected_components(links)

    placed = (shared.where("node != pivot").join(groups, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_buckets = saved(placed.join(mixed.select("bucket"), "bucket"), "open-buckets")
    if not open_buckets.isEmpty():
        sets = _sets(open_buckets.select("node").distinct(), known, docs, width, FINE_BITS)
        rest = saved(_unlinked_neighbours(open_buckets, sets, known, percent), "pairs")
        more = _confirmed(rest, sets, percent)
        if not more.isEmpty():
            groups = connected_components(links.union(more))

    rooted = sketches.join(groups, "node", "left").select(
        "doc", "size", F.when(F.col("doc").isNotNull(), F.when(F.col("size") > 0, F.coalesce("component", "node"))).alias("root"))
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc").alias("component"))
    return rooted.join(smallest, "root", "left").select(
        "doc", "size", F.coalesce("component", "doc").alias("component")).withColumn(
        "kept", F.coalesce(F.col("doc") == F.col("component"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates: the one of the
    smallest id.  Rows without an id all stay.

    Only documents whose id repeats or isn't kept are looked up; all others
    stay without being moved."""
    ids = near_duplicates(docs, id_col, text_col).where("doc IS NOT NULL").groupBy(F.col("doc").alias("_doc")).agg(
        F.count("*").alias("_rows"), F.max("kept").alias("_kept"))
    doubtful = saved(ids.where("_rows > 1 OR NOT _kept").drop("_rows"), "doubtful")
    marked = mark_listed(docs, id_col, doubtful.select("_doc"))
    looked_up = marked.where("_listed").join(doubtful, F.col(id_col) == F.col("_doc"), "left").where("_kept IS NULL OR _kept")
    return marked.where("NOT _listed").select(*docs.columns).union(looked_up.select(*docs.columns).dropDuplicates([id_col]))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=2)
    return found.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                        F.col("component").alias("component_id"), "kept")
