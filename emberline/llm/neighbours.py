"""Approximate nearest neighbours by a hash-prefix forest.

Every tree gives each vector a long string of random-hyperplane bits and keeps
the strings in a sorted array.  A query descends to the longest prefix it
shares with any vector, then all trees ascend together, one bit at a time, and
each step brings in the vectors that share the shorter prefix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.search_blocks import search_blocks
from emberline.llm.work_tables import read_table

#: Trees, and bits of a hash string.
TREES, BITS = 24, 24
#: The ascent ends when a vector as near as the k-th found would have been met
#: in some tree with this chance.
FOUND_CHANCE = 0.97


def _strings(vectors: np.ndarray) -> np.ndarray:
    """Hash strings (trees x vectors) as integers, first bit highest."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], TREES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def _needed_length(cosine: float) -> float:
    """The prefix length at which the trees meet a vector of this cosine with FOUND_CHANCE."""
    same_bit = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    if same_bit >= 1:
        return np.inf
    in_one_tree = 1 - (1 - FOUND_CHANCE) ** (1 / TREES)
    return np.log(in_one_tree) / np.log(max(same_bit, 1e-9))


def search_forest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Build the forest of these vectors and look up all queries in it."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    strings = _strings(unit)
    order = np.argsort(strings, axis=1, kind="stable")
    arrays = np.take_along_axis(strings, order, axis=1)
    asked_unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    asked = _strings(asked_unit)
    # begin and end of each prefix's stretch: (bits + 1) x trees x queries
    stretch = np.empty((2, BITS + 1, TREES, len(queries)), dtype=np.int64)
    for tree in range(TREES):
        for length in range(BITS + 1):
            low = asked[tree] >> (BITS - length) << (BITS - length)
            stretch[0, length, tree] = np.searchsorted(arrays[tree], low)
            stretch[1, length, tree] = np.searchsorted(arrays[tree], low + (1 << (BITS - length)))
    found = []
    for q in range(len(queries)):
        begin, end = stretch[:, :, :, q]
        met = np.zeros(len(ids), dtype=bool)
        met[ids == query_ids[q]] = True  # never its own neighbour
        best, score = np.zeros(0, dtype=np.int64), np.zeros(0)
        counts = (end - begin).sum(axis=1)
        length = int(np.flatnonzero(counts >= min(4 * k, counts[0]))[-1])  # descend
        while True:
            new = np.zeros(len(ids), dtype=bool)
            for tree in range(TREES):
                new[order[tree, begin[length, tree]:end[length, tree]]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            best, score = np.concatenate([best, new]), np.concatenate([score, unit[new] @ asked_unit[q]])
            if len(best) > k:
                # what ties with the k-th stays, for the exact order below
                near = score >= np.partition(score, -k)[-k] - 1e-12
                best, score = best[near], score[near]
            if length == 0 or (len(best) >= k and length <= _needed_length(score.min())):
                break
            length -= 1  # all trees ascend together
        exact = (vectors[best] @ queries[q]) / (np.linalg.norm(vectors[best], axis=1) * np.linalg.norm(queries[q]))
        first = np.lexsort((ids[best], -exact))[:k]
        found.append((np.full(len(first), q), best[first], exact[first]))
    return tuple(np.concatenate(part) for part in zip(*found))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision without rows whose id or vector is
    null, or whose vector is empty or holds a null or non-finite component."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query by cosine, found by the forest:
    (query, rank, id, score).  Rows that share the query's id are left out, and
    vectors that are null, zero, or hold null or non-finite components take no
    part.  All vectors must have one length.  Scores are exact; a neighbour is
    missed with a chance of about 1 - FOUND_CHANCE at most."""
    rows, asked = (usable_vectors(t, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)) for t in (vectors, queries))
    return search_blocks(rows, asked, search_forest, k, "double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all."""
    table = read_table(spark, folder, "embeddings")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
