"""Exact top-k search by inner product with MaxScore.

Terms are a vector's dimensions and postings the rows' weights in them.  Each
query sorts its terms by the most they can add to a score.  The small ones, too
small together to lift a row over the k-th best score, are not essential:
only the essential terms' postings are traversed, and the others are probed for
rows that can still compete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.neighbours import usable_vectors
from emberline.llm.search_blocks import search_blocks
from emberline.llm.work_tables import read_table

#: Essential postings are traversed so many terms at a time between two looks
#: at what can still compete.
STEP = 8


def search_postings(ids: np.ndarray, weights: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The k highest inner products of each query among these rows, exactly."""
    postings = np.ascontiguousarray(weights.T)  # term x row
    low, high = postings.min(axis=1), postings.max(axis=1)
    found = []
    for q, query in enumerate(queries):
        bound = np.maximum(query * low, query * high)  # the most a term adds
        terms = np.argsort(-np.abs(query) * (high - low), kind="stable")
        rest = np.concatenate([np.cumsum(bound[terms][::-1])[::-1], [0]])
        rows = np.flatnonzero(ids != query_ids[q])
        partial = np.zeros(len(rows), dtype=np.int64)
        floor = np.iinfo(np.int64).min  # the k-th best score known so far
        for at in range(0, len(terms), STEP):
            own = terms[at:at + STEP]
            partial += query[own] @ (postings[own] if len(rows) == len(ids) else postings[np.ix_(own, rows)])
            if at + STEP < len(terms) and len(rows) > k:
                # full scores of the rows ahead raise the floor
                ahead = rows[np.argpartition(-partial, k - 1)[:k]]
                floor = max(floor, int((weights[ahead] @ query).min()))
                still = partial + rest[at + STEP] >= floor
                rows, partial = rows[still], partial[still]
        first = np.lexsort((ids[rows], -partial))[:k]
        found.append((np.full(len(first), q), rows[first], partial[first]))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_scores(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
               scale: int = 256) -> DataFrame:
    """Each query's ``k`` rows of the highest integer inner product:
    (query, rank, id, score), ties to the smaller id.

    Components x count as floor(scale * x).  Rows that share the query's id are
    left out; null vectors and those with null or non-finite components take no
    part.  All vectors must have one length."""
    rows, asked = (usable_vectors(t, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))) for t in (rows, queries))
    return search_blocks(rows, asked, search_postings, k, "long")


def embedding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest scores of every fiftieth embedding among all."""
    table = read_table(spark, folder, "embeddings")
    found = top_scores(table, table.where("vec_id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
