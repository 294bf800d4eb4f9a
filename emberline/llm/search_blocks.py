"""Searching all rows for blocks of queries.

Rows stay where they are: each task turns its rows into arrays and answers a
whole block of queries over them.  Only the best few per query and task are
shuffled.  A block has a fixed number of queries, so what is sent to the tasks
never grows with the data; more queries make more blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.work_tables import new_folder, saved

#: Queries in a block, and rows that a task searches at once.
BLOCK_QUERIES, SHARD_ROWS = 8192, 65_536

#: (row ids, row vectors, query ids, query vectors, k) -> (query position, row position, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def _searcher(search: Search, queries: pa.Table, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = (queries[c].combine_chunks() for c in ("id", "vector"))
        if not len(ids):
            return
        ids, vectors = ids.to_numpy(zero_copy_only=False), _matrix(vectors)

        def answer(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            shard = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            own = shard.column("id").to_numpy(zero_copy_only=False)
            query, row, score = search(own, _matrix(shard.column("vector")), ids, vectors, k)
            return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(own[row]), pa.array(score)], ["query", "id", "score"])

        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= SHARD_ROWS:
                yield answer(held)
                held, rows = [], 0
        if held:
            yield answer(held)
    return run


def search_blocks(rows: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str) -> DataFrame:
    """The ``k`` best rows of each query: (query, rank, id, score), best first,
    ties to the smaller id.  ``rows`` and ``queries`` have columns (id long,
    vector array) with vectors of one length."""
    spark = rows.sparkSession
    queries = saved(queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(1 << 20))), "queries")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    path = new_folder(spark, "found")
    for block in range(blocks):
        within = (F.col("part") * blocks >= block << 20) & (F.col("part") * blocks < (block + 1) << 20)
        asked = queries.where(within).select("id", "vector").toArrow()
        found = rows.mapInArrow(_searcher(search, asked, k), f"query long, id long, score {score_type}")
        found.write.mode("append").parquet(path)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return spark.read.parquet(path).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query", "rank", "id", "score")
