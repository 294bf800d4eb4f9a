"""Compressed token-id files: canonical, length-limited Huffman codes.

A folder of token files holds two Parquet tables, so Spark's own committer and
any store that Spark reaches keep them whole:

* ``code``: one row per id in use, (id, bits), bits being its code's length.
  Codes are canonical: shorter first, then by id.
* ``blocks``: (part, first, docs, tokens, marks, payload).  Parts, then blocks
  by ``first`` (the part's ids before the block), then the documents in a block
  are in ascending order of document id; each block holds whole documents and
  is decoded on its own.  ``marks`` are the
  bit offsets of every 64th id, as little-endian unsigned 32-bit integers, so
  reading can begin at any of them, or at all of them together.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.tokens import tokenizer
from emberline.llm.words import slices
from emberline.llm.work_tables import new_folder, read_table, saved

#: Longest code in bits, ids between two marks, and ids after which a block ends.
LONGEST, MARK_EVERY, BLOCK_IDS = 17, 64, 262_144


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of the best prefix code for ``counts`` (all positive) in which no
    code is longer than ``longest``, by merging packages of two."""
    if len(counts) < 2:
        return np.ones(len(counts), dtype=np.int64)
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids don't fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        weights = np.concatenate([leaves, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < len(leaves))
        weights = weights[rank]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits, taken = np.zeros(len(counts), dtype=np.int64), 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:taken].sum())
        bits[order[:own]] += 1
        taken = 2 * (taken - own)
    return bits


class Code:
    """The canonical code of (ids, bits): tables to write and to read it."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        step = np.int64(1) << (LONGEST - bits)
        first = np.cumsum(step) - step
        size = int(ids.max()) + 1 if len(ids) else 0
        self.word, self.bits = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        self.word[ids], self.bits[ids] = (first >> (LONGEST - bits)).astype(np.uint64), bits
        self._id = np.repeat(ids, step).astype(np.uint32)
        self._step = np.repeat(bits, step)
        if len(self._id) < 1 << LONGEST:  # a single id leaves half of the table unused
            rest = (1 << LONGEST) - len(self._id)
            self._id, self._step = np.pad(self._id, (0, rest)), np.pad(self._step, (0, rest), constant_values=1)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(payload, marks) of one block."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        words = at >> 5
        shifted = self.word[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        out = np.zeros((int(ends[-1]) >> 5) + 3, dtype=np.uint64)
        begins = np.flatnonzero(np.diff(words, prepend=-1))
        joined = np.bitwise_or.reduceat(shifted, begins)
        out[words[begins]] |= joined >> np.uint64(32)
        out[words[begins] + 1] |= joined & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), at[::MARK_EVERY].astype("<u4").tobytes()

    def decode(self, payload: bytes, marks: bytes, count: int) -> np.ndarray:
        """The block's ids: all stretches between marks advance together, one
        table look-up for each id."""
        words = np.frombuffer(payload, dtype=">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.frombuffer(marks, dtype="<u4").astype(np.int64)
        out = np.empty((MARK_EVERY, len(at)), dtype=np.uint32)
        for k in range(MARK_EVERY):
            at = np.minimum(at, (len(pairs) << 5) - 1)  # the last stretch may be shorter
            key = (pairs[at >> 5] >> (64 - LONGEST - (at & 31)).astype(np.uint64)) & np.uint64((1 << LONGEST) - 1)
            out[k] = self._id[key]
            at = at + self._step[key]
        return out.T.ravel()[:count]


def _compact(ids: np.ndarray) -> bytes:
    return pa.compress(ids.astype("<u4").tobytes(), codec="zstd", asbytes=True)


def _encoder(vocabulary: str, end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, starts = tokenizer(vocabulary).encode(piece.column("text"))
                each = [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc"), pa.array([len(e) for e in each], pa.int64()),
                    pa.array([_compact(e) for e in each], pa.binary())], ["doc", "tokens", "ids"])
    return encode


def _ids_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for count, packed in zip(batch.column("tokens").to_pylist(), batch.column("ids")):
        yield np.frombuffer(pa.decompress(packed.as_buffer(), count * 4, "zstd"), dtype="<u4")


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)

    def count(held: list[np.ndarray]) -> None:
        nonlocal total
        found = np.bincount(np.concatenate(held)) if held else np.zeros(0, dtype=np.int64)
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[:len(found)] += found

    for batch in batches:
        held, size = [], 0
        for own in _ids_of(batch):
            held.append(own)
            size += len(own)
            if size >= BLOCK_IDS:
                count(held)
                held, size = [], 0
        count(held)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])


def _block_writer(ids: np.ndarray, bits: np.ndarray):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, first, size = Code(ids, bits), TaskContext.get().partitionId(), 0, 0
        docs, held, id_type = [], [], pa.int64()

        def block() -> pa.RecordBatch:
            payload, marks = code.encode(np.concatenate(held))
            return pa.RecordBatch.from_arrays([
                pa.array([part]), pa.array([first]), pa.array([docs], pa.list_(id_type)),
                pa.array([[len(h) for h in held]], pa.list_(pa.int64())),
                pa.array([marks], pa.binary()), pa.array([payload], pa.binary())],
                ["part", "first", "docs", "tokens", "marks", "payload"])

        for batch in batches:
            id_type = batch.schema.field("doc").type
            for doc, own in zip(batch.column("doc").to_pylist(), _ids_of(batch)):
                docs.append(doc)
                held.append(own)
                size += len(own)
                if size >= BLOCK_IDS:
                    yield block()
                    docs, held, first, size = [], [], first + size, 0
        if held:
            yield block()
    return write


def _block_reader(ids: np.ndarray, bits: np.ndarray, before: dict[int, int]):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, bits)
        for batch in batches:
            id_type = batch.schema.field("docs").type.value_type
            for row in batch.to_pylist():
                found = code.decode(row["payload"], row["marks"], sum(row["tokens"]))
                ends = np.cumsum(row["tokens"])
                parts = [found[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, row["tokens"])]
                begins = before[row["part"]] + row["first"] + ends - row["tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], id_type), pa.array(begins), pa.array(row["tokens"], pa.int64()), pa.array(parts, pa.binary())],
                    ["doc", "start", "tokens", "ids"])
    return read


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write its ids, then ``end_id``, to ``path``
    in ascending order of the document id (nulls first).

    A null text is empty.  Repeated ids are kept as documents of their own, in
    no set order among themselves.  The code comes from the counts of all ids;
    only those counts, one per id of the vocabulary, pass through the driver.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc"].dataType.simpleString()
    encoded = saved(docs.mapInArrow(_encoder(vocabulary, end_id), f"doc {id_type}, tokens long, ids binary"), "token-ids")
    counts = (encoded.mapInArrow(_count_ids, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
              .orderBy("id").toPandas())
    ids, bits = counts["id"].to_numpy(), code_lengths(counts["count"].to_numpy())
    spark.createDataFrame([(int(i), int(b)) for i, b in zip(ids, bits)], "id long, bits long").coalesce(1).write.parquet(f"{path}/code")
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (encoded.repartitionByRange(parts, "doc").sortWithinPartitions("doc")
     .mapInArrow(_block_writer(ids, bits), f"part long, first long, docs array<{id_type}>, tokens array<long>, marks binary, payload binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: (doc, start, tokens, ids), where start
    counts the ids of all documents before it and ids are little-endian
    unsigned 32-bit integers."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks")
    docs_type = blocks.schema["docs"].dataType.elementType.simpleString()
    # one row per part, of which there are as many as shuffle partitions
    sizes = blocks.groupBy("part").agg(F.max(F.col("first") + F.aggregate(
        "tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("size")).orderBy("part").collect()
    before, total = {}, 0
    for part, size in sizes:
        before[part], total = total, total + size
    return blocks.mapInArrow(_block_reader(code["id"].to_numpy(), code["bits"].to_numpy(), before),
                             f"doc {docs_type}, start long, tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and describe what they give back."""
    path = new_folder(spark, "token-files")
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary)
    return read_token_files(spark, path).select(
        F.col("doc").alias("doc_id"), "start", F.col("tokens").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
