"""Packing documents into fixed-length training sequences.

Online packing in bounded space: each task keeps a fixed number of open
windows and places every piece best-fit.  What is still open at the end of a
task is packed again, many tasks' windows together, until one task is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.tokens import tokenizer
from emberline.llm.words import slices
from emberline.llm.work_tables import read_table, saved

#: Windows a task keeps open, and tasks whose leftovers meet in one task.
OPEN_WINDOWS, MERGED_TASKS = 64, 16
#: A document is cut only where both parts have so many tokens.
LEAST_PART = 16

_COLUMNS = ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset", "closed"]
_SCHEMA = "doc {id}, start long, ids binary, doc_tokens long, sequence_id long, offset long, closed boolean"

Piece = tuple[object, int, np.ndarray, int]  # doc, start, ids, doc_tokens


class _Windows:
    """The open windows of a task; finished pieces gather in ``rows``."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[list[Piece]] = []
        self.room = np.zeros(0, dtype=np.int64)
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[Piece], closed: bool) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids.astype("<u4").tobytes(), total, self.next_id, offset, closed))
            offset += len(ids)
        self.next_id += 1

    def _close(self, window: int, closed: bool = True) -> None:
        self._emit(self.open.pop(window), closed)
        self.room = np.delete(self.room, window)

    def _put(self, window: int, piece: Piece) -> None:
        self.open[window].append(piece)
        self.room[window] -= len(piece[2])
        if self.room[window] == 0:
            self._close(window)

    def add(self, piece: Piece) -> None:
        doc, start, ids, total = piece
        while len(ids) >= self.length:
            self._emit([(doc, start, ids[:self.length], total)], True)
            start, ids = start + self.length, ids[self.length:]
        if not len(ids):
            return
        fits = np.flatnonzero(self.room >= len(ids))
        if len(fits):
            self._put(int(fits[self.room[fits].argmin()]), (doc, start, ids, total))
            return
        if len(self.open) == OPEN_WINDOWS:
            # None fits: the fullest goes, topped up with the head of this piece.
            fullest = int(self.room.argmin())
            head = int(self.room[fullest])
            if LEAST_PART <= head <= len(ids) - LEAST_PART:
                self._put(fullest, (doc, start, ids[:head], total))
                return self.add((doc, start + head, ids[head:], total))
            self._close(fullest)
        self.open.append([])
        self.room = np.append(self.room, self.length)
        self._put(len(self.open) - 1, (doc, start, ids, total))

    def leave(self, last: bool) -> None:
        while self.open:
            self._close(0, closed=last)

    def batch(self, id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(_COLUMNS)
        types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _COLUMNS)


def _documents(vocabulary: str, end_id: int):
    def read(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
        for part in slices(batch, "text"):
            ids, starts = tokenizer(vocabulary).encode(part.column("text"))
            yield [(doc, 0, np.append(ids[a:b], np.uint32(end_id)), int(b - a) + 1)
                   for doc, a, b in zip(part.column("doc").to_pylist(), starts[:-1], starts[1:])]
    return read


def _leftovers(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
    yield [(r["doc"], r["start"], np.frombuffer(r["ids"], dtype="<u4"), r["doc_tokens"]) for r in batch.to_pylist()]


def _packer(read, length: int, stage: int, last: bool):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(length, (stage << 56) + (TaskContext.get().partitionId() << 32))
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc").type
            for pieces in read(batch):
                for piece in pieces:
                    windows.add(piece)
                yield windows.batch(id_type)
        windows.leave(last)
        yield windows.batch(id_type)
    return pack


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents' token ids into sequences of at most ``length``.

    ``vocabulary`` is a tokenizer file that every executor can read.  Each
    document ends with ``end_id``; a null or empty text is that id alone.
    Returns one row per piece: (doc, start, ids, doc_tokens, sequence_id,
    offset), where ids are little-endian unsigned 32-bit integers, start counts
    the document's ids before the piece and offset those before it in its
    sequence.  Each id lies in exactly one piece; repeated rows are packed as
    documents of their own, and an empty table gives no rows.

    The pieces are written once and read from there, so a task that runs again
    can't place a document twice.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    schema = _SCHEMA.format(id=docs.schema["doc"].dataType.simpleString())
    packed = saved(docs.mapInArrow(_packer(_documents(vocabulary, end_id), length, 0, last=False), schema), "packed")
    finished = packed.where("closed")
    tasks, stage = packed.where("NOT closed").agg(F.countDistinct(F.shiftright("sequence_id", 32))).first()[0], 0
    while tasks:
        tasks, stage = -(-tasks // MERGED_TASKS), stage + 1
        left = packed.where("NOT closed").select("doc", "start", "ids", "doc_tokens").coalesce(tasks)
        packed = saved(left.mapInArrow(_packer(_leftovers, length, stage, last=tasks == 1), schema), "packed")
        finished = finished.union(packed.where("closed"))
        tasks = tasks if tasks > 1 else 0
    return finished.drop("closed")


def packed_sequences(spark: SparkSession, folder: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary, end_id=1)
    return pieces.select(F.col("doc").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
