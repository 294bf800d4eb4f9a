"""Short codes for vectors by product quantisation with ball k-means.

Vectors are cut into equal parts, and each part position has a codebook; a
vector's code names the nearest entry of each of its parts.  An entry and the
parts assigned to it form a ball.  A part whose distance to its own entry is d
can only be nearer to entries within 2 d of that entry.  So a ball's radius
bounds its neighbour entries, parts in its stable core (nearer to the centre
than half-way to the first neighbour) keep their entry without any work, and
the others are compared ring by ring: the farther out, the more neighbours.
All arithmetic is on integers, so no part is assigned by a rounding error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.work_tables import read_table, saved

#: Components count in steps of 1 / SCALE, and at most LARGEST steps from zero.
SCALE, LARGEST = 256, 1 << 24
#: Vectors that a task assigns at once.
BLOCK_ROWS = 65_536


def assign_ball(parts: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties: the lower index) and the squared
    distance to it, from the entries ``own`` that the parts belonged to."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    distance = ((parts - entries[own]) ** 2).sum(axis=1)
    radius = np.zeros(len(entries), dtype=np.int64)
    np.maximum.at(radius, own, distance)
    np.fill_diagonal(between, np.iinfo(np.int64).max)  # no entry is its own neighbour
    order = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, order, axis=1)
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1)
    nearest, best = own.copy(), distance.copy()
    open_parts = np.arange(len(parts))
    for ring in range(neighbours.max(initial=0)):
        open_parts = open_parts[gaps[own[open_parts], ring] <= 4 * distance[open_parts]]
        if not len(open_parts):
            break
        rival = order[own[open_parts], ring]
        apart = ((parts[open_parts] - entries[rival]) ** 2).sum(axis=1)
        better = (apart < best[open_parts]) | ((apart == best[open_parts]) & (rival < nearest[open_parts]))
        nearest[open_parts[better]], best[open_parts[better]] = rival[better], apart[better]
    return nearest, best


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _assigner(codebooks: np.ndarray):
    """Adds each vector's code and squared error; ``codebooks``: part x entry x component."""
    count, _, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            vectors = block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, count, width).astype(np.int64)
            codes = np.frombuffer(b"".join(block.column("code").to_pylist()), dtype=np.uint8).reshape(-1, count).copy()
            error = np.zeros(len(vectors), dtype=np.int64)
            for part in range(count):
                nearest, distance = assign_ball(vectors[:, part], codebooks[part], codes[:, part].astype(np.int64))
                codes[:, part] = nearest
                error += distance
            yield block.set_column(block.schema.get_field_index("code"), "code", pa.array([c.tobytes() for c in codes], pa.binary())).set_column(
                block.schema.get_field_index("error"), "error", pa.array(error))
    return run


def _summer(count: int, width: int, entries: int):
    """A task's sums per part and entry, from which the next codebooks are made."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros((count, entries, width), dtype=np.int64), np.zeros((count, entries), dtype=np.int64)
        for block in _blocks(batches):
            vectors = block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, count, width)
            codes = np.frombuffer(b"".join(block.column("code").to_pylist()), dtype=np.uint8).reshape(-1, count)
            for part in range(count):
                np.add.at(sums[part], codes[:, part], vectors[:, part])
                rows[part] += np.bincount(codes[:, part], minlength=entries)
        part, entry = np.nonzero(rows)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part), "entry": pa.array(entry), "rows": pa.array(rows[part, entry]),
                                          **{f"s{k}": pa.array(sums[part, entry, k]) for k in range(width)}})
    return run


def _next_codebooks(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of its parts; unused entries stay."""
    count, entries, width = codebooks.shape
    columns = ["rows", *[f"s{k}" for k in range(width)]]
    sums = coded.select("vector", "code").mapInArrow(_summer(count, width, entries), ", ".join(f"{c} long" for c in ["part", "entry", *columns]))
    moved = codebooks.copy()
    # one row per entry reaches the driver, however many vectors there are
    for row in sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        moved[row.part, row.entry] = [row[f"s{k}"] // row.rows for k in range(width)]
    return moved


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """The table's rows with ``code`` (a byte for each part) and ``error`` (the
    squared distance between a vector and what its code stands for), and the
    codebooks (part x entry x component).

    Components count as floor(256 x).  The codebooks start from the vectors of
    the smallest ids (null last, ties by the vector) and take ``rounds`` steps.
    Rows are left out whose vector is null or holds null or non-finite
    components; input columns called code or error are replaced.  Vectors shorter than the longest, empty ones too, count as
    ending in zeros, as does a length that ``parts`` doesn't divide.
    Components beyond +-2^24 steps count as that.  Repeated rows stay.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(finite)
    longest = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    steps = F.transform(vector_col, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    padded = F.concat(steps, F.array_repeat(F.lit(0), F.lit(length) - F.size(vector_col)))
    # in a struct, as the table may have columns called vector, code or error
    kept = F.struct(*[F.col(f"`{c}`") for c in table.columns if c.lower() not in ("code", "error")])
    rows = usable.select(kept.alias("row"), padded.alias("vector"), F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    first = rows.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if not first:
        return rows.select("row.*", "code", "error"), codebooks
    for _ in range(rounds):
        rows = saved(rows.mapInArrow(_assigner(codebooks), rows.schema), "vector-codes")
        codebooks = _next_codebooks(rows, codebooks)
    coded = saved(rows.mapInArrow(_assigner(codebooks), rows.schema).drop("vector"), "vector-codes")
    return coded.select("row.*", "code", "error"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, with the error summed over each label."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
