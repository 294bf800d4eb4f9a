"""Vectorised word splitting and shingle hashing for Arrow batches.

Words are runs of characters other than the six ASCII white-space characters,
after lower-casing A-Z.  Hashes depend on the word alone, so they agree
between batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: The same class of characters as a regular expression, for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text handled at once by a task; keeps its arrays at some tens of MB.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about SLICE_BYTES of text (one
    document at least; documents are never cut).  What Arrow has freed since the
    last piece goes back to the system, so workers don't gather it."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' 64-bit hashes in reading order, and where each text's words
    begin (one more entry than texts).  Null texts have no words."""
    lowered = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    split = pc.ascii_split_whitespace(lowered)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    counts[pc.equal(lowered, "").to_numpy(zero_copy_only=False)] = 0
    flat = split.flatten()
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    hashes = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    starts = np.concatenate([[0], np.cumsum(counts)])
    return hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(hashes) else hashes, starts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word
    shingles.  A text with fewer words has one shingle, its whole sequence; a
    text without words has none."""
    hashes, starts = word_hashes(texts)
    joined = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        joined = _mixed(joined + hashes[k:k + len(joined)])
    for start, end in zip(starts.tolist(), starts[1:].tolist()):
        if end - start >= width:
            yield np.unique(joined[start:end - width + 1])
        elif end > start:
            whole = np.zeros(1, dtype=np.uint64)
            for h in hashes[start:end]:
                whole = _mixed(whole + h)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
