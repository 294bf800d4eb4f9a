"""Byte-level BPE for a corpus, with every distinct word encoded once.

The split pattern cuts a text into words that are encoded on their own, and a
corpus repeats most of them.  So the text is cut, each block of documents lists
its distinct words once, and only these lists are shuffled, in parcels by the words'
hash: each distinct word of the corpus is encoded a single time, and its ids
join all blocks that list it.  The documents' word positions stay where they are,
in a table bucketed by block, and turn the block's word ids into texts' ids.
Decoding looks up every id in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.work_tables import new_folder, read_table

#: Cuts texts for the rank files: contractions, letters, digits, signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words after which a task closes a block, and words turned into ids at once.
BLOCK_WORDS, CHUNK_WORDS = 4_000_000, 500_000
#: Texts decoded at once.
DECODED_ROWS = 500
#: Parcels that the distinct words are shuffled in, by their hash; a task holds
#: the words of one at a time.
PARCELS = 8192
PARCEL = pa.struct([("parcel", pa.int32()), ("numbers", pa.binary()), ("sizes", pa.binary()), ("text", pa.binary())])
CODED = pa.struct([("numbers", pa.binary()), ("lengths", pa.binary()), ("ids", pa.binary())])


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, as these compress better."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _gather(pool: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``pool`` one after the other, and where each starts (and the last ends)."""
    until = np.concatenate([[0], np.cumsum(length)])
    return pool[np.repeat(begin - until[:-1], length) + np.arange(until[-1])], until


def _split(block_words: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks: the documents, how many words each has, their words in order as
    numbers, and the distinct words in parcels by their hash."""
    import regex
    words = regex.compile(PATTERN).findall
    numbers: dict[str, int] = {}
    docs, counts, order, size, blocks = [], [], [], 0, 0

    def block() -> pa.RecordBatch:
        used = np.concatenate(order)
        by_use = np.argsort(-np.bincount(used, minlength=len(numbers)), kind="stable")
        rank = np.empty(len(by_use), dtype=np.int32)  # the most frequent word is number 0
        rank[by_use] = np.arange(len(by_use), dtype=np.int32)
        names = np.array(list(numbers), dtype=object)[by_use]
        hashed = hash_array(names, categorize=False) % np.uint64(PARCELS) if len(names) else np.zeros(0, dtype=np.uint64)
        parcels = []
        for inside in np.split(by_hash := np.argsort(hashed, kind="stable"), np.flatnonzero(np.diff(hashed[by_hash])) + 1):
            texts = [w.encode() for w in names[inside]]
            if texts:
                parcels.append({"parcel": int(hashed[inside[0]]), "numbers": _packed(inside), "sizes": _packed(np.array([len(t) for t in texts])), "text": b"".join(texts)})
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + blocks]), pa.array([docs], pa.list_(batch.column(0).type)), pa.array([counts], pa.list_(pa.int32())),
            pa.array([pa.compress(_packed(rank[used]), codec="zstd", asbytes=True)]), pa.array([parcels], pa.list_(PARCEL))], ["block", "docs", "counts", "places", "parcels"])

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = words(text.as_py() or "")
            docs.append(doc)
            counts.append(len(found))
            order.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found)))
            size += len(found)
            if size >= block_words:
                yield block()
                numbers.clear()
                docs, counts, order, size, blocks = [], [], [], 0, blocks + 1
    if docs:
        yield block()


def _encoder(path: str):
    """Encodes the words of all parcels of one hash, each distinct word once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known, of = _encoding(path).encode_ordinary, {}, None
        for batch in batches:
            coded = []
            for row in batch.to_pylist():
                if row["parcel"] != of:
                    known, of = {}, row["parcel"]
                ends = np.cumsum(_unpacked(row["sizes"])).tolist()
                words = [row["text"][start:end] for start, end in zip([0, *ends], ends)]
                for word in words:
                    if word not in known:
                        known[word] = encode(word.decode())
                ids = [known[word] for word in words]
                coded.append({"numbers": row["numbers"], "lengths": _packed(np.array([len(i) for i in ids])), "ids": _packed(np.concatenate(ids))})
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(coded, CODED)], ["block", "coded"])
    return run


def _assemble(chunk_words: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of every document, from its words' places and the words' ids."""
    for batch in batches:
        for k in range(batch.num_rows):
            docs, counts = batch.column("docs")[k].values, batch.column("counts")[k].values.to_numpy()
            coded = batch.column("coded")[k].as_py() or []
            numbers, lengths, pool = (np.concatenate([np.zeros(0, dtype=np.int64), *[_unpacked(c[f]) for c in coded]]) for f in CODED.names)
            begin, length = np.empty_like(numbers), np.empty_like(numbers)
            begin[numbers], length[numbers] = np.cumsum(lengths) - lengths, lengths
            ends = np.cumsum(counts, dtype=np.int64)
            places = pa.decompress(batch.column("places")[k].as_buffer(), 4 * int(ends[-1]), codec="zstd")
            places = np.frombuffer(places, dtype=np.uint8).reshape(4, -1)
            cuts = [0, *(np.flatnonzero(np.diff(ends // chunk_words)) + 1).tolist(), len(docs)]
            for first, last in zip(cuts, cuts[1:]):
                start = ends[first] - counts[first]
                word = _unpacked(places[:, start:ends[last - 1]].tobytes())
                tokens, until = _gather(pool.astype(np.int32), begin[word], length[word])
                offsets = until[np.concatenate([[0], ends[first:last] - start])]
                yield pa.RecordBatch.from_arrays([docs.slice(first, last - first), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens))], ["doc", "ids"])


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     block_words: int = BLOCK_WORDS, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(doc, ids): the token ids of every whole text by the rank file.

    Null and empty texts have no ids.  Rows that repeat, or lack an id, each
    give a row.  Special tokens' strings are ordinary text.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    parcels = "array<struct<parcel:int,numbers:binary,sizes:binary,text:binary>>"
    blocks = own.mapInArrow(partial(_split, block_words), f"block long, docs array<{id_type}>, counts array<int>, places binary, parcels {parcels}")
    name = f"word_blocks_{uuid.uuid4().hex}"
    # bucketed, so that the word places, which make up most of it, are never shuffled
    blocks.write.option("path", new_folder(spark, name)).option("compression", "zstd").bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(name)
    # a block lists a word once, so not even the most frequent word is a hot key
    parcels = spark.table(name).select("block", F.inline("parcels")).repartition("parcel").sortWithinPartitions("parcel")
    coded = parcels.mapInArrow(_encoder(ranks_path), "block long, coded struct<numbers:binary,lengths:binary,ids:binary>")
    by_block = coded.groupBy("block").agg(F.collect_list("coded").alias("coded"))
    return spark.table(name).drop("parcels").join(by_block, "block", "left").drop("block").mapInArrow(partial(_assemble, chunk_words), f"doc {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(ranks_path)
        tokens_by_id = {i: token for token, i in ranks.items()}
        token_bytes = pa.array([tokens_by_id.get(i) for i in range(max(tokens_by_id) + 1)], pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(start, DECODED_ROWS)
                ids = rows.column("ids")
                tokens = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), token_bytes.take(ids.flatten()))
                yield rows.append_column("decoded", pc.binary_join(tokens, b""))
    return encoded.mapInArrow(run, f"{', '.join(f'`{c}` {t}' for c, t in encoded.dtypes)}, decoded binary")


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the bytes they decode to."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks_path), ranks_path)
    return found.select(F.col("doc").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
