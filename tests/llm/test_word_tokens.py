import os

import pytest

from emberline.llm.word_tokens import PATTERN, decode_documents, encode_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = ["", None, " ", "\n\n  x", "a  b\t\n c \n", "It's we'll 'tis !'s x's", "né é 中文 ไทย \U0001F600\U000105E7", "<|endoftext|>", "\x00 \x1c\x85 \xa0",
       "word " * 30_000, "x" * 50_000, "12345 3.14", "It's", "It's"]


@pytest.fixture(scope="module")
def plain():
    """The library's own encoding, text by text."""
    import base64

    import tiktoken
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in open(RANKS, "rb"))}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@pytest.mark.parametrize("block_words, chunk_words", [(4_000_000, 500_000), (1, 1), (50, 7)])
def test_ids_equal_whole_text_encoding(spark, plain, block_words, chunk_words):
    rows = [(i if i != 3 else None, t, 1, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, ids string").repartition(3)
    found = decode_documents(encode_documents(docs, RANKS, block_words=block_words, chunk_words=chunk_words), RANKS).collect()
    own = lambda doc: -1 if doc is None else doc
    assert sorted((own(r.doc), r.ids, bytes(r.decoded)) for r in found) == sorted((own(i), plain(t or ""), (t or "").encode()) for i, t, *_ in rows)


def test_real_texts_and_no_rows(spark, plain, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = encode_documents(docs, RANKS).collect()
    assert {r.doc: r.ids for r in found} == {i: plain(t) for i, t in texts.items()} and len(found) == len(texts)
    assert decode_documents(encode_documents(docs.where("false"), RANKS), RANKS).collect() == []
