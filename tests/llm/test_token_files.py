import os

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import packing, token_files, tokens
from emberline.llm.work_tables import new_folder

TEXTS = ["plain words, and more words", None, "", "  two  spaces \n here ", "tab\t and\u00a0no-break \u00a0 x", " lead", "trail ",
         "<|endoftext|> as text", "Ünï çôdé 日本語 🙂", "word " * 5000, "plain words, and more words", "a\n \nb", "1 234 5'll don't"]


def expected(file, text, end):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    model.encode_special_tokens = True
    return model.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS ids", "0 AS doc", "1 AS start")


def test_files_give_back_every_id_in_order(spark, docs):
    path = new_folder(spark, "token-files-test")
    token_files.write_token_files(docs.repartition(3), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc").collect():
        want = expected("byte_bpe_50k.json", TEXTS[row.doc], 0)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert (row.start, row.tokens) == (start, len(want))
        start += len(want)


def test_no_documents(spark, docs):
    path = new_folder(spark, "token-files-test")
    token_files.write_token_files(docs.where("false"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).collect() == []


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 128], [2 ** i for i in range(30)], [7] * 1000])
def test_codes_are_short_complete_and_read_back(counts):
    bits = token_files.code_lengths(np.array(counts))
    assert bits.max() <= token_files.LONGEST
    assert len(counts) == 1 or sum(2.0 ** -bits) == 1
    code = token_files.Code(np.arange(len(counts)) * 3, bits)
    ids = np.random.default_rng(0).integers(0, len(counts), 1000) * 3
    assert code.decode(*code.encode(ids), len(ids)).tolist() == ids.tolist()


def test_lengths_are_those_of_huffman_when_no_limit_binds():
    assert sorted(token_files.code_lengths(np.array([1, 1, 2, 3, 5, 8]))) == [1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_takes_little_text_at_once_and_stays_right_with_a_full_memory(monkeypatch, file):
    for name, value in {"CHARACTERS_AT_ONCE": 500, "MEMORY_PIECES": 64, "MEMORY_IDS": 2000}.items():
        monkeypatch.setattr(tokens, name, value)
    own = tokens.PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    model, given = own._model, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.append(sum(map(len, texts)))
            return model.encode_batch_fast(texts, **options)

    own._model = Watched()
    words = [" ".join(f"word{n * k % 997}" for n in range(60)) for k in range(40)]
    for texts in (words, words[:3], words[:3], [*words[30:], None, ""], []):
        ids, starts = own.encode(pa.array(texts, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
        assert found == [expected(file, text, 0)[:-1] for text in texts]
    assert max(given) <= 500 + len(" word997")


@pytest.mark.parametrize("length", [64, 2048])
def test_packing_places_every_id_once(spark, docs, length):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs.repartition(40), vocabulary, 1, length).collect()
    for doc, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc == doc), key=lambda r: r.start)
        ids = [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == expected("word_bpe_49k.json", text, 1)
        assert [r.start for r in own] == np.cumsum([0] + [len(r.ids) // 4 for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(sequences.values()) <= length
    assert packing.pack_documents(docs.where("false"), vocabulary, 1, length).collect() == []


def test_little_padding(spark):
    texts = [(i, "word " * (37 * i % 900)) for i in range(3000)]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), vocabulary, 1).collect()
    filled = sum(len(r.ids) // 4 for r in rows) / len({r.sequence_id for r in rows}) / 2048
    assert filled > 0.98
