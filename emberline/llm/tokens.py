"""Token ids of whole texts, with a memory of words already encoded.

Running a sub-word tokenizer over a corpus spends nearly all of its time on
words it has seen before.  The pre-tokenizers of the byte-level and word-end
vocabularies used here never join text across a space that stands before a
word, so a text's ids are those of its space-led pieces, one after the other.
Each Python worker keeps the ids of the pieces it has met, in flat arrays, and
asks the tokenizer for new ones only.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: Pieces, and ids of all of them, that a worker remembers before it starts
#: afresh (16 bytes a piece and 4 an id).
MEMORY_PIECES, MEMORY_IDS = 2_000_000, 10_000_000
#: Characters that the tokenizer gets at once.  Next to the ids it returns each
#: token's text, place and masks, which take many times the ids' room.
CHARACTERS_AT_ONCE = 100_000

# A space followed by more white space, or last in its text, belongs to a run
# whose ids depend on what surrounds it; such texts are encoded whole.
_RUNS = r" ([\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"

_tokenizers: dict[str, PieceTokenizer] = {}


def tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer for a vocabulary file, read once."""
    if path not in _tokenizers:
        _tokenizers[path] = PieceTokenizer(path)
    return _tokenizers[path]


class PieceTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_file(path)
        self._model.encode_special_tokens = True  # their strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)
        self._begin, self._length = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _direct(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        ids, lengths = [np.zeros(0, dtype=np.uint32)], []
        group = np.cumsum([len(t) for t in texts], dtype=np.int64) // CHARACTERS_AT_ONCE
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
        for start, end in zip(cuts, cuts[1:]):
            found = [e.ids for e in self._model.encode_batch_fast(texts[start:end], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
        return np.concatenate(ids), np.array(lengths, dtype=np.int64)

    def _learn(self, keys: np.ndarray, pieces: np.ndarray) -> None:
        if len(self._keys) + len(keys) > MEMORY_PIECES or len(self._ids) > MEMORY_IDS:
            self._forget()
        known = np.zeros(len(keys), dtype=bool)
        if len(self._keys):
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = self._keys[at] == keys
        ids, length = self._direct([" " + p for p in pieces[~known]])
        if len(length):
            new = keys[~known]
            order = np.argsort(new, kind="stable")
            at = np.searchsorted(self._keys, new[order])
            begin = len(self._ids) + np.cumsum(length) - length
            self._keys = np.insert(self._keys, at, new[order])
            self._begin = np.insert(self._begin, at, begin[order])
            self._length = np.insert(self._length, at, length[order])
            self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty) one after the other, and where
        each text's ids begin (one more entry than texts)."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _RUNS).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        count = np.ones(len(texts), dtype=np.int64)
        count[~whole] = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        first = np.cumsum(count) - count
        flat = split.flatten()
        leading = np.zeros(len(flat), dtype=bool)
        leading[np.cumsum(count[~whole]) - count[~whole]] = True

        opening = np.empty(len(texts), dtype=object)
        opening[whole] = texts.filter(pa.array(whole)).to_pylist()
        opening[~whole] = flat.filter(pa.array(leading)).to_pylist()
        opened, opened_length = self._direct(opening.tolist())

        coded = flat.filter(pa.array(~leading)).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False)
        keys = hash_array(pieces, categorize=False) if len(pieces) else np.zeros(0, dtype=np.uint64)
        self._learn(keys, pieces)
        at = np.searchsorted(self._keys, keys)[coded.indices.to_numpy(zero_copy_only=False)] if len(keys) else []

        begin, length = np.empty(count.sum(), dtype=np.int64), np.empty(count.sum(), dtype=np.int64)
        inner = np.ones(len(begin), dtype=bool)
        inner[first] = False
        begin[inner], length[inner] = self._begin[at], self._length[at]
        length[first] = opened_length
        begin[first] = len(self._ids) + np.cumsum(length[first]) - length[first]
        pool = np.concatenate([self._ids, opened])
        ends = np.cumsum(length)
        ids = pool[np.repeat(begin - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[np.concatenate([first, [len(begin)]])]
