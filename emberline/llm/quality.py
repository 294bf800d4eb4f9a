"""Quality classifier from weak labels.

Several rough labellers look at every document and call it good, bad or
neither.  Expectation-maximisation over the counts of their joint votes
estimates how reliable each is, without knowing the truth; the resulting
posteriors are the labels that a linear scorer over hashed words learns from.
The scorer alone then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.words import slices
from emberline.llm.work_tables import read_table, saved

#: Documents that the scorer learns from at most, by a hash of their ids.
TRAINING_DOCUMENTS = 10_000
#: Hashed features; the scorer weighs at most so many of them, each of which
#: must tell the classes apart by so many standard errors.
FEATURES, WEIGHED, LEAST_ERRORS = 1 << 18, 1024, 4.0
#: Documents that a step of the fit handles at once.
FIT_ROWS = 1000

#: Labellers of the text: each measures a share of the words and calls the
#: document good up to the first bound, bad from the second on.
LABELLERS = {
    "symbols": (0.02, 0.15),      # words with signs that prose hardly uses
    "capitals": (0.05, 0.25),     # words of two letters or more in capitals only
    "repetition": (0.03, 0.15),   # words equal to the word before
}
#: Letters of the word beginnings that serve as features next to whole words:
#: rough stems, so that an inflected word counts like its other forms.
STEMS = (4, 6)

#: Share of good documents that a labeller may call bad.  Without this bound
#: the estimate can settle on one kind of bad document and call the rest good.
FALSE_ALARMS = 0.001

GOOD, NEITHER, BAD = 0, 1, 2
_PUNCTUATION = ".,;:!?\"'()*$%&#|"


def _measure(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Votes (texts x labellers) and each text's distinct hashed features:
    words, their beginnings, and the votes themselves."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
    plain = pc.utf8_lower(pc.ascii_trim(words, characters=_PUNCTUATION))
    of = lambda x: x.to_numpy(zero_copy_only=False)
    shares = np.stack([
        of(pc.match_substring_regex(words, r"[*$%&#|<>{}~^\\]|!!"))[codes],
        of(pc.and_(pc.equal(words, pc.utf8_upper(words)), pc.match_substring_regex(words, r"\p{L}{2}")))[codes],
        np.concatenate([[False], codes[1:] == codes[:-1]]) if len(codes) else np.zeros(0, dtype=bool),
    ]).astype(np.float64) if len(codes) else np.zeros((len(LABELLERS), 0))
    sums = np.concatenate([np.zeros((len(LABELLERS), 1)), np.cumsum(shares, axis=1)], axis=1)
    shares = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    low, high = (np.array(b)[:, None] for b in zip(*LABELLERS.values()))
    votes = np.where(shares >= high, BAD, np.where(shares <= low, GOOD, NEITHER)).T

    reserved = 3 * len(LABELLERS)
    forms = {"words themselves": plain, **{f"beginnings of {n:02}": pc.utf8_slice_codeunits(plain, 0, n) for n in STEMS}}
    hashed = [reserved + hash_array(of(form), hash_key=key, categorize=False) % np.uint64(FEATURES - reserved)
              for key, form in forms.items()] if len(words) else []
    own = votes + 3 * np.arange(len(LABELLERS))
    features = []
    for k, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        distinct = np.unique(codes[start:end])
        features.append(np.unique(np.concatenate([own[k], *(h[distinct] for h in hashed)]).astype(np.int32)))
    return votes, features


def _voting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, votes, features): features only where the row is for training."""
    for batch in batches:
        for piece in slices(batch, "text"):
            votes, features = _measure(piece.column("text"))
            training = piece.column("training").to_pylist()
            yield pa.RecordBatch.from_arrays([
                piece.column("doc"), pa.array(votes @ 3 ** np.arange(len(LABELLERS)), pa.int64()),
                pa.array([f if t else None for f, t in zip(features, training)], pa.list_(pa.int32()))], ["doc", "votes", "features"])


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """P(bad) of each vote pattern (patterns x labellers, values GOOD, NEITHER,
    BAD), from how often the patterns occur, by expectation-maximisation over
    the labellers' rates in both classes."""
    bad = np.where((votes == BAD).any(axis=1), 0.99, 0.01)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for own, sign in ((bad, 1), (1 - bad, -1)):
            weight = own * counts
            odds += sign * np.log(weight.sum() + 1)
            for k in range(votes.shape[1]):
                rate = np.bincount(votes[:, k], weights=weight, minlength=3) + 0.1
                rate /= rate.sum()
                if sign < 0:
                    rate[BAD] = min(rate[BAD], FALSE_ALARMS)
                odds += sign * np.log(rate)[votes[:, k]]
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad


def fit_scorer(features: list[np.ndarray], bad: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer (the last entry is the constant): the most
    telling features are picked by their counts in both classes, then weighed
    together by Newton steps with a ridge penalty.  A document counts by how
    sure its label is (one minus its entropy in bits, squared).

    Documents are gone through one by one or in blocks, so next to the features
    themselves this takes some tens of MB."""
    sure = np.clip(bad, 1e-9, 1 - 1e-9)
    trust = (1 + sure * np.log2(sure) + (1 - sure) * np.log2(1 - sure)) ** 2
    shares = (bad * trust, (1 - bad) * trust)
    seen = np.zeros((2, FEATURES))
    for k, own in enumerate(features):
        for of_class, share in zip(seen, shares):
            of_class[own] += share[k]
    sizes = [max(share.sum(), 1.0) for share in shares]
    common = np.clip((seen[0] + seen[1] + 1) / (sum(sizes) + 2), 0, 1 - 1e-9)
    errors = np.abs(seen[0] / sizes[0] - seen[1] / sizes[1]) / np.sqrt(common * (1 - common) * (1 / sizes[0] + 1 / sizes[1]))
    picked = np.argsort(-errors, kind="stable")[:WEIGHED]
    picked = picked[errors[picked] >= LEAST_ERRORS]
    column = np.full(FEATURES, -1)
    column[picked] = np.arange(len(picked))
    table = np.zeros((len(features), len(picked) + 1), dtype=np.uint8)
    table[:, -1] = 1
    for row, own in zip(table, features):
        at = column[own]
        row[at[at >= 0]] = 1
    own = np.zeros(len(picked) + 1)
    for _ in range(15):
        slope, bend = own.copy(), np.eye(len(own))
        for start in range(0, len(table), FIT_ROWS):
            block = slice(start, start + FIT_ROWS)
            rows = table[block].astype(np.float64)
            chance = 1 / (1 + np.exp(-np.clip(rows @ own, -30, 30)))
            slope += rows.T @ (trust[block] * (chance - bad[block]))
            bend += (rows * (trust[block] * chance * (1 - chance))[:, None]).T @ rows
        own -= np.linalg.solve(bend, slope)
    weights = np.zeros(FEATURES + 1, dtype=np.float32)
    weights[np.append(picked, FEATURES)] = own
    return weights


def train_quality(docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Learn the scorer's weights from a corpus.

    ``reviews`` (id, bad) are judgements of some documents, taken as one more
    labeller, whose reliability is estimated like any other's.  All documents
    vote; the scorer learns from TRAINING_DOCUMENTS of them at most.  If
    reviews call some of these good and some bad, it learns from the reviewed
    ones alone: in the others, nothing but the reviews could tell abuse.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    candidates = rows.select("doc", F.lit(1).alias("turn"))
    if reviews is not None:
        candidates = candidates.union(reviews.select(reviews.columns[0], F.lit(0)))
    chosen = (candidates.groupBy("doc").agg(F.min("turn").alias("turn")).orderBy("turn", F.xxhash64("doc"))
              .limit(TRAINING_DOCUMENTS).select("doc", F.lit(True).alias("chosen")))
    rows = rows.join(F.broadcast(chosen), "doc", "left").withColumn("training", F.coalesce("chosen", F.lit(False))).drop("chosen")
    voted = saved(rows.mapInArrow(
        _voting, f"doc {rows.schema['doc'].dataType.simpleString()}, votes long, features array<int>"), "votes")
    last = 3 ** len(LABELLERS)
    if reviews is None:
        voted = voted.withColumn("votes", F.col("votes") + NEITHER * last)
    else:
        doc, bad = (F.col(c) for c in reviews.columns)
        each = reviews.groupBy(doc.alias("doc")).agg(F.max(bad.cast("int")).alias("bad"))
        said = F.when(F.col("bad") == 1, BAD).when(F.col("bad") == 0, GOOD).otherwise(NEITHER)
        voted = voted.join(each, "doc", "left").withColumn("votes", F.col("votes") + said * last).drop("bad")
    patterns = voted.groupBy("votes").count().orderBy("votes").toPandas()
    if patterns.empty:
        return np.zeros(FEATURES + 1, dtype=np.float32)
    keys = patterns["votes"].to_numpy()
    bad = estimate_posteriors(keys[:, None] // 3 ** np.arange(len(LABELLERS) + 1) % 3, patterns["count"].to_numpy())
    sample = voted.where("features IS NOT NULL").select("doc", "votes", "features").orderBy("doc").limit(2 * TRAINING_DOCUMENTS).toArrow()
    votes = sample["votes"].to_numpy()
    said = votes // last
    taken = said != NEITHER if {GOOD, BAD} <= set(said.tolist()) else np.ones(len(said), dtype=bool)
    features = [f.values.to_numpy() for f, take in zip(sample["features"], taken) if take]
    return fit_scorer(features, bad[np.searchsorted(keys, votes[taken])])


def badness(weights: np.ndarray, text: str | Column) -> Column:
    """P(bad) of a text under the scorer.  Null and empty texts are scored by
    their votes alone."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for piece in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found += [weights[f].sum() + weights[-1] for f in _measure(piece.column("text"))[1]]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(found, dtype=np.float64), -30, 30))))
    return score(text)


def reviewed(labels: DataFrame) -> DataFrame:
    """(doc_id, bad) from labels of quality and toxicity."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be junk or abusive, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    weights = train_quality(docs, reviewed(read_table(spark, folder, "labels")))
    return docs.select("doc_id", badness(weights, "text").alias("badness")).withColumn("kept", F.col("badness") < 0.5)
