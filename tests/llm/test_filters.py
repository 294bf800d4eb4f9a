import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm.line_templates import drop_recurring_lines
from emberline.llm.quality import BAD, FEATURES, GOOD, NEITHER, badness, estimate_posteriors, fit_scorer, reviewed, train_quality

SCHEMA = "doc_id long, text string, words string, line int"


def own_lines(doc, count=6):
    rng = random.Random(doc)
    return [" ".join("only" if k == 4 else f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for k in range(12)) for _ in range(count)]


def test_recurring_templates_stay_in_one_document(spark):
    notice = "Page 7 of this site was last seen by reader {} on some day"
    rows = []
    for doc in range(20):
        lines = own_lines(doc)
        lines[2:2] = [notice.format(f"name{'xyzuvw'[doc % 6]}{doc}"), "All rights reserved."]
        rows.append((doc, "\n".join(lines), "x", 1))
    rows += [(20, None, "x", 1), (21, "", "x", 1), (22, "Hello.\nHello.\nHello.", "x", 1), (23, "one two three\n" * 5 + "end of it", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert len(found) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    assert sum("last seen by" in found[i].text for i in range(20)) == 1
    assert sum("All rights" in found[i].text for i in range(20)) == 1
    for i in range(20):
        assert [x for x in found[i].text.split("\n") if "only" in x] == own_lines(i)
        assert found[i].dropped_lines == texts[i].count("\n") - found[i].text.count("\n")
    assert all(found[i].text == texts[i] for i in (20, 21, 22, 23))  # within one document nothing recurs


def test_a_variable_field_without_digits(spark):
    names = ["anna", "bert", "carl", "dora", "emil"]
    rows = [(i, "\n".join([*own_lines(i), f"this page was written and checked by {n} for the local library"]), "x", 1) for i, n in enumerate(names)]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum("written and checked" in r.text for r in found) == 1


def test_a_passage_in_two_documents_stays_in_one(spark):
    passage = " ".join(own_lines(99))
    rows = [(i, "\n".join([*own_lines(i, 12), passage]), "x", 1) for i in range(2)]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(passage in r.text for r in found) == 1


@pytest.mark.parametrize("line, fields", [
    ("This article was written by {} for the travel section", ["Anna Berg", "Emil Holm"]),
    ("Posted by {} in the travel section on a sunny day", ["Anna", "Emil"]),
    (" ".join(own_lines(50, 10)) + " {} " + " ".join(own_lines(51, 3)) + " {} or {} in the end", ["some", "other"]),
    ("Posted by {} in travel", ["Anna", "Emil", "Ida"]),
])
def test_several_fields_may_vary(spark, line, fields):
    rows = [(i, "\n".join([*own_lines(i, 30), line.replace("{}", field)]), "x", 1) for i, field in enumerate(fields)]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.dropped_lines for r in found) == [0] + [1] * (len(fields) - 1)
    assert all(own in r.text for r in found for own in own_lines(r.doc_id, 30))


@pytest.mark.parametrize("words, changed", [(12, 1), (20, 2), (60, 6), (150, 8)])
def test_lines_that_agree_in_nine_of_ten_words(spark, words, changed):
    rng = random.Random(words)
    rows = []
    for pair in range(100):
        line = " ".join(own_lines(1000 + pair, 15)).replace("only", "then").split()[:words]
        other = line.copy()
        for k in rng.sample(range(words), changed):
            other[k] = "changed"
        rows += [(2 * pair + k, "\n".join([*own_lines(2 * pair + k, 30), " ".join(x)]), "x", 1) for k, x in enumerate((line, other))]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.dropped_lines for r in found) >= 90
    assert all(own in r.text for r in found for own in own_lines(r.doc_id, 30))


def test_a_document_of_many_lines_and_repeated_rows(spark):
    many = [f"w{'abcdefghij'[k % 10]}{k} ends here" if k % 2 else "}" for k in range(3000)] + ["the same notice stands in every one of these documents"]
    rows = [(1, "\n".join(many), "x", 1)] + [(i, "\n".join([*own_lines(i), many[-1]]), "x", 1) for i in (2, 3, 3)]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and len({r.doc_id for r in found if many[-1] in r.text}) == 1
    assert all(own in r.text for r in found if r.doc_id > 1 for own in own_lines(r.doc_id))


def test_copies_stay_whole(spark):
    rows = [(i, "\n".join(own_lines(3)), "x", 1) for i in range(5)]
    assert {r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {rows[0][1]}
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("line, count", [
    ("本网站的所有内容均受版权保护未经许可不得转载", 2), ("สงวนลิขสิทธิ์ห้ามคัดลอกเนื้อหา", 2), ("Read more", 3), ("Share", 3), ("https://a.example/1", 3)])
def test_short_lines_and_text_without_spaces(spark, line, count):
    rows = [(i, "\n".join([*own_lines(i), line, "}", "", "12"]), "x", 1) for i in range(count)]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(line in r.text for r in found) == 1
    assert all(r.text.endswith("\n}\n\n12") for r in found)


def test_only_copies_of_one_document_stay_whole(spark):
    passage = " ".join(own_lines(99, 5))
    hosts = [(i, " ".join(own_lines(i, 1)) + "\n" + passage, "x", 1) for i in range(4)]
    found = drop_recurring_lines(spark.createDataFrame(hosts, SCHEMA)).collect()
    assert sum(passage in r.text for r in found) == 1
    sources = [own_lines(i, 8) for i in range(10, 14)]
    rows = [(i, "\n".join(lines), "x", 1) for i, lines in enumerate(sources)]
    rows.append((4, "\n".join(line for lines in sources for line in lines[:2]), "x", 1))
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [line for r in found for line in r.text.split("\n") if line]
    assert sorted(kept) == sorted(line for lines in sources for line in lines)


def test_posteriors_follow_the_reliable_labellers():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    votes = np.stack([np.where(truth, np.where(rng.random(20_000) < hit, BAD, NEITHER), np.where(rng.random(20_000) < 0.9, GOOD, NEITHER))
                      for hit in (0.9, 0.7, 0.5)], axis=1)
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    called = estimate_posteriors(patterns, counts)[inverse.ravel()] > 0.5
    assert (called == truth).mean() > 0.97


def test_the_fit_takes_little_memory_next_to_its_features():
    rng = np.random.default_rng(0)
    bad = rng.random(4000) < 0.3
    features = [np.unique(np.append(rng.integers(100, FEATURES, 2000), 7 if b else 8)).astype(np.int32) for b in bad]
    tracemalloc.start()
    weights = fit_scorer(features, bad.astype(float))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights[7] > 0 > weights[8]
    assert most < 60e6


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = reviewed(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    weights = train_quality(docs, labels.where(~held_out))
    called = docs.select("doc_id", (badness(weights, "text") >= 0.5).alias("called")).join(labels.where(held_out), "doc_id")
    caught, bad, wrong, good = called.select(F.sum((F.col("bad") & F.col("called")).cast("int")), F.sum(F.col("bad").cast("int")),
                                             F.sum((~F.col("bad") & F.col("called")).cast("int")), F.sum((~F.col("bad")).cast("int"))).first()
    assert caught >= 0.8 * bad and wrong <= 0.01 * good


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1), (2, "", "x", 1), (2, "", "x", 1), (None, "a b", "x", 1), (3, "word " * 100_000, "x", 1)]])
def test_odd_rows_get_a_score(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = [r[0] for r in docs.select(badness(train_quality(docs), "text")).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
