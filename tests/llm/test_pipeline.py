import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.llm.line_templates import drop_recurring_lines
from emberline.llm.near_duplicates import drop_near_duplicates


def test_stages_run_on_odd_rows(spark, data_dir):
    """All stages over the smallest tables; each but the last returns documents."""
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, None, None, None, None), (10**9, "", None, None, 0)], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() <= before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.where("start = 0").count() == docs.count()


@pytest.mark.parametrize("stage, left", [(drop_recurring_lines, 62), (drop_near_duplicates, 60)])
def test_texts_that_nothing_happens_to_are_not_moved(spark, stage, left):
    """Such texts lie together as before, even if the decisions are too many to broadcast."""
    rng = random.Random(3)
    texts = ["\n".join(" ".join(f"w{rng.randrange(10**6):06}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(12)) for _ in range(8))
             for _ in range(60)]
    passage = "this very passage stands in two of all the documents"
    rows = [(i, f"{t}\n{passage}" if i < 2 else t) for i, t in enumerate(texts)] + [(100, texts[50]), (101, texts[51])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("part", F.spark_partition_id()).checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stage(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == left and sum(passage in r.text for r in found) == (1 if left == 62 else 2)
    together = {(r.part, r.now) for r in found if 2 <= r.doc_id < 50}
    assert len(together) == 4 and len({now for _, now in together}) == 4


def test_texts_that_lose_only_frequent_lines_are_not_moved(spark):
    """They are cut where they lie; copies, which stay whole, keep such lines."""
    notice = "this notice stands at the end of each of these documents"
    letters = random.Random(4)
    texts = ["\n".join(" ".join("".join(letters.choices("abcdefghij", k=6)) for _ in range(12)) for _ in range(20)) for _ in range(60)]
    rows = [(i, f"{t}\n{notice}") for i, t in enumerate([*texts, texts[50], texts[50]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("part", F.spark_partition_id()).checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = drop_recurring_lines(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    cut = [r for r in found if r.dropped_lines]
    assert len(found) == 62 and 59 <= len(cut) <= 60
    assert all(r.text == (texts + texts[50:51] * 2)[r.doc_id] and r.dropped_lines == 1 for r in cut)
    assert all(r.text == rows[r.doc_id][1] for r in found if not r.dropped_lines)
    together = {(r.part, r.now) for r in cut}
    assert len(together) == 4 and len({now for _, now in together}) == 4
