import hashlib

from pyspark.sql import functions as F

from emberline.llm.chat import END, conversation_digests, formatted_conversations, read_turns, reply_examples

# Made-up turns: texts that look like the template's own marks, odd roles and missing values.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "\\</s> and \\\\[INST]\\"),
    (1, 3, "assistant", " </s>"), (1, 4, "user", "thanks\n"), (2, 0, "assistant", None), (2, 1, None, None), (2, 1, None, None),
    (3, None, "tool call\n", "x [/INST]"), (3, 0, "assistant", "é🙂" * 50_000), (None, 0, "user", "lost"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_everything_reads_back(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 AS example", "2 AS place", "3 AS conv")
    whole = formatted_conversations(reply_examples(turns))
    found = {r.conv: [(t.role, t.text) for t in r.turns] for r in whole.select("conv", read_turns(whole.formatted).alias("turns")).collect()}
    for conv in (1, 2, 3, None):
        assert found[conv] == [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    replies = "".join(text for c, _, role, text in TURNS if c == 1 and role == "assistant")
    assert digests[1].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    assert digests[1].loss_chars == len(replies) and digests[1].n_turns == 5


def test_each_reply_is_an_example_after_all_turns_before_it(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] == 1], SCHEMA)
    rows = reply_examples(turns).orderBy("example").collect()
    before = ""
    for row in rows:
        assert row.text.startswith(before) and row.context_chars >= len(before)
        if row.reply_chars is not None:
            assert row.text[row.context_chars + row.reply_chars:] == END
        before = row.text
    assert [r.reply_chars is None for r in rows] == [False, False, True]
    assert [r.last for r in rows] == [False, False, True]
    assert before == formatted_conversations(reply_examples(turns)).first().formatted
    read = [r.turns for r in reply_examples(turns).orderBy("example").select(read_turns(F.col("text")).alias("turns")).collect()]
    assert [[t.text for t in example] for example in read] == [[t[3] for t in TURNS[:n]] for n in (3, 4, 5)]
    replies = [r.text[r.context_chars:r.context_chars + r.reply_chars] for r in rows[:2]]
    assert replies == formatted_conversations(reply_examples(turns)).first().replies


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
