"""Dropping recurring lines by a tree of line templates.

As log parsers do, the tree sorts lines by their number of words and then by
leading words; words with digits always count as variable.  Its depth is fixed:
LEADING words, whatever the line's length.  Each leaf keeps its first line as
template, and a line follows the template if it agrees with it in a given share
of all words, so the other words may vary.

A field among the leading words would lead a line to another leaf.  So every
line stands in the tree three times, by the leading words of each third of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.work_tables import held, read_table, saved
from emberline.operators.joins import mark_listed

#: Characters of scripts that put no space between words (Thai to Lao, Burmese,
#: Khmer, Japanese and Chinese); each counts as a word.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
#: Leading words that the tree branches by, in each third of a line.
LEADING = 4
#: The share of words in which a line agrees with its template.
AGREEING = 0.6
#: Two documents are copies if they have equal lines for this share of either text.
COPY_SHARE = 0.95
#: By default, lines from so many words on recur as soon as they stand in two documents.
PASSAGE_WORDS = 8
#: So many of the most frequent recurring lines are known to all tasks.
FREQUENT = 5000


def _leaves(words: Column) -> Column:
    """Hashes of a line as a whole, which comes first, and of its three leaves."""
    size = F.size(words)
    starts = [F.floor(size * k / 3).cast("int") for k in range(4)]
    thirds = [F.xxhash64(size, F.lit(k), F.slice(words, starts[k] + 1, F.least(F.lit(LEADING), starts[k + 1] - starts[k]))) for k in range(3)]
    whole = F.xxhash64(size, F.lit(-1), words)
    return F.when(size >= 4, F.array(whole, *thirds)).otherwise(F.array(whole))


def _place_bits(total: Column) -> Column:
    """How many bits the place of any line may need in a text of this length."""
    return F.ceil(F.log2(total + 2.0)).cast("int")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, total, chars, same, line, size, sketch, leaves): a row for every
    line, with its document's length, a hash of its text and a byte for each of
    its words."""
    lines = docs.select(F.xxhash64("doc", "text").alias("doc"), F.length("text").alias("total"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    # A line's number is its document's hash with as many of the last bits
    # replaced by its place as the text's length may need: the first line of a
    # template is that of the lowest document, then place.
    lines = lines.withColumn("bits", _place_bits(F.col("total")))
    line = F.expr("shiftleft(shiftright(doc, bits), bits) + place").alias("line")
    # only text with more bytes than characters can hold such scripts
    spaced = F.when(F.octet_length("text") > F.length("text"), F.regexp_replace("text", UNSPACED, " $1 ")).otherwise(F.col("text"))
    lines = lines.select("doc", "total", line, F.length("text").alias("chars"), F.xxhash64("text").alias("same"), spaced.alias("text"))
    # anchored at the start of a word, so that words without digits are read once
    masked = F.when(F.col("text").rlike("[0-9]"), F.regexp_replace("text", r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "#")).otherwise(F.col("text"))
    lines = lines.withColumn("masked", masked)
    # a line of nothing but variable words is only like its equals
    read = F.when(F.col("masked").rlike(r"\p{L}"), F.col("masked")).when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    lines = lines.select("doc", "total", "line", "chars", "same", F.split(F.trim(read), r"\s+").alias("words"))
    sketch = F.transform("words", lambda word: F.shiftright(F.xxhash64(word), 56).cast("byte"))
    return lines.select("doc", "total", "chars", "same", "line", F.size("words").alias("size"), sketch.alias("sketch"),
                        F.when(F.col("words").isNotNull(), _leaves(F.col("words"))).alias("leaves"))


def _recurring_lines(lines: DataFrame, min_lines: int, passage_words: int) -> DataFrame:
    """(doc, total, place, chars, same, source): lines that follow the template of an
    earlier line, and the document of that line if it is one of about the same
    length and has the line word for word."""
    leaves = lines.select("doc", "line", (F.col("size") >= passage_words).cast("int").alias("passage"), F.posexplode("leaves").alias("part", "leaf"))
    recurring = leaves.groupBy("leaf").agg(
        F.count("*").alias("lines"), F.min("line").alias("first"), F.min("doc").alias("least"), F.max("doc").alias("last"), F.max("passage").alias("passage")).where(
        ((F.col("lines") >= min_lines) | (F.col("passage") == 1)) & (F.col("least") != F.col("last"))).select("leaf", "first")
    # a line that equals an earlier one needs no other to compare with
    later = leaves.select("line", "part", "leaf").join(recurring, "leaf").where("line != first").groupBy("line").agg(
        F.min(F.when(F.col("part") == 0, F.col("first"))).alias("equal"), F.collect_set("first").alias("firsts"))
    pairs = later.select("line", F.explode(F.when(F.col("equal").isNotNull(), F.array("equal")).otherwise(F.col("firsts"))).alias("first"))
    # A line and the one it follows are read with the same columns, so that a
    # single shuffle of all lines serves both joins.
    read = lines.select("line", "doc", "total", "chars", "same", "sketch")
    both = pairs.alias("pair").join(read.alias("own"), F.col("pair.line") == F.col("own.line")).join(
        read.alias("first"), F.col("pair.first") == F.col("first.line"))
    agreeing = F.size(F.filter(F.zip_with("own.sketch", "first.sketch", lambda a, b: a == b), lambda equal: equal))
    alike = F.least("own.total", "first.total") >= F.greatest("own.total", "first.total") * COPY_SHARE
    equal = (F.col("own.same") == F.col("first.same")) & (F.col("own.chars") == F.col("first.chars"))
    found = both.where(agreeing >= F.size("own.sketch") * AGREEING).select(
        "own.doc", "own.line", "own.total", "own.chars", "own.same", F.when(equal & alike, F.col("first.doc")).alias("source"))
    place = F.expr("line - shiftleft(shiftright(line, bits), bits)").cast("int").alias("place")
    return found.withColumn("bits", _place_bits(F.col("total"))).select("doc", place, "total", "chars", "same", "source").groupBy("doc", "place").agg(
        F.first("total").alias("total"), F.first("chars").alias("chars"), F.first("same").alias("same"), F.max("source").alias("source"))


def _exceptions(lines: DataFrame, dropped: DataFrame, frequent: str) -> DataFrame:
    """(_of, _places): documents that don't lose just their ``frequent`` lines,
    all of them and no others, with the places of those they lose.  Most texts
    lose nothing but notices that stand everywhere, so these are few."""
    known = lines.where(f"same IN ({frequent})").groupBy("doc").agg(F.count("*").alias("known"))
    both = dropped.join(known, F.col("_of") == F.col("doc"), "full")
    places = F.coalesce(F.transform("_lines", lambda line: line.place), F.array().cast("array<int>"))
    lost = F.expr(f"size(filter(_lines, line -> line.same IN ({frequent})))")
    regular = F.coalesce((F.size("_lines") == lost) & (F.col("known") == lost), F.lit(False))
    return both.where(~regular).select(F.coalesce("_of", "doc").alias("_of"), places.alias("_places"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3,
                         passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Take lines whose template recurs across documents out of all texts but one.

    A template recurs if it stands in two documents or more; one of fewer than
    ``passage_words`` words also needs ``min_lines`` lines.  Its first
    line stays, unless that line follows another template in turn; so a few
    lines go that are less like any line that stays than AGREEING asks for.
    Returns the input's columns, with the shortened text, and
    ``dropped_lines``.  A document that shares nearly all its lines with one
    other of about its length is a copy; it stays whole, for near-duplicate
    removal to decide on.  Any other document loses all its recurring lines,
    even if no text is left.

    Null, empty and one-line texts are treated alike; lines without a
    letter, such as breaks and brackets, always stay.  Rows that repeat an id and a text count as one document.
    """
    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    with held(_lines(own), "lines") as lines:
        later = _recurring_lines(lines, min_lines, passage_words)
        by_source = later.groupBy("doc", "source").agg(
            F.first("total").alias("total"), F.collect_list(F.struct("place", "same")).alias("lines"), F.sum(F.col("chars") + 1).alias("chars"))
        by_doc = by_source.groupBy(F.col("doc").alias("_of")).agg(
            F.first("total").alias("total"), F.flatten(F.collect_list("lines")).alias("_lines"),
            F.max(F.when(F.col("source").isNotNull(), F.col("chars"))).alias("copied"))
        copy = F.coalesce(F.col("copied") >= F.col("total") * COPY_SHARE, F.lit(False))
        with held(by_doc.where(~copy).select("_of", "_lines"), "dropped-lines") as dropped:
            counts = dropped.select(F.explode("_lines.same").alias("same")).groupBy("same").count()
            most = counts.where("count > 1").orderBy(F.desc("count"), "same").limit(FREQUENT).collect()
            # as SQL text, which is parsed at once; 0 is a hash like any other
            frequent = ", ".join(f"{row.same}L" for row in most) or "0L"
            exceptions = saved(_exceptions(lines, dropped, frequent), "exceptions")
    # only the exceptions' texts are moved for the join
    marked = mark_listed(docs.withColumn("_doc", F.xxhash64(id_col, text_col)), "_doc", exceptions.select("_of"))
    found = marked.where("_listed").join(exceptions, F.col("_doc") == F.col("_of"), "left")
    whole = marked.where("NOT _listed").withColumn("_places", F.lit(None).cast("array<int>"))
    texts = whole.select(*docs.columns, "_places").union(found.select(*docs.columns, "_places"))
    texts = texts.withColumn("_all", F.split(text_col, "\n"))
    kept = F.when(F.col("_places").isNull(), F.expr(f"filter(_all, line -> xxhash64(line) NOT IN ({frequent}))")).otherwise(
        F.filter("_all", lambda line, i: ~F.array_contains("_places", i)))
    texts = texts.withColumn("_kept", kept).withColumn("dropped_lines", F.coalesce(F.size("_all") - F.size("_kept"), F.lit(0)))
    return texts.withColumn(text_col, F.when(F.col("dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text_col))).select(
        *docs.columns, "dropped_lines")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' texts without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")
