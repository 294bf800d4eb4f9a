"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context, and only its reply is trained on.  Each example holds its whole
context, so the examples of a conversation grow with the square of its turns.

Template: ``[INST]role`` + line break + ``text [/INST]`` for every turn but the
assistant's, which is ``text </s>``.  A mark inside a text gets a backslash in
front.  Marks of the template stand after a space, a bracket or nothing, never
after a backslash, so taking one backslash off restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING, CLOSING, END = "[INST]", " [/INST]", " </s>"
_MARKS = r"(\[/?INST\]|</s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKS, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _MARKS, "$1")


def reply_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per assistant turn: (conv, example, text, context_chars, reply_chars, last).

    ``example`` counts from 0; ``text`` is all of the conversation up to and
    with the reply and END.  The loss mask is the escaped reply alone: the
    ``reply_chars`` characters after the first ``context_chars``.  ``last``
    marks the conversation's last row.  Turns after the last reply make a row
    with null ``reply_chars``, so no turn is lost.  Turns are ordered by number
    (null first), then role and text; a repeated row is a turn of its own.
    Null roles and texts count as empty; rows without a conversation id form
    one conversation.
    """
    role, text = F.coalesce(role_col, F.lit("")), escape(F.coalesce(text_col, F.lit("")))
    own = F.col("role") == "assistant"
    asked = F.concat(F.lit(OPENING), F.url_encode("role"), F.lit("\n"), "text", F.lit(CLOSING))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).select(
        "conv", "turn", "role", "text", own.alias("own"), F.when(own, F.concat("text", F.lit(END))).otherwise(asked).alias("piece"))
    # where each turn ends in the formatted conversation
    placed = placed.select("conv", "own", "piece", F.row_number().over(order).alias("place"),
                           F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("end"))
    ends = F.struct("place", "end", F.when(F.col("own"), F.length("piece") - len(END)).alias("reply_chars"))
    whole = placed.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("own"), ends))).alias("replies"), F.max(ends).alias("final"))
    rows = F.when(F.col("final.reply_chars").isNull(), F.concat("replies", F.array("final"))).otherwise(F.col("replies"))
    joined = F.array_join(F.transform("pieces", lambda p: p["piece"]), "")
    found = whole.select("conv", joined.alias("formatted"), F.col("final.end").alias("length"), F.posexplode(rows).alias("example", "at"))
    before = F.col("at.end") - F.coalesce(F.col("at.reply_chars") + len(END), F.lit(0))
    return found.select("conv", "example", F.substring("formatted", F.lit(1), F.col("at.end")).alias("text"),
                        before.alias("context_chars"), F.col("at.reply_chars").alias("reply_chars"),
                        (F.col("at.end") == F.col("length")).alias("last"))


def formatted_conversations(examples: DataFrame) -> DataFrame:
    """(conv, formatted, replies): whole conversations, which their last
    examples hold, with the escaped replies in order as the masks give them."""
    reply = F.substring("text", F.col("context_chars") + 1, F.col("reply_chars"))
    parts = examples.select("conv", "example", reply.alias("reply"), F.when(F.col("last"), F.col("text")).alias("formatted"))
    rows = F.array_sort(F.collect_list(F.struct("example", "reply", "formatted")))
    return parts.groupBy("conv").agg(rows.alias("rows")).select(
        "conv", F.element_at("rows", -1)["formatted"].alias("formatted"),
        F.filter(F.transform("rows", lambda r: r["reply"]), lambda r: r.isNotNull()).alias("replies"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were given."""
    pieces = F.filter(F.split(formatted, r"(?<= \[/INST\]| </s>)"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        asked = piece.startswith(OPENING)
        line = F.instr(piece, "\n")
        return F.struct(
            F.when(asked, F.url_decode(F.substring(piece, len(OPENING) + 1, line - len(OPENING) - 1))).otherwise("assistant").alias("role"),
            unescape(F.when(asked, F.substring(piece, line + 1, F.length(piece) - line - len(CLOSING)))
                     .otherwise(F.substring(piece, F.lit(1), F.length(piece) - len(END)))).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text gives back:
    its turns, and the text that the replies train on."""
    whole = formatted_conversations(reply_examples(turns)).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("replies", unescape), "")
    return whole.select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
