"""Chat conversations as training examples: one per assistant turn, with all earlier turns as context.

A turn is written ``[INST]role[/INST]text</s>``. A backslash in front of every
backslash and inside every control string of a text keeps texts from ending or
opening a turn; removing it gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"


def escape_text(text: Column) -> Column:
    for plain in ("\\", OPEN, CLOSE, END):
        text = F.replace(text, F.lit(plain), F.lit("\\\\" if plain == "\\" else plain[0] + "\\" + plain[1:]))
    return text


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Training examples (conv_id, turns, formatted, loss_start, loss_end) of conversations (conv_id, turn, role, text).

    Each assistant turn becomes an example that ends with it; only that reply, the
    characters from ``loss_start`` to ``loss_end``, is trained on. A conversation whose last
    turn is somebody else's also gives one example without a trained part, so no turn is lost.

    Turns are ordered by number, missing numbers first, equal ones by role and text. A null
    text or role is empty. Repeated rows are repeated turns. An empty table gives an empty
    result; other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    head = F.concat(F.lit(OPEN), escape_text(F.col("role")), F.lit(CLOSE))
    turns = turns.select("conv_id", F.struct("turn", "role", "text", head.alias("head"), escape_text(F.col("text")).alias("body")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("own"))
    ends = F.filter(F.sequence(F.lit(1), F.size("own")), lambda i: (F.get("own", i - 1)["role"] == "assistant") | (i == F.size("own")))
    example = grouped.select("conv_id", "own", F.explode(ends).alias("turns")).withColumn("last", F.get("own", F.col("turns") - 1))
    context = F.array_join(F.transform(F.slice("own", F.lit(1), F.col("turns") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    prompt = example.select("conv_id", "turns", F.concat(context, "last.head").alias("prompt"), F.col("last.body").alias("reply"),
                            (F.col("last.role") == "assistant").alias("trained"))
    start = F.length("prompt") + F.when(F.col("trained"), 0).otherwise(F.length("reply"))
    return prompt.select("conv_id", "turns", F.concat("prompt", "reply", F.lit(END)).alias("formatted"), start.alias("loss_start"),
                         (F.length("prompt") + F.length("reply")).alias("loss_end"))


def read_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: (conv_id, turns array<struct<role, text>>, replies, formatted_chars).

    Turns come from the longest example, ``replies`` from the trained part of each, in order.
    """
    loss = unescape_text(F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)"))
    trained = F.col("loss_end") > F.col("loss_start")
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "turns").alias("whole"),
        F.sort_array(F.collect_list(F.when(trained, F.struct("turns", loss.alias("text"))))).alias("replies"),
        F.sum(F.length("formatted").cast("long")).alias("formatted_chars"))
    parts = F.split("whole", END)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    turn = lambda p: F.struct(
        unescape_text(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), CLOSE, 1)).alias("role"),
        unescape_text(F.substr(p, F.position(F.lit(CLOSE), p) + len(CLOSE))).alias("text"))
    return grouped.select("conv_id", F.transform(parts, turn).alias("turns"), F.transform("replies", lambda r: r["text"]).alias("replies"), "formatted_chars")
