"""Conversations as training examples, one per assistant turn.

Every assistant turn is the reply of its own example: all turns before it are
context, which the example holds in full, and only the reply is trainable.
Turns after the last reply make an example that has none, so the last example
of a conversation always holds all its turns.

A turn reads ``### role: text</turn>`` and a line break. Where a text or role
holds what could be taken for such marks, a backslash breaks it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A backslash, a number sign behind another, the slash of an end mark; in roles, also a colon.
TEXT_MARKS = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
ROLE_MARKS = TEXT_MARKS + "|:"
END = "</turn>\n"
TURN = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"


def escaped(text: Column, marks: str = TEXT_MARKS) -> Column:
    return F.regexp_replace(text, marks, r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_chars, whole)``: the examples of all ``turns (conv_id, turn, role, text)``.

    ``example`` counts from 1. Turns are ordered by ``turn`` with null first, equal ones by
    role and text. ``loss_start`` and ``loss_chars`` bound the reply in ``text``, in
    characters; both are null in an example without one. ``whole`` marks the last example of a
    conversation. Null texts and roles read as empty ones. Other columns are ignored.

    The examples of a conversation of ``n`` replies take up to ``n / 2`` times its own length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.select(
        "conv_id", "turn", "role", "text", (role == "assistant").alias("reply"), F.char_length(escaped(text)).alias("chars"),
        F.concat(F.lit("### "), escaped(role, ROLE_MARKS), F.lit(": "), escaped(text), F.lit(END)).alias("formatted"),
    )
    read = turns.select(
        "conv_id", "reply", "chars", F.collect_list("formatted").over(so_far).alias("read"),
        F.count(F.when(F.col("reply"), 1)).over(so_far).alias("replies"), F.lead(F.lit(1)).over(order).isNull().alias("whole"),
    )
    examples = read.where("reply or whole").withColumn("text", F.array_join("read", ""))
    return examples.select(
        "conv_id", F.when(F.col("reply"), F.col("replies")).otherwise(F.col("replies") + 1).alias("example"), "text",
        F.when(F.col("reply"), F.char_length("text") - len(END) - F.col("chars")).alias("loss_start"), F.when(F.col("reply"), F.col("chars")).alias("loss_chars"), "whole",
    )


def example_texts(examples: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_chars)`` of the examples that have a reply to learn."""
    return examples.where("loss_chars is not null").select("conv_id", "example", "text", "loss_start", "loss_chars")


def read_conversations(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of what is trainable, as read back from ``examples``.

    ``turns_sha256`` covers role, line break, text and line break of every turn, and
    ``formatted_chars`` their format, both from the example that holds them all;
    ``loss_sha256`` covers the replies of all examples with nothing between.
    """
    turns = F.filter(F.split("text", END), lambda t: t != "")
    plain = lambda t: F.concat(unescaped(F.regexp_extract(t, TURN, 1)), F.lit("\n"), unescaped(F.regexp_extract(t, TURN, 2)), F.lit("\n"))
    of_whole = lambda value: F.when(F.col("whole"), value)
    trained = F.when(F.col("loss_chars").isNotNull(), unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))).otherwise("")
    read = examples.select(
        "conv_id", "example", trained.alias("trained"), of_whole(F.size(turns)).alias("n_turns"),
        of_whole(F.sha2(F.array_join(F.transform(turns, plain), ""), 256)).alias("turns_sha256"), of_whole(F.char_length("text")).alias("formatted_chars"),
    )
    replies = F.array_sort(F.collect_list(F.struct("example", "trained")))
    return read.groupBy("conv_id").agg(
        F.max("n_turns").cast("bigint").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), F.sum(F.char_length("trained")).alias("loss_chars"),
        F.sha2(F.array_join(replies["trained"], ""), 256).alias("loss_sha256"), F.max("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
