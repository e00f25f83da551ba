"""Conversations as training text, with the assistant's words marked for the loss.

A block holds the adjacent turns of one role::

    <|turn|>user<|text|>first message<|next|>second message<|end|>

All marks begin with ``<|``. In roles and texts a backslash is doubled and ``<|``
becomes ``<\\|``, so no text can imitate a mark, and a formatted conversation can be
read back exactly. The result is a list of segments, each with or without loss;
the formatted text is the segments in order. Everything here is a Spark expression,
and its cost grows with a conversation's length, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``text``, and ``segments`` (``text``, ``loss``) that add up to it.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are sorted by ``turn``, nulls first; rows with the same ``turn``
    by role, then text. Repeated rows stay. A null role or text is written as an
    empty one; rows with a null ``conv_id`` form one conversation.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get("turns", j)["role"] == turn["role"], F.lit(False))
        head = F.when(same(i - 1), empty).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
        tail = F.when(same(i + 1), F.lit(NEXT)).otherwise(F.lit(END))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(turn["text"]), turn["role"] == loss_role), part(tail, F.lit(False)))

    parts = sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    blocks = F.filter(F.split(text, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(TURN) + 1, F.length(block)), r"<\|text\|>", 2)
        return F.transform(F.split(F.get(halves, F.lit(1)), r"<\|next\|>"),
                           lambda t: F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """The words that count for the loss, as they were before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, loss and sizes of each, with SHA-256 digests."""
    read = format_conversations(turns).select("conv_id", "text", read_turns(F.col("text")).alias("turns"),
                                              loss_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
