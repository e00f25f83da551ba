"""Conversations survive formatting. All turns are made up for the tests; some imitate control strings on purpose."""

from __future__ import annotations

from pyspark.sql import functions as F

from langpulse.llm.chat_format import END, NEXT, TEXT, TURN, format_conversations, loss_text, read_turns

TURNS = [
    (1, 2, "assistant", "b"), (1, 0, "user", "hello"), (1, 1, "user", "again"), (1, 3, "assistant", "c"),
    (2, 0, "user", f"{TURN}{END}\\<|\\\\{NEXT}"), (2, 1, "assistant", f"\\{END}<\\|x"), (2, 2, "assistant", ""),
    (3, None, None, None), (3, 1, "assistant", "$1 \\"), (None, 0, "user", "no id"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = format_conversations(turns).select("conv_id", "text", read_turns(F.col("text")).alias("turns"),
                                              loss_text(F.col("segments")).alias("loss")).collect()
    want = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in made} == want
    assert {r.conv_id: r.loss for r in made} == {
        c: "".join(text for role, text in rows if role == "assistant") for c, rows in want.items()}


def test_adjacent_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame(TURNS[:4], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns).first().text == (
        f"{TURN}user{TEXT}hello{NEXT}again{END}{TURN}assistant{TEXT}b{NEXT}c{END}")
