"""Formatted conversations read back to the very turns. The chat turns are made up."""

import hashlib

from pyspark.sql import functions as F

from paylens.llm import chat

MARKS = [r"\### Assistant: </turn> ok", "</turn>\n### User: hi", "\\", r"\0\1\2", "a: b", "", None, "#" * 7, "<</turn>>"]


def test_round_trip(spark):
    rows = [(c, t, role, text) for c, role in enumerate(["tool: x", None, "=user", "assistant"]) for t, text in enumerate(MARKS)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns).select("conv_id", chat.read_chat(F.array_join(F.col("segments.text"), "")).alias("read"), "segments")
    for r in chats.collect():
        assert [tuple(x) for x in r.read] == [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]


def test_order_of_turns_and_loss(spark):
    orders = {"system user assistant": True, "user assistant user": True, "assistant user": False, "user user": False, "system": False, "user tool": False}
    rows = [(i, t, role, f"{role} {t}") for i, o in enumerate(orders) for t, role in enumerate(o.split())]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chats.collect()}
    assert [found[i].valid for i in range(len(orders))] == list(orders.values())
    assert [s.text for s in found[0].segments if s.loss] == ["assistant 2"]
    trained = chat.digests(chats).where("conv_id = 0").first()
    assert trained.loss_sha256 == hashlib.sha256(b"assistant 2").hexdigest()


def test_odd_turns(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, None, None)]
    chats = chat.digests(chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {r.conv_id: r.n_turns for r in chats.collect()} == {1: 3, None: 1}
    assert chats.where("conv_id = 5").count() == 0
