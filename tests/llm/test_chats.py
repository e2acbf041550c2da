"""Conversations rebuilt from event logs. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from revwise.llm.chats import CONTROL, chat_digests, chat_turns, escaped, final_messages, format_chats, unescaped

SCHEMA = "conv_id long, seq long, message string, role string, kind string, text string, event string"


def folded(rows):
    """Messages by applying one event after the other."""
    found = {}
    for conv_id, seq, message, role, kind, text, _ in sorted(rows, key=lambda r: r[1]):
        old = found.setdefault(conv_id, {}).setdefault(message, ["", ""])
        old[0] = role or old[0]
        old[1] = (text or "") if kind in ("edit", "regenerate") else old[1] + (text or "")
    return {conv_id: list(map(tuple, messages.values())) for conv_id, messages in found.items()}


def test_events_fold_into_messages(spark):
    rows = [(1, 5, "b", "assistant", "delta", "wor", ""), (1, 0, "a", "user", "delta", "hel", ""), (1, 1, "a", None, "delta", "lo", ""),
            (1, 2, "b", "assistant", "delta", "wrong", ""), (1, 3, "b", "assistant", "regenerate", None, ""), (1, 6, "b", "assistant", "delta", "ld", ""),
            (1, 9, "a", "user", "edit", "HELLO", ""), (1, 10, "a", "user", "delta", None, ""), (1, 11, "c", None, None, None, ""),
            (2, 0, "a", "system", "edit", "be </s> kind", ""), (None, 0, "a", "assistant", "delta", "x", "")]
    events = spark.createDataFrame(rows[::-1], SCHEMA)
    found = {}
    for r in sorted(final_messages(events).collect(), key=lambda r: (str(r.conv_id), r.place)):
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == folded(rows)
    text = F.array_join(F.col("segments")["text"], "")
    read = {r.conv_id: list(map(tuple, r.turns)) for r in format_chats(events).select("conv_id", chat_turns(text).alias("turns")).collect()}
    assert read == found
    digests = {r.conv_id: r for r in chat_digests(format_chats(events)).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(b"world").hexdigest() and digests[1].loss_chars == 5
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nHELLO\nassistant\nworld\n\n\n").hexdigest()
    assert format_chats(events.limit(0)).count() == 0


def test_control_strings_are_escaped_reversibly(spark):
    texts = ["", "<", "a\\b", *CONTROL, *(mark[0] + "\\\\" + mark[1:] for mark in CONTROL), "".join(CONTROL), "<<s>>" + "[[INST]]",
             "<\\<s>", "é😀</s>\n" * 3, "<|im_start|", "x" * 100_000 + "</s>"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped(F.col("text")).alias("safe"))
    for r in rows.select("*", unescaped(F.col("safe")).alias("back")).collect():
        assert r.back == r.text and not any(mark in r.safe for mark in CONTROL)


def test_long_conversation_keeps_its_order(spark):
    rows = [(1, i, f"m{i // 2}", ("user", "assistant")[i // 2 % 2], "delta", str(i), "") for i in range(3000)]
    got = chat_digests(format_chats(spark.createDataFrame(rows, SCHEMA).repartition(7))).first()
    expected = "".join(f"{role}\n{text}\n" for role, text in folded(rows)[1])
    assert got.n_turns == 1500 and got.turns_sha256 == hashlib.sha256(expected.encode()).hexdigest()
