"""Training texts of conversations, rebuilt from the event logs of a chat service.

A log tells how messages came about: text that was streamed piece by piece, edits, and
answers that were generated anew. The events of a conversation are brought together,
sorted by sequence and folded into its final messages. These are rendered as segments of
one text: marks of the template, and texts in which every control string is escaped, so
that nobody can forge a turn and the original can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that common chat templates read as control marks.
CONTROL = [START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_RESTS = "|".join(re.escape(mark[1:]) for mark in CONTROL)


def escaped(text: Column) -> Column:
    """The text with a backslash after the first sign of every control string, or one more where there are some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_RESTS})", "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the events of every conversation into its final messages.

    ``events`` has conv_id, message (any key within the conversation), role, kind, text
    and seq, of any type with an order. An event of kind ``edit`` replaces the text of its
    message, ``regenerate`` starts it anew, and all others add to its end; null texts add
    nothing. Returns conv_id, place (the message's first seq), role (the latest that is not
    null, else empty) and text. Events may come in any order; those of equal seq are taken
    by kind and text. All events of a conversation meet in one partition, which later
    steps by conversation use again.
    """
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq")))
    folded = (events.select("conv_id", "message", "role", "kind", "text", "seq").repartition("conv_id")
              .groupBy("conv_id", "message")
              .agg(F.min("seq").alias("place"), role.alias("role"), restart.alias("restart"),
                   F.sort_array(F.collect_list(F.struct("seq", "kind", "text"))).alias("events")))
    current = F.filter("events", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    return folded.select("conv_id", "message", "place", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(current["text"], "").alias("text"))


def format_chats(events: DataFrame, learned: str = "assistant") -> DataFrame:
    """Render the final messages of every conversation, in the order in which they began.

    Takes what ``final_messages`` takes. Returns conv_id and segments, an array of text
    and loss whose texts together are the training text. Loss is true for the texts of
    the role ``learned`` alone. No events give no rows; a null conv_id is one conversation.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    turn = F.array(segment(F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE)), no),
                   segment(escaped(F.col("text")), F.col("role") == learned), segment(F.lit(END), no))
    turns = F.sort_array(F.collect_list(F.struct("place", "message", turn.alias("segments"))))
    return (final_messages(events).groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(F.col("turns")["segments"]).alias("segments")))


def chat_turns(text: Column) -> Column:
    """Array of role and text of every turn of a formatted conversation."""
    turns = F.split(text, re.escape(END))
    parts = F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda turn: F.split(turn, re.escape(MIDDLE)))
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring(part[0], len(START) + 1, 1 << 30)).alias("role"), unescaped(part[1]).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations (conv_id, segments), read back from their texts.

    turns_sha256 covers role and text of every turn, each followed by a line feed;
    loss_chars and loss_sha256 cover the unescaped text under the loss mask.
    """
    text = F.array_join(F.col("segments")["text"], "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", chat_turns(text).alias("turns"), learned.alias("learned"), F.char_length(text).alias("n"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.col("n").cast("long").alias("formatted_chars")))
