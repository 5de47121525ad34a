"""Conversations rebuilt from event logs and written in a chat template.

A log has one row per event, ordered by ``seq`` within a conversation: ``message`` and
``delta`` add text to a message, ``edit`` replaces all of it, and ``regenerate`` starts it
anew. Each message is folded on its own, so a long conversation shuffles only its final
texts; then the messages of a conversation are put in the order in which they began.

In the template a turn is ``### role: text</turn>``. Backslashes and both control strings
are escaped inside roles and texts, so any text can be read back. The result comes in
segments, each marked as part of the loss or not; only assistants' texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "### ", "</turn>\n"
#: What is written for each string that would be mistaken for a part of the template.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"), (": ", "\\c")]
LEARNT_ROLE = "assistant"


def escape(text: Column, role: bool = False) -> Column:
    for plain, code in ESCAPES[: 4 if role else 3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, began, message, role, text) from (conv_id, seq, message, role, kind, text).

    Null roles and texts count as empty. Events with equal ``seq`` go by kind, then text.
    """
    anew = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("began"), F.min_by(F.coalesce("role", F.lit("")), "seq").alias("role"),
        anew.alias("anew"), F.sort_array(F.collect_list(event)).alias("events"))
    last = F.filter("events", lambda e: F.col("anew").isNull() | (e["seq"] >= F.col("anew")))
    return folded.select("conv_id", "began", "message", "role", F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, segments): the written conversation as (text, loss) pieces in order."""
    turns = fold_messages(events).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("began", "message", "role", "text"))).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def write(turn: Column) -> Column:
        header = F.concat(F.lit(START), escape(turn["role"], role=True), F.lit(": "))
        return F.array(piece(header, F.lit(False)), piece(escape(turn["text"]), turn["role"] == LEARNT_ROLE),
                       piece(F.lit(STOP), F.lit(False)))

    return turns.select("conv_id", F.flatten(F.transform("turns", write)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, STOP), lambda p: p != "")

    def read(part: Column) -> Column:
        role = F.substring_index(part, ": ", 1)
        text = F.substring(part, F.char_length(role) + 3, F.char_length(part))
        return F.struct(unescape(F.substring(role, len(START) + 1, F.char_length(role))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, read)


def conversation_digests(events: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives: turns, learnt text and lengths."""
    text = format_conversations(events).select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                                               F.filter("segments", lambda s: s["loss"]).alias("learnt"))
    read = text.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(F.transform("learnt", lambda s: unescape(s["text"])), "").alias("learnt"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
