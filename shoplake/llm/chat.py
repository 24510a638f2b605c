"""Chat transcripts rebuilt from event logs and rendered for training.

A log tells what happened to each message in sequence: it started, text was
streamed to it in deltas, an edit replaced its text, or it was regenerated from
nothing. Events are folded per message first, then messages are joined per
conversation, so a long conversation never meets in one task as raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# After "<" or "[", these make a string that some chat template treats as control.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash inside every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, first_seq, role, text)`` from an event log.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and
    ``text``. ``start`` gives the role, ``delta`` appends text, ``edit`` replaces
    all text so far and ``regenerate`` drops it. An event that was delivered
    twice counts once. Null roles and texts are empty. A message without text
    events has an empty text.
    """
    log = F.sort_array(F.collect_set(F.struct("seq", "kind", "role", "text")))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    reset = F.array_max(F.transform(F.filter("log", lambda e: e["kind"].isin("edit", "regenerate")), lambda e: e["seq"]))
    folded = folded.withColumn("reset", reset)
    kept = F.filter("log", lambda e: e["kind"].isin("delta", "edit") & (F.col("reset").isNull() | (e["seq"] >= F.col("reset"))))
    starts = F.filter("log", lambda e: e["kind"] == "start")
    return folded.select("conv_id", "message", F.col("log")[0]["seq"].alias("first_seq"),
                         F.coalesce(F.get(starts, F.lit(0))["role"], F.lit("")).alias("role"),
                         F.array_join(F.transform(kept, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Each message becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line
    feed, with control strings in role and text escaped. ``loss_spans`` lists start
    (from 0) and length, in code points, of every text the model learns to write.
    Messages follow their first event. A conversation must fit one string.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    parts = messages.select("conv_id", F.struct("first_seq", "message").alias("place"),
                            F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"),
                            (F.col("role") == trained_role).alias("trained"))
    tail = END + "\n"
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(tail)
    parts = parts.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    turns = F.sort_array(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(tail)).alias("piece"), "start",
        F.length("body").alias("length"), "trained")))
    return parts.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` parsed back from a rendered conversation."""
    turn = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"
    return F.zip_with(F.regexp_extract_all(formatted, F.lit(turn), F.lit(1)),
                      F.regexp_extract_all(formatted, F.lit(turn), F.lit(2)),
                      lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
