"""Rebuild conversations from event logs and render them for training.

A log holds complete messages and messages that arrive in parts: ``delta`` adds text, ``edit``
replaces it, and ``regenerate`` discards it and begins anew.  Events are folded in order of their
sequence number into the final messages, which are then rendered with a template.  Control strings
of the template cannot occur in a rendered text: their characters are escaped, reversibly.
Everything is written with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"
ESCAPES = (("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def escape(text: Column) -> Column:
    """Text without ``<``, ``#`` or ``:``; ``unescape`` gives it back."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Inverse of ``escape``: text between doubled backslashes holds escapes only."""

    def restore(part: Column) -> Column:
        for plain, escaped in ESCAPES:
            part = F.replace(part, F.lit(escaped), F.lit(plain))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restore), "\\")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: ``conv_id, messages array<struct<seq, role, text>>``.

    ``events`` has ``conv_id, seq, kind, message, role, text``.  A row without ``message`` is a
    complete message of its own, repeated rows included; others are parts of the message that they
    name.  A null role or text is empty; ties of ``seq`` are ordered by role, then text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    log = (
        events.select("conv_id", "message", F.struct("seq", role.alias("role"), text.alias("text"), "kind").alias("event"))
        .groupBy("conv_id", "message")
        .agg(F.sort_array(F.collect_list("event")).alias("log"))
    )
    begin = F.array_max(F.transform("log", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i).otherwise(0)))
    parts = F.slice("log", begin + 1, F.size("log"))
    joined = F.struct(
        F.col("log")[0].seq.alias("seq"),
        F.col("log")[0].role.alias("role"),
        F.array_join(F.transform(parts, lambda e: e.text), "").alias("text"),
    )
    whole = F.transform("log", lambda e: F.struct(e.seq.alias("seq"), e.role.alias("role"), e.text.alias("text")))
    return (
        log.select("conv_id", F.when(F.col("message").isNull(), whole).otherwise(F.array(joined)).alias("some"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.flatten(F.collect_list("some"))).alias("messages"))
    )


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id, segments array<struct<text, loss>>``: joined, the texts are the rendered conversation.

    ``loss`` marks the segments to learn from: what the assistant says.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = lambda m: F.array(
        segment(F.concat(F.lit(OPEN), escape(m.role), F.lit(MIDDLE)), F.lit(False)),
        segment(escape(m.text), m.role == "assistant"),
        segment(F.lit(CLOSE), F.lit(False)),
    )
    return conversations.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments"))


def format_log(events: DataFrame) -> DataFrame:
    """Fold an event log and render it: one row per conversation; an empty log gives no rows."""
    return render(fold_events(events))


def read_back(rendered: DataFrame) -> DataFrame:
    """What a reader finds in rendered conversations: turns, learned text, and their digests."""
    whole = F.array_join(F.transform("segments", lambda s: s.text), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    read = rendered.select("conv_id", whole.alias("formatted"), learned.alias("learned"))
    turns = F.filter(F.split("formatted", CLOSE, -1), lambda t: t != "")
    fields = lambda t: F.split(F.substr(t, F.lit(len(OPEN) + 1)), MIDDLE, 2)
    plain = lambda t: F.concat(unescape(fields(t)[0]), F.lit("\n"), unescape(fields(t)[1]), F.lit("\n"))
    return read.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, plain), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
