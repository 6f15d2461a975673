"""Chat transcripts for training, rebuilt from event logs and written in one template.

A log row changes one message of a conversation: it starts the message, appends
streamed text, edits it or regenerates it.  The final messages are rendered as

    <|im_start|>role
    text<|im_end|>

with a mask of the parts that a model is trained on: the assistants' texts.
Control strings inside texts are escaped and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Events that replace what a message held so far; any other kind appends to it.
REPLACING = ("message", "edit", "regenerate")


def escaped(text: Column) -> Column:
    """The text with one more backslash in every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): each message after all events, from (conv_id, seq, message, kind, role, text).

    Events apply in the order of ``seq``.  A message's text is the last event in
    REPLACING with everything appended after it; without such an event it is
    everything appended.  Its role is the last one given.  Null texts and roles
    are empty.
    """
    replaces = F.col("kind").isin(*REPLACING)
    own = ("conv_id", "message")
    restart = F.max(F.when(replaces, F.col("seq"))).over(Window.partitionBy(*own))
    kept = F.col("restart").isNull() | (F.col("seq") >= F.col("restart"))
    part = F.when(kept, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    return events.withColumn("restart", restart).groupBy(*own).agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda p: p["text"]), "").alias("text"),
    )


def rendered(messages: DataFrame) -> DataFrame:
    """(conv_id, segments): each conversation's messages in order as parts (text, loss).

    The parts put together are the formatted conversation; those with ``loss``
    are what the model learns to write, one part per assistant message.
    """
    turn = F.struct("message", "role", "text")
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")), F.lit(False)),
        part(escaped(t["text"]), t["role"] == "assistant"),
        part(F.lit(END + "\n"), F.lit(False)),
    ))
    return turns.select("conv_id", F.flatten(parts).alias("segments"))


def formatted(segments: str | Column = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str | Column = "segments") -> Column:
    """All text under the loss mask as the assistants wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed(text: str | Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    text = F.col(text) if isinstance(text, str) else text
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")

    def turn(rendering: Column) -> Column:
        cut = F.instr(rendering, "\n")
        return F.struct(
            _role(F.substring(rendering, F.lit(len(START) + 1), cut - len(START) - 1)).alias("role"),
            unescaped(F.substring(rendering, cut + 1, F.length(rendering))).alias("text"),
        )

    return F.transform(turns, turn)


def transcript_digests(events: DataFrame) -> DataFrame:
    """Formats every conversation and describes it as read back: its turns, its loss text and its length."""
    conversations = rendered(final_messages(events)).select("conv_id", formatted().alias("formatted"), loss_text().alias("loss"))
    read = conversations.withColumn("turns", parsed("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
