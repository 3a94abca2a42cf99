"""Conversations as training texts with a loss mask, by Spark expressions alone.

A formatted conversation is a list of segments, which joined give the text.
Neighbouring turns of one role stand under one header, each text with an end
mark of its own::

    ### user: How far is it?</turn>### assistant: 12 km.</turn>By road.</turn>

Inside roles and texts, a backslash stands before each backslash and each
control string, so reading back gives exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, COLON, END = "### ", ": ", "</turn>"
LEARNED_ROLE = "assistant"

_CONTROL = r"(\\|### |</turn>)"
_CONTROL_IN_ROLE = r"(\\|:)"
_ROLE = r"### ((?:[^\\:]++|\\.)*+): "
_TEXT = r"((?:[^\\<#]++|\\.|<(?!/turn>)|#(?!## ))*+)</turn>"


def escaped(text: Column, control: str = _CONTROL) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), control, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def run_starts(turns: Column) -> Column:
    """Places of the turns whose role differs from that of the turn before."""
    return F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))


def merged_turns(turns: Column, starts: Column) -> Column:
    """Neighbouring turns of the same role as one turn with several texts."""
    def merged(start: Column, k: Column) -> Column:
        stop = F.coalesce(F.get(starts, k + 1), F.size(turns))
        return F.struct(F.get(turns, start)["role"].alias("role"), F.transform(F.slice(turns, start + 1, stop - start), lambda t: t["text"]).alias("texts"))

    return F.transform(starts, merged)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``segments``, pieces of ``text`` with ``loss`` true for what is to be learned.

    ``turns`` has ``conv_id, turn, role, text``. Turns are sorted by ``turn``;
    ties, as in repeated rows, by role and text, and all of them are kept. Null
    turns come first; null roles and texts count as empty ones; a null
    ``conv_id`` is a conversation of its own. Other columns are left out. A
    conversation is one training text, so its turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    in_turns = sorted_turns.withColumn("_starts", run_starts(F.col("_turns"))).select(
        "conv_id", merged_turns(F.col("_turns"), F.col("_starts")).alias("_merged"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(m: Column) -> Column:
        header = segment(F.concat(F.lit(HEADER), escaped(m["role"], _CONTROL_IN_ROLE), F.lit(COLON)), F.lit(False))
        texts = F.flatten(F.transform(m["texts"], lambda t: F.array(
            segment(escaped(t), m["role"] == LEARNED_ROLE), segment(F.lit(END), F.lit(False)))))
        return F.concat(F.array(header), texts)

    return in_turns.select("conv_id", F.flatten(F.transform("_merged", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(text: Column) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``."""
    run = f"(?s){_ROLE}((?:{_TEXT})++)"
    runs = F.arrays_zip(F.regexp_extract_all(text, F.lit(run), F.lit(1)).alias("role"), F.regexp_extract_all(text, F.lit(run), F.lit(2)).alias("body"))
    return F.flatten(F.transform(runs, lambda r: F.transform(
        F.regexp_extract_all(r["body"], F.lit(f"(?s){_TEXT}"), F.lit(1)), lambda t: F.struct(unescaped(r["role"]).alias("role"), unescaped(t).alias("text")))))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Numbers and digests of what formatted conversations hold, read from their texts and masks."""
    text, learned = F.col("_text"), F.col("_learned")
    read = formatted.select("conv_id", formatted_text().alias("_text"), learned_text().alias("_learned")).withColumn("_turns", parsed_turns(text))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length(text).cast("long").alias("formatted_chars"))
