"""Preference pairs for training on human choices.

A pair holds two conversations, a chosen and a rejected one.  The longest run of turns with
which both begin is rendered once as the prompt; what follows in each is rendered as its
completion, together with the character spans of the assistant's words, the only part that a
loss should count.

Turns are ordered by number, then role and text; repeated rows of a turn count once.  Null
roles and texts are rendered as empty strings.  A pair whose conversations are equal, or of
which one side is missing or adds nothing, is returned with ``usable`` false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_TEXT, TURN_END = "<|", "|>\n", "<|end|>\n"


def _text(column: Column) -> Column:
    return F.coalesce(column, F.lit(""))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), _text(turn["role"]), F.lit(TURN_TEXT))


def render(turns: Column) -> Column:
    """All turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _text(t["text"]), F.lit(TURN_END))), "")


def learned_spans(turns: Column, role: str = "assistant") -> Column:
    """(start, end) of each text by ``role``, end marker included, in the rendered string."""
    spans = "array<struct<start:int,end:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_opening(turn))
        end = start + F.length(_text(turn["text"])) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, begin, add, lambda state: state["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """``turns`` has a row per turn: pair_id, side (``chosen`` or ``rejected``), turn, role,
    text.  Returns a row per pair: pair_id, n_common, prompt, chosen, chosen_spans, rejected,
    rejected_spans, usable."""
    def side(name: str) -> Column:
        row = F.when(F.col("side") == name, F.struct("turn", "role", "text"))
        return F.sort_array(F.collect_set(row)).alias(name)

    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(differs == 0, shorter).otherwise(F.least(differs - 1, shorter))
    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected")).withColumn("n_common", common)

    def rest(name: str) -> Column:
        return F.slice(F.col(name), F.col("n_common") + 1, F.size(name))

    pairs = pairs.select("pair_id", "n_common", F.slice("chosen", F.lit(1), F.col("n_common")).alias("prompt"),
                         rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return pairs.select(
        "pair_id", "n_common", render(F.col("prompt")).alias("prompt"),
        render(F.col("chosen")).alias("chosen"), learned_spans(F.col("chosen")).alias("chosen_spans"),
        render(F.col("rejected")).alias("rejected"), learned_spans(F.col("rejected")).alias("rejected_spans"),
        ((F.size("chosen") > 0) & (F.size("rejected") > 0)).alias("usable"))
