"""Preference pairs for training: a shared prompt and two masked completions.

Two conversations, one chosen and one rejected, are compared turn by turn. The turns
before the first difference are rendered once as the prompt; what follows is rendered
for each side, with the spans that a model is to learn. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns in one output row; a longer conversation continues in further rows.
TURNS_PER_ROW = 512
LEARNED_ROLE = "assistant"


def _rendered(role: Column, text: Column) -> tuple[Column, Column]:
    """Opening and body of a turn. A marker within a text is broken up, so that texts cannot fake turns."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    opening = F.concat(F.lit("<|im_start|>"), F.replace(F.coalesce(role, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("\n"))
    return opening, F.concat(plain, F.lit("<|im_end|>\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["opening"], t["body"])), "")


def _learned_spans(turns: Column) -> Column:
    """Start and end, in characters, of the bodies of learned turns within the joined text."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["opening"])
        end = begin + F.length(turn["body"])
        span = F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end"))
        spans = F.when(turn["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.cast("long").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, learned_role: str = LEARNED_ROLE, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Pair the conversations of ``chosen`` and ``rejected`` (conv_id, turn, role, text) by conv_id.

    The prompt is the longest common prefix: all turns before the first turn number at which
    the sides differ in role or text, or which one side lacks. Null equals null. Rows of the
    same turn number are rendered in the order of role and text; a null turn number comes last.
    Equal conversations are all prompt; a conversation that one side lacks is all completion.

    Returns conv_id, part, prompt, chosen, rejected, chosen_spans and rejected_spans. The
    completions' spans mark what is learned: the texts of ``learned_role`` with their end
    markers. A part holds ``turns_per_row`` turn numbers; to get the whole, join the strings in
    the order of part. Nearly all conversations have the one part 0.
    """
    last = F.lit((1 << 63) - 1)
    sides = [
        df.select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), last).alias("turn"),
            "role",
            "text",
            F.lit(a).alias("in_chosen"),
            F.lit(b).alias("in_rejected"),
        )
        for df, a, b in ((chosen, 1, 0), (rejected, 0, 1))
    ]
    # Equal turns of both sides become one row, so the common prefix is carried once.
    turns = (
        sides[0].unionByName(sides[1]).groupBy("conv_id", "turn", "role", "text")
        .agg(F.sum("in_chosen").alias("in_chosen"), F.sum("in_rejected").alias("in_rejected"))
    )
    opening, body = _rendered(F.col("role"), F.col("text"))
    turns = turns.select(
        "conv_id", "turn", "role", "in_chosen", "in_rejected", opening.alias("opening"), body.alias("body"),
        F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"),
        F.when(F.col("turn") == last, F.lit(-1)).otherwise(F.floor(F.col("turn") / turns_per_row)).alias("part"),
    )
    differs = F.min(F.when(F.col("in_chosen") != F.col("in_rejected"), F.col("turn")))
    turn = F.struct("turn", "role", "body", "opening", "learned", "in_chosen", "in_rejected")
    parts = turns.groupBy("conv_id", "part").agg(differs.alias("differs"), F.sort_array(F.collect_list(turn)).alias("turns"))
    # The first difference of the whole conversation, from one short row per part.
    firsts = parts.groupBy("conv_id").agg(F.min("differs").alias("first"), F.max("part").alias("last_part"))
    parts = parts.join(firsts.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
    first = F.col("first")

    def side(count: str) -> Column:
        after = F.filter("turns", lambda t: first.isNotNull() & (t["turn"] >= first))
        return F.flatten(F.transform(after, lambda t: F.array_repeat(t, t[count].cast("int"))))

    before = F.filter("turns", lambda t: first.isNull() | (t["turn"] < first))
    before = F.flatten(F.transform(before, lambda t: F.array_repeat(t, t["in_chosen"].cast("int"))))
    part = F.when(F.col("part") == -1, F.col("last_part") + 1).otherwise(F.col("part"))
    split = parts.select(
        "conv_id", part.alias("part"), before.alias("before"),
        side("in_chosen").alias("chosen_turns"), side("in_rejected").alias("rejected_turns"),
    )
    return split.select(
        "conv_id", "part", _joined(F.col("before")).alias("prompt"),
        _joined(F.col("chosen_turns")).alias("chosen"), _joined(F.col("rejected_turns")).alias("rejected"),
        _learned_spans(F.col("chosen_turns")).alias("chosen_spans"),
        _learned_spans(F.col("rejected_turns")).alias("rejected_spans"),
    )
