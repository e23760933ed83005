"""Format pairs of a chosen and a rejected conversation for preference training.

Both conversations of a pair usually start with the same turns. The longest common
prefix of turns is rendered once, as the prompt. What follows in either becomes a
completion with a mask over the parts that the model should learn from: the
assistant's words, not the other turns nor the role headers. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|im_start|>"
END = "<|im_end|>"
LEARNED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where("pair_id is not null and turn is not null").select("pair_id", turn.alias("t")).distinct()
            .groupBy("pair_id").agg(F.sort_array(F.collect_list("t")).alias(name)))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(HEADER), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END + "\n"))), "")


def _mask(turns: Column) -> Column:
    """Character spans to learn from in the rendered turns: what the assistant says, with its end mark."""
    size = lambda t: F.length(_head(t)) + F.length(t["text"]) + len(END) + 1
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        span = F.struct((done["at"] + F.length(_head(t))).alias("start"), (done["at"] + size(t) - 1).alias("end"))
        spans = F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((done["at"] + size(t)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render preference pairs: one row per pair_id found in both tables.

    Each table has one row per turn: pair_id, turn (its order), role and text.
    Returns pair_id, `prompt`, `prompt_turns`, and for both sides the
    `*_completion` and `*_mask`, the character spans that carry loss.

    Null roles and texts are empty. Rows without pair_id or turn are left out,
    and repeated rows count once. Turns with one number follow by role and text.
    If the conversations are equal, or one begins with all of the other, the
    completion that is left over is empty. Other columns are ignored.
    """
    pairs = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), "pair_id")
    differs = F.filter(F.sequence(F.lit(1), F.least(F.size("chosen"), F.size("rejected"))), lambda i: ~(
        F.element_at("chosen", i)["role"].eqNullSafe(F.element_at("rejected", i)["role"])
        & F.element_at("chosen", i)["text"].eqNullSafe(F.element_at("rejected", i)["text"])))
    common = F.coalesce(F.array_min(differs) - 1, F.least(F.size("chosen"), F.size("rejected")))
    after = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
    parts = (pairs.withColumn("prompt_turns", common)
             .select("pair_id", "prompt_turns", F.slice("chosen", 1, F.col("prompt_turns")).alias("prompt"),
                     after("chosen").alias("chosen"), after("rejected").alias("rejected")))
    return parts.select("pair_id", "prompt_turns", _rendered(F.col("prompt")).alias("prompt"),
                        _rendered(F.col("chosen")).alias("chosen_completion"), _mask(F.col("chosen")).alias("chosen_mask"),
                        _rendered(F.col("rejected")).alias("rejected_completion"),
                        _mask(F.col("rejected")).alias("rejected_mask"))
