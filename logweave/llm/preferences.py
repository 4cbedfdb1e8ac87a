"""Format pairs of a chosen and a rejected conversation for preference training.

The longest run of leading turns that both conversations share is rendered
once as the prompt. What follows is rendered for each side as a list of
segments that say whether the loss counts them: only the words of the trained
role and the mark that ends its turn do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _segments(turns: Column, trained_role: str) -> Column:
    """Two segments a turn: its head, never trained, and its body."""

    def of_turn(turn: Column) -> Column:
        trained = F.coalesce(turn["role"] == trained_role, F.lit(False))
        head = F.struct(_head(turn).alias("text"), F.lit(False).alias("trained"))
        return F.array(head, F.struct(_body(turn).alias("text"), trained.alias("trained")))

    return F.flatten(F.transform(turns, of_turn))


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(pair_id, n_shared, prompt, chosen, rejected) from turns (pair_id, side, turn, role, text).

    ``side`` is ``chosen`` or ``rejected``; other rows are ignored. ``chosen``
    and ``rejected`` are arrays of (text, trained). Turns go by their number,
    null first, then by role and text, so equal numbers have a fixed order. A
    null role or text equals only null and is rendered empty. If one side is a
    prefix of the other, or missing, its completion is empty. A pair's turns
    meet in one row, as its result does.
    """
    one = F.struct("turn", "role", "text")
    sides = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("side") == s, one))).alias(s) for s in ("chosen", "rejected")]
    )

    def equal(a: Column, b: Column) -> Column:
        present = a.isNotNull() & b.isNotNull()
        return present & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    first_difference = F.array_position(F.zip_with("chosen", "rejected", equal), False).cast("int")
    shared = F.when(first_difference == 0, F.size("chosen")).otherwise(first_difference - 1)
    known = sides.withColumn("n_shared", shared)
    rest = {s: F.slice(s, F.col("n_shared") + 1, F.greatest(F.size(s), F.lit(1))) for s in ("chosen", "rejected")}
    head = F.slice("chosen", F.lit(1), F.col("n_shared"))
    return known.select(
        "pair_id",
        "n_shared",
        F.array_join(F.transform(head, lambda t: F.concat(_head(t), _body(t))), "").alias("prompt"),
        *[_segments(turns_left, trained_role).alias(s) for s, turns_left in rest.items()],
    )
