"""Format preference pairs: one prompt, and a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_turn(role: Column, text: Column) -> Column:
    """A turn between the marks that chat models are trained with."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Pair up completions behind the longest run of turns that both conversations begin with.

    ``turns`` has one row for each turn: ``pair_id``, ``side`` ("chosen" or "rejected"),
    ``turn``, ``role`` and ``text``; further columns are ignored. Turns are equal if role and
    text are; null equals null. Repeated rows count once, and different rows of one side
    with the same ``turn`` follow each other by role and text. Rows with a null pair, turn
    or another side take no part.

    Returns one row for each pair: ``pair_id``, ``prompt`` (string), and ``chosen`` and ``rejected``:
    arrays of (``text``, ``trained``) whose texts joined are the completion. Only assistant
    turns are trained on. The prompt is null-free; a side that holds nothing beyond the
    prompt, or no turn at all, is an empty array. However long a conversation is and however
    its turns are numbered, its prompt is rendered once.
    """
    rows = (
        turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
        .select("pair_id", "side", F.col("turn").cast("long").alias("turn"), "role", "text")
        .distinct()
    )
    # Both sides of a turn in one row, so that no conversation has to be gathered to compare it.
    said = F.struct("role", "text")
    by_turn = rows.groupBy("pair_id", "turn").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("side") == s, said))).alias(s) for s in ("chosen", "rejected")]
    )
    parted = by_turn.groupBy("pair_id").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parts_at"))
    compared = by_turn.join(parted, "pair_id").select(
        "pair_id", "turn", "chosen", "rejected",
        (F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))).alias("shared"),
    )

    def gathered(side: str, when: Column) -> Column:
        kept = F.sort_array(F.collect_list(F.when(when, F.struct("turn", F.col(side).alias("said")))))
        return F.flatten(F.transform(kept, lambda t: t["said"]))

    def completion(side: str) -> Column:
        return F.transform(
            gathered(side, ~F.col("shared")),
            lambda t: F.struct(render_turn(t["role"], t["text"]).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")),
        ).alias(side)

    prompt = F.array_join(F.transform(gathered("chosen", F.col("shared")), lambda t: render_turn(t["role"], t["text"])), "")
    return compared.groupBy("pair_id").agg(prompt.alias("prompt"), completion("chosen"), completion("rejected"))
