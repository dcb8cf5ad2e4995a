"""Per-user item scores, rankings and top-1 picks from published forests.

All candidate items of a user are scored in the same row, so ranking is an array
sort within the row: no window, no shuffle, and no pairing of users with models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.operators.scoring import ForestModel, score_forests

ITEM_SCORE = "array<struct<item_id:bigint,class_index:int,score:double>>"


def item_scores(
    profiles: DataFrame, models_by_item: dict[int, ForestModel], features_col: str = "features"
) -> DataFrame:
    """Adds ``scores``: (item_id, class_index, score) for every candidate item."""
    items = sorted(models_by_item)
    if not items:
        return profiles.withColumn("scores", F.array().cast(ITEM_SCORE))
    scored = score_forests(profiles, [models_by_item[i] for i in items], features_col)
    ids = F.array(*[F.lit(i).cast("bigint") for i in items])
    scores = F.transform(F.col("_preds"), lambda p, i: F.struct(
        F.element_at(ids, i + 1).alias("item_id"), p["class_index"].alias("class_index"),
        p["score"].alias("score")))
    return scored.withColumn("scores", scores).drop("_preds")


def ranked(scores: Column) -> Column:
    """Scores sorted best first: decoded score descending, then item_id ascending."""
    keyed = F.transform(scores, lambda x: F.struct(
        (-x["score"]).alias("neg"), x["item_id"].alias("item_id"),
        x["class_index"].alias("class_index"), x["score"].alias("score")))
    return F.sort_array(keyed)


def rank_items(scored: DataFrame, k: int | None = None) -> DataFrame:
    """``user_id, item_id, score, rank``; only ranks 1..k when ``k`` is set."""
    out = scored.select("user_id", F.posexplode(ranked(F.col("scores"))).alias("_pos", "_s")).select(
        "user_id", F.col("_s.item_id").alias("item_id"), F.col("_s.score").alias("score"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )
    return out.where(F.col("rank") <= k) if k is not None else out


def top1(scored: DataFrame) -> DataFrame:
    """The best item of every user: highest score, lowest item_id on ties."""
    best = F.get(ranked(F.col("scores")), 0)
    return scored.where(F.size("scores") > 0).select(
        "user_id", best["item_id"].alias("item_id"), best["score"].alias("score")
    )


def rank_long_scores(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Rank a long ``(user_id, item_id, score)`` table (one shuffle on user_id)."""
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    out = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return out.where(F.col("rank") <= k) if k is not None else out


def score_by_own_item(
    examples: DataFrame, models_by_item: dict[int, ForestModel], vote: str = "soft",
    features_col: str = "features", keep: list[str] | None = None,
) -> DataFrame:
    """Score each example with its own item's forest; adds ``class_index`` and ``score``.

    ``keep`` names the columns to return beside them (default: all); name only those needed,
    since they pass through Python.

    One pass: every row runs through the (small) set of forests in the task and keeps
    the prediction of its own item. Rows of items without a forest are dropped.
    """
    items = sorted(models_by_item)
    keep = examples.columns if keep is None else keep
    scored = score_forests(
        examples.where(F.col("item_id").isin(items)), [models_by_item[i] for i in items],
        features_col, vote, keep=list(dict.fromkeys([*keep, "item_id"])),
    )
    pos = F.array_position(F.array(*[F.lit(i).cast("bigint") for i in items]), F.col("item_id")).cast("int")
    own = F.element_at(F.col("_preds"), pos)
    return scored.select(*keep, own["class_index"].alias("class_index"), own["score"].alias("score"))
