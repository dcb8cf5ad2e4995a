"""Choosing which forest to publish: settings by cross-validation, and new forests against old ones.

Each job takes ``(spark, folder)`` and a ``root`` for the published forests. Only a forest that
is chosen gets a new version there; all others stay in service as they are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowan.layout import DEFAULT_LAYOUT
from rowan.operators import models as ml
from rowan.operators import ranking
from rowan.operators import training_sets as ts
from rowan.operators.scoring import ForestModel
from rowan.plans import features as feature_jobs
from rowan.plans import training
from rowan.plans.recommend import load_item_forests, model_id, new_ratings
from rowan.session import ensure_checkpoint_dir, materialize, run_folder
from rowan.sources import libsvm as libsvm_io
from rowan.sources.store import VersionedStore

FOLDS = 3
DEAL_SEED = 2024
DEAL_BUCKETS = 1024
# In order of preference, should several do equally well.
SETTINGS = [replace(ml.ForestParams(), num_trees=trees, feature_subset=subset)
            for trees in (5, 20) for subset in ("all", "auto")]


def deal(examples: DataFrame, folds: int) -> DataFrame:
    """Add ``fold``: the examples in a hashed order, dealt out in turn.

    Fold sizes differ by at most one, and the same examples are dealt alike on every run. The
    order is made in buckets, so no task sorts all examples.
    """
    place = ts.split_hash(F.col("item_id"), F.col("user_id"), DEAL_SEED)
    placed = examples.withColumn("place", place).withColumn("bucket", F.floor(F.col("place") * DEAL_BUCKETS / ts.SPLIT_PRIME))
    # One row for each bucket, so this window and the broadcast are small.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("place", "item_id", "user_id"))
    dealt = placed.withColumn("within", within).join(F.broadcast(sizes), "bucket")
    return dealt.select(*examples.columns, F.pmod(F.col("before") + F.col("within") - 1, F.lit(folds)).cast("int").alias("fold"))


def count_right(fit: training.ItemFit, rows: DataFrame) -> int:
    """How many of the labelled ``rows`` a fitted pipeline predicts right."""
    # The label indexer stays out: it would fail on a label that no training row had.
    predicted = PipelineModel(fit.model.stages[1:]).transform(rows)
    return predicted.where(ml.decode_index(ml.label_list(fit.model), "prediction") == F.col("label")).count()


def tune_forest(spark: SparkSession, folder: str, item: int = 10, root: str | None = None) -> DataFrame:
    """Cross-validate forest settings for one item, then fit the best on all examples and publish it.

    Returns for each setting ``num_trees, feature_subset, rows, correct, error, chosen``; an item
    with fewer than two examples gives no rows and publishes nothing.
    """
    ensure_checkpoint_dir(spark)
    examples = ts.item_training_sets(feature_jobs.user_profiles(spark, folder), DEFAULT_LAYOUT, [item])
    dealt = materialize(ml.with_vectors(deal(examples, FOLDS), DEFAULT_LAYOUT.width), run_folder(spark, "folds"))
    sizes = {r["fold"]: r["count"] for r in dealt.groupBy("fold").count().collect()}
    rows = sum(sizes.values())
    schema = "num_trees int, feature_subset string, rows long, correct long, error double, chosen boolean"
    if rows < 2:
        return spark.createDataFrame([], schema)

    def held_out(params: ml.ForestParams, fold: int) -> int:
        split = dealt.withColumn("side", F.when(F.col("fold") == fold, "test").otherwise("train"))
        fit = training.fit_item(split, item, rows - sizes[fold], sizes[fold], params)
        return count_right(fit, split.where("side = 'test'"))

    runs = [(params, fold) for params in SETTINGS for fold in sizes]
    with ThreadPoolExecutor(max_workers=training.fit_threads(spark, len(runs))) as pool:
        counts = list(pool.map(held_out, *zip(*runs)))
    correct = {s: sum(n for (params, _), n in zip(runs, counts) if params == s) for s in SETTINGS}
    best = max(SETTINGS, key=correct.get)
    fit = training.fit_item(dealt.withColumn("side", F.lit("train")), item, rows, 0, best)
    training.publish_fits(spark, {item: fit}, best, root or run_folder(spark, "tuned_forests"))
    return spark.createDataFrame(
        [(s.num_trees, s.feature_subset, rows, n, 1 - n / rows, s == best) for s, n in correct.items()], schema)


def right_by_item(tests: DataFrame, models: dict[int, ForestModel]) -> dict[int, int]:
    """For each item with a forest, how many of its labelled ``tests`` the forest predicts right."""
    if not models:
        return {}
    scored = ranking.score_by_own_item(tests, models, keep=["item_id", "label"])
    right = scored.groupBy("item_id").agg(F.count_if(F.col("score") == F.col("label")).alias("right"))
    return {r["item_id"]: r["right"] for r in right.collect()}


def promote_forests(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc), root: str | None = None
) -> DataFrame:
    """Train each item's forest on the ratings before ``cutoff``; publish it if it predicts later ones better.

    The forest in service is the newest publish before ``cutoff``. Both are judged by the later
    ratings of viewers who had not rated the item; on equal counts the old one stays. Returns
    ``model_id, rows, old_correct, new_correct, promoted`` for each item with such a rating; a
    count is null where there is no such forest.
    """
    ensure_checkpoint_dir(spark)
    run = run_folder(spark, "promotions")
    past, outcomes = new_ratings(spark, folder, cutoff, ts.DEFAULT_TARGETS)
    profiles = materialize(feature_jobs.profiles_from(past), f"{run}/profiles")
    tests = materialize(outcomes.join(profiles, "user_id").select(
        "item_id", "user_id", F.col("rating").cast("double").alias("label"), "features"), f"{run}/tests")
    rows = {r["item_id"]: r["count"] for r in tests.groupBy("item_id").count().collect()}
    examples = ts.item_training_sets(profiles, DEFAULT_LAYOUT, list(rows)).withColumn("side", F.lit("train"))
    split = training.lay_out_by_item(ml.with_vectors(examples, DEFAULT_LAYOUT.width), f"{run}/examples")
    params = ml.ForestParams()
    fits = training.fit_items(split, list(rows), params) if rows else {}
    # Readers see a version only once it is marked complete, which those of worse forests never are.
    label = libsvm_io.new_version_label()
    stores = {i: VersionedStore(spark, f"{root or run}/{model_id(i)}") for i in fits}
    if fits:
        nodes = materialize(training.export_fits(spark, fits, params), f"{run}/nodes")
        with ThreadPoolExecutor(max_workers=training.fit_threads(spark, len(fits))) as pool:
            list(pool.map(lambda i: training.write_model(
                spark, stores[i].version_path(label), fits[i], nodes.where(F.col("model_id") == model_id(i))), fits))
    written = training.read_models(spark, [s.version_path(label) for s in stores.values()]) if fits else {}
    old = right_by_item(tests, load_item_forests(past, list(rows)))
    new = right_by_item(tests, {i: written[model_id(i)] for i in fits})
    better = {i for i in new if i not in old or new[i] > old[i]}
    for i in better:
        stores[i].mark_complete(label)
    return spark.createDataFrame([(model_id(i), rows[i], old.get(i), new.get(i), i in better) for i in sorted(rows)],
                                 "model_id string, rows long, old_correct long, new_correct long, promoted boolean")
