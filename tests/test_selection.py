"""Forest settings chosen by cross-validation, and forests that replace worse ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from rowan.operators import models as ml
from rowan.plans import features, recommend, selection, training
from rowan.sources.store import VersionedStore


def test_folds_are_even_and_repeatable(spark):
    rows = spark.range(5000).select(F.lit(3).cast("long").alias("item_id"), F.col("id").alias("user_id"))
    dealt = {r["user_id"]: r["fold"] for r in selection.deal(rows, 3).collect()}
    assert len(dealt) == 5000 and sorted(map(list(dealt.values()).count, range(3))) == [1666, 1667, 1667]
    assert dealt == {r["user_id"]: r["fold"] for r in selection.deal(rows.repartition(7, "user_id"), 3).collect()}


def test_tuning_counts_each_example_once_and_publishes_the_best(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(selection, "SETTINGS", selection.SETTINGS[:2])
    rows = selection.tune_forest(spark, small_dir, 11, str(tmp_path)).collect()
    examples = ml.with_vectors(selection.deal(features.item_training_sets(spark, small_dir).where("item_id = 11"), 3),
                               training.LAYOUT.width).cache()
    right = 0
    for fold in range(3):
        model = ml.forest_pipeline(selection.SETTINGS[0]).fit(examples.where(F.col("fold") != fold).coalesce(1))
        labels = ml.label_list(model)
        held_out = examples.where(F.col("fold") == fold).withColumn("truth", F.col("label")).withColumn("label", F.lit(labels[0]))
        right += sum(labels[int(r["prediction"])] == r["truth"] for r in model.transform(held_out).collect())
    assert {r["rows"] for r in rows} == {examples.count()} and abs(rows[0]["correct"] - right) <= 2
    (best,) = [r for r in rows if r["chosen"]]
    assert best["correct"] == max(r["correct"] for r in rows)
    assert len(training.read_published(spark, str(tmp_path), [11])[11].trees) == best["num_trees"]


def test_an_item_with_one_example_is_not_tuned(spark, small_dir, tmp_path):
    counts = features.item_training_sets(spark, small_dir).groupBy("item_id").count()
    item = counts.where("count = 1").first()["item_id"]
    assert selection.tune_forest(spark, small_dir, item, str(tmp_path)).count() == 0 and not list(tmp_path.iterdir())


def test_only_better_forests_are_promoted(spark, small_dir, tmp_path):
    cutoff = datetime(2025, 7, 1, tzinfo=timezone.utc)
    rows = selection.promote_forests(spark, small_dir, cutoff, str(tmp_path)).collect()
    _, outcomes = recommend.new_ratings(spark, small_dir, cutoff, range(1, 21))
    assert {r["model_id"]: r["rows"] for r in rows} == {f"movie-{r['item_id']}": r["count"] for r in outcomes.groupBy("item_id").count().collect()}
    for r in rows:
        better = r["new_correct"] is not None and (r["old_correct"] is None or r["new_correct"] > r["old_correct"])
        assert r["promoted"] == better == bool(VersionedStore(spark, f"{tmp_path}/{r['model_id']}").latest())


def test_every_new_forest_is_promoted_where_none_was_in_service(spark, small_dir, tmp_path):
    # Nothing was published before July 2024.
    rows = selection.promote_forests(spark, small_dir, datetime(2024, 7, 1, tzinfo=timezone.utc), str(tmp_path)).collect()
    assert any(r["promoted"] for r in rows)
    assert all(r["old_correct"] is None and r["promoted"] == (r["new_correct"] is not None) for r in rows)
