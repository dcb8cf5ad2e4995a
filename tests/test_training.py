"""Training and publishing jobs: laws, reruns on one root, and fits that fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rowan.operators import indexing
from rowan.plans import recommend, training
from rowan.sources import libsvm
from rowan.sources.store import VersionedStore

ITEMS = (9, 10)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_rerun_trains_only_what_a_failed_fit_left_out(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "TARGETS", ITEMS)
    fitted, fit_item = [], training.fit_item

    def failing(split, item, *rest):
        if item == 9 and not fitted:
            raise ValueError("no room")
        fitted.append(item)
        return fit_item(split, item, *rest)

    monkeypatch.setattr(training, "fit_item", failing)
    monkeypatch.setattr(training, "fit_threads", lambda spark, n: 1)
    with pytest.raises(RuntimeError, match=r"\[9\]"):
        training.train_item_forests(spark, small_dir, str(tmp_path))
    assert fitted == [10] and set(training.read_published(spark, str(tmp_path), ITEMS)) == {10}
    before = VersionedStore(spark, f"{tmp_path}/movie-10").latest()
    reports = training.train_item_forests(spark, small_dir, str(tmp_path)).collect()
    assert fitted == [10, 9] and VersionedStore(spark, f"{tmp_path}/movie-10").latest() == before
    assert {r["model_id"] for r in reports} == {"movie-9", "movie-10"}
    for r in reports:
        assert r["num_trees"] == 20 and r["diffs"] == 0 and r["nodes"] == 2 * r["leaves"] - 20 and 0 <= r["test_error"] <= 1


def test_a_fit_reads_only_its_items_files(spark, small_dir):
    split = training.split_examples(spark, small_dir, ITEMS)
    one = split.where("item_id = 9 and side = 'train'")
    assert one.count() > 0
    assert all("/item_id=9/side=train/" in r[0] for r in one.select("_metadata.file_path").distinct().collect())
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(item_id" in plan


def test_the_forest_splits_the_categories_of_the_index_tables(spark, small_dir, tmp_path):
    split = training.split_examples(spark, small_dir, [10])
    forest, train = training.fit_from_tables(split, 10)
    tables = indexing.index_features(split, training.LAYOUT.width)
    sizes = {r["slot"]: r["count"] for r in tables.groupBy("slot").count().collect()}
    forest.write().save(str(tmp_path / "forest"))
    splits = spark.read.parquet(str(tmp_path / "forest" / "data")).select("nodeData.split.*").where("featureIndex >= 0").distinct()
    seen = [(r["featureIndex"], r["numCategories"]) for r in splits.collect()]
    learnt_from = train.count()
    assert any(n > 0 for _, n in seen)
    assert all(n == (sizes[slot] if sizes.get(slot, 99) <= min(32, learnt_from) else -1) for slot, n in seen)
    labels = {r["label"]: r["label_index"] for r in indexing.index_labels(split).collect()}
    want = sorted(labels[r["label"]] for r in split.where("side = 'train'").collect())
    assert sorted(r["indexedLabel"] for r in train.collect()) == want


def test_train_forest_laws(spark, small_dir):
    (r,) = training.train_forest(spark, small_dir).collect()
    assert (r["model_id"], r["num_trees"]) == ("movie-10", 20)
    assert 1 <= r["max_depth"] <= 5 and r["total_nodes"] >= 20 and 0.5 < r["train_accuracy"] <= 1


def test_regression_equals_the_mean_of_exported_leaves(spark, small_dir, tmp_path):
    predicted = training.forest_regression(spark, small_dir).collect()
    split = training.split_examples(spark, small_dir, [10])
    fits = training.fit_items(split, [10], regression=True)
    training.publish_fits(spark, fits, training.ml.ForestParams(), str(tmp_path), regression=True)
    exported = training.read_published(spark, str(tmp_path), [10])
    scored = training.score_forests(split.where("side = 'test'"), [exported[10]], keep=["user_id"])
    want = {r["user_id"]: r["_preds"][0]["prediction"] for r in scored.collect()}
    assert {r["user_id"]: r["prediction"] for r in predicted} == pytest.approx(want, rel=1e-9)
    low, high = split.where("side = 'train'").agg(F.min("label"), F.max("label")).first()
    assert predicted and all(low <= r["prediction"] <= high for r in predicted)


def test_native_predictions_and_summary_agree(spark, small_dir, monkeypatch):
    monkeypatch.setattr(training, "TARGETS", [10])
    predicted = training.predict_native(spark, small_dir).collect()
    (summary,) = training.fit_indexed_forest(spark, small_dir).collect()
    wrong = sum(r["prediction"] != r["label"] for r in predicted)
    assert summary["test_rows"] == len(predicted) > 0
    assert summary["test_error"] == pytest.approx(wrong / len(predicted))
    assert summary["num_trees"] == 20 and all(r["prediction"] in (1, 2, 3, 4, 5) for r in predicted)


def test_export_of_a_written_set_agrees(spark, small_dir):
    (r,) = training.train_export_compare(spark, small_dir, num_trees=3).collect()
    assert r["diffs"] == 0 and r["num_trees"] == 3 and r["nodes"] == 2 * r["leaves"] - 3
    assert r["train_rows"] + r["test_rows"] == training._examples(spark, small_dir, [10]).count()


def test_a_later_run_replaces_what_is_stored_at_a_root(spark, small_dir, tmp_path, monkeypatch):
    sets, profiles = str(tmp_path / "sets"), str(tmp_path / "profiles")
    training.write_training_sets(spark, small_dir, sets)
    lines = training._target_lines(spark, small_dir).where("item_id <= 5")
    monkeypatch.setattr(training, "_target_lines", lambda spark, folder: lines)
    assert rows(training.write_training_sets(spark, small_dir, sets)) == rows(lines.select("item_id", "line"))
    store = VersionedStore(spark, sets)
    current = libsvm.read_item_folders(spark, store.version_path(store.latest()))
    assert {r[0] for r in current.select("item_id").distinct().collect()} == {r[0] for r in lines.select("item_id").distinct().collect()}

    first = recommend.store_profiles(spark, small_dir, profiles)
    some = recommend.feature_jobs.user_profiles(spark, small_dir).where("user_id % 2 = 0")
    monkeypatch.setattr(recommend.feature_jobs, "user_profiles", lambda spark, folder: some)
    recommend.store_profiles(spark, small_dir, profiles)
    assert VersionedStore(spark, profiles).read().count() == some.count() < first.count()


def test_published_forests_are_read_in_one_scan(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/tree_records.parquet").distinct()
    newest = records.groupBy("model_id").agg(F.max("published_at").alias("published_at"))
    want = rows(records.join(newest, ["model_id", "published_at"]).select("model_id", "published_at", "tree_id", "record"))
    for _ in range(2):  # a second run on the root changes nothing for readers
        current = training.publish_forest(spark, small_dir, str(tmp_path))
        assert rows(current) == want
    assert current._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_written_training_sets_take_less_room_than_their_text(spark, small_dir, tmp_path):
    built = training.build_training_sets(spark, small_dir, str(tmp_path))
    text = built.agg(F.sum(F.length("line") + 1)).first()[0]
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < text / 2
    store = VersionedStore(spark, f"{tmp_path}/libsvm")
    read = libsvm.read_item_folders(spark, store.version_path(store.latest()))
    assert rows(read) == rows(built.select("item_id", "line"))


def test_examples_need_only_the_profiles_of_raters(spark, small_dir):
    every = training.feature_jobs.user_profiles(spark, small_dir)
    rated = F.exists(F.map_keys("features"), lambda slot: slot.isin([i - 1 for i in ITEMS]))
    want = {r["user_id"]: r["features"] for r in every.where(rated).collect()}
    got = training.feature_jobs.rater_profiles(spark, small_dir, ITEMS).collect()
    assert 0 < len(got) < every.count() and {r["user_id"]: r["features"] for r in got} == want


def test_embeddings_with_null_values_have_no_cluster(spark, tmp_path):
    points = [(i, [float(i % 4) * 10, float(i)], i % 4) for i in range(40)]
    odd = [(100, None, 0), (101, [None, 1.0], 1), (102, [2.0, None], None), (103, [], 1)]
    spark.createDataFrame(points + odd, "vec_id bigint, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    (parity,) = training.kmeans_parity(spark, str(tmp_path)).collect()
    assert (parity["rows"], parity["diffs"]) == (40, 0)
    native = {r["vec_id"]: r["cluster"] for r in training.predict_kmeans_native(spark, str(tmp_path)).collect()}
    assert len(native) == 44 and {i for i, c in native.items() if c is None} == {100, 101, 102, 103}
    centres = {r["cluster"]: r["center"] for r in training.train_kmeans(spark, str(tmp_path)).collect()}
    assert len(centres) == 4
    for i, point, _ in points:
        distance = {c: sum((a - b) ** 2 for a, b in zip(point, centre)) for c, centre in centres.items()}
        assert distance[native[i]] == pytest.approx(min(distance.values()))
