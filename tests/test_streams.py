"""Streams equal their batch counterparts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowan.operators import profile_store as ps
from rowan.operators import quality
from rowan.plans import features, recommend
from rowan.sources.store import VersionedStore
from rowan.sources.tables import Tables
from rowan.streaming import jobs, viewer_profiles


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_request_stream_equals_batch(spark, scale):
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    streamed = jobs.score_stream(spark, small_dir)
    t = Tables(spark, small_dir)
    top = recommend.recommend_top1(spark, small_dir)
    reqs = t.score_requests.dropDuplicates(["request_id"]).where(F.col("user_id").isNotNull())
    batch = reqs.join(top, "user_id").select("request_id", "user_id", "item_id", "score")
    got = sorted(tuple(r) for r in streamed.collect())
    assert len(got) == len({r[0] for r in got})
    assert got == sorted(tuple(r) for r in batch.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_stream_equals_upsert(spark, scale):
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    streamed = jobs.stream_profile_store(spark, small_dir)
    batch = ps.upsert_profiles(Tables(spark, small_dir).profile_writes)

    def norm(df):
        return sorted((r["user_id"], r["written_at"], tuple(sorted(r["features"].items()))) for r in df.collect())

    assert norm(streamed) == norm(batch)


def _split(table, path: str, order: str) -> None:
    """Write ``table`` as a folder of single files that arrive in the wrong order, one of them twice."""
    rows = table.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc(order)))).cache()
    for part in (1, 2, 3, 1):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(path)
    rows.unpersist()


def _lose_last_commit(root: str) -> None:
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_request_stream_over_late_files_copies_and_a_restart(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    requests, root = str(tmp_path / "requests"), str(tmp_path / "root")
    _split(t.score_requests, requests, "received_at")
    known = t.score_requests.where("user_id % 2 = 1").select("user_id").distinct()
    recommendations = known.select("user_id", F.lit(3).cast("long").alias("item_id"), F.lit(4.0).alias("score"))
    want = sorted(r[0] for r in t.score_requests.join(known, "user_id").select("request_id").distinct().collect())

    def answered():
        found = jobs.answer_requests(spark, requests, t.score_requests.schema, recommendations, root, files_per_batch=1)
        return sorted(r["request_id"] for r in found.collect())

    assert answered() == want
    _lose_last_commit(root)
    assert answered() == want


def test_profile_stream_over_late_files_copies_and_a_restart(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    writes, root = str(tmp_path / "writes"), str(tmp_path / "root")
    _split(t.profile_writes, writes, "written_at")
    want = sorted((r["user_id"], r["written_at"]) for r in ps.upsert_profiles(t.profile_writes).collect())

    def stored():
        found = jobs.maintain_profile_store(spark, writes, t.profile_writes.schema, root, files_per_batch=1)
        return sorted((r["user_id"], r["written_at"]) for r in found.collect())

    assert stored() == want
    _lose_last_commit(root)
    assert stored() == want
    store = VersionedStore(spark, f"{root}/store")
    for _ in range(2):
        folded = jobs.compact_profile_store(store)
        assert sorted((r["user_id"], r["written_at"]) for r in folded.collect()) == want
        assert len(jobs.current_versions(store)) == 1
    assert stored() == want
    t.profile_writes.limit(5).withColumn("user_id", F.lit(-1).cast("long")).write.mode("append").parquet(writes)
    assert [u for u, _ in stored()] == [-1, *(u for u, _ in want)]


def _profiles(df):
    return {r["user_id"]: r["features"] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_viewer_profile_stream_equals_batch(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    streamed = viewer_profiles.stream_viewer_profiles(spark, folder)
    assert streamed.count() == streamed.select("user_id").distinct().count()
    assert _profiles(streamed) == _profiles(features.user_profiles(spark, folder))


class Kept:
    """What a stream keeps of a group of viewers."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_keeps_the_newest_ratings_of_many_viewers():
    def newest(*rated):
        frame = pd.DataFrame(rated, columns=["user_id", "item_id", "packed"])
        return [tuple(r) for found in viewer_profiles.keep_newest((0,), iter([frame]), kept) for r in found.to_numpy().tolist()]

    kept = Kept()
    assert newest((1, 5, 80), (2, 5, 90), (1, 5, 70), (1, 6, 10)) == [(1, 5, 80), (1, 6, 10), (2, 5, 90)]
    assert newest((2, 5, 90), (1, 5, 79)) == []
    assert newest((1, 6, 11), (2, 5, 90)) == [(1, 5, 80), (1, 6, 11)]


def test_viewer_profile_stream_over_late_files_copies_and_a_restart(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    path, root = str(tmp_path / "ratings"), str(tmp_path / "root")
    _split(t.ratings, path, "rated_at")
    status = quality.quarantine_viewers(t.viewers, t.occupations)
    want = _profiles(features.user_profiles(spark, small_dir))

    def stored():
        return _profiles(viewer_profiles.maintain_viewer_profiles(
            spark, path, t.ratings.schema, status, t.catalog, root, files_per_batch=1))

    assert stored() == want
    _lose_last_commit(root)
    assert stored() == want
    rejected = quality.quarantine_ratings(t.ratings, status, t.catalog).where("not valid").drop("valid")
    kept = spark.read.parquet(f"{root}/quarantine").select(rejected.columns).distinct()
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in rejected.collect()}
