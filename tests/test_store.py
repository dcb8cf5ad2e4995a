"""Versioned store semantics and the size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowan.session import bounded_broadcast, run_folder
from rowan.sources.store import VersionedStore


def test_readers_take_the_newest_complete_version(spark):
    store = VersionedStore(spark, run_folder(spark, "store_test"))
    store.write(spark.createDataFrame([(1, "old")], "k int, v string"), label="00000000000000000001")
    store.write(spark.createDataFrame([(1, "new")], "k int, v string"), label="00000000000000000002")
    spark.createDataFrame([(1, "partial")], "k int, v string").write.parquet(store.version_path("00000000000000000003"))
    assert store.latest() == "00000000000000000002"
    assert [r["v"] for r in store.read().collect()] == ["new"]
    assert not store.is_complete("00000000000000000003")


def test_rewriting_a_complete_version_changes_nothing(spark):
    store = VersionedStore(spark, run_folder(spark, "store_test"))
    store.write(spark.createDataFrame([(1, "a")], "k int, v string"), label="00000000000000000001")
    again = store.write(spark.createDataFrame([(2, "b")], "k int, v string"), label="00000000000000000001")
    assert [tuple(r) for r in again.collect()] == [(1, "a")]


def _has_broadcast_hint(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_the_size_bound(spark):
    small = spark.range(10).select(F.col("id").alias("k"))
    assert _has_broadcast_hint(bounded_broadcast(small))
    assert not _has_broadcast_hint(bounded_broadcast(small, max_bytes=0))
