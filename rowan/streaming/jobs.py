"""Structured Streaming jobs: answering recommendation requests, and keeping the
profile store current from the profile write log.

Each micro-batch becomes one version of a store, marked complete after all its rows are
written. A batch that runs again after a stop finds its version complete and adds none,
and a version that a stop left incomplete is never read. With the checkpoint, a restart on
the same ``root`` neither loses nor repeats output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.profiles import decode_profile, profile_is_valid
from rowan.operators import profile_store as ps
from rowan.operators import ranking
from rowan.plans.recommend import RANKED_ITEMS, load_item_forests
from rowan.session import materialize, run_folder
from rowan.sources.store import VersionedStore, new_label
from rowan.sources.tables import Tables

FILES_PER_BATCH = 1000
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # a batch saves only its changes
}
FOLDED = ".folded-"  # in the label of a version that takes the place of all before it


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, so it need not fit in the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def follow(spark: SparkSession, path: str, schema, handle, root: str, files_per_batch: int,
           prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, mode: str = "append") -> None:
    """Hand the new Parquet rows at ``path`` (a file or a folder of files) to ``handle``, batch by batch.

    ``prepare`` is applied to the stream itself and may keep state from batch to batch. What
    it keeps is right only if ``handle`` runs every batch it gets, repeated ones included.
    """
    # As a pattern, because a stream takes a plain path for a folder, and a table may be one file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    with state_on_disk(spark):
        query = (prepare(stream).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
                 .outputMode(mode).trigger(availableNow=True).start())
    query.awaitTermination()


def batch_versions(store: VersionedStore, batch_id: int) -> list[str]:
    """The complete versions that a batch has written; none if it has to run."""
    return store.complete_versions(f"{batch_id:020d}-")


def new_version(batch_id: int) -> str:
    """A fresh label, so that a batch that runs again never meets what a stop left incomplete."""
    return f"{batch_id:020d}-{uuid.uuid4().hex}"


def current_versions(store: VersionedStore) -> list[str]:
    """The newest folded version, if there is one, and all that came after it."""
    versions = store.complete_versions()
    folded = [n for n, v in enumerate(versions) if FOLDED in v]
    return versions[folded[-1]:] if folded else versions


def folded_label(newest: str) -> str:
    """A label for the version that takes the place of ``newest`` and all before it."""
    return f"{newest.split(FOLDED)[0]}{FOLDED}{new_label()}"


def read_versions(spark: SparkSession, store: VersionedStore, schema: str) -> DataFrame:
    """The rows of all current versions; none if nothing is written yet."""
    paths = [store.version_path(v) for v in current_versions(store)]
    return spark.read.schema(schema).option("basePath", store.root).parquet(*paths) if paths else spark.createDataFrame([], schema)


ANSWER_SCHEMA = ("request_id bigint, user_id bigint, requested_at timestamp, received_at timestamp, source string, "
                 "item_id bigint, score double, answered boolean")


def answer_requests(
    spark: SparkSession,
    requests_path: str,
    request_schema,
    recommendations: DataFrame,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the requests at ``requests_path``; answer each request id once.

    ``recommendations`` is a static ``(user_id, item_id, score)`` table, one row per stored
    profile. The stream's state holds the ids of all requests received so far, so a batch
    costs what it brings, and a request is answered however late it comes. The sink keeps
    answers (``answered=true``) apart from requests without a user or a profile. The answers
    are returned.
    """
    sink = VersionedStore(spark, f"{root}/answers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session, where adaptive execution can split a busy user.
        path = f"{root}/received/{new_version(batch_id)}"
        batch.write.parquet(path)
        if batch_versions(sink, batch_id):
            return
        rows = spark.read.schema(request_schema).parquet(path)
        found = rows.join(recommendations, "user_id", "left").withColumn("answered", F.col("item_id").isNotNull())
        sink.write(found, new_version(batch_id), partition_by=["answered"])

    follow(spark, requests_path, request_schema, handle, root, files_per_batch,
           prepare=lambda requests: requests.dropDuplicates(["request_id"]))
    return read_versions(spark, sink, ANSWER_SCHEMA).where("answered").select("request_id", "user_id", "item_id", "score")


def score_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recommendation requests answered as they arrive with the best of items 1..10.

    Each stored profile is scored once into a recommendations table; the stream then only
    looks requests up in it, so a user sending many requests costs no extra scoring. A later
    run on the same ``root`` goes on where the last one stopped.
    """
    t = Tables(spark, folder)
    root = root or run_folder(spark, "request_stream")
    recs = ranking.top1(ranking.item_scores(ps.upsert_profiles(t.profile_writes), load_item_forests(t, RANKED_ITEMS)))
    recs = materialize(recs, f"{root}/recommendations/{uuid.uuid4().hex}")
    return answer_requests(spark, f"{folder.rstrip('/')}/score_requests.parquet", t.score_requests.schema, recs, root)


STORE_SCHEMA = "user_id bigint, written_at timestamp, profile string"


def fold_versions(store: VersionedStore, schema: str = STORE_SCHEMA) -> DataFrame:
    """Each user's newest write over all versions, ties to the greater text."""
    return ps.newest_writes(read_versions(store.spark, store, schema))


def compact_profile_store(store: VersionedStore) -> DataFrame:
    """Fold all versions of a profile store into a new one, and return its profiles.

    The new version takes the place of the others once it is complete; until then, and for
    readers that have begun with them, they stay as they are. Versions added later count on
    top of it. A version may hold older writes than the ones before it: the newest write of
    a user wins wherever it is.
    """
    versions = current_versions(store)
    folded = fold_versions(store)
    if versions and not (len(versions) == 1 and FOLDED in versions[0]):
        folded = store.write(folded, folded_label(versions[-1]))
    return folded.select("user_id", decode_profile(F.col("profile")).alias("features"), "written_at")


def maintain_profile_store(spark: SparkSession, writes_path: str, write_schema, root: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append each micro-batch of profile writes to a versioned store, and return its current state.

    A version holds the newest valid write of each user in its batch, so a batch costs what it
    brings and not what the store holds. Invalid writes go to a quarantine table.
    """
    store = VersionedStore(spark, f"{root}/store")
    quarantine = VersionedStore(spark, f"{root}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_versions(store, batch_id):
            return
        valid = F.coalesce(profile_is_valid(F.col("profile")), F.lit(False))
        if not batch_versions(quarantine, batch_id):
            quarantine.write(batch.where(~valid), new_version(batch_id))
        store.write(ps.newest_writes(batch.where(valid)), new_version(batch_id))

    follow(spark, writes_path, write_schema, handle, root, files_per_batch)
    return fold_versions(store).select("user_id", decode_profile(F.col("profile")).alias("features"), "written_at")


def stream_profile_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The profile store kept current from the write log read as a stream.

    A later run on the same ``root`` goes on where the last one stopped.
    """
    return maintain_profile_store(spark, f"{folder.rstrip('/')}/profile_writes.parquet",
                                  Tables(spark, folder).profile_writes.schema, root or run_folder(spark, "profile_stream"))
