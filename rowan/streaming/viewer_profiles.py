"""Viewer profiles kept current while ratings arrive."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowan.operators import features as feat
from rowan.operators import quality
from rowan.session import materialize, run_folder
from rowan.sources.store import VersionedStore
from rowan.sources.tables import Tables
from rowan.streaming.jobs import (
    FILES_PER_BATCH,
    batch_versions,
    current_versions,
    folded_label,
    follow,
    new_version,
    read_versions,
)

PROFILE_SCHEMA = "user_id bigint, features map<int,double>, batch bigint"
RATED_SCHEMA = "user_id bigint, item_id bigint, packed bigint"
VIEWER_GROUPS = 32_768  # what a stream keeps is found by group, so a stream's number must not change
BEFORE_RATINGS = -1  # the batch number of the profiles that hold demographics alone
FOLD_AFTER = 50  # versions of the profile store that readers put up with


def current_profiles(store: VersionedStore) -> DataFrame:
    """Each viewer's profile as the newest batch that changed it left it."""
    return newest_profiles(store).select("user_id", "features")


def newest_profiles(store: VersionedStore) -> DataFrame:
    rows = read_versions(store.spark, store, PROFILE_SCHEMA)
    newest = rows.groupBy("user_id").agg(F.max_by(F.struct("features", "batch"), "batch").alias("newest"))
    return newest.select("user_id", "newest.features", "newest.batch")


def keep_newest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add ratings to those kept of a group of viewers; returns all ratings of each viewer for whom any has changed.

    One packed rating is kept for each viewer and title, so no more than the catalog's titles
    of a viewer, however often they rate.
    """
    columns = ["user_id", "item_id", "packed"]
    new = [frame[columns].to_numpy(np.int64) for frame in frames]
    kept = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(-1, 3)
    rows = np.concatenate([*new, kept])  # the kept ones last, so that they win over their copies
    order = np.lexsort(rows.T[::-1])
    rows, is_new = rows[order], order < len(rows) - len(kept)
    last = np.append((rows[1:, :2] != rows[:-1, :2]).any(axis=1), True)
    rows, is_new = rows[last], is_new[last]
    if is_new.any():
        state.update((rows.astype("<i8").tobytes(),))
        yield pd.DataFrame(rows[np.isin(rows[:, 0], rows[is_new, 0])], columns=columns)


def ratings_by_viewer(ratings: DataFrame) -> DataFrame:
    """For each viewer of whom a batch of the stream brings something new, all newest ratings so far.

    Viewers are handled in groups, because a call for each of them takes far longer than its work.
    """
    group = F.pmod(F.xxhash64("user_id"), F.lit(VIEWER_GROUPS)).alias("viewers")
    packed = ratings.select(group, "user_id", "item_id", quality.packed_rating().alias("packed"))
    return packed.groupBy("viewers").applyInPandasWithState(
        keep_newest, RATED_SCHEMA, "ratings binary", "update", GroupStateTimeout.NoTimeout)


def maintain_viewer_profiles(
    spark: SparkSession,
    ratings_path: str,
    rating_schema,
    viewer_status: DataFrame,
    catalog: DataFrame,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the ratings at ``ratings_path`` into a store of profiles; returns its current state.

    The stream's state holds the newest rating that each viewer gave each title. A batch
    updates it and computes anew the profiles of the viewers it changes, so it costs what it
    brings, whatever was rated before. Since the newest rating of a title wins wherever it
    arrived, order, lateness and copies change nothing. A second stream over the same ratings
    writes the rejected ones to a quarantine table with the reason.
    """
    profiles, quarantine = VersionedStore(spark, f"{root}/profiles"), VersionedStore(spark, f"{root}/quarantine")
    status = materialize(viewer_status, f"{root}/viewers/{uuid.uuid4().hex}")

    def reject(batch: DataFrame, batch_id: int) -> None:
        if not batch_versions(quarantine, batch_id):
            quarantine.write(batch.distinct(), new_version(batch_id))

    def store_profiles(viewers: DataFrame, rated: DataFrame, batch_id: int) -> None:
        computed = feat.user_profiles(viewers, rated, catalog)
        profiles.write(computed.withColumn("batch", F.lit(batch_id).cast("bigint")), new_version(batch_id))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session, where adaptive execution can split a busy title.
        path = f"{root}/rated/{new_version(batch_id)}"
        batch.write.parquet(path)
        if batch_versions(profiles, batch_id):
            return
        newest = spark.read.schema(RATED_SCHEMA).parquet(path)
        rated = newest.select("user_id", "item_id", quality.unpacked_rating(F.col("packed")).alias("rating"))
        store_profiles(status.join(newest.select("user_id"), "user_id", "left_semi"), rated, batch_id)
        versions = current_versions(profiles)
        if len(versions) > FOLD_AFTER:
            profiles.write(newest_profiles(profiles), folded_label(versions[-1]))

    if not batch_versions(profiles, BEFORE_RATINGS):
        store_profiles(status, spark.createDataFrame([], "user_id bigint, item_id bigint, rating int"), BEFORE_RATINGS)
    follow(spark, ratings_path, rating_schema, reject, f"{root}/rejected", files_per_batch,
           lambda ratings: quality.check_ratings(ratings, status, catalog).where("not valid").drop("valid"))
    follow(spark, ratings_path, rating_schema, handle, root, files_per_batch,
           lambda ratings: ratings_by_viewer(quality.usable_ratings(ratings, catalog)), mode="update")
    return current_profiles(profiles)


def stream_viewer_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every viewer's profile, kept current from the rating log read as a stream.

    A later run on the same ``root`` goes on where the last one stopped.
    """
    t = Tables(spark, folder)
    return maintain_viewer_profiles(
        spark, f"{folder.rstrip('/')}/ratings.parquet", t.ratings.schema,
        quality.quarantine_viewers(t.viewers, t.occupations), t.catalog, root or run_folder(spark, "viewer_profile_stream"),
    )
