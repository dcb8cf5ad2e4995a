"""Feature jobs over a folder of raw tables; each takes ``(spark, folder)``.

They read ``ratings``, ``viewers``, ``occupations`` and ``catalog`` and return the
cleaned inputs, profile features and per-item training sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.libsvm import libsvm_line
from rowan.functions.profiles import encode_profile
from rowan.layout import DEFAULT_LAYOUT
from rowan.operators import features as feat
from rowan.operators import quality
from rowan.operators import training_sets as ts
from rowan.session import bounded_broadcast, materialize, run_folder
from rowan.sources.tables import Tables

LAYOUT = DEFAULT_LAYOUT


def _viewer_status(t: Tables) -> DataFrame:
    return quality.quarantine_viewers(t.viewers, t.occupations)


def clean_ratings(t: Tables, status: DataFrame | None = None) -> DataFrame:
    status = _viewer_status(t) if status is None else status
    return quality.latest_ratings(t.ratings, status, t.catalog)


def _profile_parts(t: Tables) -> DataFrame:
    status = _viewer_status(t)
    return feat.profile_parts(status, clean_ratings(t, status), t.catalog, LAYOUT)


def _classified(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write a classification once, then its rejected rows as the quarantine table."""
    root = run_folder(spark, job)
    out = materialize(df, f"{root}/classified")
    out.where(~F.col("valid")).write.parquet(f"{root}/quarantine")
    return out


def quarantine_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct viewer, valid or rejected with the first failing check.

    Rejected viewers are also written, with their reason, to a quarantine table.
    """
    return _classified(_viewer_status(Tables(spark, folder)), spark, "viewer_quarantine")


def quarantine_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct rating row, valid or rejected with the first failing check.

    Rejected rows are also written, with their reason, to a quarantine table.
    """
    t = Tables(spark, folder)
    return _classified(quality.quarantine_ratings(t.ratings, _viewer_status(t), t.catalog), spark,
                       "rating_quarantine")


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ratings: one current rating per user and item."""
    return clean_ratings(Tables(spark, folder))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation requests with redeliveries collapsed."""
    return quality.dedupe_requests(Tables(spark, folder).score_requests)


def user_rating_count(spark: SparkSession, folder: str) -> DataFrame:
    return feat.user_rating_count(clean_ratings(Tables(spark, folder)))


def ratings_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feat.ratings_with_genres(clean_ratings(t), t.catalog)


def genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feat.genre_affinity(clean_ratings(t), t.catalog, LAYOUT)


def quantize_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feat.quantize_features(clean_ratings(t), t.catalog, LAYOUT)


def user_rating_vector(spark: SparkSession, folder: str) -> DataFrame:
    return feat.user_rating_vector(clean_ratings(Tables(spark, folder)))


def item_raters(spark: SparkSession, folder: str) -> DataFrame:
    return feat.item_raters(clean_ratings(Tables(spark, folder)))


def demographic_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.demographic_features(_viewer_status(Tables(spark, folder)), LAYOUT)


def encode_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers with a known occupation, as vocabulary name and code.

    Users whose occupation is null or not in the vocabulary are written to a side table.
    """
    t = Tables(spark, folder)
    encoded, unknown = feat.encode_occupation(t.viewers, t.occupations)
    unknown.write.parquet(run_folder(spark, "unknown_occupations"))
    return encoded


def profiles_from(t: Tables) -> DataFrame:
    return _profile_parts(t).select("user_id", "features")


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles_from(Tables(spark, folder))


def rater_profiles(spark: SparkSession, folder: str, items: Sequence[int]) -> DataFrame:
    """The profiles of all viewers who have rated any of ``items``.

    All examples of these items come from them, so nothing is computed for other viewers.
    """
    t = Tables(spark, folder)
    raters = ts.select_targets(quality.usable_ratings(t.ratings, t.catalog), items).select("user_id").distinct()
    raters = bounded_broadcast(materialize(raters, run_folder(spark, "raters")))
    t.ratings, t.viewers = (table.join(raters, "user_id", "left_semi") for table in (t.ratings, t.viewers))
    return profiles_from(t)


def encode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile in the store's text form."""
    return user_profiles(spark, folder).select("user_id", encode_profile(F.col("features")).alias("profile"))


def select_targets(spark: SparkSession, folder: str) -> DataFrame:
    return ts.select_targets(clean_ratings(Tables(spark, folder)), ts.DEFAULT_TARGETS)


def hold_out_target(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled examples for every rated item."""
    return ts.hold_out_target(user_profiles(spark, folder), LAYOUT)


def item_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    return ts.item_training_sets(rater_profiles(spark, folder, ts.DEFAULT_TARGETS), LAYOUT, ts.DEFAULT_TARGETS)


def training_sets_exclude_target(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ts.training_sets_exclude_target(_profile_parts(t), t.catalog, LAYOUT, ts.DEFAULT_TARGETS)


def libsvm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Target items' examples as LIBSVM text lines."""
    ex = item_training_sets(spark, folder)
    return ex.select("item_id", "user_id", libsvm_line(F.col("label"), F.col("features"), LAYOUT).alias("line"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    ex = item_training_sets(spark, folder)
    return ts.train_test_split(ex).select("item_id", "user_id", "side")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ts.dataset_summary(ts.train_test_split(item_training_sets(spark, folder)))


def slice_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 31 examples of item 10 by user_id, as parity samples."""
    ex = ts.item_training_sets(user_profiles(spark, folder), LAYOUT, [10])
    return ts.slice_rows(ex, 0, 31).select("position", "item_id", "user_id", "label", "features")
