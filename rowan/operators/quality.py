"""Validation of raw inputs: viewers, rating events and recommendation requests.

Every feature job starts from these: rejected rows are kept with a reason instead of
being dropped silently, and the clean ratings hold one current rating per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.session import bounded_broadcast

RATING_MIN, RATING_MAX = 1, 5


def normalized_name(c: Column) -> Column:
    """Names compare trimmed of spaces and lower-cased."""
    return F.lower(F.trim(c))


def vocabulary_codes(occupations: DataFrame) -> DataFrame:
    """``(_occ, occupation_code, vocab_name)``: normalised name -> line number."""
    vocab = occupations.select(
        normalized_name(F.col("name")).alias("_occ"),
        F.col("line").cast("int").alias("occupation_code"),
        F.col("name").alias("vocab_name"),
    )
    return bounded_broadcast(vocab)


def distinct_viewers(viewers: DataFrame) -> DataFrame:
    """One row per user_id; rows sharing a user_id are exact copies."""
    return viewers.dropDuplicates(["user_id"])


def quarantine_viewers(viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Classify each viewer as usable or rejected, with the first failing check.

    gender is trimmed and upper-cased and must be M or F; occupation is trimmed and
    lower-cased and must be a vocabulary name; age must be present. Returns
    ``user_id, age, gender, occupation, occupation_code, valid, reason``.
    """
    v = distinct_viewers(viewers).select(
        "user_id",
        "age",
        F.upper(F.trim("gender")).alias("_g"),
        normalized_name(F.col("occupation")).alias("_occ"),
    )
    j = v.join(vocabulary_codes(occupations), "_occ", "left")
    gender_ok = F.coalesce(F.col("_g").isin("M", "F"), F.lit(False))
    occ_ok = F.col("occupation_code").isNotNull()
    age_ok = F.col("age").isNotNull()
    reason = (
        F.when(~gender_ok, F.lit("gender"))
        .when(~occ_ok, F.lit("occupation"))
        .when(~age_ok, F.lit("age"))
    )
    return j.select(
        "user_id",
        "age",
        F.when(gender_ok, F.col("_g")).alias("gender"),
        F.when(occ_ok, F.col("_occ")).alias("occupation"),
        F.col("occupation_code"),
        (gender_ok & occ_ok & age_ok).alias("valid"),
        reason.alias("reason"),
    )


def valid_viewer_ids(viewer_status: DataFrame) -> DataFrame:
    return viewer_status.where("valid").select("user_id")


def catalog_ids(catalog: DataFrame) -> DataFrame:
    return bounded_broadcast(catalog.select("item_id"))


def rating_in_range(rating: Column) -> Column:
    return rating.between(RATING_MIN, RATING_MAX)


def quarantine_ratings(ratings: DataFrame, viewer_status: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mark each distinct rating row valid or rejected, as ``check_ratings`` does."""
    return check_ratings(ratings.select("user_id", "item_id", "rating", "rated_at").distinct(), viewer_status, catalog)


def check_ratings(rows: DataFrame, viewer_status: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mark each rating row valid or rejected with the first failing check.

    Checks, in order: ``rating`` (null or outside 1..5), ``rated_at`` (null),
    ``user`` (not a valid viewer), ``item`` (not in the catalog).
    """
    items = catalog_ids(catalog).withColumn("_item_ok", F.lit(True))
    users = valid_viewer_ids(viewer_status).withColumn("_user_ok", F.lit(True))
    j = rows.join(items, "item_id", "left").join(users, "user_id", "left")
    rating_ok = F.coalesce(rating_in_range(F.col("rating")), F.lit(False))
    reason = (
        F.when(~rating_ok, F.lit("rating"))
        .when(F.col("rated_at").isNull(), F.lit("rated_at"))
        .when(F.col("_user_ok").isNull(), F.lit("user"))
        .when(F.col("_item_ok").isNull(), F.lit("item"))
    )
    return j.select(
        "user_id", "item_id", "rating", "rated_at",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def packed_rating() -> Column:
    """Time and rating in one whole number that is greater for the rating that counts."""
    return F.unix_micros(F.col("rated_at").cast("timestamp")) * 8 + F.col("rating")


def unpacked_rating(packed: Column) -> Column:
    return F.pmod(packed, F.lit(8)).cast("int")


def newest_ratings(valid: DataFrame) -> DataFrame:
    """The newest of the valid ratings for each (user_id, item_id); at equal times the greatest."""
    # One whole number each, so that the aggregation can hash its rows.
    best = valid.groupBy("user_id", "item_id").agg(F.max(packed_rating()).alias("_best"))
    return best.select(
        "user_id", "item_id",
        unpacked_rating(F.col("_best")).alias("rating"),
        F.timestamp_micros(F.shiftright("_best", 3)).alias("rated_at"),
    )


def usable_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows that pass every check but that of their viewer."""
    ok = ratings.where(rating_in_range(F.col("rating")) & F.col("rated_at").isNotNull())
    return ok.join(catalog_ids(catalog), "item_id", "left_semi")


def latest_ratings(ratings: DataFrame, viewer_status: DataFrame, catalog: DataFrame) -> DataFrame:
    """The clean ratings: one current rating per (user_id, item_id).

    Among valid rows the greatest ``rated_at`` wins, then the greatest rating.
    Row-wise checks run first and reach the Parquet scan; the catalog check is a
    broadcast semi-join; the aggregation combines map-side before its shuffle on
    (user_id, item_id), so a heavy user spreads over many tasks; the viewer check
    runs on the reduced rows (AQE broadcasts the viewer ids when they are small,
    else it is a shuffle join with skew splitting).
    """
    return newest_ratings(usable_ratings(ratings, catalog)).join(valid_viewer_ids(viewer_status), "user_id", "left_semi")


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered rows are exact copies of the original."""
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", "user_id", "requested_at", "received_at", "source"
    )
