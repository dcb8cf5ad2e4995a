"""The profile store: user -> sparse profile, maintained from a log of text writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowan.functions.profiles import decode_profile, encode_profile, profile_is_valid


def decode_profile_writes(profile_writes: DataFrame) -> DataFrame:
    """Every distinct write with its parsed map and validity.

    Returns ``user_id, written_at, profile, features, valid``; invalid or null text
    has null features.
    """
    d = profile_writes.select("user_id", "written_at", "profile").distinct()
    return d.select(
        "user_id", "written_at", "profile",
        decode_profile(F.col("profile")).alias("features"),
        profile_is_valid(F.col("profile")).alias("valid"),
    )


def newest_writes(valid_writes: DataFrame) -> DataFrame:
    """Each user's newest write, ties to the greater text: ``user_id, written_at, profile``."""
    best = valid_writes.groupBy("user_id").agg(F.max(F.struct("written_at", "profile")).alias("_w"))
    return best.select("user_id", "_w.written_at", "_w.profile")


def upsert_profiles(profile_writes: DataFrame) -> DataFrame:
    """Current profile per user: the newest valid write, ties to the greater text.

    Only validity is checked before the per-user aggregation, which combines
    map-side and carries the text; the winning text alone is parsed afterwards.
    Repeated writes and the order of the log do not change the result.
    """
    best = newest_writes(profile_writes.where(profile_is_valid(F.col("profile"))))
    return best.select("user_id", decode_profile(F.col("profile")).alias("features"), "written_at")


def merge_into_store(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Newest-wins merge of ``(user_id, features, written_at, profile)`` rows."""
    both = store.select("user_id", "written_at", "profile").unionByName(
        updates.select("user_id", "written_at", "profile")
    )
    best = both.groupBy("user_id").agg(F.max(F.struct("written_at", "profile")).alias("_w"))
    return best.select(
        "user_id",
        decode_profile(F.col("_w.profile")).alias("features"),
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.profile").alias("profile"),
    )


def requested_users(score_requests: DataFrame) -> DataFrame:
    """Distinct non-null requesting users (a heavy requester collapses map-side)."""
    return score_requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def lookup_profiles(profiles: DataFrame, score_requests: DataFrame) -> DataFrame:
    """Current profiles of the users who asked for recommendations."""
    return profiles.join(requested_users(score_requests), "user_id", "left_semi").select("user_id", "features")


def refresh_profiles(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Computed profiles replace stored ones; users only in the store keep theirs.

    Returns ``user_id, features, source`` with source ``computed`` or ``stored``.
    """
    c = computed.select("user_id", "features", F.lit("computed").alias("source"))
    kept = stored.join(computed.select("user_id"), "user_id", "left_anti").select(
        "user_id", "features", F.lit("stored").alias("source")
    )
    return c.unionByName(kept)


def store_text(profiles: DataFrame) -> DataFrame:
    """``(user_id, profile)``: profiles in the store's text form."""
    return profiles.select("user_id", encode_profile(F.col("features")).alias("profile"))


def profile_versions(profile_writes: DataFrame) -> DataFrame:
    """Every profile a user has had: ``user_id, features, written_at, replaced_at``.

    Of several valid writes at one time the greatest text counts. ``replaced_at`` is the time of
    the user's next valid write, null for the current profile.
    """
    valid = profile_writes.where(profile_is_valid(F.col("profile")))
    writes = valid.groupBy("user_id", "written_at").agg(F.max("profile").alias("profile"))
    following = F.lead("written_at").over(Window.partitionBy("user_id").orderBy("written_at"))
    return writes.select(
        "user_id", decode_profile(F.col("profile")).alias("features"), "written_at", following.alias("replaced_at")
    )


def compare_profiles(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """For each slot, how many users have the same value in both profiles, and how many do not.

    Only users with both profiles count, and an absent slot is 0.0. Returns ``slot, equal,
    different, stored_only, computed_only``; users with 0.0 on both sides are in no count.
    """
    both = stored.select("user_id", F.col("features").alias("s")).join(
        computed.select("user_id", F.col("features").alias("c")), "user_id"
    )
    slots = both.select("s", "c", F.explode(F.array_union(F.map_keys("s"), F.map_keys("c"))).alias("slot"))
    values = slots.select(
        "slot", *[F.coalesce(F.try_element_at(side, F.col("slot")), F.lit(0.0)).alias(side) for side in ("s", "c")]
    ).where("s <> 0 or c <> 0")
    counts = {"equal": "s = c", "different": "s <> c and s <> 0 and c <> 0", "stored_only": "c = 0", "computed_only": "s = 0"}
    return values.groupBy("slot").agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in counts.items()])
