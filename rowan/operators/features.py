"""Profile features built from the clean ratings, demographics and the catalog.

All per-user features come out of one ``groupBy("user_id")`` over the clean ratings
(count, the rated items and 19 genre sums, combined map-side), joined once to the
valid viewers. A user's profile holds at most one entry per catalog item plus the
fixed slots, so the per-user collect is bounded by the catalog size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.functions.numbers import quantize
from rowan.layout import DEFAULT_LAYOUT, ProfileLayout
from rowan.operators.quality import distinct_viewers, vocabulary_codes
from rowan.session import bounded_broadcast

ENTRY_TYPE = "array<struct<key:int,value:double>>"


def genre_flags(catalog: DataFrame) -> DataFrame:
    """``(item_id, genre_flags)`` of the catalog, broadcast after a size check."""
    return bounded_broadcast(catalog.select("item_id", "genre_flags"))


def flag(flags: Column, g: int) -> Column:
    """Flag of genre ``g`` (0 when the array is short)."""
    return F.coalesce(F.get(flags, g), F.lit(0))


def _entry(slot, value: Column) -> Column:
    s = slot if isinstance(slot, Column) else F.lit(slot)
    return F.struct(s.cast("int").alias("key"), value.cast("double").alias("value"))


def item_slot(item_id: Column) -> Column:
    return (item_id - 1).cast("int")


def checked_item_slot(item_id: Column, layout: ProfileLayout) -> Column:
    """Slot of an item's rating; an item outside the layout's item range is an error."""
    return F.when(
        (item_id >= 1) & (item_id <= layout.item_slots), item_slot(item_id)
    ).otherwise(
        F.raise_error(
            F.concat(F.lit("item id outside the profile layout's item slots: "), item_id.cast("string"))
        ).cast("int")
    )


def rating_summary(latest: DataFrame, catalog: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per user with clean ratings: ``n``, ``rated`` entries and ``genre_sums``.

    ``rated`` is the array of (slot, rating) entries; ``genre_sums[g]`` is the sum
    of rating x flag g over the user's clean ratings.
    """
    r = latest.join(genre_flags(catalog), "item_id")
    sums = [
        F.sum(F.col("rating") * flag(F.col("genre_flags"), g)).alias(f"_g{g}")
        for g in range(layout.num_genres)
    ]
    agg = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_list(_entry(checked_item_slot(F.col("item_id"), layout), F.col("rating"))).alias("rated"),
        *sums,
    )
    return agg.select(
        "user_id", "n", "rated",
        F.array(*[F.col(f"_g{g}").cast("bigint") for g in range(layout.num_genres)]).alias("genre_sums"),
    )


def affinity_raw(genre_sums: Column, n: Column, g: int) -> Column:
    return F.get(genre_sums, g).cast("double") / n.cast("double")


def affinity(genre_sums: Column, n: Column, g: int) -> Column:
    """``affinity_raw`` with two decimals, as ``quantize`` rounds it.

    Whole numbers decide nearly all cases. Only a ratio halfway between two hundredths is
    printed, since there the binary value decides.
    """
    total, twice = F.get(genre_sums, g), 2 * n
    shifted = 200 * total + n
    halfway = (F.pmod(shifted, twice) == 0) | (total < 0)
    hundredths = F.call_function("div", shifted, twice)
    return F.when(halfway, quantize(affinity_raw(genre_sums, n, g))).otherwise(hundredths.cast("double") / F.lit(100.0))


def user_rating_count(latest: DataFrame) -> DataFrame:
    """``(user_id, n)``: number of distinct items with a clean rating."""
    return latest.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def ratings_with_genres(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per clean rating and per genre whose flag is set for its item."""
    genres = catalog.select(
        "item_id", F.posexplode("genre_flags").alias("genre", "_flag")
    ).where(F.col("_flag") == 1).select("item_id", "genre")
    genres = bounded_broadcast(genres)
    return latest.join(genres, "item_id").select(
        "user_id", "item_id", "rating", F.col("genre").cast("int").alias("genre")
    )


def quantize_features(latest: DataFrame, catalog: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Raw genre ratios and their two-decimal form, per user and genre."""
    s = rating_summary(latest, catalog, layout)
    raws = F.array(*[affinity_raw(F.col("genre_sums"), F.col("n"), g) for g in range(layout.num_genres)])
    return s.select("user_id", F.posexplode(raws).alias("genre", "raw")).select(
        "user_id", F.col("genre").cast("int").alias("genre"), "raw", quantize(F.col("raw")).alias("rounded")
    )


def genre_affinity(latest: DataFrame, catalog: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per user and genre: sum(rating x flag) / all the user's ratings, two decimals."""
    return quantize_features(latest, catalog, layout).select(
        "user_id", "genre", F.col("rounded").alias("affinity")
    )


def user_rating_vector(latest: DataFrame) -> DataFrame:
    """``(user_id, ratings)``: map from slot item_id - 1 to the rating."""
    return latest.groupBy("user_id").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(_entry(item_slot(F.col("item_id")), F.col("rating"))))
        ).alias("ratings")
    )


def item_raters(latest: DataFrame) -> DataFrame:
    """``(item_id, users, n)``: ascending distinct raters of each item.

    Clean ratings hold one row per (user, item), so a plain list is already distinct.
    The result row of an item is as large as its rater list; jobs that need the
    raters at scale use the ungrouped clean ratings instead.
    """
    return latest.groupBy("item_id").agg(F.sort_array(F.collect_list("user_id")).alias("users")).select(
        "item_id", "users", F.size("users").cast("bigint").alias("n")
    )


def gender_code(gender: Column) -> Column:
    return F.when(gender == "M", F.lit(0.0)).when(gender == "F", F.lit(1.0))


def demographic_entries(viewer_status: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT) -> Column:
    return F.array(
        _entry(layout.age, F.col("age")),
        _entry(layout.gender, gender_code(F.col("gender"))),
        _entry(layout.occupation, F.col("occupation_code")),
    )


def demographic_features(viewer_status: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Three rows per valid viewer: age, gender code and occupation code slots."""
    v = viewer_status.where("valid")
    return v.select("user_id", F.inline(demographic_entries(v, layout))).select(
        "user_id", F.col("key").alias("slot"), "value"
    )


def encode_occupation(viewers: DataFrame, occupations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occupation names replaced by vocabulary codes, plus the set-aside users.

    Returns ``(encoded, unknown)``: ``encoded`` has ``user_id, occupation, code``;
    ``unknown`` has the user_ids whose occupation is null or not in the vocabulary.
    """
    v = distinct_viewers(viewers).select("user_id", F.lower(F.trim("occupation")).alias("_occ"))
    vocab = vocabulary_codes(occupations)
    encoded = v.join(vocab, "_occ").select(
        "user_id", F.col("vocab_name").alias("occupation"), F.col("occupation_code").alias("code")
    )
    unknown = v.join(vocab, "_occ", "left_anti").select("user_id")
    return encoded, unknown


def count_and_affinity_entries(n: Column, genre_sums: Column, layout: ProfileLayout) -> Column:
    """Rating-count and affinity entries; none for a user without ratings."""
    entries = F.array(
        _entry(layout.rating_count, n),
        *[
            _entry(layout.affinity_first + g, affinity(genre_sums, n, g))
            for g in range(layout.num_genres)
        ],
    )
    return F.when(F.coalesce(n, F.lit(0)) >= 1, entries).otherwise(F.array().cast(ENTRY_TYPE))


def profile_parts(
    viewer_status: DataFrame, latest: DataFrame, catalog: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """``(user_id, features, n, genre_sums)`` for every valid viewer.

    ``features`` is the sparse profile; ``n`` and ``genre_sums`` are kept for jobs
    that recompute counts and affinities (null for viewers without ratings).
    """
    v = viewer_status.where("valid").select("user_id", "age", "gender", "occupation_code")
    s = rating_summary(latest, catalog, layout)
    j = v.join(s, "user_id", "left")
    entries = F.concat(
        F.coalesce(F.col("rated"), F.array().cast(ENTRY_TYPE)),
        demographic_entries(v, layout),
        count_and_affinity_entries(F.col("n"), F.col("genre_sums"), layout),
    )
    return j.select(
        "user_id",
        F.map_from_entries(F.sort_array(entries)).alias("features"),
        "n",
        "genre_sums",
    )


def user_profiles(
    viewer_status: DataFrame, latest: DataFrame, catalog: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """One sparse profile ``(user_id, features map<int,double>)`` per valid viewer."""
    return profile_parts(viewer_status, latest, catalog, layout).select("user_id", "features")
