"""Per-item training sets derived from user profiles.

A profile already holds every clean rating of its user, so the examples are made by
exploding each profile's rating entries: no join between ratings and profiles, and
no shuffle. One example per (item, rater) exists by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowan.functions.numbers import quantize
from rowan.layout import DEFAULT_LAYOUT, ProfileLayout
from rowan.operators.features import flag, genre_flags

DEFAULT_TARGETS = tuple(range(1, 21))
RANKED_ITEMS = tuple(range(1, 11))

# Train/test split: an arithmetic hash of (seed, item_id, user_id) modulo a prime.
# Each product stays below 2**61, so the sum of three fits a signed 64-bit integer.
SPLIT_PRIME = 2147483647
SPLIT_MULTIPLIERS = (1000000007, 998244353, 754974721)


def select_targets(latest: DataFrame, item_ids: Sequence[int] = DEFAULT_TARGETS) -> DataFrame:
    """Clean ratings of the chosen items only; an empty list gives no rows."""
    ids = [int(i) for i in item_ids]
    cond = F.col("item_id").isin(ids) if ids else F.lit(False)
    return latest.where(cond)


def _rated_slots(features: Column, layout: ProfileLayout, targets: Sequence[int] | None) -> Column:
    if targets is None:
        return F.map_filter(features, lambda k, v: k < layout.item_slots)
    slots = [layout.item_slot(int(i)) for i in targets]
    if not slots:
        return F.map_filter(features, lambda k, v: F.lit(False))
    return F.map_filter(features, lambda k, v: k.isin(slots))


def hold_out_target(
    profiles: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT, targets: Sequence[int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One labelled example per clean rating of a valid viewer.

    ``label`` is the rating; ``features`` is the rater's profile without the target's
    own slot (count and affinities unchanged). ``targets`` limits the items; ``keep`` names
    further columns of the profiles that each of their examples gets.
    """
    rows = profiles.select(
        "user_id", "features", *keep,
        F.explode(_rated_slots(F.col("features"), layout, targets)).alias("_slot", "label"),
    )
    return rows.select(
        (F.col("_slot") + 1).cast("bigint").alias("item_id"),
        "user_id",
        F.col("label").cast("double").alias("label"),
        F.map_filter("features", lambda k, v: k != F.col("_slot")).alias("features"),
        *keep,
    )


def item_training_sets(
    profiles: DataFrame, layout: ProfileLayout = DEFAULT_LAYOUT, targets: Sequence[int] = DEFAULT_TARGETS
) -> DataFrame:
    """Examples of the target items only."""
    return hold_out_target(profiles, layout, list(targets))


def training_sets_exclude_target(
    parts: DataFrame,
    catalog: DataFrame,
    layout: ProfileLayout = DEFAULT_LAYOUT,
    targets: Sequence[int] = DEFAULT_TARGETS,
) -> DataFrame:
    """Examples whose count and affinities leave the target rating out.

    ``parts`` is :func:`rowan.operators.features.profile_parts`. The count slot holds
    n - 1 and each affinity (sum without the target) / max(n - 1, 1), two decimals.
    """
    rows = parts.select(
        "user_id", "features", "n", "genre_sums",
        F.explode(_rated_slots(F.col("features"), layout, list(targets))).alias("_slot", "label"),
    ).withColumn("item_id", (F.col("_slot") + 1).cast("bigint"))
    rows = rows.join(genre_flags(catalog), "item_id")
    n1 = F.col("n") - 1
    denom = F.greatest(n1, F.lit(1)).cast("double")
    affinities = [
        quantize(
            (F.get("genre_sums", g) - F.col("label") * flag(F.col("genre_flags"), g)).cast("double") / denom
        )
        for g in range(layout.num_genres)
    ]
    fixed = [layout.rating_count, *layout.affinity_slots]
    kept = F.map_filter(
        "features", lambda k, v: (k != F.col("_slot")) & ~k.isin(fixed)
    )
    recomputed = F.map_from_arrays(
        F.array(*[F.lit(s) for s in fixed]),
        F.array(n1.cast("double"), *affinities),
    )
    merged = F.map_from_entries(F.array_sort(F.map_entries(F.map_concat(kept, recomputed))))
    return rows.select("item_id", "user_id", F.col("label").cast("double").alias("label"), merged.alias("features"))


def split_hash(item_id: Column, user_id: Column, seed: int) -> Column:
    """A number below ``SPLIT_PRIME`` for each (seed, item, user), repeatable in plain SQL.

    The fifth power permutes the numbers below the prime. Without it a user's numbers for
    neighbouring items would differ by a constant, and so would tell each other's side.
    """
    p = F.lit(SPLIT_PRIME).cast("long")
    a1, a2, a3 = SPLIT_MULTIPLIERS
    x = F.pmod(F.pmod(user_id, p) * a1 + F.pmod(item_id, p) * a2 + F.lit((seed % SPLIT_PRIME) * a3), p)
    square = F.pmod(x * x, p)
    return F.pmod(F.pmod(square * square, p) * x, p)


def split_side(item_id: Column, user_id: Column, frac_test: float = 0.2, seed: int = 12345) -> Column:
    """``'test'`` or ``'train'``: a function of seed, item_id and user_id only.

    The same on every run and under any partitioning, unlike a seeded random split.
    """
    cut = int(frac_test * SPLIT_PRIME)
    return F.when(split_hash(item_id, user_id, seed) < cut, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(examples: DataFrame, frac_test: float = 0.2, seed: int = 12345) -> DataFrame:
    """Adds ``side`` to every example."""
    return examples.withColumn("side", split_side(F.col("item_id"), F.col("user_id"), frac_test, seed))


def vector_width(features: Column) -> Column:
    """One more than the largest stored slot (0 for an empty map)."""
    return F.coalesce(F.array_max(F.map_keys(features)) + 1, F.lit(0))


def dataset_summary(split: DataFrame) -> DataFrame:
    """Per item: example count, train and test counts, and the vector width."""
    return split.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("side") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"),
        F.max(vector_width(F.col("features"))).cast("int").alias("width"),
    )


def slice_rows(examples: DataFrame, offset: int = 0, n: int = 31, order_by: str = "user_id") -> DataFrame:
    """Rows ``offset + 1 .. offset + n`` in ``order_by`` order, with their position.

    Spark plans the ordered offset/limit as a per-partition top-k merged once, so
    only ``offset + n`` rows ever meet in one task.
    """
    top = examples.orderBy(order_by).offset(offset).limit(n) if offset else examples.orderBy(order_by).limit(n)
    w = Window.orderBy(order_by)
    return top.withColumn("position", (F.row_number().over(w) + offset).cast("int"))
