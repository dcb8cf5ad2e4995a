"""Jobs over published forests and the profile store; each takes ``(spark, folder)``.

Forests come from ``tree_records`` (current publish of each model only) and
``label_maps``; profiles from the ``profile_writes`` log or are computed from ratings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.profiles import encode_profile
from rowan.layout import DEFAULT_LAYOUT
from rowan.operators import forests as fr
from rowan.operators import profile_store as ps
from rowan.operators import ranking
from rowan.operators import training_sets as ts
from rowan.operators.scoring import ForestModel, collect_forests, expand_single, score_forests
from rowan.plans import features as feature_jobs
from rowan.session import bounded_broadcast, materialize, run_folder
from rowan.sources.store import VersionedStore
from rowan.sources.tables import Tables, tables_before

RANKED_ITEMS = ts.RANKED_ITEMS
PREVIEW_ROWS = 5


def model_id(item: int) -> str:
    return f"movie-{item}"


def current_nodes(t: Tables) -> DataFrame:
    return fr.current_nodes(fr.parse_forest_records(t.tree_records), t.tree_records)


def current_label_maps(t: Tables) -> DataFrame:
    cur = fr.current_publishes(t.tree_records)
    return t.label_maps.join(bounded_broadcast(cur), ["model_id", "published_at"], "left_semi")


def load_item_forests(t: Tables, items: Sequence[int]) -> dict[int, ForestModel]:
    """Current forests of the given items, compiled-ready; items without a publish are absent."""
    ids = [model_id(i) for i in items]
    tr = t.tree_records.where(F.col("model_id").isin(ids))
    nodes = fr.current_nodes(fr.parse_forest_records(tr), tr)
    labels = t.label_maps.where(F.col("model_id").isin(ids)).join(
        bounded_broadcast(fr.current_publishes(tr)), ["model_id", "published_at"], "left_semi"
    )
    models = collect_forests(nodes, labels)
    return {i: models[model_id(i)] for i in items if model_id(i) in models}


def stored_profiles(t: Tables) -> DataFrame:
    return ps.upsert_profiles(t.profile_writes)


# ---- forest tables -------------------------------------------------------------

def parse_forest_records(spark: SparkSession, folder: str) -> DataFrame:
    return fr.parse_forest_records(Tables(spark, folder).tree_records).select(*fr.NODE_COLUMNS)


def current_forests(spark: SparkSession, folder: str) -> DataFrame:
    return fr.current_forests(Tables(spark, folder).tree_records)


def describe_forest(spark: SparkSession, folder: str) -> DataFrame:
    return fr.describe_forest(current_nodes(Tables(spark, folder)))


def forest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current forests' node rows rendered back into one text record per tree."""
    return fr.render_records(current_nodes(Tables(spark, folder)))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fr.decode_leaf_labels(current_nodes(t), t.label_maps)


# ---- profile store -----------------------------------------------------------

def decode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return ps.decode_profile_writes(Tables(spark, folder).profile_writes)


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current stored profile per user, written as a new store version and read back."""
    t = Tables(spark, folder)
    store = VersionedStore(spark, run_folder(spark, "profile_store"))
    cur = ps.upsert_profiles(t.profile_writes)
    return store.write(cur).select("user_id", "features", "written_at")


def lookup_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ps.lookup_profiles(stored_profiles(t), t.score_requests)


def store_profiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every valid viewer's computed profile stored as text, as a new store version.

    On the same ``root``, a later run's profiles replace the earlier ones.
    """
    store = VersionedStore(spark, root or run_folder(spark, "stored_profiles"))
    text = ps.store_text(feature_jobs.user_profiles(spark, folder))
    return store.write(text)


def refresh_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Computed profiles merged over the stored ones, written as a new store version.

    The version holds each profile's map and its store text form.
    """
    t = Tables(spark, folder)
    merged = ps.refresh_profiles(stored_profiles(t), feature_jobs.user_profiles(spark, folder))
    store = VersionedStore(spark, run_folder(spark, "refreshed_profiles"))
    with_text = merged.withColumn("profile", encode_profile(F.col("features")))
    return store.write(with_text).select("user_id", "features", "source")


# ---- scoring -----------------------------------------------------------------

def _score_item10(spark: SparkSession, folder: str, vote: str) -> DataFrame:
    t = Tables(spark, folder)
    models = load_item_forests(t, [10])
    if 10 not in models:
        raise ValueError("no published forest for movie-10")
    return expand_single(score_forests(stored_profiles(t), [models[10]], vote=vote).select("user_id", "_preds"))


def score_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored profile scored by movie-10's current forest, soft vote."""
    return _score_item10(spark, folder, "soft").select("user_id", "class_index", "probability", "score")


def score_forest_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored profile scored by movie-10's current forest, one vote per tree."""
    return _score_item10(spark, folder, "majority").select("user_id", "class_index", "votes", "score")


def _stored_item_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ranking.item_scores(stored_profiles(t), load_item_forests(t, RANKED_ITEMS))


def score_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded predicted rating of every stored profile for each of items 1..10."""
    s = _stored_item_scores(spark, folder)
    return s.select("user_id", F.inline("scores")).select("user_id", "item_id", "class_index", "score")


def rank_items(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    return ranking.rank_items(_stored_item_scores(spark, folder), k)


def recommend_top1(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top1(_stored_item_scores(spark, folder))


def _viewer_scores(t: Tables) -> DataFrame:
    """Every valid viewer's profile, computed from the ratings, with its scores for items 1..10."""
    return ranking.item_scores(feature_jobs.profiles_from(t), load_item_forests(t, RANKED_ITEMS))


def recommend_users(spark: SparkSession, folder: str) -> DataFrame:
    """Best of items 1..10 for every valid viewer, from profiles computed from ratings.

    The recommendations are written as a table keyed by user_id and read back.
    """
    recs = ranking.top1(_viewer_scores(Tables(spark, folder)))
    return materialize(recs, run_folder(spark, "recommendations"))


def replace_recommendations(store: VersionedStore, recommendations: DataFrame) -> DataFrame:
    """Store new recommendations in place of the last ones, and list the viewers whose item changed.

    Returns ``user_id, old_item_id, new_item_id, score``; the old item is null for a viewer
    who had none. The earlier recommendations stay readable until the new ones are complete.
    """
    old = store.read().select("user_id", F.col("item_id").alias("old_item_id"))
    new = store.write(recommendations).withColumnRenamed("item_id", "new_item_id")
    return new.join(old, "user_id", "left").where(~F.col("new_item_id").eqNullSafe(F.col("old_item_id"))).select(
        "user_id", "old_item_id", "new_item_id", "score"
    )


def recommendation_changes(
    spark: SparkSession,
    folder: str,
    first: datetime = datetime(2024, 10, 1, tzinfo=timezone.utc),
    second: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Viewers to whom ratings and forests that came in between two times bring another item."""
    store = VersionedStore(spark, run_folder(spark, "current_recommendations"))
    store.write(ranking.top1(_viewer_scores(tables_before(spark, folder, first))))
    return replace_recommendations(store, ranking.top1(_viewer_scores(tables_before(spark, folder, second))))


def new_ratings(spark: SparkSession, folder: str, cutoff: datetime, items: Sequence[int]) -> tuple[Tables, DataFrame]:
    """The tables before ``cutoff``, and how viewers rated items later that they had not rated by then."""
    past, future = tables_before(spark, folder, cutoff), Tables(spark, folder)
    future.ratings = future.ratings.where(F.col("rated_at") >= F.lit(cutoff))
    later, earlier = (ts.select_targets(feature_jobs.clean_ratings(t), items) for t in (future, past))
    return past, later.join(earlier, ["user_id", "item_id"], "left_anti").select("user_id", "item_id", "rating")


def backtest_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """How viewers later rated the titles that held each rank for them at ``cutoff``.

    Only titles that a viewer had not rated before count. Returns ``rank, ratings,
    mean_rating, mean_score``.
    """
    past, outcomes = new_ratings(spark, folder, cutoff, RANKED_ITEMS)
    return ranking.rank_items(_viewer_scores(past)).join(outcomes, ["user_id", "item_id"]).groupBy("rank").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"), F.avg("score").alias("mean_score")
    )


def test_error(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each published forest of items 1..10 on its item's examples."""
    t = Tables(spark, folder)
    examples = ts.item_training_sets(feature_jobs.user_profiles(spark, folder), DEFAULT_LAYOUT, RANKED_ITEMS)
    scored = ranking.score_by_own_item(examples, load_item_forests(t, RANKED_ITEMS), keep=["item_id", "label"])
    out = scored.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("score") == F.col("label"), 1)).alias("correct"),
    )
    acc = F.col("correct") / F.col("rows")
    return out.select("item_id", "rows", "correct", acc.alias("accuracy"), (1 - acc).alias("error"))


def prediction_preview(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` item-10 examples with the smallest user_id, scored by movie-10's forest."""
    t = Tables(spark, folder)
    examples = ts.item_training_sets(feature_jobs.user_profiles(spark, folder), DEFAULT_LAYOUT, [10])
    first = examples.orderBy("user_id").limit(n)
    scored = ranking.score_by_own_item(first, load_item_forests(t, [10]))
    return scored.select("user_id", F.col("score").alias("prediction"), "label", "features")
