"""Recommendations at two times, and what viewers rated in between."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rowan.plans import features, recommend
from rowan.sources.store import VersionedStore
from rowan.sources.tables import Tables, tables_before

FIRST, SECOND = (datetime(y, m, 1, tzinfo=timezone.utc) for y, m in ((2024, 10), (2026, 1)))


def items_at(spark, folder, time):
    t = tables_before(spark, folder, time)
    models = recommend.load_item_forests(t, recommend.RANKED_ITEMS)
    scored = recommend.ranking.item_scores(features.profiles_from(t), models)
    return recommend.ranking.top1(scored)


def test_changes_turn_the_first_recommendations_into_the_second(spark, small_dir, tmp_path):
    first, second = ({r["user_id"]: r["item_id"] for r in items_at(spark, small_dir, t).collect()} for t in (FIRST, SECOND))
    changes = recommend.recommendation_changes(spark, small_dir, FIRST, SECOND).collect()
    assert changes and all(first[r["user_id"]] == r["old_item_id"] != r["new_item_id"] for r in changes)
    assert first | {r["user_id"]: r["new_item_id"] for r in changes} == second
    store = VersionedStore(spark, str(tmp_path / "recommendations"))
    stored = store.write(items_at(spark, small_dir, SECOND))
    assert recommend.replace_recommendations(store, stored).count() == 0


@pytest.mark.parametrize("cutoff", [FIRST, SECOND])
def test_backtest_counts_each_new_rating_once(spark, small_dir, cutoff):
    past, future = tables_before(spark, small_dir, cutoff), Tables(spark, small_dir)
    future.ratings = future.ratings.where(F.col("rated_at") >= F.lit(cutoff))
    new, known = ({(r["user_id"], r["item_id"]): r["rating"] for r in features.clean_ratings(t).collect()} for t in (future, past))
    ranks = {(r["user_id"], r["item_id"]): r["rank"] for r in recommend.ranking.rank_items(
        recommend.ranking.item_scores(features.profiles_from(past), recommend.load_item_forests(past, recommend.RANKED_ITEMS))).collect()}
    want: dict[int, list[int]] = {}
    for pair in new.keys() & ranks.keys() - known.keys():
        want.setdefault(ranks[pair], []).append(new[pair])
    got = {r["rank"]: (r["ratings"], r["mean_rating"]) for r in recommend.backtest_recommendations(spark, small_dir, cutoff).collect()}
    assert got == {rank: (len(v), pytest.approx(sum(v) / len(v))) for rank, v in want.items()}
