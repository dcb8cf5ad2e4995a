"""Audits, explanations, replays and forest ages against plain recomputations."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from oracle import assert_same, sql_text
from rowan.operators import profile_store as ps
from rowan.operators import quality
from rowan.plans import features, monitoring, recommend
from rowan.sources.tables import Tables


def tree_walk(tree, profile):
    """The nodes a profile passes in one tree, from the root to a leaf."""
    path, seen = ".", []
    while tree[path].kind != "leaf":
        node = tree[path]
        value = profile.get(node.feature, 0.0)
        left = value <= node.threshold if node.kind == "numeric" else value in node.left_categories
        seen.append(path)
        path += "l" if left else "r"
    return [*seen, path]


def predict(model, profile):
    """Class, probability and label by a plain walk down every tree."""
    votes = [0.0] * model.num_classes
    for tree in model.trees:
        stats = tree[tree_walk(tree, profile)[-1]].stats
        votes = [v + s / sum(stats) for v, s in zip(votes, stats)]
    best = votes.index(max(votes))
    return best, votes[best] / len(model.trees), model.labels[best]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_equals_its_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert assert_same(monitoring.audit_profile_store(spark, folder), sql_text("audit_profile_store"), folder) > 0


def test_a_refreshed_store_has_only_equal_slots(spark, small_dir):
    store = recommend.refresh_profiles(spark, small_dir)
    rows = ps.compare_profiles(store, features.user_profiles(spark, small_dir)).collect()
    assert rows and all(r["different"] == r["stored_only"] == r["computed_only"] == 0 < r["equal"] for r in rows)


def test_effects_add_up_and_follow_the_trees(spark, small_dir):
    t = Tables(spark, small_dir)
    models = recommend.load_item_forests(t, recommend.RANKED_ITEMS)
    profiles = {r["user_id"]: r["features"] for r in recommend.stored_profiles(t).collect()}
    best = {r["user_id"]: r["item_id"] for r in recommend.recommend_top1(spark, small_dir).collect()}
    found: dict[int, dict] = {}
    for r in monitoring.explain_recommendations(spark, small_dir).collect():
        assert r["item_id"] == best[r["user_id"]] and r["value"] == profiles[r["user_id"]].get(r["slot"], 0.0)
        found.setdefault(r["user_id"], {})[r["slot"]] = (r["effect"], r["base"])
    assert found.keys() == best.keys()
    for user, slots in found.items():
        model, profile = models[best[user]], profiles[user]
        chosen, probability, _ = predict(model, profile)
        want: dict[int, float] = {}
        for tree in model.trees:
            shares = []
            way = tree_walk(tree, profile)
            for path in way:
                below = [n.stats for p, n in tree.items() if p.startswith(path) and n.kind == "leaf"]
                shares.append(sum(s[chosen] for s in below) / sum(map(sum, below)))
            for path, old, new in zip(way, shares, shares[1:]):
                slot = tree[path].feature
                want[slot] = want.get(slot, 0.0) + (new - old) / len(model.trees)
        assert {s: e for s, (e, _) in slots.items()} == pytest.approx(want, abs=2e-9)
        (base,) = {b for _, b in slots.values()}
        assert base + sum(e for e, _ in slots.values()) == pytest.approx(probability, abs=1e-6)


def test_replay_answers_with_what_was_current(spark, odd_dir):
    t = Tables(spark, odd_dir)
    publishes = monitoring.load_publishes(t, recommend.RANKED_ITEMS)
    assert len(publishes) == 12 and sum(p.until is None for p in publishes) == 10
    writes: dict[int, list] = {}
    for r in ps.decode_profile_writes(t.profile_writes).where("valid").collect():
        writes.setdefault(r["user_id"], []).append((r["written_at"], r["profile"], r["features"]))
    answers = {r["request_id"]: r for r in monitoring.replay_requests(spark, odd_dir).collect()}
    requests = {r["request_id"]: r for r in t.score_requests.collect()}
    assert answers.keys() == requests.keys()
    kinds = set()
    for key in sorted(requests)[:1500]:
        user, time = requests[key]["user_id"], requests[key]["requested_at"]
        past = [w for w in writes.get(user, []) if w[0] <= time]
        want = (None, None, None)
        if past:
            written, _, profile = max(past, key=lambda w: w[:2])
            micros = round(time.timestamp() * 1e6)
            current = [p for p in publishes if p.since <= micros and (p.until is None or micros < p.until)]
            ranks = sorted((-predict(p.model, profile)[2], p.item_id) for p in current)
            want = (written, ranks[0][1], -ranks[0][0]) if ranks else (written, None, None)
        got = answers[key]
        assert (got["written_at"], got["item_id"], got["score"]) == want and got["user_id"] == user
        kinds.add(tuple(v is None for v in want))
    assert len(kinds) == 3  # answered, no forest yet, no profile yet


def profile_before(ratings, demographics, flags, time):
    """A viewer's profile from their ratings (item, time, rating) given before ``time``."""
    latest = {item: rating for item, at, rating in sorted(ratings, key=lambda r: r[1:]) if at < time}
    profile = demographics | {item - 1: float(rating) for item, rating in latest.items()}
    if latest:
        profile[1799] = float(len(latest))
        for g in range(19):
            total = sum(rating * flags[item][g] for item, rating in latest.items())
            profile[1800 + g] = float(f"{total / len(latest):.2f}")
    return profile


def test_accuracy_by_age_uses_only_earlier_ratings(spark, small_dir):
    t = Tables(spark, small_dir)
    ratings: dict[int, list] = {}
    for r in features.quarantine_ratings(spark, small_dir).where("valid").collect():
        ratings.setdefault(r["user_id"], []).append((r["item_id"], r["rated_at"], r["rating"]))
    demographics: dict[int, dict] = {}
    for r in features.demographic_features(spark, small_dir).collect():
        demographics.setdefault(r["user_id"], {})[r["slot"]] = r["value"]
    flags = {r["item_id"]: r["genre_flags"] for r in t.catalog.collect()}
    publishes = monitoring.load_publishes(t, range(1, 21))
    want: dict[tuple, list[int]] = {}
    for user, rated in ratings.items():
        for item in {item for item, *_ in rated if item <= 20}:
            time, negative = min((at, -rating) for i, at, rating in rated if i == item)
            micros = round(time.timestamp() * 1e6)
            for p in publishes:
                if p.item_id == item and p.since <= micros and (p.until is None or micros < p.until):
                    profile = profile_before(rated, demographics[user], flags, time)
                    count = want.setdefault((f"movie-{item}", p.since, (micros - p.since) // (30 * 86_400_000_000)), [0, 0])
                    count[0] += 1
                    count[1] += predict(p.model, profile)[2] == -negative
    got = monitoring.forest_accuracy_by_age(spark, small_dir).collect()
    assert want and {(r["model_id"], round(r["published_at"].timestamp() * 1e6), r["age"]): [r["rows"], r["correct"]] for r in got} == want
    assert all(r["accuracy"] == r["correct"] / r["rows"] for r in got)


def test_profiles_at_a_time_take_the_rating_of_that_time(spark):
    day = lambda n: datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)
    ratings = spark.createDataFrame([(1, 5, 2, day(1)), (1, 5, 4, day(3)), (1, 5, 3, day(3)), (1, 6, 1, day(3))],
                                    "user_id long, item_id long, rating int, rated_at timestamp")
    viewers = quality.quarantine_viewers(
        spark.createDataFrame([(1, 30, "F", "writer", "0")], "user_id long, age int, gender string, occupation string, zip string"),
        spark.createDataFrame([(1, "writer")], "line int, name string"))
    catalog = spark.createDataFrame([(5, [1] + [0] * 18), (6, [0] * 19)], "item_id long, genre_flags array<int>")
    moments = spark.createDataFrame([(1, day(n)) for n in (1, 2, 3, 4)], "user_id long, at timestamp")
    rows = monitoring.profiles_at(moments, ratings, viewers, catalog).orderBy("at").collect()
    assert [(r["features"].get(4), r["features"].get(5), r["features"].get(1799)) for r in rows] == [
        (None, None, None), (2.0, None, 1.0), (2.0, None, 1.0), (4.0, 1.0, 2.0)]
