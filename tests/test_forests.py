"""Forest records, the scoring rule and recommendations."""

from __future__ import annotations

import datetime as dt

import pytest

from rowan.operators import forests as fr
from rowan.operators import ranking, scoring
from rowan.operators.scoring import collect_forests, expand_single, normalized_stats, score_forests
from rowan.plans import recommend as jobs

# A literal three-tree, two-class forest in the published record format (made up).
RECORDS = [
    "0,.,numeric,0,2.5,.l,leaf,0.0,stats,5.0:3.0,.r,categoric,1,0.0:2.0,.rl,leaf,1.0,stats,0.0:8.0,"
    ".rr,leaf,0.0,stats,8.0:0.0",
    "1,.,numeric,2,0.5,.l,leaf,0.0,stats,5.0:3.0,.r,leaf,1.0,stats,3.0:5.0",
    "2,.,leaf,1.0,stats,1.0:7.0",
]
CASES = [  # features, soft class, soft sums, majority class
    ({}, 1, (1.375, 1.625), 0),
    ({0: 2.5, 2: 1.0}, 1, (1.125, 1.875), 1),
    ({0: 3.0, 1: 1.0}, 0, (1.75, 1.25), 0),
    ({0: 3.0, 1: 2.0, 2: 1.0}, 1, (0.5, 2.5), 1),
    ({0: 3.0, 1: 1.0, 2: 1.0}, 0, (1.5, 1.5), 1),
]
T0 = dt.datetime(2024, 7, 19)


@pytest.fixture(scope="module")
def literal(spark):
    recs = spark.createDataFrame([("m", i, r, T0) for i, r in enumerate(RECORDS)],
                                 "model_id string, tree_id int, record string, published_at timestamp")
    labels = spark.createDataFrame([("m", 0, 5.0), ("m", 1, 2.0)], "model_id string, label_index int, label double")
    nodes = fr.parse_forest_records(recs)
    return recs, nodes, collect_forests(nodes, labels)["m"]


def _profiles(spark):
    return spark.createDataFrame([(i, f) for i, (f, *_r) in enumerate(CASES)],
                                 "user_id bigint, features map<int,double>")


def test_soft_and_majority_votes(spark, literal):
    _r, _n, model = literal
    soft = {r["user_id"]: r for r in expand_single(score_forests(_profiles(spark), [model])).collect()}
    major = {r["user_id"]: r for r in expand_single(score_forests(_profiles(spark), [model], vote="majority")).collect()}
    for i, (_f, cls, sums, maj) in enumerate(CASES):
        assert soft[i]["class_index"] == cls
        assert soft[i]["probability"] == pytest.approx(max(sums) / 3)
        assert soft[i]["score"] == (5.0, 2.0)[cls]
        assert major[i]["class_index"] == maj


def test_records_round_trip(spark, literal):
    recs, nodes, _m = literal
    rendered = {r["tree_id"]: r["record"] for r in fr.render_records(nodes).collect()}
    assert rendered == dict(enumerate(RECORDS))
    assert fr.check_full_binary(nodes).count() == 0


def test_describe_law(spark, literal):
    _r, nodes, _m = literal
    for r in fr.describe_forest(nodes).collect():
        assert r["nodes"] == 2 * r["leaves"] - 1
    assert {r["tree_id"]: r["depth"] for r in fr.describe_forest(nodes).collect()} == {0: 2, 1: 1, 2: 0}


def test_current_forests_counts_stale_trees(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("m", t, f"{t},.,leaf,0.0,stats,1.0", old) for t in range(3)] + \
        [("m", 0, "0,.,leaf,0.0,stats,1.0", new), ("m", 0, "0,.,leaf,0.0,stats,1.0", new)]
    recs = spark.createDataFrame(rows, "model_id string, tree_id int, record string, published_at timestamp")
    r = fr.current_forests(recs).collect()[0]
    assert (r["num_trees"], r["superseded"], r["stale_trees"]) == (1, 1, 2)


def _walk(tree: dict, features: dict) -> str:
    path = "."
    while tree[path].kind != "leaf":
        n = tree[path]
        x = features.get(n.feature, 0.0)
        left = x <= n.threshold if n.kind == "numeric" else x in n.left_categories
        path += "l" if left else "r"
    return path


def test_kernel_matches_brute_force_walk(spark, small_dir):
    from rowan.sources.tables import Tables

    t = Tables(spark, small_dir)
    model = jobs.load_item_forests(t, [10])[10]
    profiles = jobs.stored_profiles(t)
    got = {r["user_id"]: (r["class_index"], r["probability"]) for r in
           expand_single(score_forests(profiles.select("user_id", "features"), [model])).collect()}
    k = model.num_classes
    for r in profiles.collect():
        sums = [0.0] * k
        for tree in model.trees:
            p = normalized_stats(tree[_walk(tree, r["features"])].stats, k)
            sums = [a + b for a, b in zip(sums, p)]
        best = max(sums)
        assert got[r["user_id"]] == (sums.index(best), best / len(model.trees))


def test_rank_and_top1_agree(spark, small_dir):
    ranked = jobs.rank_items(spark, small_dir)
    top = jobs.recommend_top1(spark, small_dir)
    firsts = sorted(tuple(r) for r in ranked.where("rank = 1").select("user_id", "item_id", "score").collect())
    assert firsts == sorted(tuple(r) for r in top.collect())
    best: dict = {}
    for r in jobs.score_all_items(spark, small_dir).collect():
        key = (-r["score"], r["item_id"])
        best[r["user_id"]] = min(best.get(r["user_id"], key), key)
    assert {u: i for u, (_s, i) in best.items()} == {r["user_id"]: r["item_id"] for r in top.collect()}


def test_rank_long_form_agrees(spark, small_dir):
    scores = jobs.score_all_items(spark, small_dir)
    long_rank = ranking.rank_long_scores(scores.select("user_id", "item_id", "score"))
    arr_rank = jobs.rank_items(spark, small_dir)

    def keyed(df):
        return sorted(tuple(r) for r in df.select("user_id", "item_id", "rank").collect())

    assert keyed(long_rank) == keyed(arr_rank)


def test_grouped_scoring_equals_single_pass(spark, small_dir):
    from rowan.sources.tables import Tables

    t = Tables(spark, small_dir)
    models = jobs.load_item_forests(t, list(range(1, 11)))
    ordered = [models[i] for i in sorted(models)]
    profiles = jobs.stored_profiles(t).select("user_id", "features")

    def preds(df):
        return sorted((r["user_id"], tuple((p["class_index"], p["score"]) for p in r["_preds"])) for r in df.collect())

    single = score_forests(profiles, ordered)
    grouped = score_forests(profiles, ordered, max_kernel_nodes=1500)
    assert preds(grouped) == preds(single)


def test_a_batch_is_scored_in_pieces_of_bounded_size(spark, literal, monkeypatch):
    _r, _n, model = literal
    whole = sorted(map(str, score_forests(_profiles(spark), [model]).collect()))
    leaves = scoring.ForestKernel.leaves

    def checked(self, values):
        assert len(values) * len(self.roots) <= 6
        return leaves(self, values)

    monkeypatch.setattr(scoring, "MAX_WALKS", 6)
    monkeypatch.setattr(scoring.ForestKernel, "leaves", checked)
    assert sorted(map(str, score_forests(_profiles(spark).coalesce(1), [model]).collect())) == whole


def test_scoring_adds_no_shuffle_or_join(spark, small_dir):
    from rowan.sources.tables import Tables

    t = Tables(spark, small_dir)
    profiles = jobs.stored_profiles(t)
    scored = ranking.top1(ranking.item_scores(profiles, jobs.load_item_forests(t, list(range(1, 11)))))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert plan(scored).count("Exchange") == plan(profiles).count("Exchange")
    assert "Join" not in plan(scored)


def test_item_ten_scores_agree_with_those_of_all_items(spark, small_dir):
    soft = {r["user_id"]: r for r in jobs.score_forest(spark, small_dir).collect()}
    majority = {r["user_id"]: r for r in jobs.score_forest_majority(spark, small_dir).collect()}
    every = {r["user_id"]: r for r in jobs.score_all_items(spark, small_dir).where("item_id = 10").collect()}
    assert soft and soft.keys() == majority.keys() == every.keys()
    for user, r in soft.items():
        assert (r["class_index"], r["score"]) == (every[user]["class_index"], every[user]["score"])
        assert 0.2 <= r["probability"] <= 1 and 1 <= majority[user]["votes"] <= 20


def test_errors_and_preview_follow_from_the_examples(spark, small_dir):
    errors = {r["item_id"]: r for r in jobs.test_error(spark, small_dir).collect()}
    counts = {r["item_id"]: r["count"] for r in jobs.feature_jobs.item_training_sets(spark, small_dir)
              .where("item_id <= 10").groupBy("item_id").count().collect()}
    assert {i: r["rows"] for i, r in errors.items()} == counts
    assert all(r["accuracy"] == r["correct"] / r["rows"] and r["error"] == 1 - r["accuracy"] for r in errors.values())
    everything = sorted(jobs.prediction_preview(spark, small_dir, n=10**6).collect(), key=lambda r: r["user_id"])
    assert len(everything) == counts[10]
    assert sum(r["prediction"] == r["label"] for r in everything) == errors[10]["correct"]
    assert sorted(jobs.prediction_preview(spark, small_dir).collect(), key=lambda r: r["user_id"]) == everything[:5]


def test_every_viewer_gets_the_best_item(spark, small_dir):
    recommended = jobs.recommend_users(spark, small_dir)
    profiles = jobs.feature_jobs.user_profiles(spark, small_dir)
    assert {r[0] for r in recommended.select("user_id").collect()} == {r[0] for r in profiles.select("user_id").collect()}
    assert recommended.where("item_id not between 1 and 10 or score not between 1 and 5").count() == 0


def _slot_forest(slots: int) -> scoring.ForestModel:
    """One tree for each slot, which predicts 1 where the profile has more than 2 there, else 0."""
    def tree(slot):
        return {".": scoring.Node("numeric", slot, 2.0), ".l": scoring.Node("leaf", prediction=0.0),
                ".r": scoring.Node("leaf", prediction=1.0)}
    return scoring.ForestModel("wide", [tree(s) for s in range(slots)], regression=True)


def test_scoring_plan_does_not_grow_with_the_tested_slots(spark):
    rows = [(0, {3: 5.0, 250: 4.0, 900: 5.0}), (1, {}), (2, None), (3, {299: 3.0, 7: 2.0})]
    profiles = spark.createDataFrame(rows, "user_id bigint, features map<int,double>")

    def plan(slots: int) -> str:
        return score_forests(profiles, [_slot_forest(slots)])._jdf.queryExecution().optimizedPlan().toString()

    assert abs(len(plan(300)) - len(plan(3))) < 100
    scored = expand_single(score_forests(profiles, [_slot_forest(300)])).collect()
    assert {r["user_id"]: r["prediction"] for r in scored} == pytest.approx({0: 2 / 300, 1: 0.0, 2: 0.0, 3: 1 / 300})
