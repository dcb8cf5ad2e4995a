"""Cleaning and profile features: DuckDB expected-result SQL, worked examples, odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rowan.functions.numbers import quantize
from rowan.layout import DEFAULT_LAYOUT, ProfileLayout
from rowan.operators import features as feat
from rowan.operators import quality
from rowan.operators import training_sets as ts
from rowan.plans import features as jobs

SQL_CHECKED = [
    "quarantine_viewers", "quarantine_ratings", "latest_ratings", "user_rating_count",
    "ratings_with_genres", "genre_affinity", "quantize_features", "item_raters", "select_targets",
    "demographic_features", "encode_occupation", "dedupe_requests", "train_test_split",
    "user_profiles", "hold_out_target", "item_training_sets", "libsvm_lines",
    "slice_rows", "dataset_summary", "encode_profiles", "training_sets_exclude_target", "user_rating_vector",
]


def _flags(*genres):
    return [1 if g in genres else 0 for g in range(19)]


@pytest.fixture(scope="module")
def tiny(spark):
    """The worked profile example: two viewers, three titles, five ratings (made up)."""
    t0 = dt.datetime(2024, 1, 1)
    occupations = spark.createDataFrame([(1, "artist"), (2, "doctor")], "line int, name string")
    viewers = spark.createDataFrame(
        [(1, 30, "M", "doctor", "11111"), (2, 45, "F", "artist", "22222")],
        "user_id bigint, age int, gender string, occupation string, zip string")
    catalog = spark.createDataFrame(
        [(1, "A", None, None, None, _flags(0)), (2, "B", None, None, None, _flags(0, 1)),
         (3, "C", None, None, None, _flags(1))],
        "item_id bigint, title string, release_date string, video_release_date string, url string, "
        "genre_flags array<int>")
    ratings = spark.createDataFrame(
        [(1, 1, 5, t0), (1, 2, 3, t0), (1, 3, 4, t0), (2, 1, 2, t0), (2, 2, 4, t0)],
        "user_id bigint, item_id bigint, rating int, rated_at timestamp")
    status = quality.quarantine_viewers(viewers, occupations)
    latest = quality.latest_ratings(ratings, status, catalog)
    parts = feat.profile_parts(status, latest, catalog)
    return dict(catalog=catalog, parts=parts, profiles=parts.select("user_id", "features"))


ZEROS = "".join(f" {s}:0.00" for s in range(1803, 1820))
GOLDEN_LINES = {
    (1, 1): "5 2:3 3:4 1700:30 1701:0 1702:2 1800:3 1801:2.67 1802:2.33" + ZEROS,
    (1, 2): "2 2:4 1700:45 1701:1 1702:1 1800:2 1801:3.00 1802:2.00" + ZEROS,
    (2, 1): "3 1:5 3:4 1700:30 1701:0 1702:2 1800:3 1801:2.67 1802:2.33" + ZEROS,
    (2, 2): "4 1:2 1700:45 1701:1 1702:1 1800:2 1801:3.00 1802:2.00" + ZEROS,
    (3, 1): "4 1:5 2:3 1700:30 1701:0 1702:2 1800:3 1801:2.67 1802:2.33" + ZEROS,
}


def test_exclude_target_recomputes_count_and_affinity(tiny):
    ex = ts.training_sets_exclude_target(tiny["parts"], tiny["catalog"], DEFAULT_LAYOUT, [1])
    row = ex.where("item_id = 1 AND user_id = 1").collect()[0]
    f = row["features"]
    assert (f[1799], f[1800], f[1801]) == (2.0, 1.5, 3.5)
    assert 0 not in f and f[1] == 3.0
    only = ex.where("item_id = 1 AND user_id = 2").collect()[0]["features"]
    assert only[1799] == 1.0


def test_quantize_matches_printf(spark):
    df = spark.createDataFrame([(1 / 8,), (5 / 8,), (1 / 40,), (3 / 40,), (107 / 40,)], "x double")
    assert [r[0] for r in df.select(quantize(F.col("x"))).collect()] == [0.12, 0.62, 0.03, 0.07, 2.67]


def test_latest_rating_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    occupations = spark.createDataFrame([(1, "artist")], "line int, name string")
    viewers = spark.createDataFrame([(1, 20, "f ", " Artist", None)],
                                    "user_id bigint, age int, gender string, occupation string, zip string")
    catalog = spark.createDataFrame([(1, _flags(0)), (2, _flags(1))], "item_id bigint, genre_flags array<int>")
    ratings = spark.createDataFrame(
        [(1, 1, 3, t1), (1, 1, 4, t2), (1, 1, 2, t2), (1, 1, 9, dt.datetime(2024, 3, 1)),
         (1, 2, 5, t1), (1, 2, None, t2), (1, 2, 1, None)],
        "user_id bigint, item_id bigint, rating int, rated_at timestamp")
    status = quality.quarantine_viewers(viewers, occupations)
    assert status.collect()[0]["valid"]
    got = {(r["item_id"], r["rating"]) for r in quality.latest_ratings(ratings, status, catalog).collect()}
    assert got == {(1, 4), (2, 5)}


def test_viewer_reasons_in_order(spark):
    occupations = spark.createDataFrame([(1, "sales agent")], "line int, name string")
    viewers = spark.createDataFrame(
        [(1, None, "X", "nobody", None), (2, None, "m", "nobody", None), (3, None, "m", " Sales Agent ", None),
         (4, 999, "F", "sales agent", None), (4, 999, "F", "sales agent", None)],
        "user_id bigint, age int, gender string, occupation string, zip string")
    got = {r["user_id"]: (r["reason"], r["occupation_code"]) for r in
           quality.quarantine_viewers(viewers, occupations).collect()}
    assert got == {1: ("gender", None), 2: ("occupation", None), 3: ("age", 1), 4: (None, 1)}


def test_layout_collision_is_rejected():
    with pytest.raises(ValueError):
        ProfileLayout(item_slots=1701)
    with pytest.raises(ValueError):
        ProfileLayout(rating_count=1700)


def test_split_is_repeatable_and_near_fraction(spark):
    rows = spark.range(1, 20001).select(F.lit(7).cast("bigint").alias("item_id"), F.col("id").alias("user_id"))
    a = ts.train_test_split(rows).repartition(7)
    b = ts.train_test_split(rows.repartition(3))
    share = a.where("side = 'test'").count() / 20000
    assert 0.19 <= share <= 0.21
    assert a.exceptAll(b).count() == 0


def test_training_sets_add_no_shuffle_or_join(spark, small_dir):
    profiles = jobs.user_profiles(spark, small_dir)
    examples = ts.hold_out_target(profiles, DEFAULT_LAYOUT)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert plan(examples).count("Exchange") == plan(profiles).count("Exchange")
    assert plan(examples).count("Join") == plan(profiles).count("Join")


def test_clean_rating_filters_reach_the_scan(spark, small_dir):
    text = jobs.latest_ratings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rating,1)" in text and "IsNotNull(rated_at)" in text


def test_split_side_of_one_item_tells_nothing_about_the_next(spark):
    sides = spark.range(20_000).select(*[(ts.split_side(F.lit(i), F.col("id")) == "test").alias(f"s{i}") for i in (4, 5)])
    first, both = sides.agg(F.sum(F.col("s4").cast("int")), F.sum((F.col("s4") & F.col("s5")).cast("int"))).first()
    assert abs(first / 20_000 - 0.2) < 0.01
    assert abs(both / first - 0.2) < 0.03


def test_affinities_round_like_printed_ratios(spark):
    sums = spark.range(1, 81).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(0), 5 * F.col("id"))).alias("total"))
    rounded = feat.affinity(F.array("total"), F.col("n"), 0)
    printed = quantize(F.col("total").cast("double") / F.col("n"))
    assert sums.where(~rounded.eqNullSafe(printed)).count() == 0
    plan = sums.select(rounded)._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and plan.index("CASE WHEN") < plan.index("format_number")  # printed only where a case needs it
