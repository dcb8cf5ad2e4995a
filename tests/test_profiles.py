"""The profile store's text form and the newest-valid-write store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rowan.functions.profiles import decode_profile, encode_profile, profile_is_valid
from rowan.operators import profile_store as ps


def test_decode_accepts_and_rejects(spark):
    # Profile strings below are made up, including the deliberately malformed ones.
    cases = [
        ("1:5,3:5.0,10:2.67", True, {1: 5.0, 3: 5.0, 10: 2.67}),
        (" 40:2.0,41:1", True, {40: 2.0, 41: 1.0}),
        ("", True, {}),
        ("x:1.0", False, None), ("12:", False, None), ("12;3.0", False, None),
        ("7:NaN", False, None), ("1:1e999", False, None), ("1:2.0,1:3.0", False, None), (None, False, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "profile string")
    got = df.select(profile_is_valid(F.col("profile")).alias("v"), decode_profile(F.col("profile")).alias("m")) \
        .collect()
    for (text, valid, want), r in zip(cases, got):
        assert r["v"] == valid, text
        assert (dict(r["m"]) if r["m"] is not None else None) == want, text


def test_encode_decode_round_trip(spark):
    maps = [{0: 3.0, 1699: 30.0, 1700: 0.0, 1800: 2.67, 1801: 1.0e-4}, {}]
    df = spark.createDataFrame([(m,) for m in maps], "f map<int,double>")
    out = df.select(encode_profile(F.col("f")).alias("t")).select("t", decode_profile(F.col("t")).alias("m")).collect()
    assert out[0]["t"] == "0:3.0,1699:30.0,1700:0.0,1800:2.67,1801:1.0E-4"
    assert [dict(r["m"]) for r in out] == maps


def test_upsert_newest_valid_write_wins(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    rows = [(1, "1:1.0", t1), (1, "1:2.0", t2), (1, "bad", t3), (1, "1:2.0", t2),
            (2, "5:1.0", t2), (2, "5:9.0", t2), (3, None, t1)]
    writes = spark.createDataFrame(rows, "user_id bigint, profile string, written_at timestamp")
    got = {r["user_id"]: dict(r["features"]) for r in ps.upsert_profiles(writes).collect()}
    assert got == {1: {1: 2.0}, 2: {5: 9.0}}
    shuffled = ps.upsert_profiles(writes.repartition(5).orderBy(F.rand(3)))
    assert {r["user_id"]: dict(r["features"]) for r in shuffled.collect()} == got


def test_refresh_is_idempotent(spark):
    stored = spark.createDataFrame([(1, {1: 1.0}), (9, {2: 2.0})], "user_id bigint, features map<int,double>")
    computed = spark.createDataFrame([(1, {1: 5.0}), (2, {3: 1.0})], "user_id bigint, features map<int,double>")
    once = ps.refresh_profiles(stored, computed)
    twice = ps.refresh_profiles(once.select("user_id", "features"), computed)

    def norm(df):
        return sorted((r["user_id"], tuple(sorted(r["features"].items()))) for r in df.collect())

    assert norm(once) == norm(twice)
    assert {r["user_id"]: r["source"] for r in once.collect()} == {1: "computed", 2: "computed", 9: "stored"}
