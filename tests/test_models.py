"""Linear and k-means scoring from exported tables, and MLlib forest parity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowan.operators.scoring import nearest_centre_expr, score_linear_expr
from rowan.plans import models, training


def test_linear_probe(spark):
    df = spark.createDataFrame([([1.0, 2.0, 5.0],), ([None, 1.0, 1.0],)], "x array<double>")
    got = [r[0] for r in df.select(score_linear_expr(F.col("x"), 1.0, [2.0, -30.0, 5.0])).collect()]
    assert got == [-32.0, None]


def test_linear_width_mismatch_is_an_error(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    with pytest.raises(Exception):
        df.select(score_linear_expr(F.col("x"), 1.0, [2.0, -30.0, 5.0])).collect()


def test_nearest_centre_worked_check(spark):
    centres = [[0.0] * 3, [4.0] * 3, [10.0] * 3, [16.0] * 3]
    df = spark.range(21).select(F.array_repeat(F.col("id").cast("double"), 3).alias("p"))
    cluster, _d = nearest_centre_expr(F.col("p"), centres)
    got = [r[0] for r in df.select(cluster).collect()]
    want = [0] * 3 + [1] * 5 + [2] * 6 + [3] * 7
    assert got == want


def test_forest_export_matches_native(spark, small_dir):
    res = training.forest_parity(spark, small_dir).collect()
    assert len(res) == 1 and res[0]["diffs"] == 0 and res[0]["rows"] > 0


def test_exported_nodes_follow_tree_laws(spark, small_dir):
    nodes = training.forest_nodes(spark, small_dir)
    per_tree = nodes.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.count(F.when(F.col("kind") == "leaf", 1)).alias("l"))
    assert per_tree.where("n != 2 * l - 1").count() == 0
    assert per_tree.count() == 20


def test_index_tables_match_mllib_indexers(spark, small_dir):
    from pyspark.ml.feature import StringIndexer, VectorIndexer

    from rowan.operators import indexing
    from rowan.operators.models import with_vectors

    ex = training._examples(spark, small_dir, [10])
    vec = with_vectors(ex, 1819)
    vi = VectorIndexer(inputCol="vec", outputCol="o", maxCategories=20).fit(vec)
    want = {(int(f), float(r), int(c)) for f, m in vi.categoryMaps.items() for r, c in m.items()}
    got = {(r["slot"], r["raw_value"], r["category"]) for r in indexing.index_features(ex, 1819).collect()}
    assert got == want
    si = StringIndexer(inputCol="label", outputCol="o").fit(ex)
    labels = {float(x): i for i, x in enumerate(si.labelsArray[0])}
    assert {r["label"]: r["label_index"] for r in indexing.index_labels(ex).collect()} == labels


def test_datasets_with_and_without_a_test_file(spark, tmp_path):
    def written(name, lines):
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(str(tmp_path / name))
        return str(tmp_path / name)

    # Made-up labelled lines.
    train = written("train", [f"{i % 5 + 1} 1:{i + 1} 7:2" for i in range(400)])
    test = written("test", ["3 2:1", "4 5:1"])
    with_file = models.load_datasets(spark, train, test_path=test).collect()
    assert [tuple(r) for r in with_file] == [("train", 400, 7), ("test", 2, 7)]
    (_, kept, width), (_, held_out, _) = (tuple(r) for r in models.load_datasets(spark, train).collect())
    assert width == 7 and kept + held_out == 400 and 50 <= held_out <= 110
    with pytest.raises(ValueError):
        models.load_datasets(spark, train, test_path=written("wide", ["1 8:1"]))
