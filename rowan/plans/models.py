"""Linear, k-means and configurable forest runs over inputs given as DataFrames or paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.vectors import doubles_to_vector, map_to_vector
from rowan.operators import models as ml
from rowan.operators import training_sets as ts
from rowan.operators.scoring import nearest_centre_expr, score_linear_expr
from rowan.session import ensure_checkpoint_dir, materialize, run_folder
from rowan.sources import libsvm as libsvm_io
from rowan.sources.store import VersionedStore
from rowan.sources.text import read_labeled_points

MAX_MODEL_ROWS = 100_000


def _one_model(df: DataFrame) -> dict:
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model row, found {len(rows)}")
    return rows[0].asDict()


def score_linear(df: DataFrame, features: str, model: DataFrame, keep: list[str]) -> DataFrame:
    """``keep + prediction``: intercept plus the weighted sum of the ``features`` array.

    ``model`` is one row ``(intercept, coefficients)``; a feature array of another
    length is an error.
    """
    m = _one_model(model.select("intercept", "coefficients"))
    return df.select(*keep, score_linear_expr(F.col(features), m["intercept"], list(m["coefficients"]))
                     .alias("prediction"))


def publish_linear(spark: SparkSession, model, model_id: str, root: str) -> DataFrame:
    """Intercept then coefficients as one model version; returns the stored row."""
    row = spark.createDataFrame(
        [(model_id, float(model.intercept), [float(c) for c in model.coefficients])],
        "model_id string, intercept double, coefficients array<double>",
    )
    return VersionedStore(spark, f"{root}/{model_id}").write(row)


def train_linear(df: DataFrame, max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8) -> DataFrame:
    """Elastic-net fit on ``(label, features array)``: intercept, coefficients, width, rmse."""
    vec = df.withColumn("vec", doubles_to_vector(F.col("features")))
    model = ml.fit_linear(vec, max_iter, reg_param, elastic_net)
    coefs = [float(c) for c in model.coefficients]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(float(model.intercept), coefs, len(coefs), float(model.summary.rootMeanSquaredError))],
        "intercept double, coefficients array<double>, width int, rmse double",
    )


def linear_export_predict(spark: SparkSession, libsvm_path: str, probe: list[float],
                          model_id: str = "lineitem-linear") -> DataFrame:
    """Fit from a LIBSVM file, publish, and predict ``probe`` from the published row."""
    data = libsvm_io.read_libsvm(spark, libsvm_path)
    width = data.agg(F.max("num_features")).collect()[0][0]
    vec = data.withColumn("vec", map_to_vector(F.col("features"), width))
    model = ml.fit_linear(vec)
    stored = publish_linear(spark, model, model_id, run_folder(spark, "linear_store"))
    probe_df = spark.createDataFrame([(model_id, [float(x) for x in probe])], "model_id string, probe array<double>")
    scored = score_linear(probe_df, "probe", stored, ["model_id"])
    m = _one_model(stored)
    return scored.select(
        "model_id", F.lit(m["intercept"]).alias("intercept"),
        F.lit(list(m["coefficients"])).cast("array<double>").alias("coefficients"),
        F.lit(len(m["coefficients"])).alias("width"), F.col("prediction").alias("probe_prediction"),
    )


def nearest_centres(df: DataFrame, centres: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """``keep + cluster, distance`` against ``(cluster, center)`` rows (bounded count)."""
    rows = centres.select("cluster", "center").limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError("too many centres to score in one plan")
    ordered = [list(r["center"]) for r in sorted(rows, key=lambda r: r["cluster"])]
    cluster, dist = nearest_centre_expr(F.col(features), ordered)
    return df.select(*keep, cluster.cast("int").alias("cluster"), dist.alias("distance"))


def kmeans_export_compare(spark: SparkSession, points: DataFrame, k: int = 4, max_iter: int = 20,
                          seed: int = 7, model_id: str = "points-kmeans") -> DataFrame:
    """Fit k-means on ``features`` arrays, publish k, dimension and centres, compare.

    Every point is assigned natively and by the nearest published centre.
    """
    ensure_checkpoint_dir(spark)
    vec = points.withColumn("vec", doubles_to_vector(F.col("features")))
    model = ml.fit_kmeans(vec, k, max_iter, seed)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    dim = len(centres[0])
    store = VersionedStore(spark, run_folder(spark, "kmeans_store"))
    store.write(spark.createDataFrame([(model_id, len(centres), dim, i, c) for i, c in enumerate(centres)],
                                      "model_id string, k int, dimension int, cluster int, center array<double>"))
    published = store.read()
    exported = nearest_centres(model.transform(vec).withColumnRenamed("prediction", "native"),
                               published, ["native"])
    meta = published.agg(F.max("k").alias("k"), F.max("dimension").alias("dimension")).collect()[0]
    return exported.agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(F.col("native") != F.col("cluster"), 1)).alias("diffs")).select(
        F.lit(model_id).alias("model_id"), F.lit(meta["k"]).cast("int").alias("k"),
        F.lit(meta["dimension"]).cast("int").alias("dimension"), "rows", "diffs")


def load_sides(spark: SparkSession, train_path: str, fmt: str = "libsvm", test_path: str | None = None,
               frac_test: float = 0.2, seed: int = 12345) -> tuple[DataFrame, int]:
    """Labelled points ``(label, features, side)`` and the width of the training file.

    The test side is the test file, read at the training width, or else a share of the
    training file. Equal lines fall on the same side.
    """
    if fmt not in ("libsvm", "dense"):
        raise ValueError(f"unknown format {fmt!r}")
    train = read_labeled_points(spark, train_path, fmt).withColumnRenamed("size", "num_features")
    width = int(train.agg(F.max("num_features")).collect()[0][0])
    if test_path is not None:
        test = read_labeled_points(spark, test_path, fmt)
        too_wide = test.where(F.coalesce(F.array_max(F.map_keys("features")), F.lit(-1)) >= width).limit(1).count()
        if too_wide:
            raise ValueError("the test file has a slot beyond the training width")
        train = train.withColumn("side", F.lit("train"))
        test = test.withColumn("side", F.lit("test"))
        return train.select("label", "features", "side").unionByName(test.select("label", "features", "side")), width
    keyed = train.withColumn("_k", F.xxhash64("label", F.array_sort(F.map_entries("features"))))
    sides = keyed.withColumn("side", ts.split_side(F.lit(0), F.col("_k"), frac_test, seed))
    return sides.select("label", "features", "side"), width


def load_datasets(spark: SparkSession, train_path: str, fmt: str = "libsvm", test_path: str | None = None,
                  frac_test: float = 0.2, seed: int = 12345) -> DataFrame:
    """How many rows each side of ``load_sides`` has, and the width at which both are read."""
    data, width = load_sides(spark, train_path, fmt, test_path, frac_test, seed)
    rows = [F.struct(F.lit(side).alias("side"), F.count(F.when(F.col("side") == side, 1)).alias("rows"),
                     F.lit(width).alias("num_features")) for side in ("train", "test")]
    return data.agg(F.array(*rows).alias("sides")).select(F.inline("sides"))


def forest_experiment(spark: SparkSession, train_path: str, fmt: str = "libsvm", test_path: str | None = None,
                      frac_test: float = 0.2, seed: int = 12345, algo: str = "classification",
                      params: ml.ForestParams = ml.ForestParams(num_trees=5, feature_subset="auto")) -> DataFrame:
    """One configurable forest run; returns shape and held-out quality as one row.

    The classification forest's trees are published as one version.
    """
    ensure_checkpoint_dir(spark)
    data, width = load_sides(spark, train_path, fmt, test_path, frac_test, seed)
    data = materialize(ml.with_vectors(data, width), run_folder(spark, "experiment_data"))
    regression = algo == "regression"
    if algo not in ("classification", "regression"):
        raise ValueError(f"unknown algo {algo!r}")
    tr = data.where(F.col("side") == "train")
    te = data.where(F.col("side") == "test")
    pm = ml.forest_pipeline(params, regression).fit(tr)
    forest = ml.forest_of(pm)
    pred = pm.transform(te)
    if regression:
        metric = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).collect()[0][0]
    else:
        decoded = ml.decode_index(ml.label_list(pm), "prediction")
        acc = pred.agg(F.avg((decoded == F.col("label")).cast("double"))).collect()[0][0]
        metric = None if acc is None else 1.0 - acc
        nodes = ml.export_nodes(spark, {"experiment": forest}, run_folder(spark, "experiment_model"),
                                params.max_depth)
        VersionedStore(spark, run_folder(spark, "experiment_store")).write(nodes)
    counts = {r["side"]: r["n"] for r in data.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return spark.createDataFrame(
        [(algo, counts.get("train", 0), counts.get("test", 0), width, forest.getNumTrees,
          forest.totalNumNodes, None if metric is None else float(metric))],
        "algo string, train_rows bigint, test_rows bigint, num_features int, num_trees int, "
        "total_nodes int, metric double",
    )
