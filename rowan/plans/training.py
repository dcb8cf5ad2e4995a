"""Training-set writing, forest training, export, publishing and parity jobs.

Each public job takes ``(spark, folder)``. Per-item fits are MLlib fits (one
distributed fit per item), submitted from a small thread pool over examples that
were written once to shared storage, so the fits never recompute the feature job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.libsvm import libsvm_entries, libsvm_line_without
from rowan.functions.vectors import doubles_to_vector
from rowan.layout import DEFAULT_LAYOUT
from rowan.operators import forests as fr
from rowan.operators import indexing
from rowan.operators import models as ml
from rowan.operators import quality
from rowan.operators import training_sets as ts
from rowan.operators.features import profile_parts
from rowan.operators.scoring import ForestModel, nearest_centre_expr, score_forests
from rowan.plans import features as feature_jobs
from rowan.plans.recommend import model_id
from rowan.session import ensure_checkpoint_dir, materialize, run_folder
from rowan.sources import libsvm as libsvm_io
from rowan.sources.store import VersionedStore
from rowan.sources.tables import Tables

LAYOUT = DEFAULT_LAYOUT
TARGETS = ts.DEFAULT_TARGETS
PARITY_ITEM = 10
MAX_FIT_THREADS = 32
ROWS_PER_FIT_TASK = 100


# ---- training sets on disk ---------------------------------------------------

def build_training_sets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The feature job end to end, for every rated item.

    Writes the viewer and rating quarantine tables, the profile table, and one
    LIBSVM folder per item, each as a new complete version; returns one
    ``(item_id, user_id, line)`` row per example. On the same ``root``, a later run's
    tables and training sets replace the earlier ones.
    """
    t = Tables(spark, folder)
    root = root or run_folder(spark, "training_sets")

    def store(name: str) -> VersionedStore:
        return VersionedStore(spark, f"{root}/{name}")

    status = materialize(quality.quarantine_viewers(t.viewers, t.occupations), run_folder(spark, "viewer_status"))
    store("rejected_viewers").write(status.where(~F.col("valid")))
    store("rejected_ratings").write(quality.quarantine_ratings(t.ratings, status, t.catalog).where(~F.col("valid")))
    latest = quality.latest_ratings(t.ratings, status, t.catalog)
    profiles = store("profiles").write(profile_parts(status, latest, t.catalog, LAYOUT).select("user_id", "features"))
    # A profile has an example for each of its ratings: it is stored and printed once, not once for each.
    printed = profiles.withColumn("entries", libsvm_entries(F.col("features"), LAYOUT))
    line = libsvm_line_without(F.col("label"), F.col("entries"), F.col("item_id")).alias("line")
    lines = ts.hold_out_target(printed, LAYOUT, keep=["entries"]).select("item_id", "user_id", line)
    libsvm_io.write_item_folders(lines, store("libsvm"))
    return lines


def _target_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feature_jobs.libsvm_lines(spark, folder)


def write_training_sets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Target items' LIBSVM lines written one folder per item, then read back.

    On the same ``root``, a later run replaces the earlier sets as a whole: readers who ask
    the store there for its latest version find no item that only an earlier run had.
    """
    store = VersionedStore(spark, root or run_folder(spark, "libsvm_sets"))
    lines = materialize(_target_lines(spark, folder), run_folder(spark, "target_lines"))  # counted, then written
    libsvm_io.write_item_folders(lines, store)
    return libsvm_io.read_item_folders(spark, store.version_path(store.latest()))


# ---- publishing --------------------------------------------------------------

def publish_forest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each publish of tree_records stored as its own version; the newest read back.

    On the same ``root``, models of earlier runs stay until a newer publish replaces them.
    """
    t = Tables(spark, folder)
    root = root or run_folder(spark, "forest_store")
    recs = fr.distinct_records(t.tree_records)
    libsvm_io.publish_versions(spark, recs, root)
    return libsvm_io.read_current_versions(spark, root)


# ---- indexing ----------------------------------------------------------------

def _examples(spark: SparkSession, folder: str, items=TARGETS) -> DataFrame:
    return ts.item_training_sets(feature_jobs.rater_profiles(spark, folder, items), LAYOUT, list(items))


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    return indexing.index_labels(_examples(spark, folder)).select("item_id", "label", "label_index", "rows")


def index_features(spark: SparkSession, folder: str) -> DataFrame:
    return indexing.index_features(_examples(spark, folder), LAYOUT.width)


# ---- fitting -----------------------------------------------------------------

@dataclass
class ItemFit:
    item_id: int
    model: PipelineModel
    train_rows: int
    test_rows: int

    @property
    def model_id(self) -> str:
        return model_id(self.item_id)


def split_examples(spark: SparkSession, folder: str, items=TARGETS) -> DataFrame:
    """Examples of ``items`` with vectors and a repeatable side, written once."""
    return split_profiles(feature_jobs.rater_profiles(spark, folder, items), items)


def split_profiles(profiles: DataFrame, items) -> DataFrame:
    """The examples of ``items`` that ``profiles`` hold, as ``split_examples`` gives them."""
    ensure_checkpoint_dir(profiles.sparkSession)
    ex = ts.train_test_split(ts.item_training_sets(profiles, LAYOUT, list(items)))
    return lay_out_by_item(ml.with_vectors(ex, LAYOUT.width), run_folder(profiles.sparkSession, "split_examples"))


def lay_out_by_item(split: DataFrame, path: str) -> DataFrame:
    """Write the examples in one folder for each item and side, so that a fit reads only its own."""
    # Rebalancing spreads a hot item over several files and gives a small one a single file.
    rows = split.hint("rebalance", F.col("item_id"), F.col("side"))
    rows.write.partitionBy("item_id", "side").parquet(path)
    return split.sparkSession.read.schema(split.schema).parquet(path).select(*split.columns)


def fit_threads(spark: SparkSession, n: int) -> int:
    """Concurrent fits: enough to keep the cluster's cores busy, bounded on the driver."""
    return max(1, min(n, spark.sparkContext.defaultParallelism, MAX_FIT_THREADS))


def fit_item(split: DataFrame, item: int, train_rows: int, test_rows: int,
             params: ml.ForestParams = ml.ForestParams(), regression: bool = False) -> ItemFit:
    """The pipeline fitted on one item's training rows."""
    # Partitions sized to the item: one task per ROWS_PER_FIT_TASK rows (the binned
    # split search is CPU-bound), at most the cluster's parallelism, so a small
    # item's many tree-level jobs stay cheap and a hot item spreads over the cluster.
    parts = max(1, min(-(-train_rows // ROWS_PER_FIT_TASK), split.sparkSession.sparkContext.defaultParallelism))
    train = split.where((F.col("item_id") == item) & (F.col("side") == "train")).repartition(parts)
    return ItemFit(item, ml.forest_pipeline(params, regression, rows=train_rows).fit(train), train_rows, test_rows)


def fit_items(split: DataFrame, items, params: ml.ForestParams = ml.ForestParams(),
              regression: bool = False) -> dict[int, ItemFit]:
    """One pipeline fit per item on its training rows, a few fits at a time."""
    counts = {(r["item_id"], r["side"]): r["n"] for r in
              split.groupBy("item_id", "side").agg(F.count(F.lit(1)).alias("n")).collect()}
    present = [i for i in items if counts.get((i, "train"), 0) > 0]

    def fit(item: int) -> ItemFit:
        return fit_item(split, item, counts[item, "train"], counts.get((item, "test"), 0), params, regression)

    with ThreadPoolExecutor(max_workers=fit_threads(split.sparkSession, len(present))) as pool:
        return {f.item_id: f for f in pool.map(fit, present)}


def native_predictions(fit: ItemFit, rows: DataFrame) -> DataFrame:
    """Rows with ``class_index`` and decoded ``native`` prediction of the fitted pipeline."""
    out = fit.model.transform(rows)
    return out.withColumn("class_index", F.col("prediction")).withColumn(
        "native", ml.decode_index(ml.label_list(fit.model), "prediction")
    ).drop("prediction", "rawPrediction", "probability", "indexedFeatures", "indexedLabel")


def export_fits(spark: SparkSession, fits: dict[int, ItemFit], params: ml.ForestParams) -> DataFrame:
    root = run_folder(spark, "forest_models")
    return ml.export_nodes(
        spark, {f.model_id: ml.forest_of(f.model) for f in fits.values()}, root, params.max_depth,
        recoded={f.model_id: ml.recoded_columns(f.model) for f in fits.values()},
    )


def write_model(spark: SparkSession, path: str, fit: ItemFit, nodes: DataFrame, regression: bool = False) -> None:
    """Nodes, label map and category map of one fitted forest as tables below ``path``."""
    nodes.write.parquet(f"{path}/nodes")
    ml.label_rows(spark, fit.model_id, [] if regression else ml.label_list(fit.model)).write.parquet(f"{path}/labels")
    ml.category_rows(spark, fit.model_id, ml.category_maps(fit.model)).write.parquet(f"{path}/categories")


def read_models(spark: SparkSession, paths: list[str]) -> dict[str, ForestModel]:
    """The forests that ``write_model`` left at ``paths``, by model id."""
    return ml.exported_forest(*[spark.read.parquet(*[f"{p}/{table}" for p in paths])
                                for table in ("nodes", "labels", "categories")])


def publish_fits(spark: SparkSession, fits: dict[int, ItemFit], params: ml.ForestParams, root: str,
                 regression: bool = False) -> DataFrame:
    """Publish each fitted forest under ``root`` as a version of its own; returns all node rows."""
    nodes = materialize(export_fits(spark, fits, params), run_folder(spark, "exported_nodes"))

    def publish(f: ItemFit) -> None:
        store, label = VersionedStore(spark, f"{root}/{f.model_id}"), libsvm_io.new_version_label()
        write_model(spark, store.version_path(label), f, nodes.where(F.col("model_id") == f.model_id), regression)
        store.mark_complete(label)

    with ThreadPoolExecutor(max_workers=fit_threads(spark, len(fits))) as pool:
        list(pool.map(publish, fits.values()))
    return nodes


def read_published(spark: SparkSession, root: str, items) -> dict[int, ForestModel]:
    """The newest complete publish of each item's forest; items that have none are left out."""
    stores = [VersionedStore(spark, f"{root}/{model_id(i)}") for i in items]
    paths = [store.version_path(label) for store in stores if (label := store.latest())]
    models = read_models(spark, paths) if paths else {}
    return {i: models[model_id(i)] for i in items if model_id(i) in models}


def parity(fit: ItemFit, published: ForestModel, rows: DataFrame) -> DataFrame:
    """``model_id, rows, diffs, correct``: rows whose published and native decoded
    predictions differ, and rows the native model gets right, in one pass."""
    native = native_predictions(fit, rows).select("label", "features", "native")
    both = score_forests(native, [published], "features", "soft", keep=["label", "native"])
    exported = F.col("_preds")[0]["score"]
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~exported.eqNullSafe(F.col("native")), 1)).alias("diffs"),
        F.count(F.when(F.col("native") == F.col("label"), 1)).alias("correct"),
    ).select(F.lit(fit.model_id).alias("model_id"), "rows", "diffs", "correct")


def _test_rows(split: DataFrame, item: int) -> DataFrame:
    return split.where((F.col("item_id") == item) & (F.col("side") == "test"))


def _test_error(fit: ItemFit, split: DataFrame) -> float:
    pred = native_predictions(fit, _test_rows(split, fit.item_id))
    r = pred.agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("native") == F.col("label"), 1)).alias("ok")).collect()[0]
    return 1.0 - (r["ok"] / r["n"]) if r["n"] else 0.0


def fit_indexed_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Per target item: label count, categorical slots, trees, test rows and test error."""
    split = split_examples(spark, folder)
    fits = fit_items(split, TARGETS)

    def summary(f: ItemFit) -> tuple:
        return (f.item_id, len(ml.label_list(f.model)), len(ml.category_maps(f.model)),
                ml.forest_of(f.model).getNumTrees, f.test_rows, _test_error(f, split))

    with ThreadPoolExecutor(max_workers=fit_threads(spark, len(fits))) as pool:
        rows = list(pool.map(summary, [fits[i] for i in sorted(fits)]))
    return spark.createDataFrame(
        rows, "item_id bigint, num_labels int, categorical_slots int, num_trees int, test_rows bigint, test_error double"
    )


def fit_from_tables(examples: DataFrame, item: int, params: ml.ForestParams = ml.ForestParams()):
    """One item's forest, with labels and categories as the index tables of all its examples number them.

    Returns the forest and its training rows. A slot with more categories than a forest can
    split, because it allows fewer bins or has fewer rows to learn from, counts as a quantity.
    """
    examples = examples.where(F.col("item_id") == item)
    labels = indexing.index_labels(examples)
    categories = materialize(indexing.index_features(examples, LAYOUT.width, params.max_categories),
                             run_folder(examples.sparkSession, "categories"))
    train = examples.where(F.col("side") == "train")
    bins = min(params.max_bins, train.count())
    sizes = {r["slot"]: r["count"] for r in categories.groupBy("slot").count().collect() if r["count"] <= bins}
    usable = categories.where(F.col("slot").isin(list(sizes)))
    indexed = indexing.apply_indexes(train.drop("vec"), labels, usable, LAYOUT.width)
    return ml.fit_on_indexes(materialize(indexed, run_folder(examples.sparkSession, "indexed_examples")),
                             labels.count(), sizes, LAYOUT.width, params)


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The item-10 forest: trees, deepest tree, total nodes and training accuracy."""
    forest, train = fit_from_tables(split_examples(spark, folder, [PARITY_ITEM]), PARITY_ITEM)
    right = (F.col("prediction") == F.col("indexedLabel")).cast("double")
    return forest.transform(train).agg(F.avg(right).alias("train_accuracy")).select(
        F.lit(model_id(PARITY_ITEM)).alias("model_id"), F.lit(forest.getNumTrees).alias("num_trees"),
        F.lit(max(t.depth for t in forest.trees)).alias("max_depth"), F.lit(forest.totalNumNodes).alias("total_nodes"),
        "train_accuracy",
    )


def forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The item-10 forest flattened into path-addressed node rows."""
    params = ml.ForestParams()
    split = split_examples(spark, folder, [PARITY_ITEM])
    fits = fit_items(split, [PARITY_ITEM], params)
    return export_fits(spark, fits, params)


def predict_native(spark: SparkSession, folder: str) -> DataFrame:
    """Item-10 test rows predicted by the fitted pipeline, decoded to ratings."""
    split = split_examples(spark, folder, [PARITY_ITEM])
    fit = fit_items(split, [PARITY_ITEM])[PARITY_ITEM]
    pred = native_predictions(fit, _test_rows(split, PARITY_ITEM))
    return pred.select("item_id", "user_id", "label", "class_index", F.col("native").alias("prediction"))


REPORT_SCHEMA = ("model_id string, num_trees int, nodes int, leaves int, rows bigint, diffs bigint, "
                 "test_error double")


def fingerprints(split: DataFrame, params: ml.ForestParams) -> dict[int, tuple[int, int, str]]:
    """For each item, its training and test rows, and a text that changes with its examples or ``params``."""
    entries = F.array_sort(F.map_entries("features"))
    found = split.groupBy("item_id").agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("train"), F.count(F.when(F.col("side") == "test", 1)).alias("test"),
        F.bit_xor(F.xxhash64("user_id", "side", "label", entries)).alias("examples"),
    ).select("item_id", "train", "test", F.sha2(F.concat_ws(" ", "train", "test", "examples", F.lit(repr(params))), 256).alias("all"))
    return {r["item_id"]: (r["train"], r["test"], r["all"][:16]) for r in found.collect()}


def train_items(split: DataFrame, items, root: str, params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """Train, check and publish a forest for each of ``items`` that has training rows.

    Every forest becomes a version of its own under ``root`` as soon as it is fitted, with a
    report of how it and its published tables did on the test rows. An item whose newest
    version comes from the same examples and parameters is left alone, so a run after a
    failed one trains only what is missing. If a fit fails, the others are still published
    before the error is raised, and earlier versions stay readable. Returns the reports.
    """
    spark = split.sparkSession
    found = fingerprints(split, params)
    present = [i for i in items if i in found and found[i][0]]

    def train(item: int) -> str:
        train_rows, test_rows, fingerprint = found[item]
        store = VersionedStore(spark, f"{root}/{model_id(item)}")
        latest = store.latest()
        if latest and latest.endswith(f"-{fingerprint}"):
            return store.version_path(latest)
        label = f"{libsvm_io.new_version_label()}-{fingerprint}"
        path = store.version_path(label)
        fit = fit_item(split, item, train_rows, test_rows, params)
        write_model(spark, path, fit, export_fits(spark, {item: fit}, params))
        published = read_models(spark, [path])[fit.model_id]
        checked = parity(fit, published, _test_rows(split, item)).first()
        shape = ml.tree_shape(spark.read.parquet(f"{path}/nodes")).first()
        error = 1.0 - checked["correct"] / checked["rows"] if checked["rows"] else 0.0
        report = (fit.model_id, shape["num_trees"], shape["nodes"], shape["leaves"], checked["rows"], checked["diffs"], error)
        spark.createDataFrame([report], REPORT_SCHEMA).write.parquet(f"{path}/report")
        store.mark_complete(label)
        return path

    with ThreadPoolExecutor(max_workers=fit_threads(spark, len(present))) as pool:
        jobs = {item: pool.submit(train, item) for item in present}
    failed = {item: job.exception() for item, job in jobs.items() if job.exception()}
    if failed:
        raise RuntimeError(f"no forest for items {sorted(failed)}; the others are published") from next(iter(failed.values()))
    reports = [f"{job.result()}/report" for job in jobs.values()]
    return spark.read.schema(REPORT_SCHEMA).parquet(*reports) if reports else spark.createDataFrame([], REPORT_SCHEMA)


def forest_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Item 10: test rows scored natively and from the exported tables; differences."""
    split = split_examples(spark, folder, [PARITY_ITEM])
    return train_items(split, [PARITY_ITEM], run_folder(spark, "model_store")).select("model_id", "rows", "diffs")


def item_forest_parity_all(spark: SparkSession, folder: str) -> DataFrame:
    """Parity of the exported forests of all target items."""
    split = split_examples(spark, folder, TARGETS)
    return train_items(split, TARGETS, run_folder(spark, "model_store")).select("model_id", "rows", "diffs")


def train_item_forests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fit, export and publish one forest per target item, with parity on test rows.

    On the same ``root``, a later run trains only items that have no forest yet or whose
    examples have changed.
    """
    reports = train_items(split_examples(spark, folder, TARGETS), TARGETS, root or run_folder(spark, "model_store"))
    return reports.select("model_id", "num_trees", "nodes", "leaves", "test_error", "diffs")


def train_export_compare(spark: SparkSession, folder: str, num_trees: int = 20) -> DataFrame:
    """Item 10 end to end from its written LIBSVM set: fit, evaluate, publish, compare."""
    store = VersionedStore(spark, run_folder(spark, "libsvm_sets"))
    label = libsvm_io.write_item_folders(
        _target_lines(spark, folder).where(F.col("item_id") == PARITY_ITEM), store
    )
    read = libsvm_io.read_libsvm(spark, f"{store.version_path(label)}/{PARITY_ITEM}", num_features=LAYOUT.width)
    ex = read.select(
        F.lit(PARITY_ITEM).cast("bigint").alias("item_id"),
        F.xxhash64("label", F.array_sort(F.map_entries("features"))).alias("user_id"), "label", "features",
    )
    ex = ml.with_vectors(ts.train_test_split(ex), LAYOUT.width)
    split = lay_out_by_item(ex, run_folder(spark, "split_examples"))
    params = ml.ForestParams(num_trees=num_trees)
    fits = fit_items(split, [PARITY_ITEM], params)
    f = fits[PARITY_ITEM]
    root = run_folder(spark, "model_store")
    nodes = publish_fits(spark, fits, params, root)
    published = read_published(spark, root, fits)[PARITY_ITEM]
    diffs = parity(f, published, _test_rows(split, PARITY_ITEM)).collect()[0]["diffs"]
    shape = ml.tree_shape(nodes).collect()[0]
    return spark.createDataFrame(
        [(f.model_id, shape["num_trees"], f.train_rows, f.test_rows, _test_error(f, split),
          shape["nodes"], shape["leaves"], diffs)],
        "model_id string, num_trees int, train_rows bigint, test_rows bigint, test_error double, "
        "nodes int, leaves int, diffs bigint",
    )


def forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Item 10: a regression forest on ratings as real values, predicting the test rows."""
    params = ml.ForestParams()
    split = split_examples(spark, folder, [PARITY_ITEM])
    fit = fit_items(split, [PARITY_ITEM], params, regression=True)[PARITY_ITEM]
    pred = fit.model.transform(_test_rows(split, PARITY_ITEM))
    return pred.select("item_id", "user_id", "label", F.col("prediction").cast("double").alias("prediction"))


# ---- k-means -----------------------------------------------------------------

KMEANS_K = 4
KMEANS_SEED = 7


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    e = Tables(spark, folder).embeddings
    return e.select("vec_id", F.col("embedding").cast("array<double>").alias("features"), "label")


def is_point() -> F.Column:
    """Whether ``features`` has a value in every place; other rows cannot be clustered."""
    return F.coalesce((F.size("features") > 0) & ~F.exists("features", F.isnull), F.lit(False))


def _fit_kmeans(points: DataFrame):
    """The model fitted on all points, and the points with their vectors."""
    ensure_checkpoint_dir(points.sparkSession)
    vec = points.where(is_point()).withColumn("vec", doubles_to_vector(F.col("features")))
    return ml.fit_kmeans(vec, KMEANS_K, 20, KMEANS_SEED), vec


def train_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Four clusters of the embeddings: centres and the rows nearest each."""
    model, vec = _fit_kmeans(_embeddings(spark, folder))
    sizes = model.transform(vec).groupBy("prediction").count()
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center array<double>",
    )
    return centres.join(sizes.select(F.col("prediction").alias("cluster"), F.col("count").alias("size")),
                        "cluster", "left").select("cluster", "center", F.coalesce("size", F.lit(0)).alias("size"))


def predict_kmeans_native(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model's assignment of every embedding (null where one is missing or has a null value)."""
    points = _embeddings(spark, folder)
    model, vec = _fit_kmeans(points)
    native = model.transform(vec).select("vec_id", F.col("prediction").cast("int").alias("cluster"))
    empty = points.where(~is_point()).select("vec_id", F.lit(None).cast("int").alias("cluster"))
    return native.unionByName(empty)


def kmeans_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Native k-means assignments against nearest published centre; differences."""
    model, vec = _fit_kmeans(_embeddings(spark, folder))
    store = VersionedStore(spark, run_folder(spark, "kmeans_store"))
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    store.write(spark.createDataFrame([("embeddings-kmeans", i, c) for i, c in enumerate(centres)],
                                      "model_id string, cluster int, center array<double>"))
    published = [r["center"] for r in sorted(store.read().collect(), key=lambda r: r["cluster"])]
    cluster, _dist = nearest_centre_expr(F.col("features"), published)
    both = model.transform(vec).select(F.col("prediction").cast("int").alias("native"), cluster.alias("exported"))
    return both.agg(F.count(F.lit(1)).alias("rows"),
                    F.count(F.when(F.col("native") != F.col("exported"), 1)).alias("diffs")) \
        .select(F.lit("embeddings-kmeans").alias("model_id"), "rows", "diffs")

