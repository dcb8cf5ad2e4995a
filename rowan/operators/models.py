"""MLlib models: fitting, export to plain tables, and native predictions.

Fitting is MLlib's (distributed tree, k-means and elastic-net solvers). Export turns
a fitted forest into the node table the scorer reads, by saving the model to shared
storage and reading its node data back with Spark: trees never pass through Python.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorIndexer, VectorIndexerModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.vectors import map_to_vector
from rowan.operators.scoring import ForestModel, collect_forests
from rowan.operators.slot_ways import SlotWays, SlotWaysModel, splits_by_slot

SPLIT_SEED = 12345
FOREST_SEED = 42
# With fewer rows a fit is short however its slots are laid out.
ROWS_FOR_SLOT_WAYS = 2000


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings; defaults are the per-item recommendation forests."""

    num_trees: int = 20
    feature_subset: str = "all"
    max_depth: int = 5
    max_bins: int = 32
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    max_categories: int = 20
    seed: int = FOREST_SEED


def with_vectors(examples: DataFrame, width: int, features_col: str = "features", out: str = "vec") -> DataFrame:
    return examples.withColumn(out, map_to_vector(F.col(features_col), width))


def forest_pipeline(params: ForestParams = ForestParams(), regression: bool = False,
                    features_col: str = "vec", rows: int = 0) -> Pipeline:
    """Label indexing (classification only), feature indexing, then the forest.

    Feature values unseen when the indexer was fitted take one extra category. ``rows`` is the
    number of training rows: with many, slots of few values are laid out for a faster fit.
    """
    vi = VectorIndexer(inputCol=features_col, outputCol="indexedFeatures",
                       maxCategories=params.max_categories, handleInvalid="keep")
    if regression:
        return Pipeline(stages=[vi, RandomForestRegressor(labelCol="label", **forest_settings(params))])
    si = StringIndexer(inputCol="label", outputCol="indexedLabel", handleInvalid="error")
    # A forest that draws its slots at random must draw from the slots themselves.
    ways = [SlotWays(rows, params.max_bins)] if rows >= ROWS_FOR_SLOT_WAYS and params.feature_subset == "all" else []
    return Pipeline(stages=[si, vi, *ways, RandomForestClassifier(labelCol="indexedLabel", **forest_settings(params))])


def forest_settings(params: ForestParams) -> dict:
    return dict(featuresCol="indexedFeatures", numTrees=params.num_trees,
                featureSubsetStrategy=params.feature_subset, maxDepth=params.max_depth,
                maxBins=params.max_bins, minInstancesPerNode=params.min_instances_per_node,
                minInfoGain=params.min_info_gain, seed=params.seed)


def fit_on_indexes(indexed: DataFrame, num_labels: int, slot_sizes: dict[int, int], width: int,
                   params: ForestParams = ForestParams()):
    """A classification forest fitted on features and labels that are numbered already.

    ``slot_sizes`` has the number of categories of each categorical slot. They reach the forest
    as attributes of its columns, as an indexer fitted on these rows would hand them over.
    """
    nominal = [{"idx": slot, "num_vals": size} for slot, size in sorted(slot_sizes.items())]
    features = {"ml_attr": {"num_attrs": width, "attrs": {"nominal": nominal}}} if nominal else {}
    label = {"ml_attr": {"type": "nominal", "num_vals": num_labels}}
    rows = indexed.select(
        map_to_vector(F.col("features"), width).alias("indexedFeatures", metadata=features),
        F.col("label_index").cast("double").alias("indexedLabel", metadata=label),
    )
    return RandomForestClassifier(labelCol="indexedLabel", **forest_settings(params)).fit(rows), rows


def label_list(pm: PipelineModel) -> list[float]:
    """Class index -> label of a fitted classification pipeline."""
    return [float(x) for x in pm.stages[0].labelsArray[0]]


def category_maps(pm: PipelineModel) -> dict[int, dict[float, int]]:
    vi = next(stage for stage in pm.stages if isinstance(stage, VectorIndexerModel))
    return {int(f): {float(r): int(c) for r, c in m.items()} for f, m in vi.categoryMaps.items()}


def forest_of(pm: PipelineModel):
    return pm.stages[-1]


def recoded_columns(pm: PipelineModel) -> list[tuple[int, int, list[float]]]:
    """The columns a fitted pipeline's forest has for slots of few values: ``(column, slot, codes)``."""
    return [column for stage in pm.stages if isinstance(stage, SlotWaysModel) for column in stage.recoded]


def decode_index(labels: list[float], index_col: str) -> F.Column:
    pairs = []
    for i, v in enumerate(labels):
        pairs += [F.lit(i), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), F.col(index_col).cast("int"))


def export_nodes(spark: SparkSession, forests: dict[str, object], root: str, max_depth: int,
                 threads: int = 8, recoded: dict[str, list] | None = None) -> DataFrame:
    """Node rows of fitted forests: ``model_id, tree_id, path, kind, feature, ...``.

    ``recoded`` has the ``recoded_columns`` of each model; their splits are told by slot.

    Each forest is saved under ``root`` (shared storage, saves run concurrently); the
    node data of all of them is read back in one scan, and paths are derived with
    one join per tree level (depth is bounded), both children in one pass.
    """
    base = root.rstrip("/")

    def save(item):
        mid, model = item
        model.write().save(f"{base}/{mid}")

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(forests)))) as pool:
        list(pool.map(save, forests.items()))
    data = spark.read.parquet(*[f"{base}/{mid}/data" for mid in forests])
    data = data.withColumn("model_id", F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/data/[^/]+$", 1))
    nd = data.select(
        "model_id", F.col("treeID").cast("int").alias("tree_id"),
        F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cut"),
        F.col("nodeData.split.numCategories").alias("num_categories"),
    )
    keys = ["model_id", "tree_id"]
    links = nd.select(*keys, "id", "left", "right").where(F.col("left") >= 0)
    frontier = nd.where(F.col("id") == 0).select(*keys, "id", F.lit(".").alias("path"))
    paths = frontier
    for _ in range(max_depth):
        step = frontier.join(links, [*keys, "id"])
        children = F.array(
            F.struct(F.col("left").alias("id"), F.concat("path", F.lit("l")).alias("path")),
            F.struct(F.col("right").alias("id"), F.concat("path", F.lit("r")).alias("path")),
        )
        frontier = step.select(*keys, F.inline(children))
        paths = paths.unionByName(frontier)
    j = paths.join(nd, [*keys, "id"])
    is_leaf = F.col("left") < 0
    numeric = F.col("num_categories") < 0
    nodes = j.select(
        *keys, "path",
        F.when(is_leaf, "leaf").when(numeric, "numeric").otherwise("categoric").alias("kind"),
        F.when(~is_leaf, F.col("feature")).cast("int").alias("feature"),
        F.when(~is_leaf & numeric, F.get("cut", 0)).alias("threshold"),
        F.when(~is_leaf & ~numeric, F.col("cut")).alias("left_categories"),
        F.when(is_leaf, F.col("prediction")).alias("prediction"),
        F.when(is_leaf, F.col("stats")).alias("stats"),
    )
    return splits_by_slot(nodes, recoded or {})


def label_rows(spark: SparkSession, model_id: str, labels: list[float]) -> DataFrame:
    return spark.createDataFrame(
        [(model_id, i, float(v)) for i, v in enumerate(labels)],
        "model_id string, label_index int, label double",
    )


def category_rows(spark: SparkSession, model_id: str, maps: dict[int, dict[float, int]]) -> DataFrame:
    return spark.createDataFrame(
        [(model_id, f, float(r), int(c)) for f, m in sorted(maps.items()) for r, c in sorted(m.items())],
        "model_id string, feature int, raw_value double, category int",
    )


def exported_forest(nodes: DataFrame, labels: DataFrame, cats: DataFrame) -> dict[str, ForestModel]:
    """Forests from their exported tables; one without labels predicts real values."""
    models = collect_forests(nodes, labels, cats)
    for m in models.values():
        m.regression = not m.labels
    return models


def fit_linear(df: DataFrame, max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8,
               features_col: str = "vec"):
    return LinearRegression(featuresCol=features_col, labelCol="label", maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=elastic_net).fit(df)


def fit_kmeans(df: DataFrame, k: int = 4, max_iter: int = 20, seed: int = 1, features_col: str = "vec"):
    return KMeans(featuresCol=features_col, k=k, maxIter=max_iter, seed=seed).fit(df)


def tree_shape(nodes: DataFrame) -> DataFrame:
    """Per model: trees, nodes, leaves and the deepest path."""
    return nodes.groupBy("model_id").agg(
        F.countDistinct("tree_id").cast("int").alias("num_trees"),
        F.count(F.lit(1)).cast("int").alias("nodes"),
        F.count(F.when(F.col("kind") == "leaf", 1)).cast("int").alias("leaves"),
        F.max(F.length("path") - 1).cast("int").alias("max_depth"),
    )

