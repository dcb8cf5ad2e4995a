"""Published forests as tables: tree records <-> path-addressed node rows.

A tree record is the tree id followed by its nodes in pre-order::

    ,PATH,numeric,FEATURE,THRESHOLD
    ,PATH,categoric,FEATURE,C1:C2:...
    ,PATH,leaf,PREDICTION,stats,S0:S1:...

The root path is ``.``; children append ``l`` or ``r``. Sorting paths as strings
gives pre-order, so records are rendered by sorting node rows by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.functions.numbers import jvm_double_text
from rowan.session import bounded_broadcast

NODE_COLUMNS = [
    "model_id", "published_at", "tree_id", "path", "kind", "feature",
    "threshold", "left_categories", "prediction", "stats",
]

# A node starts at a comma followed by its path (a dot and l/r letters) and a comma.
NODE_BOUNDARY = r",(?=\.[lr]*,)"


def distinct_records(tree_records: DataFrame) -> DataFrame:
    """Retried adds repeat a record; rows equal in (model, publish, tree) are copies."""
    return tree_records.dropDuplicates(["model_id", "published_at", "tree_id"])


def _doubles(text: Column) -> Column:
    return F.transform(F.split(text, ":"), lambda x: x.cast("double"))


def parse_forest_records(tree_records: DataFrame) -> DataFrame:
    """One row per node of every record (all publishes), repeated records once."""
    r = distinct_records(tree_records)
    chunks = F.split(F.col("record"), NODE_BOUNDARY)
    nodes = r.select(
        "model_id", "published_at", "tree_id",
        F.explode(F.slice(chunks, F.lit(2), F.size(chunks) - 1)).alias("_node"),
    )
    fields = F.split(F.col("_node"), ",")
    kind = F.get(fields, 1)
    is_leaf = kind == "leaf"
    return nodes.select(
        "model_id", "published_at", "tree_id",
        F.get(fields, 0).alias("path"),
        kind.alias("kind"),
        F.when(~is_leaf, F.get(fields, 2).cast("int")).alias("feature"),
        F.when(kind == "numeric", F.get(fields, 3).cast("double")).alias("threshold"),
        F.when(kind == "categoric", _doubles(F.get(fields, 3))).alias("left_categories"),
        F.when(is_leaf, F.get(fields, 2).cast("double")).alias("prediction"),
        F.when(is_leaf, _doubles(F.get(fields, 4))).alias("stats"),
    )


def current_publishes(tree_records: DataFrame) -> DataFrame:
    """``(model_id, published_at)`` of the newest publish of every model."""
    return tree_records.groupBy("model_id").agg(F.max("published_at").alias("published_at"))


def current_forests(tree_records: DataFrame) -> DataFrame:
    """Per model: its current publish, tree count, earlier publishes and stale trees.

    ``stale_trees`` counts tree ids found only in earlier publishes: trees that a
    reader must never score.
    """
    trees = tree_records.select("model_id", "published_at", "tree_id").distinct()
    cur = current_publishes(tree_records).withColumnRenamed("published_at", "_current")
    j = trees.join(cur, "model_id")
    is_cur = F.col("published_at") == F.col("_current")
    per_tree = j.groupBy("model_id", "tree_id").agg(
        F.max(is_cur.cast("int")).alias("_in_cur"),
        F.max((~is_cur).cast("int")).alias("_in_old"),
    )
    per_model_trees = per_tree.groupBy("model_id").agg(
        F.sum("_in_cur").cast("int").alias("num_trees"),
        F.sum(F.when((F.col("_in_old") == 1) & (F.col("_in_cur") == 0), 1).otherwise(0))
        .cast("int").alias("stale_trees"),
    )
    pubs = j.groupBy("model_id").agg(
        F.max("_current").alias("published_at"),
        F.countDistinct(F.when(~is_cur, F.col("published_at"))).cast("int").alias("superseded"),
    )
    return pubs.join(per_model_trees, "model_id").select(
        "model_id", "published_at", "num_trees", "superseded", "stale_trees"
    )


def current_nodes(nodes: DataFrame, tree_records: DataFrame) -> DataFrame:
    """Node rows of each model's current publish only."""
    return nodes.join(bounded_broadcast(current_publishes(tree_records)), ["model_id", "published_at"], "left_semi")


def describe_forest(nodes: DataFrame) -> DataFrame:
    """Per (model, tree): node count, leaf count and depth (l/r letters of the deepest path)."""
    return nodes.groupBy("model_id", "tree_id").agg(
        F.count(F.lit(1)).cast("int").alias("nodes"),
        F.count(F.when(F.col("kind") == "leaf", 1)).cast("int").alias("leaves"),
        F.max(F.length("path") - 1).cast("int").alias("depth"),
    )


def node_text(c_path: Column, kind: Column, feature: Column, threshold: Column,
              cats: Column, prediction: Column, stats: Column) -> Column:
    """One node in the record format, with its leading comma."""
    def joined(arr: Column) -> Column:
        return F.array_join(F.transform(arr, lambda x: jvm_double_text(x)), ":")

    body = (
        F.when(kind == "numeric", F.concat_ws(",", F.lit("numeric"), feature.cast("string"), jvm_double_text(threshold)))
        .when(kind == "categoric", F.concat_ws(",", F.lit("categoric"), feature.cast("string"), joined(cats)))
        .otherwise(F.concat_ws(",", F.lit("leaf"), jvm_double_text(prediction), F.lit("stats"), joined(stats)))
    )
    return F.concat(F.lit(","), c_path, F.lit(","), body)


def render_records(nodes: DataFrame, keys: tuple[str, ...] = ("model_id", "tree_id")) -> DataFrame:
    """One text record per tree: the tree id, then its nodes in pre-order.

    A tree's node rows are bounded by its depth limit, so the per-tree collect is small.
    """
    text = node_text(
        F.col("path"), F.col("kind"), F.col("feature"), F.col("threshold"),
        F.col("left_categories"), F.col("prediction"), F.col("stats"),
    )
    per_tree = nodes.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("path"), text.alias("text")))).alias("_nodes")
    )
    record = F.concat(
        F.col("tree_id").cast("string"),
        F.array_join(F.transform("_nodes", lambda n: n["text"]), ""),
    )
    return per_tree.select(*keys, record.alias("record"))


def check_full_binary(nodes: DataFrame) -> DataFrame:
    """Split nodes lacking a child, one row each; empty when every tree is full."""
    splits = nodes.where(F.col("kind") != "leaf").select(
        "model_id", "published_at", "tree_id", "path"
    )
    present = nodes.select("model_id", "published_at", "tree_id", F.col("path").alias("_child"))
    out = None
    for side in ("l", "r"):
        want = splits.withColumn("_child", F.concat(F.col("path"), F.lit(side)))
        miss = want.join(present, ["model_id", "published_at", "tree_id", "_child"], "left_anti")
        out = miss if out is None else out.unionByName(miss)
    return out


def decode_leaf_labels(nodes: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Leaf class indices mapped to labels of the same publish; a missing index is an error."""
    leaves = nodes.where(F.col("kind") == "leaf").select(
        "model_id", "published_at", "tree_id", "path",
        F.col("prediction").cast("int").alias("class_index"),
    )
    labels = label_maps.dropDuplicates(["model_id", "published_at", "label_index"]).select(
        "model_id", "published_at", F.col("label_index").alias("class_index"), "label"
    )
    j = leaves.join(bounded_broadcast(labels), ["model_id", "published_at", "class_index"], "left")
    label = F.when(F.col("label").isNotNull(), F.col("label")).otherwise(
        F.raise_error(F.concat(
            F.lit("no label for class index "), F.col("class_index").cast("string"),
            F.lit(" of "), F.col("model_id"),
        )).cast("double")
    )
    return j.select("model_id", "tree_id", "path", "class_index", label.alias("label"))
