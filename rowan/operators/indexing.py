"""Label and feature indexing of per-item training sets, as table jobs.

These compute, for every item at once, the label map and category maps that the
MLlib indexers fit one item at a time, so they can be checked and published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowan.session import bounded_broadcast

MAX_CATEGORIES = 20


def index_labels(examples: DataFrame) -> DataFrame:
    """``item_id, label, label_index, rows``: labels by falling frequency per item.

    Equal counts order by the label's text form, so ``10.0`` precedes ``3.0``.
    """
    counts = examples.groupBy("item_id", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("item_id").orderBy(F.desc("rows"), F.col("label").cast("string"))
    return counts.select(
        "item_id", "label", (F.row_number().over(w) - 1).cast("int").alias("label_index"), "rows"
    )


def index_features(examples: DataFrame, width: int, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """``item_id, slot, raw_value, category`` for every categorical slot of every item.

    A slot's values are its stored values plus 0.0 when some row lacks it (absent
    means 0.0); a slot never stored has the single value 0.0. A slot with at most
    ``max_categories`` values is categorical: 0.0 gets category 0 when present, the
    other values the next numbers in ascending order.
    """
    stored = examples.select("item_id", F.explode("features").alias("slot", "raw_value"))
    per_slot = stored.groupBy("item_id", "slot").agg(F.count(F.lit(1)).alias("_n"))
    rows = examples.groupBy("item_id").agg(F.count(F.lit(1)).alias("_rows"))
    grid = rows.select("item_id", "_rows", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("slot"))
    zeros = grid.join(per_slot, ["item_id", "slot"], "left").where(
        F.coalesce(F.col("_n"), F.lit(0)) < F.col("_rows")
    ).select("item_id", "slot", F.lit(0.0).alias("raw_value"))
    values = stored.where(F.col("slot") < width).unionByName(zeros).distinct()
    wc = Window.partitionBy("item_id", "slot")
    counted = values.withColumn("_k", F.count(F.lit(1)).over(wc)).where(F.col("_k") <= max_categories)
    order = Window.partitionBy("item_id", "slot").orderBy((F.col("raw_value") != 0.0).cast("int"), "raw_value")
    return counted.select(
        "item_id", F.col("slot").cast("int").alias("slot"), "raw_value",
        (F.row_number().over(order) - 1).cast("int").alias("category"),
    )


def slot_categories(categories: DataFrame, width: int) -> DataFrame:
    """``item_id, slots``: the array holds, at each slot's position, its map from raw value to category.

    Slots that are not categorical have null. ``categories`` is what ``index_features`` returns,
    at most ``width`` times its ``max_categories`` rows for an item.
    """
    maps = categories.groupBy("item_id", "slot").agg(
        F.map_from_entries(F.collect_list(F.struct("raw_value", "category"))).alias("map"))
    slots = categories.select("item_id").distinct().select("item_id", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("slot"))
    every = slots.join(maps, ["item_id", "slot"], "left").groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", F.map_entries("map").alias("map")))).alias("slots"))
    return every.select("item_id", F.transform("slots", lambda s: F.map_from_entries(s["map"])).alias("slots"))


def apply_indexes(examples: DataFrame, labels: DataFrame, categories: DataFrame, width: int) -> DataFrame:
    """Adds ``label_index``, and puts category numbers in place of raw values in ``features``.

    ``labels`` and ``categories`` are what ``index_labels`` and ``index_features`` return for
    the same items. 0.0 is category 0 wherever it occurs, so absent slots stay absent.
    """
    per_item = bounded_broadcast(slot_categories(categories, width))
    indexed = examples.join(bounded_broadcast(labels.select("item_id", "label", "label_index")), ["item_id", "label"])
    number = F.transform_values("features", lambda slot, value: F.coalesce(
        F.try_element_at(F.get("slots", slot), value).cast("double"), value))
    return indexed.join(per_item, "item_id").withColumn("features", number).drop("slots")
