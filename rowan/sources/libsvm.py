"""LIBSVM training sets on storage, and versioned forest publishes.

Training sets are written one folder per item (``<version>/<item_id>/part-*``), so
each item's set can be read alone. A hot item is spread over several files by a
salt, never gathered into one task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.functions.vectors import vector_size, vector_to_map
from rowan.sources.store import VersionedStore, list_dirs, new_label, rename

# Lines per output file; a hot item is split over several files, others get one.
ROWS_PER_FILE = 250_000
RENAME_THREADS = 16


def new_version_label() -> str:
    return new_label()


def write_item_folders(lines: DataFrame, store: VersionedStore, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``(item_id, line)`` rows as one LIBSVM text folder per item, as a new version.

    Each item's lines are spread over ceil(rows / rows_per_file) files by a hash salt,
    so a hot item is written by several tasks and a small one by a single task. The files
    are gzipped text, which Spark's text and LIBSVM readers open like plain text.
    Returns the version label; the version is marked complete after every folder is
    in place.
    """
    label = new_version_label()
    path = store.version_path(label)
    sizes = lines.groupBy("item_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_files"))
    # One row for each folder, so the lines themselves are shuffled only once, to their files.
    keyed = lines.join(F.broadcast(sizes), "item_id")
    hashed = F.xxhash64("line", *(["user_id"] if "user_id" in lines.columns else []))
    out = keyed.select("item_id", "line", F.pmod(hashed, F.col("_files")).alias("_salt"))
    out.repartition("item_id", "_salt").drop("_salt").write.partitionBy("item_id").text(path, compression="gzip")
    spark = lines.sparkSession
    folders = [n for n in list_dirs(spark, path) if n.startswith("item_id=")]

    def bare(name: str) -> None:
        rename(spark, f"{path}/{name}", f"{path}/{name[len('item_id='):]}")

    # Folder renames are metadata operations; issue them concurrently.
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        list(pool.map(bare, folders))
    store.mark_complete(label)
    return label


def item_from_path(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"/([0-9]+)/[^/]+$", 1).cast("bigint")


def read_item_folders(spark: SparkSession, path: str) -> DataFrame:
    """``(item_id, line)`` of every written line; item_id from the line's folder."""
    df = spark.read.text(f"{path.rstrip('/')}/*")
    return df.select(item_from_path(F.col("_metadata.file_path")).alias("item_id"), F.col("value").alias("line"))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled sparse rows: ``label, features (map of non-zero entries), num_features, file``.

    Indices must be 1-based and ascending, or the read fails. Without
    ``num_features`` the width is the largest index over everything read; with it,
    a larger index in the data is an error.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    df = reader.load(path)
    return df.select(
        "label",
        vector_to_map(F.col("features")).alias("features"),
        vector_size(F.col("features")).cast("int").alias("num_features"),
        F.col("_metadata.file_path").alias("file"),
    )


PUBLISHED_SCHEMA = "tree_id int, record string, published_at timestamp, model_id string, version string"


def publish_versions(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Store every (model_id, published_at) group as its own complete version.

    One distributed write lays out ``model_id=<id>/version=<time of publish>-<time of writing>``;
    each version is then marked complete. A group that is stored again gets a new version, which
    readers prefer to the old one. Publishes are few (one per model release), so their keys are
    listed on the driver to place the markers.
    """
    published = F.lpad(F.unix_micros("published_at").cast("string"), 20, "0")
    v = records.withColumn("version", F.concat(published, F.lit(f"-{new_version_label()}")))
    v.select("model_id", "version", "tree_id", "record", "published_at") \
        .write.mode("append").partitionBy("model_id", "version").parquet(root)
    for r in v.select("model_id", "version").distinct().collect():
        VersionedStore(spark, f"{root}/model_id={r['model_id']}").mark_complete(r["version"])


def read_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """``model_id, version, tree_id, record`` of the newest complete version of every model, in one scan."""
    stores = [VersionedStore(spark, f"{root}/{name}") for name in list_dirs(spark, root) if name.startswith("model_id=")]
    paths = [store.version_path(label) for store in stores if (label := store.latest())]
    if not paths:
        raise FileNotFoundError(f"no complete model version under {root}")
    rows = spark.read.schema(PUBLISHED_SCHEMA).option("basePath", root).parquet(*paths)
    return rows.select("model_id", F.col("published_at").alias("version"), "tree_id", "record")
