"""Session-level helpers: shared work folders, size-checked broadcasts, lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size a dimension may have and still be broadcast explicitly.
# Above it the join falls back to a shuffle join (and AQE may still broadcast at
# runtime if the measured size turns out small).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Intermediate and output tables are written below it, so they survive the loss
    of an executor and are visible to every node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make RDD/DataFrame checkpoints and MLlib checkpoints use the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rowan-checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/rowan/{job}/{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is at most ``max_bytes``.

    Beyond the bound the DataFrame is returned unhinted, so Spark plans a shuffle
    join instead.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage.

    Used for intermediates that several outputs read, so a lost executor costs a
    re-read rather than a recomputation of the whole plan.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
