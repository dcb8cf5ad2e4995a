"""Parquet tables of the rating service, one file (or folder) per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "ratings",
    "viewers",
    "occupations",
    "catalog",
    "profile_writes",
    "score_requests",
    "tree_records",
    "label_maps",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).ratings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def tables_before(spark: SparkSession, folder: str, time: datetime) -> Tables:
    """The tables of ``folder`` with only the ratings and forest publishes from before ``time``."""
    t = Tables(spark, folder)
    t.ratings = t.ratings.where(F.col("rated_at") < F.lit(time))
    t.tree_records = t.tree_records.where(F.col("published_at") < F.lit(time))
    return t
