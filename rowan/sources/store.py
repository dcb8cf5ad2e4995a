"""A versioned table store on any Hadoop-compatible filesystem.

Each write goes to a new ``version=<label>`` folder and is marked complete by a
``_COMPLETE`` file created only after Spark has committed every row. Readers take
the newest complete version, so they never see part of a write, and the previous
version stays readable until the next one is complete. Nothing is overwritten or
deleted: replacing a table means adding a version.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"
_VERSION = re.compile(r"^version=(.+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise IOError(f"could not rename {src} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    return _children(spark, path)


def new_label() -> str:
    """A label that sorts after every earlier one written by this clock."""
    return f"{time.time_ns():020d}"


class VersionedStore:
    """Versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, label: str) -> str:
        return f"{self.root}/version={label}"

    def complete_versions(self, prefix: str = "") -> list[str]:
        """Labels of the complete versions, oldest first; only those that begin with ``prefix``."""
        labels = []
        for name in _children(self.spark, self.root):
            m = _VERSION.match(name)
            if m and m.group(1).startswith(prefix) and _exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                labels.append(m.group(1))
        return sorted(labels)

    def latest(self) -> str | None:
        v = self.complete_versions()
        return v[-1] if v else None

    def is_complete(self, label: str) -> bool:
        return _exists(self.spark, f"{self.version_path(label)}/{MARKER}")

    def mark_complete(self, label: str) -> None:
        _touch(self.spark, f"{self.version_path(label)}/{MARKER}")

    def write(self, df: DataFrame, label: str | None = None, partition_by: list[str] | None = None,
              fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as a new version, mark it complete, and return it read back."""
        label = label or new_label()
        path = self.version_path(label)
        if self.is_complete(label):
            return self.read(label)
        writer = df.write.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.mark_complete(label)
        # With its schema, because a version without rows has no file that would tell it.
        return self.spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)

    def read(self, label: str | None = None) -> DataFrame:
        label = label or self.latest()
        if label is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(self.version_path(label))
