"""Readers of the raw text formats: tab- and pipe-separated files, vocabularies,
labelled points and dense vectors. All are Spark text reads plus built-in parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowan.sources.libsvm import read_libsvm

NUM_GENRES = 19


def _field(parts: Column, i: int, to: str | None = None) -> Column:
    """Field ``i`` of a split line; an empty field is null."""
    raw = F.get(parts, i)
    value = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)
    return value if to is None else value.try_cast(to)


def _field_ok(parts: Column, i: int, to: str) -> Column:
    raw = F.get(parts, i)
    return raw.isNull() | (raw == "") | raw.try_cast(to).isNotNull()


def read_ratings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Tab-separated ``user, item, rating[, ...]``; later fields ignored.

    Returns ``(rows, rejected)``: rows with ``user_id bigint, item_id bigint,
    rating int`` (an empty field reads as null), and the lines whose first three
    fields are not integers, set aside with their text.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t")
    ok = (F.size(parts) >= 3) & _field_ok(parts, 0, "bigint") & _field_ok(parts, 1, "bigint") \
        & _field_ok(parts, 2, "int")
    tagged = lines.select(F.col("value").alias("line"), parts.alias("_p"), ok.alias("_ok"))
    rows = tagged.where("_ok").select(
        _field(F.col("_p"), 0, "bigint").alias("user_id"),
        _field(F.col("_p"), 1, "bigint").alias("item_id"),
        _field(F.col("_p"), 2, "int").alias("rating"),
    )
    return rows, tagged.where(~F.col("_ok")).select("line")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated ``id|age|gender|occupation|zip``; zip dropped, values as written."""
    parts = F.split(F.col("value"), r"\|")
    return spark.read.text(path).select(
        _field(parts, 0, "bigint").alias("user_id"),
        _field(parts, 1, "int").alias("age"),
        _field(parts, 2).alias("gender"),
        _field(parts, 3).alias("occupation"),
    )


def read_item_genres(spark: SparkSession, path: str) -> DataFrame:
    """``(item_id, genre)`` for every flag set among a title line's trailing 19 fields.

    The id is field 0; the flags are the last 19 fields, so separators inside the
    ignored text fields cannot shift them.
    """
    parts = F.split(F.col("value"), r"\|")
    flags = F.slice(parts, -NUM_GENRES, NUM_GENRES)
    rows = spark.read.text(path).select(
        _field(parts, 0, "bigint").alias("item_id"), F.posexplode(flags).alias("genre", "_flag")
    )
    return rows.where(F.col("_flag") == "1").select("item_id", F.col("genre").cast("int").alias("genre"))


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """``(name, code)``: names numbered by line from 1; a repeated name is an error.

    A vocabulary is a short, fixed list, read as one text value so line numbers are
    exact.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace(F.col("value"), r"\r?\n$", ""), r"\r?\n")
    named = whole.select(F.posexplode(lines).alias("_pos", "name")).select(
        "name", (F.col("_pos") + 1).cast("int").alias("code")
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("name"))
    return named.withColumn("_n", dup).select(
        F.when(F.col("_n") == 1, F.col("name")).otherwise(
            F.raise_error(F.concat(F.lit("vocabulary name appears twice: "), F.col("name")))
        ).alias("name"),
        "code",
    )


LABELED_DENSE = r"^\(\s*([^,()\[\]]+)\s*,\s*\[(.*)\]\s*\)$"
LABELED_SPARSE = r"^\(\s*([^,()\[\]]+)\s*,\s*\(\s*([0-9]+)\s*,\s*\[(.*)\]\s*,\s*\[(.*)\]\s*\)\s*\)$"


def _doubles(text: Column) -> Column:
    return F.when(F.trim(text) == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(text, ","), lambda x: F.trim(x).cast("double")))


def read_labeled_points(spark: SparkSession, path: str, fmt: str = "dense") -> DataFrame:
    """Labelled points: ``label, features (map of non-zero entries), size``.

    ``fmt='dense'`` reads ``(label,[v0,...])`` and also its sparse form
    ``(label,(size,[i,...],[v,...]))``; ``fmt='libsvm'`` reads LIBSVM. Any other
    format is an error.
    """
    if fmt == "libsvm":
        d = read_libsvm(spark, path)
        return d.select("label", "features", F.col("num_features").alias("size"))
    if fmt != "dense":
        raise ValueError(f"unknown labelled-point format {fmt!r}; use 'dense' or 'libsvm'")
    v = F.trim(F.col("value"))
    is_sparse = v.rlike(LABELED_SPARSE)
    label = F.when(is_sparse, F.regexp_extract(v, LABELED_SPARSE, 1)).otherwise(F.regexp_extract(v, LABELED_DENSE, 1))
    dense_vals = _doubles(F.regexp_extract(v, LABELED_DENSE, 2))
    dense_map = F.map_from_arrays(F.sequence(F.lit(0), F.greatest(F.size(dense_vals) - 1, F.lit(0))), dense_vals)
    dense_map = F.when(F.size(dense_vals) > 0, dense_map).otherwise(F.create_map().cast("map<int,double>"))
    sp_idx = F.transform(_doubles(F.regexp_extract(v, LABELED_SPARSE, 3)), lambda x: x.cast("int"))
    sp_val = _doubles(F.regexp_extract(v, LABELED_SPARSE, 4))
    sparse_map = F.map_from_arrays(sp_idx, sp_val)
    well_formed = is_sparse | v.rlike(LABELED_DENSE)
    features = F.when(is_sparse, sparse_map).otherwise(dense_map)
    size = F.when(is_sparse, F.regexp_extract(v, LABELED_SPARSE, 2).cast("int")).otherwise(F.size(dense_vals))
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    checked = F.when(well_formed, F.trim(label).cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("not a labelled point: "), F.col("value"))).cast("double"))
    return lines.select(
        checked.alias("label"),
        F.map_filter(features, lambda k, x: x != 0.0).alias("features"),
        size.cast("int").alias("size"),
    )


def read_dense_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated doubles, one point per line; a non-number is an error."""
    lines = spark.read.text(path)
    return lines.select(F.transform(F.split(F.trim(F.col("value")), " +"), lambda x: x.cast("double")).alias("features"))
