"""Conversions between sparse maps / arrays and MLlib vectors, without Python UDFs."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR_HOLDER = T.StructType([T.StructField("v", VectorUDT())])


def map_to_vector(features: Column, size: int) -> Column:
    """``map<int,double>`` -> sparse vector of ``size``; stored zeros stay stored.

    A struct cannot be cast to the vector type, but its JSON form parses as one, so
    the conversion stays inside the JVM. Indices are sorted first.
    """
    e = F.array_sort(F.map_entries(features))
    holder = F.struct(F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"),
        F.transform(e, lambda x: x["key"]).alias("indices"),
        F.transform(e, lambda x: x["value"]).alias("values"),
    ).alias("v"))
    return F.from_json(F.to_json(holder), _VECTOR_HOLDER)["v"]


def vector_to_map(vec: Column, nonzero_only: bool = True) -> Column:
    """Vector -> ``map<int,double>`` of its entries (non-zero ones by default)."""
    arr = vector_to_array(vec)
    m = F.map_from_arrays(F.sequence(F.lit(0), F.size(arr) - 1), arr)
    m = F.when(F.size(arr) > 0, m).otherwise(F.create_map().cast("map<int,double>"))
    return F.map_filter(m, lambda k, v: v != 0.0) if nonzero_only else m


def doubles_to_vector(arr: Column) -> Column:
    return array_to_vector(arr.cast("array<double>"))


def vector_size(vec: Column) -> Column:
    return F.size(vector_to_array(vec))
