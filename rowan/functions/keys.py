"""Model ids derived from per-item dataset paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_PREFIX = "movie-"


def last_segment(path: Column) -> Column:
    """Text after the final ``/``, a trailing ``/`` removed first."""
    return F.substring_index(F.regexp_replace(path, "/+$", ""), "/", -1)


def model_id_from_path(path: Column, prefix: str = MODEL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), last_segment(path))
