"""Number formatting that must match the profile and LIBSVM text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals_text(x: Column) -> Column:
    """``x`` printed with exactly two decimals, as printf ``%.2f`` prints it.

    Half cases are decided by the exact binary value (1/8 -> 0.12, 1/40 -> 0.03).
    ``format_number`` rounds that way; its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def quantize(x: Column) -> Column:
    """Round a double to two decimals the way the profile format prints it."""
    return two_decimals_text(x).cast("double")


def jvm_double_text(x: Column) -> Column:
    """A double as the JVM prints it: ``3.0``, ``2.67``, ``1.0E-4``."""
    return x.cast("double").cast("string")


def integer_text(x: Column) -> Column:
    """A whole-valued double printed as an integer: ``30.0`` -> ``30``."""
    return x.cast("bigint").cast("string")
