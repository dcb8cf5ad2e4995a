"""The profile store's text form: ``slot:value,slot:value,...`` with 0-based slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowan.functions.numbers import jvm_double_text

# One stored entry: digits, a colon and a finite decimal number (optionally signed,
# optionally with the exponent the JVM prints for very small or large doubles).
ENTRY_PATTERN = r"^[0-9]+:-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?$"


def sorted_entries(features: Column) -> Column:
    """Map entries as an array of (key, value) structs, ascending by key."""
    return F.array_sort(F.map_entries(features))


def encode_profile(features: Column) -> Column:
    """Serialise a ``map<int,double>`` to ``slot:value`` pairs ascending by slot.

    Values print as JVM doubles; stored zeros are written; an empty map gives ``""``.
    """
    parts = F.transform(
        sorted_entries(features),
        lambda e: F.concat(e["key"].cast("string"), F.lit(":"), jvm_double_text(e["value"])),
    )
    return F.array_join(parts, ",")


def profile_is_valid(profile: Column) -> Column:
    """True when ``profile`` parses: every trimmed entry well-formed, no slot twice.

    The empty string is valid (an empty profile); null is invalid.
    """
    entries = F.transform(F.split(profile, ","), lambda e: F.trim(e))
    keys = F.transform(entries, lambda e: F.substring_index(e, ":", 1))
    well_formed = F.forall(entries, lambda e: e.rlike(ENTRY_PATTERN))
    slots = F.transform(keys, lambda k: k.try_cast("int"))
    fits = F.forall(slots, lambda s: s.isNotNull())
    unique = F.size(F.array_distinct(slots)) == F.size(slots)
    values = F.transform(entries, lambda e: F.substring_index(e, ":", -1).try_cast("double"))
    finite = F.forall(values, lambda v: F.abs(v) < float("inf"))
    return (
        F.when(profile.isNull(), F.lit(False))
        .when(profile == "", F.lit(True))
        .otherwise(well_formed & fits & unique & finite)
    )


def decode_profile(profile: Column) -> Column:
    """Parse profile text into ``map<int,double>``; null for invalid text.

    Decoding the output of :func:`encode_profile` gives back the same map.
    """
    entries = F.transform(F.split(profile, ","), lambda e: F.trim(e))
    slots = F.transform(entries, lambda e: F.substring_index(e, ":", 1).try_cast("int"))
    values = F.transform(entries, lambda e: F.substring_index(e, ":", -1).try_cast("double"))
    parsed = F.map_from_entries(
        F.array_sort(F.arrays_zip(slots.alias("key"), values.alias("value")))
    )
    empty = F.create_map().cast("map<int,double>")
    return (
        F.when(profile == "", empty)
        .when(profile_is_valid(profile), parsed)
        .otherwise(F.lit(None).cast("map<int,double>"))
    )
