"""From raw documents to shuffled training shards.

``STAGES`` lists the steps in order. Each is a function of (spark, docs, folder) that works
on all documents the step before has kept; ``folder`` holds the other tables. The steps up
to the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.llm.decontamination import remove_benchmark_items
from rowan.llm.jaccard_join import keep_one_of_each
from rowan.llm.jobs import N_SHARDS, SEED, text_bytes
from rowan.llm.language_id import UNKNOWN, fit_languages, has_letter, identify_languages
from rowan.llm.mixing import mix_sources, tempered_weights
from rowan.llm.sharding import shuffle_into_shards
from rowan.session import materialize, run_folder
from rowan.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones are in.

    Their best language takes more bits for them than they have. Null texts and texts without a
    letter go, too. If no document is labelled, all others stay. Keys do not matter here.
    """
    model = fit_languages(docs, seed=SEED)
    if not model.languages:  # no document is labelled
        return docs.where(has_letter())
    known = identify_languages(docs, model)
    return known.where((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") <= 8)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs, and one row of each key."""
    return keep_one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; each row is judged by its text alone."""
    return remove_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until large sources count by the root of their size.

    A null source is a source of its own, and documents with a null key come equally often.
    """
    weights = tempered_weights(docs, "source", text_bytes(), 0.5)
    return mix_sources(docs, weights, "doc_id", "source", text_bytes(), seed=SEED).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the corpus into shards, each in random order; copies of a document share a shard."""
    return shuffle_into_shards(docs, "doc_id", text_bytes(), N_SHARDS, SEED)


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_items),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written out before the next one starts."""
    docs = read_table(spark, folder, "documents")
    root = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{root}/{number}")
    return docs
