"""The corpus operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowan.llm.backoff_model import score_texts
from rowan.llm.decontamination import find_benchmark_items
from rowan.llm.jaccard_join import join_similar
from rowan.llm.language_id import fit_languages, identify_languages
from rowan.llm.mixing import mix_sources, tempered_weights
from rowan.llm.quality import fit_quality, score_quality
from rowan.llm.repeated_text import remove_repeated_text
from rowan.llm.sharding import shard_of, shuffle_into_shards
from rowan.llm.toxicity import fit_toxicity, score_toxicity
from rowan.llm.vector_search import quantize, search
from rowan.sources.tables import read_table

N_SHARDS = 24
SEED = 17


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text (0 for null) and 8 for the record around it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of ``documents`` in which large sources count by the root of their size."""
    docs = read_table(spark, folder, "documents")
    weights = tempered_weights(docs, "source", text_bytes(), 0.5)
    return mix_sources(docs, weights, "doc_id", "source", text_bytes(), seed=SEED)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in 24 shuffled shards, and in 25."""
    docs = read_table(spark, folder, "documents")
    # Whole documents are shuffled; size and checksum describe the texts that arrive.
    return shuffle_into_shards(docs, "doc_id", text_bytes(), N_SHARDS, SEED).select(
        "doc_id", text_bytes().alias("size"), F.crc32("text").alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), N_SHARDS + 1, SEED).alias("grown_shard"),
    )


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, from which no classifier learns a label."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, as its text tells it."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()), seed=SEED)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; 0.7 or more counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()), seed=SEED)
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; 0.5 or more counts as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()), seed=SEED)
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return search(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "vector", 5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are 85 % the same."""
    return join_similar(read_table(spark, folder, "documents"), n=4, percent=85)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_text(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by word pairs learnt from nine tenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
