"""Mix the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.session import materialize, run_folder

# With at most this many sources the table of rates is broadcast.
BROADCAST_SOURCES = 10_000


def poisson_cdf(mean: Column) -> Column:
    """P(X <= k) of a Poisson distribution, for k from 0 until nothing is left to tell."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct(
        (-mean).alias("log_p"), F.exp(-mean).alias("below"), F.array(F.exp(-mean)).alias("cdf")
    )

    def add(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.ln(mean) - F.ln(k)
        below = so_far["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"), F.concat(so_far["cdf"], F.array(below)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda done: done["cdf"])


def tempered_weights(documents: DataFrame, source: str, size: Column, power: float) -> DataFrame:
    """A weight for every source: its size to ``power`` (1 keeps shares, 0 makes them equal)."""
    return documents.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(size), F.lit(power)).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    key: str,
    source: str,
    size: Column,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the corpus.

    ``weights`` (source, weight) need not add up to 1. A source's rate is its share of
    ``epochs`` times the corpus, divided by what it holds (by ``size``). Each document
    occurs as often as a Poisson distribution with that mean says at a point drawn from
    a seeded hash of ``key``, so a run can be repeated and tasks can be run again. The
    copies are then shuffled over the whole corpus.

    Returns the input's columns and ``copy`` (int, from 0), which replaces an input
    column of that name. A null source is a source of its own; a source without a
    positive weight, or with no weight at all, gets no share. Rows with equal keys
    occur equally often. An empty input gives an empty result.
    """
    spark = documents.sparkSession
    held = documents.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("double").alias("held"))
    held = materialize(held, run_folder(spark, "source-sizes"))
    wanted = held.join(
        weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named"))
    ).where("weight > 0 and held > 0")
    corpus = held.agg(F.sum("held")).first()[0] or 0.0
    all_weights = wanted.agg(F.sum("weight")).first()[0] or 1.0
    rate = F.col("weight") / F.lit(all_weights) * F.lit(corpus * epochs) / F.col("held")
    rates = wanted.select(F.col("source").alias("_source"), poisson_cdf(rate).alias("_cdf"))
    if held.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    names = [c for c in documents.columns if c != "copy"]
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("_cdf", lambda below: below < point))
    return (
        documents.join(rates, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*[F.col(f"`{c}`") for c in names], F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed), F.lit("order"), F.col(key), F.col("copy")))
        .repartition("_order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )
