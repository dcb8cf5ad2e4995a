"""Write a corpus into shards in random order: a two-pass external shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 * 1024 * 1024
# With at most this many buckets the table of their first slots is broadcast.
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, n_shards: int, seed: int) -> Column:
    """The shard of ``key``: the one whose seeded hash together with the key is highest.

    Adding a shard only moves keys into the new one, because the other shards' hashes
    stay as they are. A null key is a key like any other.
    """
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda i: F.struct(F.xxhash64(F.lit(seed), i, key).alias("draw"), i.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def shuffle_into_shards(
    records: DataFrame,
    key: str,
    size: Column,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Deal ``records`` into shards and put every shard into random order.

    The first pass scatters the records by seeded hashes of ``key`` into buckets of
    about ``bucket_bytes`` (by ``size``, the bytes of a record), each within one shard.
    The second pass loads one bucket at a time, shuffles it (Fisher-Yates) and numbers
    its records after those of the shard's earlier buckets.

    Returns the records with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0
    within the shard); input columns of these names are replaced. Every row stays,
    repeated rows and null keys included; rows of equal keys share a bucket. An empty
    input gives an empty result. The same input and seed give the same order.
    """
    names = [c for c in records.columns if c not in ("shard", "slot")]
    total = records.agg(F.sum(size)).first()[0] or 0
    per_shard = max(1, math.ceil(total / n_shards / bucket_bytes))
    shard = shard_of(F.col(key), n_shards, seed)
    within = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(key)), F.lit(per_shard))
    bucket = (shard * per_shard + within).cast("int")

    def in_order(column: str) -> Column:
        return F.col(f"record.`{column}`")

    # Each bucket is a partition of its own, so a task holds one.
    dealt = (
        records.select(bucket.alias("bucket"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("record"))
        .repartitionById(n_shards * per_shard, "bucket")
        .sortWithinPartitions("bucket", F.xxhash64(in_order(key)))
    )
    shuffled = dealt.groupBy("bucket").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    counts = records.groupBy(bucket.alias("bucket")).count().withColumn("shard", F.floor(F.col("bucket") / per_shard).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    if n_shards * per_shard <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    return (
        shuffled.join(starts, "bucket")
        .select("shard", "start", F.posexplode("records").alias("place", "record"))
        .select(*[in_order(c).alias(c) for c in names], "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
