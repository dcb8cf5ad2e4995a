"""Exact Jaccard similarity join over word n-grams, by prefix filtering.

A document is the set of its n-grams. All documents put them into one order, rare n-grams
first. The first ones are called pivots here, and the documents that share one are its region;
as pivots are rare, a region holds few documents.

* A document has as many pivots as it takes for every partner within the threshold to share
  one: a partner that lacks them all has too few n-grams in common with it.
* Within a region, its centre (the document with the fewest pivots before this one) is
  compared with all others. That links most near copies without comparing them pairwise.
* What the centres leave apart joins again within the region: documents of different
  groups meet if their sizes and their places in the order allow them to be close enough.

Every link is verified on the whole sets, and no two documents within the threshold miss
each other unless other links join them already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowan.llm.learning import word_hashes
from rowan.session import materialize, run_folder

COUNTER_BITS = 20
COUNTER_PARTS = 64
SHADOW_BITS = 1024
# Up to this many keys (8 bytes each) are broadcast instead of dealing out the texts by key.
BROADCAST_KEYS = 4_000_000


def shingles(text: str | None, n: int) -> np.ndarray:
    """Hashes of the distinct runs of ``n`` words, sorted; fewer words are one run."""
    words = word_hashes(text)
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        runs = (runs ^ words[i : len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def counter_of(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shadow(runs: np.ndarray) -> np.ndarray:
    """Whether an odd number of n-grams falls on each of ``SHADOW_BITS`` places.

    The shadows of two sets differ in no more places than the sets differ in n-grams.
    """
    places = np.bincount((runs & np.uint64(SHADOW_BITS - 1)).astype(np.int64), minlength=SHADOW_BITS)
    return np.packbits(places & 1).view(np.int64)


def few(keys: DataFrame) -> DataFrame:
    """Mark written ``keys`` for broadcast if there are at most ``BROADCAST_KEYS`` of them."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def count_shingles(documents: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall on each of a fixed number of counters."""
    width = (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, counter_of(shingles(text, n)), 1)
        yield pd.DataFrame({"part": range(COUNTER_PARTS), "counts": [p.tobytes() for p in total.reshape(-1, width)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    schema = "part int, counts binary"
    parts = documents.mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).collect()
    total = np.zeros((COUNTER_PARTS, width), np.int64)
    for part, counts in parts:
        total[part] = np.frombuffer(counts, np.int64)
    return total.ravel()


def connected(links: DataFrame, spark_folder: str) -> DataFrame:
    """The smallest ``a`` or ``b`` that each node of ``links`` (a, b) reaches: ``node``, ``label``.

    Every round hangs each node's larger neighbours, and then its smaller ones, on the
    smallest of them, until each component is a star. Rounds are written out.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges, f"{spark_folder}/links")
    before, turn = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a")
        edges = hung.select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a <> b").distinct()
        edges = materialize(edges, f"{spark_folder}/round-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before, turn = state, turn + 1


def join_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """Group the documents whose n-gram sets are similar, directly or through others.

    Two documents link if their intersection is at least ``percent`` % of their union. Words
    are cut at ASCII white space, A-Z counts as a-z, and a text of fewer than ``n`` words is
    one n-gram. Null texts and texts without words link with nothing.

    Returns for each row ``key``, ``n_shingles`` (long, the size of its set) and
    ``component_id`` (the smallest key of its group, its own if it is alone). Keys must be
    whole numbers; rows with equal keys count as one document. A null key is in a group
    without lending it its name.
    """
    folder = run_folder(documents.sparkSession, "jaccard-join")
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(count_shingles(texts.select("text"), n))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                held = shingles(text, n)
                # A partner may lack all pivots but the last of these.
                reach = len(held) - math.ceil(percent * len(held) / 100) + 1 if len(held) else 0
                order = np.lexsort((held, shared.value[counter_of(held)]))[:reach]
                mixed = held * (held >> np.uint64(7) | np.uint64(1))
                rows.append((len(held), np.bitwise_xor.reduce(mixed), held.sum(dtype=np.uint64), held[order].view(np.int64), shadow(held)))
            out = pd.DataFrame(rows, columns=["size", "mark", "sum", "pivots", "shadow"])
            yield out.assign(doc=batch["doc"].array, mark=out["mark"].astype("uint64").to_numpy().view(np.int64), sum=out["sum"].astype("uint64").to_numpy().view(np.int64))

    points = texts.mapInPandas(place, "doc long, size long, mark long, sum long, pivots array<long>, shadow array<long>")
    points = materialize(points, f"{folder}/points")
    # Equal sets are one point, named after the smallest key.
    same = ["size", "mark", "sum"]
    names = points.where("size > 0").groupBy(same).agg(F.min("doc").alias("point"))
    names = materialize(names, f"{folder}/names")
    copies = points.join(names, same).where("doc <> point").select("doc").distinct()
    copies = few(materialize(copies, f"{folder}/copies"))

    region = Window.partitionBy("pivot")
    first = F.struct("at", "point")
    rows = (
        points.where("doc is not null")
        .join(copies, "doc", "left_anti")
        .select(F.col("doc").alias("point"), "size", F.posexplode("pivots").alias("at", "pivot"))
        .withColumn("centre", F.min(F.struct("at", "point", "size")).over(region))
        .withColumn("last", F.max(first).over(region))
        .where(F.col("last.point") != F.col("centre.point"))
        .drop("last")
    )
    regions = materialize(rows, f"{folder}/regions")
    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"point": batch["doc"], "held": [shingles(t, n).view(np.int64) for t in batch["text"]]})

    def enough(overlap: Column, one: Column, other: Column) -> Column:
        return overlap * (100 + percent) >= percent * (one + other)

    def verified(pairs: DataFrame, step: str) -> DataFrame:
        """The pairs that link; only those whose shadows are close enough need their whole sets."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(points.select(F.col("doc").alias(side), F.col("size").alias(f"{side}_size"), F.col("shadow").alias(f"{side}_shadow")), side)
        differing = F.zip_with("a_shadow", "b_shadow", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        apart = F.aggregate(differing, F.lit(0), lambda n, d: n + d)
        total = F.col("a_size") + F.col("b_size")
        close = pairs.where(enough((total - apart) / 2, F.col("a_size"), F.col("b_size"))).select("a", "b").distinct()
        close = materialize(close, f"{folder}/{step}-close")
        keys = few(materialize(close.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), f"{folder}/{step}-keys"))
        sets = texts.join(keys, "doc", "left_semi").mapInPandas(whole, "point long, held array<long>")
        sets = materialize(sets, f"{folder}/{step}-sets")
        left = sets.select(F.col("point").alias("a"), F.col("held").alias("of_a"))
        right = sets.select(F.col("point").alias("b"), F.col("held").alias("of_b"))
        overlap = F.size(F.array_intersect("of_a", "of_b"))
        links = close.join(left, "a").join(right, "b").where(enough(overlap, F.size("of_a"), F.size("of_b")))
        return materialize(links.select("a", "b"), f"{folder}/{step}-links")

    # At most this many n-grams can be common: those from the first common one on.
    rest = F.col("size") - F.col("at")
    centre_rest = F.col("centre.size") - F.col("centre.at")
    around = regions.where(
        (F.col("point") != F.col("centre.point")) & enough(F.least(rest, centre_rest), F.col("size"), F.col("centre.size"))
    )
    links = verified(around.select(F.col("point").alias("a"), F.col("centre.point").alias("b")), "centres")
    groups = connected(links, f"{folder}/first")

    placed = (
        regions.drop("centre")
        .join(groups.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("label", F.coalesce("label", "point"))
        .withColumn("low", F.min("label").over(region))
        .withColumn("high", F.max("label").over(region))
        .where("low <> high")
        .select("pivot", "point", "size", "label", rest.alias("rest"))
    )
    placed = materialize(placed, f"{folder}/apart")

    def band(size: Column) -> Column:
        return F.floor(F.ln(size.cast("double")) * 32).cast("int")

    # The larger document of a pair goes to every band of sizes that its partner can have.
    least_size = F.ceil(F.col("size") * percent / 100)
    most_size = F.least(F.col("size"), F.floor(F.col("rest") * (100 + percent) / percent) - F.col("size"))
    larger = placed.where(most_size >= least_size).select(
        "pivot", F.explode(F.sequence(band(least_size), band(most_size))).alias("band"),
        F.col("point").alias("b"), F.col("size").alias("b_size"), F.col("label").alias("b_label"), F.col("rest").alias("b_rest"),
    )
    smaller = placed.where(enough(F.col("rest"), F.col("size"), F.col("size"))).withColumn("band", band(F.col("size")))
    left_apart = smaller.join(larger, ["pivot", "band"]).where(
        (F.col("label") != F.col("b_label"))
        & (F.struct("size", "point") < F.struct("b_size", "b"))
        & enough(F.least("rest", "b_rest"), F.col("size"), F.col("b_size"))
    )
    more = verified(left_apart.select(F.col("point").alias("a"), "b"), "apart")
    if not more.isEmpty():
        groups = connected(groups.toDF("a", "b").union(more), f"{folder}/second")

    found = names.join(groups.withColumnRenamed("node", "point"), "point", "left")
    found = found.select(*same, F.coalesce("label", "point").alias("component_id"))
    return points.join(found, same, "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    Rows that share a key are one document, of which one row stays. Rows with a null key are
    compared like all others, and are one document if they have the same text.
    """
    own = F.col(f"`{key}`")
    # A key that is missing is made from the text; below all others, as it were, so it may stay in their place.
    made = (F.xxhash64(text).bitwiseOR(F.lit(-(2**63)))).cast(documents.schema[key].dataType)
    names = [F.col(f"`{c}`") for c in documents.columns]
    keyed = documents.select(F.coalesce(own, made).alias("document"), F.struct(*names).alias("row"))
    alone = join_similar(keyed.select("document", f"row.`{text}`"), "document", text, n, percent).where("document = component_id")
    kept = keyed.join(alone.select("document").distinct(), "document", "left_semi").dropDuplicates(["document"])
    return kept.select("row.*")
