"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are compared in blocks. For a block the inner product of a query with each
candidate is bounded from the means and deviations of their segments (by Cauchy-Schwarz, a
segment of m entries adds at most m * (mean * mean' + deviation * deviation')), first with
one long segment and then with ever shorter ones. Candidates whose bound falls below the
scores already found drop out, and the rest are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 2048
FIRST = 64  # candidates that set the first threshold


def quantize(vector: Column) -> Column:
    """floor(256 * x) of every component; null if one is null, infinite or not a number."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, whole)


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one width: ``width``, ``ids`` and ``data`` (int64)."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["v"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    data = np.array(part["v"].tolist(), np.int64).tobytes()
                    yield pd.DataFrame({"width": [width], "ids": [part["id"].to_numpy(np.int64).tobytes()], "data": [data]})

    return vectors.mapInPandas(blocks, "width int, ids binary, data binary")


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a dot product is the bound."""
    parts = np.array_split(vectors, segments, axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(1) * s for p, s in zip(parts, scale)]
    return np.stack([*means, *[p.std(1) * s for p, s in zip(parts, scale)]], axis=1)


def best_in_block(ids: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The k best candidates of each query: (query, candidate, score), ties to smaller ids."""
    width = candidates.shape[1]
    levels = [n for n in (1, 4, 16) if n < width]
    real, asked = candidates.astype(float), queries.astype(float)
    summaries = [(segment_statistics(real, n), segment_statistics(asked, n)) for n in levels]
    found = []
    for q, vector in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        floor = None
        for of_candidates, of_queries in summaries:
            if len(alive) <= max(FIRST, k):
                break
            bound = of_candidates[alive] @ of_queries[q]
            if floor is None:
                first = alive[np.argpartition(-bound, max(FIRST, k) - 1)[: max(FIRST, k)]]
                floor = np.sort(candidates[first] @ vector)[-k]
            # The margin covers rounding of the bound; the scores are whole numbers.
            alive = alive[bound >= floor - 0.5 - 1e-9 * np.abs(bound)]
        scores = candidates[alive] @ vector
        best = np.lexsort((ids[alive], -scores))[:k]
        found += [(query_ids[q], ids[alive[i]], scores[i]) for i in best]
    return found


def search(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    ``vector`` holds whole numbers (array of long) and ``key`` a long. A query is not its own
    candidate. Rows with a null vector or key take no part, and vectors of different widths
    are not compared; empty ones score 0 with each other. Repeated rows count once each. The
    blocks of candidates are dealt to as many shares as there are shuffle partitions, and each
    share gets a copy of all queries. Only the best rows of each meeting are kept and merged.

    Returns ``query_id``, ``rank`` (int, from 1), ``vec_id`` and ``score`` (long), with equal
    scores in the order of ``vec_id``; fewer than ``k`` rows where there are fewer candidates.
    """

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null")

    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = pack(rows(queries).repartition("id"), QUERY_BLOCK).select(
        "width", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.col("ids").alias("query_ids"), F.col("data").alias("queries"),
    )
    held = pack(rows(vectors), CANDIDATE_BLOCK).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    # With a number of partitions, so that a few large blocks are not merged into one task.
    held, asked = (side.repartition(shares, "width", "share") for side in (held, asked))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids, query_ids = np.frombuffer(r.ids, np.int64), np.frombuffer(r.query_ids, np.int64)
                found = best_in_block(
                    ids, np.frombuffer(r.data, np.int64).reshape(len(ids), r.width),
                    query_ids, np.frombuffer(r.queries, np.int64).reshape(len(query_ids), r.width), k,
                )
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = held.join(asked, ["width", "share"]).mapInPandas(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
