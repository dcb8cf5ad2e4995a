"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Anchors are compared with blocks of candidates along a spanning tree that joins each anchor
to a near one. If a candidate c scores s with an anchor, it scores between s - d * |c| and
s + d * |c| with an anchor at distance d. So the bounds of a parent give those of its
children, and only candidates whose bounds meet the window of scores that an anchor looks for
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_BLOCK = 512
CANDIDATE_BLOCK = 4096


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree over the vectors: an order in which parents come first, and for each
    place in it the place of the parent (-1 at the root) and the distance to it."""
    n = len(vectors)
    order, parents, edges = np.zeros(n, int), np.full(n, -1), np.zeros(n)
    nearest, distance = np.zeros(n, int), np.linalg.norm(vectors - vectors[0], axis=1)
    distance[0] = np.inf
    for place in range(1, n):
        new = int(np.argmin(distance))
        order[place], parents[place], edges[place] = new, nearest[new], distance[new]
        closer = np.linalg.norm(vectors - vectors[new], axis=1)
        update = (closer < distance) & np.isfinite(distance)
        distance[update], nearest[update] = closer[update], place
        distance[new] = np.inf
    return order, parents, edges


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """Floats where they hold every inner product of the whole numbers in ``a`` and ``b`` exactly."""
    return float if a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2**53 else np.int64


def scores_in_window(anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, candidates: np.ndarray,
                     window: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places and scores of the candidates that may lie in its window.

    ``window`` takes an anchor's place and the lower bounds of its scores, and returns the least
    and greatest score that matter.
    """
    kind = exact_type(anchors, candidates)
    anchors, candidates = anchors.astype(kind), candidates.astype(kind)
    # A little more than the true norm, so that rounding never cuts a candidate off.
    norms = np.linalg.norm(candidates.astype(float), axis=1) * (1 + 1e-9)
    low, high = np.empty((2, len(anchors), len(candidates)))
    for i, anchor in enumerate(anchors):
        if parents[i] < 0:
            low[i], high[i] = -np.inf, np.inf
        else:
            reach = edges[i] * norms + 1e-3
            low[i], high[i] = low[parents[i]] - reach, high[parents[i]] + reach
        least, greatest = window(i, low[i])
        near = np.flatnonzero((high[i] >= least) & (low[i] <= greatest))
        scores = candidates[near] @ anchor
        low[i, near] = high[i, near] = scores
        yield i, near, scores.astype(np.int64)


def pack_candidates(rows: DataFrame, shares: int, by_label: bool) -> DataFrame:
    """Blocks of candidates of one width (and one label), each dealt to one of ``shares``."""
    keys = ["width", "label"] if by_label else ["width"]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(keys):
                for at in range(0, len(same), CANDIDATE_BLOCK):
                    part = same.iloc[at : at + CANDIDATE_BLOCK]
                    yield pd.DataFrame({
                        "width": [part["width"].iat[0]], "kind": [part["label"].iat[0] if by_label else 0],
                        "ids": [part["id"].to_numpy(np.int64).tobytes()], "labels": [part["label"].to_numpy(np.int64).tobytes()],
                        "data": [np.array(part["v"].tolist(), np.int64).tobytes()],
                    })

    packed = rows.mapInPandas(blocks, "width int, kind long, ids binary, labels binary, data binary")
    return packed.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))


def pack_anchors(rows: DataFrame, shares: int, by_label: bool, places: int = 0) -> DataFrame:
    """Blocks of anchors of one width (and one label) in the order of their tree, one copy for each share.

    ``places`` is the greatest number of positives that a row brings in ``positives``.
    """
    keys = ["width", "label"] if by_label else ["width"]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(keys):
                for at in range(0, len(same), ANCHOR_BLOCK):
                    part = same.iloc[at : at + ANCHOR_BLOCK]
                    data = np.array(part["v"].tolist(), np.int64)
                    order, parents, edges = spanning_tree(data.astype(float))
                    part = part.iloc[order]
                    wanted = np.full((len(part), places), -1)  # no score lies in the window of a negative one
                    for row, scores in zip(wanted, part["positives"] if places else []):
                        row[: len(scores)] = scores
                    yield pd.DataFrame({
                        "width": [part["width"].iat[0]], "kind": [part["label"].iat[0] if by_label else 0],
                        "anchor_ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "anchor_labels": [part["label"].to_numpy(np.int64).tobytes()],
                        "anchors": [data[order].tobytes()], "parents": [parents.astype(np.int64).tobytes()],
                        "edges": [edges.tobytes()], "wanted": [wanted.astype(np.int64).tobytes()],
                    })

    packed = rows.mapInPandas(blocks, "width int, kind long, anchor_ids binary, anchor_labels binary, anchors binary, "
                                      "parents binary, edges binary, wanted binary")
    return packed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("share", F.col("share").cast("long"))


def meet(candidates: DataFrame, anchors: DataFrame, shares: int, compare: Callable) -> DataFrame:
    """``compare`` applied to every block of anchors with every block of candidates of its width and kind.

    ``compare`` yields an anchor's id, a number, and the ids and scores found. Returns them as
    rows of ``anchor_id, place, other_id, score``.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                whole = {name: np.frombuffer(getattr(r, name), np.int64) for name in
                         ("ids", "labels", "data", "anchor_ids", "anchor_labels", "anchors", "parents", "wanted")}
                whole["data"], whole["anchors"] = (whole[name].reshape(-1, r.width) for name in ("data", "anchors"))
                found = list(compare(edges=np.frombuffer(r.edges), **whole))
                if found:
                    anchor, place, others, scores = zip(*found)
                    sizes = [len(ids) for ids in others]
                    yield pd.DataFrame({"anchor_id": np.repeat(anchor, sizes), "place": np.repeat(place, sizes),
                                        "other_id": np.concatenate(others), "score": np.concatenate(scores)})

    # With a number of partitions, so that a few large blocks are not merged into one task.
    sides = [side.repartition(shares, "width", "kind", "share") for side in (candidates, anchors)]
    return sides[0].join(sides[1], ["width", "kind", "share"]).mapInPandas(
        each, "anchor_id long, place int, other_id long, score long")


def mine_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "vector",
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    ``anchors`` has the same columns as ``vectors``: ``key`` and ``label`` whole numbers, and
    ``vector`` an array of whole numbers. The score is the inner product. An anchor's positives
    are the ``positives`` best other rows of its label; of each, the ``negatives`` best rows of
    other labels are returned that score between ``least_percent`` and ``most_percent`` of it.
    Equal scores go by the smaller key.

    Rows with a null key, label or vector, or an empty vector, take no part; vectors of different
    widths are not compared. Repeated rows count once each, as candidates; an anchor counts once.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rows(df: DataFrame) -> DataFrame:
        named = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"))
        return named.dropna().withColumn("width", F.size("v")).where("width > 0")

    held, asked = rows(vectors), rows(anchors).groupBy("id").agg(F.min(F.struct("label", "v", "width")).alias("row")).select("id", "row.*")

    def best_of_label(ids, data, anchor_ids, anchors, parents, edges, **_) -> Iterator[tuple]:
        def window(i: int, low: np.ndarray) -> tuple[float, float]:
            others = low[ids != anchor_ids[i]]
            return (np.partition(others, -positives)[-positives] if len(others) > positives else -np.inf), np.inf

        for i, near, scores in scores_in_window(anchors, parents, edges, data, window):
            other = ids[near] != anchor_ids[i]
            near, scores = near[other], scores[other]
            best = np.lexsort((ids[near], -scores))[:positives]
            yield anchor_ids[i], 0, ids[near[best]], scores[best]

    # Blocks of one label each, from rows sorted by it; a frequent label is spread over the shares.
    sorted_by_label = held.repartition("label", F.pmod(F.xxhash64("id"), F.lit(shares))).sortWithinPartitions("label")
    met = meet(pack_candidates(sorted_by_label, shares, True), pack_anchors(asked, shares, True), shares, best_of_label)
    best_first = (F.desc("score"), F.col("other_id"))
    own = met.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best_first)) - 1)
    own = own.where(F.col("place") < positives).select(
        "anchor_id", "place", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    listed = own.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("own"))
    with_positives = asked.join(listed, asked["id"] == listed["anchor_id"]).withColumn("positives", F.col("own.positive_score"))

    def best_of_others(ids, labels, data, anchor_ids, anchor_labels, anchors, parents, edges, wanted) -> Iterator[tuple]:
        wanted = wanted.reshape(len(anchor_ids), -1)

        def window(i: int, low: np.ndarray) -> tuple[float, float]:
            given = wanted[i][wanted[i] >= 0]
            return (given.min() * least_percent / 100 - 1, given.max() * most_percent / 100 + 1) if len(given) else (np.inf, -np.inf)

        for i, near, scores in scores_in_window(anchors, parents, edges, data, window):
            other = labels[near] != anchor_labels[i]
            near, scores = near[other], scores[other]
            order = np.lexsort((ids[near], -scores))
            near, scores = near[order], scores[order]
            for place, score in enumerate(wanted[i].tolist()):
                inside = np.flatnonzero((100 * scores >= least_percent * score) & (100 * scores <= most_percent * score))[:negatives]
                yield anchor_ids[i], place, ids[near[inside]], scores[inside]

    met = meet(pack_candidates(held, shares, False), pack_anchors(with_positives.drop("own"), shares, False, positives), shares,
               best_of_others)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(*best_first))
    return met.withColumn("rank", rank).where(F.col("rank") <= negatives).join(own, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
