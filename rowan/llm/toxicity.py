"""Score toxicity with a linear classifier over character n-grams.

A document is the set of its character n-grams, hashed. Each feature is scaled by its
naive Bayes log-count ratio, the log of how much likelier toxic documents hold it, and a
logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowan.llm.learning import hash_point, sample_classes, sigmoid
from rowan.session import materialize, run_folder

LENGTHS = (4, 5, 6)
HASH_BITS = 20
CHUNK = 1 << 20
BIAS_SCALE = 0.3


@dataclass
class ToxicityModel:
    """``weights`` has the weight of each hashed n-gram; those never seen have 0."""

    weights: np.ndarray
    bias: float


def gram_hashes(text: str | None) -> np.ndarray:
    """The hashed character n-grams of a text in lower case, with repeats."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found, state = [], np.zeros(len(points), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(points) < n:
            break
        state = (state[: len(points) - n + 1] ^ points[n - 1 :]) * np.uint32(0x9E3779B1)
        state ^= state >> np.uint32(15)
        if n in LENGTHS:
            found.append((state * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def features_of(text: str | None, kept: np.ndarray) -> np.ndarray:
    """Which of the ``kept`` n-grams (a truth value for each hash) a whole text holds."""
    text = text or ""
    overlap = max(LENGTHS) - 1
    parts = (gram_hashes(text[i : i + CHUNK + overlap]) for i in range(0, max(len(text), 1), CHUNK))
    return np.unique(np.concatenate([g[kept[g]] for g in parts]))


def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of each class every n-gram occurs."""
    everything = np.ones(1 << HASH_BITS, bool)
    counts = np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label, features_of(text, everything)] += 1
    gram = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"gram": gram, "clean": counts[0, gram], "toxic": counts[1, gram]})


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = 4000,
    passes: int = 10,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier on about ``per_class`` labelled documents of each class.

    ``labels`` holds ``key`` and ``label`` (1 toxic, 0 clean; null teaches nothing). All
    n-grams of these documents count. The regression goes over the documents ``passes``
    times, one by one, so a task holds the weights and a batch of documents.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = F.broadcast(sample_classes(rows, "key", "label", per_class, seed))
    sample = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    folder = run_folder(documents.sparkSession, "toxicity-sample")
    # In random order, or the last documents of a sorted table would outweigh the others.
    sample = materialize(sample.orderBy(hash_point(F.col("key"), seed + 1)), f"{folder}/texts")
    n_toxic, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), float(np.log((n_toxic + 1) / (n - n_toxic + 1))))
    counts = (
        sample.mapInPandas(count_documents, "gram int, clean long, toxic long")
        .groupBy("gram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toPandas()
    )
    scale = np.zeros((1 << HASH_BITS) + 1, np.float32)
    in_toxic, in_clean = (counts["toxic"] + 1) / (n_toxic + 2), (counts["clean"] + 1) / (n - n_toxic + 2)
    scale[counts["gram"]] = np.log(in_toxic / in_clean)
    scale[-1] = BIAS_SCALE

    examples = materialize(sample.mapInPandas(hold_features, "label int, held binary"), f"{folder}/features")
    # One task reads the examples once for each pass.
    read = reduce(DataFrame.union, [examples] * passes).coalesce(1)
    worth = np.frombuffer(read.mapInPandas(learn_with(scale), "worth binary").first()["worth"], np.float32)
    return ToxicityModel(worth[:-1], float(worth[-1]))


def hold_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of each document, and one feature that all documents have."""
    everything = np.ones(1 << HASH_BITS, bool)
    for batch in batches:
        held = [np.append(features_of(t, everything), 1 << HASH_BITS).astype(np.int32).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "held": held})


def learn_with(scale: np.ndarray, rate: float = 0.03):
    """Logistic regression by stochastic gradient descent over features worth ``scale``."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(len(scale))
        for batch in batches:
            for label, held in zip(batch["label"], batch["held"]):
                at = np.frombuffer(held, np.int32)
                worth = scale[at]
                weights[at] -= rate * (sigmoid(weights[at] @ worth) - label) * worth
        yield pd.DataFrame({"worth": [(weights * scale).astype(np.float32).tobytes()]})

    return learn


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is toxic, from its whole text.

    Null and empty texts hold no n-gram and get the score of the classifier's bias. An
    input column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value.weights, shared.value.bias
        kept = weights != 0
        margins = [weights[features_of(t, kept)].sum(dtype=float) + bias for t in texts]
        return pd.Series(sigmoid(np.array(margins, float)))

    return documents.withColumn("score", score(text))
