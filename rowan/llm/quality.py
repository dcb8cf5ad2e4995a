"""Score text quality with random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. A word's vector is the sum of the index
vectors of its neighbours all over the corpus. A document is the mean and the spread of its
words' vectors, and a network of two layers turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowan.llm.learning import in_blocks, sample_classes, sigmoid, word_hashes
from rowan.session import materialize, run_folder

ROWS = 1 << 14  # hashed words
WIDTH = 32
NEIGHBOURS = (1, 2)
BLOCK_WORDS = 200_000


def row_of(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(ROWS - 1)).astype(np.int64)


def sum_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each word's neighbours' index vectors to its row; one table for each task."""
    table, seen = np.zeros(ROWS * WIDTH), np.zeros(ROWS)
    apart = np.zeros(max(NEIGHBOURS), np.uint64)  # between texts; 0 stands for no word
    texts = (t for batch in batches for t in batch["text"])
    for block in in_blocks((np.append(word_hashes(t), apart) for t in texts), BLOCK_WORDS):
        words = np.concatenate(block)
        row, real = row_of(words), words != 0
        seen += np.bincount(row, real, ROWS)
        for shift in (20, 40):  # two entries of +1 or -1 in each index vector
            bits = words >> np.uint64(shift)
            entry = (bits % np.uint64(WIDTH)).astype(np.int64)
            sign = np.where(bits >> np.uint64(8) & np.uint64(1), 1.0, -1.0) * real
            for d in NEIGHBOURS:
                table += np.bincount(row[:-d] * WIDTH + entry[d:], sign[d:] * real[:-d], ROWS * WIDTH)
                table += np.bincount(row[d:] * WIDTH + entry[:-d], sign[:-d] * real[d:], ROWS * WIDTH)
    used = np.flatnonzero(seen)
    out = pd.DataFrame(table.reshape(ROWS, WIDTH)[used].astype(np.int64), columns=[f"v{i}" for i in range(WIDTH)])
    yield out.assign(row=used, n=seen[used].astype(np.int64))


def fit_word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Word vectors from all documents, rarer words longer; words share rows by hash."""
    columns = [f"v{i}" for i in range(WIDTH)]
    schema = ", ".join(f"{c} long" for c in [*columns, "row", "n"])
    sums = (
        documents.select(F.col(text).alias("text"))
        .mapInPandas(sum_contexts, schema)
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in [*columns, "n"]])
        .toPandas()
    )
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    if len(sums):
        found = sums[columns].to_numpy(float)
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        share = sums["n"].to_numpy(float) / sums["n"].sum()
        vectors[sums["row"]] = found * (1e-3 / (1e-3 + share))[:, None]
    return vectors


def pool(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean and standard deviation of the vectors of a text's words; zeros without words."""
    words = row_of(word_hashes(text))
    if not len(words):
        return np.zeros(2 * WIDTH)
    counts = np.bincount(words, minlength=ROWS) if len(words) > ROWS else None
    if counts is not None:  # long texts: each row of the table counts once
        mean = counts @ vectors / len(words)
        square = counts @ vectors**2 / len(words)
    else:
        held = vectors[words]
        mean, square = held.mean(0, dtype=float), (held**2).mean(0, dtype=float)
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0))])


@dataclass
class QualityModel:
    """Word vectors, the scaling of their pooled values, two layers, and a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(pooled) / self.temperature)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_class: int = 6000,
    seed: int = 0,
) -> QualityModel:
    """Word vectors from every document, and a network from a bounded labelled sample.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 poor; null teaches nothing). About
    ``per_class`` documents of each class are used; a fifth of them sets the temperature.
    """
    vectors = fit_word_vectors(documents, text)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = F.broadcast(sample_classes(rows, "key", "label", per_class, seed))
    sample = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "key": batch["key"].astype(str), "label": batch["label"],
                "pooled": [pool(shared.value, t).tolist() for t in batch["text"]],
            })

    examples = sample.mapInPandas(pooled, "key string, label int, pooled array<double>")
    examples = examples.toPandas().sort_values("key", ignore_index=True)
    x = np.array(examples["pooled"].tolist(), float).reshape(-1, 2 * WIDTH)
    return fit_network(vectors, x, examples["label"].to_numpy(float), seed)


def fit_network(
    vectors: np.ndarray, x: np.ndarray, y: np.ndarray, seed: int, hidden: int = 32, epochs: int = 40, batch: int = 128
) -> QualityModel:
    """Train by Adam on four fifths of the rows, then fit the temperature on the rest."""
    draw = np.random.default_rng(seed)
    layers = [draw.normal(0, (2 * WIDTH) ** -0.5, (2 * WIDTH, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    if not len(x):
        return QualityModel(vectors, np.zeros(2 * WIDTH), np.ones(2 * WIDTH), [0 * w for w in layers], 1.0)
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-6, layers, 1.0)
    order = draw.permutation(len(x))
    held, learn = order[: len(x) // 5], order[len(x) // 5 :]
    scaled = (x - model.centre) / model.spread
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(epochs):
        learn = draw.permutation(learn)
        for start in range(0, len(learn), batch):
            rows, step = learn[start : start + batch], step + 1
            inner = np.tanh(scaled[rows] @ layers[0] + layers[1])
            error = (sigmoid(inner @ layers[2] + layers[3][0]) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [scaled[rows].T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            for w, g, (m, v) in zip(layers, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(x[held]), y[held]
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is good, from its whole text.

    Null texts and texts without words are scored as a document of zeros. An input column
    named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        pooled = np.array([pool(known.vectors, t) for t in texts]).reshape(-1, 2 * WIDTH)
        return pd.Series(known.probabilities(pooled))

    return documents.withColumn("score", score(text))
