"""Text probabilities against a word-by-word evaluation, and the model's sums against 1."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowan.llm import backoff_model
from rowan.llm.backoff_model import score_texts


def estimates(counts: Counter) -> dict:
    numbers = Counter(counts.values())

    def estimate(r):
        turing = (r + 1) * numbers[r + 1] / numbers[r] if r <= 5 else 0
        return turing if 0 < turing < r else r - 0.5

    return {gram: estimate(r) for gram, r in counts.items()}


class Model:
    """The same model, evaluated from dictionaries."""

    def __init__(self, texts):
        words = [[None, *t.lower().split(), 0] for t in texts]  # None before each text, 0 after it
        self.words = Counter(w for t in words for w in t[1:])
        self.pairs = Counter(p for t in words for p in zip(t, t[1:]))
        self.before = Counter(w for t in words for w in t[:-1])
        self.total = sum(self.words.values())
        self.word_estimates, self.pair_estimates = estimates(self.words), estimates(self.pairs)

    def alone(self, w):
        if not self.total:
            return 1.0
        left_over = self.total - sum(self.word_estimates.values())
        return (self.word_estimates[w] if w in self.words else left_over) / self.total

    def after(self, v, w):
        if (v, w) in self.pairs:
            return self.pair_estimates[v, w] / self.before[v]
        if v not in self.before:
            return self.alone(w)
        seen = [x for u, x in self.pairs if u == v]
        left_over = 1 - sum(self.pair_estimates[v, x] for x in seen) / self.before[v]
        return left_over / (1 - sum(map(self.alone, seen))) * self.alone(w)

    def score(self, text):
        words = [None, *(text or "").lower().split(), 0]
        return sum(math.log10(self.after(v, w)) for v, w in zip(words, words[1:]))


@pytest.fixture
def made_up():
    draw = random.Random(8)
    vocabulary = [f"W{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    return [(i, " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 40)))) for i in range(200)]


def test_scores_equal_those_of_the_model_by_hand(make, made_up, monkeypatch):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 4000)
    rows = made_up + [(1000, None), (1001, " \n"), (1002, "never heard w1"), (1002, "never heard w1"), (None, "w1 w2")]
    model = Model([t for i, t in made_up if i % 4])
    for v in [None, "w0", "w1", "w40", "never"]:
        assert sum(model.after(v, w) for w in [*model.words, "unknown"]) == pytest.approx(1)
    scored = score_texts(make(rows), (F.col("doc_id") % 4 != 0) & (F.col("doc_id") < 1000))
    got = sorted(((r["doc_id"] or -1, r["n_tokens"], r["score"]) for r in scored.collect()))
    want = sorted((i or -1, len((t or "").split()) + 1, model.score(t)) for i, t in rows)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-9)
    total, types = model.total, len(model.words)
    for r in scored.where("doc_id = 1002").collect():
        base = sum(math.log10((model.words[w] + 0.1) / (total + 0.1 * (types + 1))) for w in ["never", "heard", "w1", 0])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (4, 2, total)
        assert r["base_score"] == pytest.approx(base)


def test_nothing_to_learn_from_and_nothing_to_score(make):
    assert [tuple(r) for r in score_texts(make([(1, "a b"), (2, None)]), F.lit(False)).orderBy("doc_id").collect()] == [
        (1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]
    assert score_texts(make([]), F.lit(True)).count() == 0
