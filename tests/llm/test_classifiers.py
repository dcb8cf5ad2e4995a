"""Classifiers: accuracy on documents they have not learned from, and odd rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from corpus_pipeline import keep_languages
from rowan.llm import jobs
from rowan.llm.language_id import build_model, code_lengths, count_grams, fit_languages, identify_languages
from rowan.llm.quality import fit_quality, score_quality
from rowan.llm.toxicity import fit_toxicity, score_toxicity
from rowan.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, "12 %"), (3, "½ ² ① Ⅷ"), (4, "word " * 50_000), (4, "word")]


def accuracy(scored, truth, told, label):
    kept = scored.where("held_out").join(truth, "doc_id").where(F.col(label).isNotNull())
    return kept.agg(F.avg((F.col(told) == F.col(label)).cast("int"))).first()[0]


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels, docs = read_table(spark, folder, "labels"), read_table(spark, folder, "documents")
    assert accuracy(jobs.document_languages(spark, folder), docs.select("doc_id", "lang"), "lang_pred", "lang") > 0.97
    assert accuracy(jobs.document_toxicity(spark, folder), labels, "predicted", "toxic") > 0.93
    assert accuracy(jobs.document_quality(spark, folder), labels, "predicted", "quality") > 0.9


def test_every_labelled_language_is_learned_whole(make):
    # Languages made up for the test: words of random Latin letters or Chinese characters.
    draw = random.Random(7)
    rows = []
    for n in range(230):
        letters = [chr(0x4E00 + n * 20 + i) for i in range(20)] if n % 2 else [chr(97 + i) for i in draw.sample(range(26), 9)]
        said = ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(20_000 if n < 6 else 150)]
        rows.append((n, " ".join(said), f"l{n}", None))
    docs = make(rows)
    model = fit_languages(docs)
    assert len(model.languages) == 230
    found = identify_languages(docs, model).collect()
    assert [r["doc_id"] for r in found if r["lang_pred"] != r["lang"]] == []


def test_code_lengths_are_those_of_the_context_tree():
    learned = pd.DataFrame({"lang": ["a", "a", "b"], "text": ["abracadabra", "bar", "a cab"]})
    model = build_model(pd.concat(count_grams(iter([learned]))))
    for n, lang in enumerate("ab"):
        said = "\0\0\0" + "".join(t + "\0\0\0" for t in learned.loc[learned["lang"] == lang, "text"])

        def bits(context: str, byte: str) -> float:
            after = Counter(said[i] for i in range(3, len(said)) if said[i - len(context) : i] == context)
            if after[byte]:
                return math.log2((after.total() + len(after)) / after[byte])
            escape = math.log2((after.total() + len(after)) / len(after)) if after else 0
            return escape + (bits(context[1:], byte) if context else 8)

        for text in ("", "a", "cabra", "xyz abra"):
            padded = "\0\0\0" + text
            want = sum(bits(padded[i - 3 : i], padded[i]) for i in range(3, len(padded)))
            assert abs(code_lengths(model, text)[n] - want) < 1e-4


def test_unlabelled_documents_with_a_letter_stay(make, spark):
    kept = keep_languages(spark, make(ODD), "").select("doc_id").collect()
    assert [r["doc_id"] for r in kept] == [4, 4]


def test_odd_rows_and_nothing_to_learn(make, spark):
    labels = spark.createDataFrame([(1, 1, None)], "doc_id long, toxic int, quality int")
    docs = make(ODD)
    found = identify_languages(docs, fit_languages(docs))
    assert [r["lang_pred"] for r in found.collect()] == ["und"] * len(ODD)
    for scored in (score_toxicity(docs, fit_toxicity(docs, labels)), score_quality(docs, fit_quality(docs, labels))):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())
