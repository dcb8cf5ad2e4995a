"""Identify languages by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes. A text is scored by the
length of its exact code under each tree: a byte that the current context has not seen
costs an escape and is coded in the next shorter context. The statistics are frozen after
training, so code lengths are computed once, as sums over the runs of bytes in a text: each
run has a weight in those languages that know it, and costs nothing to keep for the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.llm.learning import sample_classes

ORDER = 3
UNKNOWN = "und"
CHUNK = 1 << 16


@dataclass
class Runs:
    """Byte runs of one length, sorted, and their weights in the languages that know them.

    The weights of run ``i`` are at ``first[i]`` to ``first[i + 1]``. ``bits`` counts for each time the
    run occurs: what its last byte saves, and the escape of the context that it is to the next
    byte. ``escape`` is that escape alone.
    """

    runs: np.ndarray
    first: np.ndarray
    lang: np.ndarray
    bits: np.ndarray
    escape: np.ndarray


@dataclass
class LanguageModel:
    """Languages, the bits of a byte that none of its contexts know, and runs of 1 to ``ORDER`` + 1 bytes."""

    languages: list[str]
    unknown: np.ndarray
    tables: list[Runs]


def runs_of(data: bytes) -> np.ndarray:
    """Each run of ``ORDER`` + 1 bytes as a number whose highest byte is the last one."""
    return np.ndarray(max(len(data) - ORDER, 0), "<u4", data, 0, (1,))


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each run of ``ORDER`` + 1 bytes occurs in each language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            # Texts begin after zero bytes, so no run reaches from one into the next.
            joined = (b"\0" * ORDER).join([b"", *(t.encode("utf-8", "surrogatepass") for t in texts), b""])
            gram, n = np.unique(runs_of(joined), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})


def fit_languages(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Learn the context trees from labelled documents.

    Of each language about ``per_language`` documents are read, whole, and all their byte runs
    are kept. Rows whose text or language is null teach nothing.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = sample_classes(rows.where("text is not null"), "key", "lang", per_language, seed)
    grams = (
        sample.select("lang", "text")
        .mapInPandas(count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return build_model(grams)


def build_model(grams: pd.DataFrame) -> LanguageModel:
    """Turn counts of byte runs into weights whose sum is the code length of a text."""
    lang, languages = pd.factorize(grams["lang"], sort=True)
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.float64)
    n_langs = len(languages)

    # Of each run length, from 0 on: (run, language) as one sorted number, and its count.
    keys, counts = [], []
    for length in range(ORDER + 2):
        key, at = np.unique((gram >> 8 * (ORDER + 1 - length)) * n_langs + lang, return_inverse=True)
        keys.append(key)
        counts.append(np.bincount(at, n, len(key)))

    escapes, totals, contexts = [], [], []
    for length in range(ORDER + 1):  # a run as the context of the bytes that follow it
        longer, known = np.divmod(keys[length + 1], max(n_langs, 1))
        own = (longer & (1 << 8 * length) - 1) * n_langs + known
        # Texts lie between zero bytes, so every context is also a run that ends somewhere.
        at = np.searchsorted(keys[length], own)
        distinct = np.bincount(at, minlength=len(keys[length]))
        totals.append(np.bincount(at, counts[length + 1], len(keys[length])) + distinct)
        escapes.append(np.log2(totals[-1] / np.maximum(distinct, 1)))
        contexts.append(at)
    escapes.append(np.zeros(len(keys[-1])))

    tables, shorter = [], np.full(n_langs, 8.0)  # a byte that no context knows
    for length in range(1, ORDER + 2):
        run, known = np.divmod(keys[length], max(n_langs, 1))
        context = contexts[length - 1]
        bits = np.log2(totals[length - 1][context] / counts[length])
        # Without this run, the byte would cost an escape and its bits in the shorter context.
        suffix = np.searchsorted(keys[length - 1], (run >> 8) * n_langs + known) if length > 1 else known
        saved = bits - escapes[length - 1][context] - shorter[suffix]
        runs, first = np.unique(run, return_index=True)
        weights = [(saved + escapes[length]).astype(np.float32), escapes[length].astype(np.float32)]
        tables.append(Runs(runs.astype(np.uint32), np.append(first, len(run)), known.astype(np.int32), *weights))
        shorter = bits
    return LanguageModel(list(languages), 8 + escapes[0], tables)


def code_lengths(model: LanguageModel, text: str) -> np.ndarray:
    """Bits that the whole text takes under each language's tree."""
    data = b"\0" * ORDER + text.encode("utf-8", "surrogatepass")
    n_langs = len(model.languages)
    total = (len(data) - ORDER) * model.unknown

    def add(runs: np.ndarray, times: np.ndarray, column: str) -> None:
        for length in range(ORDER + 1, 0, -1):
            table = model.tables[length - 1]
            at = np.minimum(np.searchsorted(table.runs, runs), len(table.runs) - 1)
            there = table.runs[at] == runs
            at, n = at[there], times[there]
            first = table.first[at]
            size = table.first[at + 1] - first
            entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            total[:] += np.bincount(table.lang.take(entry), getattr(table, column).take(entry) * np.repeat(n, size), n_langs)
            runs = runs >> np.uint32(8)
            starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
            runs, times = runs[starts], np.add.reduceat(times, starts)

    for start in range(0, len(data) - ORDER, CHUNK):
        runs = np.sort(runs_of(data[start : start + CHUNK + ORDER]))
        add(runs, np.ones(len(runs)), "bits")
    if len(data) > ORDER:
        # The first byte follows zero bytes, and nothing follows the last one.
        add(np.append(np.uint32(0), runs_of(data[-ORDER - 1 :])), np.array([1.0, -1.0]), "escape")
    return total


def holds_letter(text: str | None) -> bool:
    """Whether a text has a letter of any script; numerals such as ½ and Ⅷ are none."""
    return any(map(str.isalpha, text or ""))


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter of any script; a null text has none."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([holds_letter(t) for t in texts], dtype=bool)

    return found(F.col(text))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every document.

    ``score`` is the language's probability (0 to 1) given the whole text, if all languages
    were equally likely before. Null texts and texts without a letter are ``und`` with
    score 0, and so is everything if the model has learned no language. Ties go to the
    first language by name. ``bits_per_byte`` is how long a byte of the text is in that
    language's code, on average, and null for ``und``: beyond 8, the language tells nothing of
    the text, which then is in no learned language. Input columns named like the new ones are
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = []
        for t in texts:
            if not known.languages or not holds_letter(t):
                found.append((UNKNOWN, 0.0, None))
                continue
            bits = code_lengths(known, t)
            best = int(bits.argmin())
            sure = float(1 / np.exp2(bits[best] - bits).sum())
            found.append((known.languages[best], sure, bits[best] / len(t.encode("utf-8", "surrogatepass"))))
        return pd.DataFrame(found, columns=added)

    added = ["lang_pred", "score", "bits_per_byte"]
    names = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    return documents.select(*names, F.inline(F.array(identify(text))))
