"""Runs of repeated words: stretches of a text that say the same thing over and over.

A suffix automaton is built over the words. Its links form a tree in which the path from a
prefix's state to the root holds all suffixes of that prefix, the longest first. Each state
carries the position where its strings ended last. Appending a word recolours the path of its
prefix with the new position, segment by segment, as access does in a link-cut tree; here the
segments lie in stacks, one for each heavy path. A segment of length n that last ended d words
ago, with d <= n, is a square of period d, and the longest such segment that the next word
does not continue is the end of a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.llm.learning import word_hashes

MIN_WORDS = 24
MIN_REPEATS = 3
FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Link and longest length of every state, and the state of every prefix."""
    moves: list[dict] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        state = len(length)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at != -1 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at != -1:
            seen = moves[at][word]
            if length[at] + 1 != length[seen]:
                copy = len(length)
                moves.append(dict(moves[seen]))
                length.append(length[at] + 1)
                link.append(link[seen])
                link[seen] = copy
                while at != -1 and moves[at].get(word) == seen:
                    moves[at][word] = copy
                    at = link[at]
                seen = copy
            link[state] = seen
        prefixes.append(state)
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The uppermost state of each state's heavy path."""
    by_length = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(by_length[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in by_length[1:]:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def runs_of(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    link, length, prefixes = suffix_automaton(words)
    top = heavy_paths(link, length)
    segments: list[list[tuple[int, int]]] = [[] for _ in link]  # (longest string, last end), the uppermost at the end
    found = []
    for end, state in enumerate(prefixes):
        while state > 0:
            path, reach = segments[top[state]], length[state]
            covered = 0
            squares = []
            while path and path[-1][0] <= reach:
                covered, before = path.pop()
                squares.append((covered, before))
            if path and covered < reach:  # a segment that goes on below this state
                squares.append((reach, path[-1][1]))
            path.append((reach, end))
            state = link[top[state]]
            for shared, before in squares:
                period = end - before
                size, start = shared + period, end - shared - period + 1
                if (
                    size >= min_words and size >= min_repeats * period
                    and (end + 1 == len(words) or words[end + 1] != words[end + 1 - period])
                    and (start == 0 or words[start - 1] != words[start - 1 + period])
                ):
                    found.append((start, size, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(text: str | None, words: int) -> list[tuple[int, int]]:
    """Where a text consists of strings of ``words`` words that it holds more than once: (start, end)."""
    keys = word_hashes(text)
    joined = 1
    while joined < words and len(keys):  # hashes of ever longer strings, each from two that may overlap
        step = min(joined, words - joined)
        keys = keys[: max(len(keys) - step, 0)] * np.uint64(0x9E3779B97F4A7C15) + keys[step:]
        keys ^= keys >> np.uint64(29)
        joined += step
    _, first, count = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[first] > 1)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > words)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + words).tolist()))


def collapse(text: str | None, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[list[tuple], str]:
    """The runs of a text, and its words without the repeats."""
    words = (text or "").encode().split()
    if len(words) < min_words:
        return [], b" ".join(words).decode()
    # All but the first period of a run repeats the words one period before. So every word of a run
    # lies in a string of this length that occurs again, and only such stretches need the automaton.
    again = min_words - min_words // min_repeats
    found = [
        (start + a, size, period)
        for a, b in repeated_stretches(text, again)
        for start, size, period in runs_of(words[a:b], min_words, min_repeats)
    ]
    kept = np.ones(len(words), bool)
    for start, size, period in found:
        kept[start + period : start + size] = False
    return found, b" ".join(w for w, keep in zip(words, kept) if keep).decode()


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
              min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The runs of every text, and the text without them: ``key``, ``runs`` and ``collapsed``.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch with a smallest
    period that neither neighbouring word continues, at least ``min_words`` long and
    ``min_repeats`` periods long. ``collapsed`` leaves out what any run repeats after its first
    period, and joins the other words by single spaces. A null or empty text has no runs and an
    empty ``collapsed``. Every row counts for itself, whatever its key; other columns are left out.
    """

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([collapse(t, min_words, min_repeats) for t in texts], columns=["runs", "collapsed"])

    return docs.select(key, search(text).alias("found")).select(key, "found.*")


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most repeats (length by period, exactly), the first one on ties."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.reduce(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def describe_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row of figures and digests for each row of ``find_runs``."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", strongest_run()).select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
