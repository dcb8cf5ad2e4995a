"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import random

from rowan.llm.periodic_runs import collapse, describe_runs, find_runs


def by_trying_every_period(words, min_words=24, min_repeats=3):
    found, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        i = period
        while i < n:
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            run = words[start:i]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, len(run), period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(n):
    draw = random.Random(5)
    for _ in range(n):
        words = [f"w{draw.randrange(draw.choice([1, 2, 4, 60]))}" for _ in range(draw.randint(0, 120))]
        for _ in range(draw.randint(0, 3) if words else 0):
            at, period = draw.randrange(len(words)), draw.randint(1, 15)
            for i in range(at + period, min(len(words), at + draw.randint(1, 70))):
                words[i] = words[i - period]
        yield words


def test_runs_equal_those_of_every_period():
    with_runs = 0
    for words in made_up_texts(600):
        want = by_trying_every_period(words)
        dropped = {i for start, size, period in want for i in range(start + period, start + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert collapse("\t".join(words)) == (want, kept)
        with_runs += bool(want)
    assert with_runs > 50


def test_odd_rows_and_figures(spark, make):
    again = "a b c " * 9 + "x"
    rows = [(1, again), (1, again), (2, None), (3, " \n"), (None, "Ä ß"), (4, "y " * 23), (5, "y " * 5000 + again)]
    found = find_runs(make(rows))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in found.collect()}
    assert found.count() == len(rows) and got == {
        (1, "a b c x"): [(0, 27, 3)], (2, ""): [], (3, ""): [], (None, "Ä ß"): [], (4, ("y " * 23)[:-1]): [],
        (5, "y a b c x"): [(0, 5000, 1), (5000, 27, 3)],
    }
    figures = {r["doc_id"]: r for r in describe_runs(found).collect()}
    assert tuple(figures[5])[1:6] == (2, 0, 5000, 1, 5_000_000)
    assert tuple(figures[2])[1:6] == (0, None, None, None, None)
    assert figures[2]["runs_sha256"] == figures[2]["collapsed_sha256"]  # of nothing
    assert find_runs(make([])).count() == 0
