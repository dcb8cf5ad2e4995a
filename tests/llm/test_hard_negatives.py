"""Hard negatives against scores of all pairs, on vectors that the test makes up."""

from __future__ import annotations

import random

import numpy as np

from rowan.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, share int, rank string"


def by_comparing_all(rows, anchor_ids):
    usable = [(i, label, v) for i, label, v in rows if i is not None and label is not None and v]
    found = set()
    for anchor, label, vector in {r[0]: r for r in usable if r[0] in anchor_ids}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, kind) for i, kind, v in usable
                        if i != anchor and len(v) == len(vector))
        for own, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -own <= 100 * -s[0] <= 90 * -own][:10]
            found |= {(anchor, positive, rank, i, -own, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return found


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(mining, "CANDIDATE_BLOCK", 50)
    draw = random.Random(4)
    middles = [[draw.randint(-60, 60) for _ in range(6)] for _ in range(5)]
    rows = [(i, draw.choice([0, 0, 0, 1, 2]), [m + draw.randint(-9, 9) for m in draw.choice(middles)]) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(20)]  # equal scores
    rows += [(500, None, [1] * 6), (501, 1, None), (None, 1, [1] * 6), (502, 1, []), (503, 9, [5] * 6), (504, 1, [3, 4])]
    anchors = {i for i, _, _ in rows if i is not None and i % 10 == 0} | {502, 503, 504}
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = [tuple(r) for r in mining.mine_negatives(table, table.where(table.vec_id.isin(list(anchors)))).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == by_comparing_all(rows, anchors)
    assert mining.mine_negatives(table.limit(0), table.limit(0)).count() == 0


def test_bounds_of_the_tree_leave_out_far_candidates_only():
    draw = np.random.default_rng(2)
    anchors = draw.integers(-3, 4, (40, 8)) + 200 * draw.integers(0, 2, (40, 1))
    candidates = draw.integers(-50, 50, (300, 8))
    order, parents, edges = mining.spanning_tree(anchors.astype(float))
    assert sorted(order) == list(range(40)) and all(p < i for i, p in enumerate(parents))
    scored = 0
    for i, near, scores in mining.scores_in_window(anchors[order], parents, edges, candidates, lambda i, low: (4000, 5000)):
        exact = candidates @ anchors[order][i]
        assert (scores == exact[near]).all()
        assert set(np.flatnonzero((exact >= 4000) & (exact <= 5000))) <= set(near)
        scored += len(near)
    assert scored < 40 * 300 / 2
