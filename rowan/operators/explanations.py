"""Which profile slots raised or lowered the probability that a forest gives to a class.

Every node of a tree has a share of the class: its part of the leaf statistics below the node.
A profile on its way from the root to a leaf changes its share at each split, and the change
is the effect of the slot that the split tests. The changes add up to the difference between
the leaf and the root, so the mean share of the roots and all effects together are the
forest's probability.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowan.operators import ranking
from rowan.operators.scoring import ForestKernel, ForestModel, _Program

# Shipped to the Python workers by value, like the scoring kernel.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALLEST_EFFECT = 1e-9


def node_shares(model: ForestModel) -> np.ndarray:
    """Each node's share of every class, trees in order and each tree's nodes by path."""
    shares = []
    for tree in model.trees:
        sums = {path: np.zeros(model.num_classes) for path in tree}
        for path, node in tree.items():
            if node.kind == "leaf":
                for end in range(1, len(path) + 1):
                    sums[path[:end]][: len(node.stats)] += node.stats
        shares += [sums[path] / (sums[path].sum() or 1.0) for path in sorted(tree)]
    return np.array(shares)


class Explainer:
    """Splits the probability of one class of one forest into effects, for a batch of rows."""

    def __init__(self, model: ForestModel):
        self.prog = _Program([model])
        self.kernel = ForestKernel(self.prog, [model], "soft")
        self.shares = node_shares(model)
        slots = np.array([slot for slot, _ in self.prog.value_keys], np.int64)
        self.place = np.searchsorted(self.prog.slots, slots)

    def explain(self, stored: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``base`` by row, and by row and slot the effect and whether it was tested.

        ``stored`` has a column for each of the forest's slots, NaN where a profile lacks it.
        """
        values = self.kernel.tested_values(stored)
        effects, tested = np.zeros(stored.shape), np.zeros(stored.shape, bool)
        at = np.broadcast_to(self.kernel.roots, (len(stored), len(self.kernel.roots)))
        base = self.shares[at, classes[:, None]].mean(axis=1)
        for _ in range(self.prog.depth):
            to = self.kernel.step(values, at)
            row, tree = np.nonzero(to != at)
            old, new = at[row, tree], to[row, tree]
            slot = self.place[self.kernel.vpos[old]]
            np.add.at(effects, (row, slot), self.shares[new, classes[row]] - self.shares[old, classes[row]])
            tested[row, slot] = True
            at = to
        effects /= at.shape[1]
        return base, np.where(np.abs(effects) < SMALLEST_EFFECT, 0.0, effects), tested


def explain_best(profiles: DataFrame, models_by_item: dict[int, ForestModel]) -> DataFrame:
    """Why each profile's best item got its class: one row for each slot tested on the way.

    Returns ``user_id, item_id, slot, value, effect, base``. ``value`` is the profile's own, 0.0
    if it lacks the slot. The profiles stay where they are: nothing is shuffled.
    """
    schema = "user_id long, item_id long, slot int, value double, effect double, base double"
    if not models_by_item:
        return profiles.sparkSession.createDataFrame([], schema)
    explainers = {item: Explainer(model) for item, model in models_by_item.items()}
    slots = sorted({slot for e in explainers.values() for slot in e.prog.slots})
    columns = {item: np.searchsorted(slots, e.prog.slots) for item, e in explainers.items()}
    stored = F.array(*[F.try_element_at("features", F.lit(s)).cast("double") for s in slots]).cast("array<double>")
    scored = ranking.item_scores(profiles.select("user_id", "features", stored.alias("stored")), models_by_item)
    best = scored.select("user_id", "stored", F.get(ranking.ranked(F.col("scores")), 0).alias("best"))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, rows in batch.groupby("item_id"):
                values = np.array([np.asarray(v, np.float64) for v in rows["stored"]]).reshape(len(rows), len(slots))
                values = values[:, columns[item]]
                base, effects, tested = explainers[item].explain(values, rows["class_index"].to_numpy())
                row, slot = np.nonzero(tested)
                yield pd.DataFrame({
                    "user_id": rows["user_id"].to_numpy()[row], "item_id": item,
                    "slot": np.array(explainers[item].prog.slots, np.int64)[slot],
                    "value": np.nan_to_num(values[row, slot]), "effect": effects[row, slot], "base": base[row],
                })

    return best.select("user_id", "stored", "best.item_id", "best.class_index").mapInPandas(explain, schema)
