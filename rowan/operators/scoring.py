"""Scoring from exported model tables with built-in Spark expressions.

Forests, linear models and k-means centres are small, bounded tables (a forest has
at most 2^(depth+1) - 1 nodes per tree). They are read once, checked against a size
bound, and turned into scoring steps: for forests, a vectorised kernel takes the tested
slots from the profiles and walks all trees for a batch of rows inside each task; centres and coefficients become literal arrays in built-in expressions.
Scoring is a narrow, partition-local step over the profile table: no shuffle, no
join, no per-row Python, and it works unchanged on streams.

Forest rules:

* A numeric split goes left when ``value <= threshold``; a categorical split when
  the value is among the left categories. A slot absent from the profile is 0.0.
* With category maps (an indexed model), stored entries are mapped raw value ->
  category, unseen values to the extra category; absent slots stay category 0.
* Soft vote: each tree's leaf statistics are normalised, summed over trees in tree
  order, and the largest sum wins, lowest class index on ties.
* Majority vote: each tree votes for its leaf's class; most votes wins, lowest index
  on ties.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The scoring kernel is the only code that runs in Python workers; shipping this
# module by value means executors need NumPy but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on node rows read to the driver for one scoring plan, and on the nodes
# one kernel pass holds (larger sets of models are scored in several passes).
MAX_MODEL_NODES = 2_000_000
MAX_KERNEL_NODES = 200_000

# Upper bound on rows times trees that a kernel walks at once; it takes some hundred bytes for each.
MAX_WALKS = 500_000


@dataclass
class Node:
    kind: str
    feature: int | None = None
    threshold: float | None = None
    left_categories: list[float] | None = None
    prediction: float | None = None
    stats: list[float] | None = None


@dataclass
class ForestModel:
    """One forest, ready to compile: trees in tree-id order, label and category maps."""

    model_id: str
    trees: list[dict[str, Node]]
    labels: dict[int, float] = field(default_factory=dict)
    category_maps: dict[int, dict[float, int]] = field(default_factory=dict)
    regression: bool = False

    @property
    def num_classes(self) -> int:
        return max((len(n.stats or []) for t in self.trees for n in t.values() if n.kind == "leaf"), default=0)

    def features(self) -> set[int]:
        return {n.feature for t in self.trees for n in t.values() if n.kind != "leaf"}

    def validate(self) -> None:
        for i, tree in enumerate(self.trees):
            if "." not in tree:
                raise ValueError(f"{self.model_id} tree {i} has no root")
            for path, node in tree.items():
                if node.kind != "leaf":
                    for side in "lr":
                        if path + side not in tree:
                            raise ValueError(f"{self.model_id} tree {i}: split {path} lacks child {path + side}")


def _checked_collect(df: DataFrame, bound: int, what: str) -> list:
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"{what} exceeds {bound} rows; score it in smaller groups of models")
    return rows


def collect_forests(
    nodes: DataFrame,
    label_maps: DataFrame | None = None,
    category_maps: DataFrame | None = None,
    max_nodes: int = MAX_MODEL_NODES,
) -> dict[str, ForestModel]:
    """Read node rows (and optional maps) of a bounded set of forests to the driver.

    ``nodes``: model_id, tree_id, path, kind, feature, threshold, left_categories,
    prediction, stats. ``label_maps``: model_id, label_index, label.
    ``category_maps``: model_id, feature, raw_value, category.
    """
    rows = _checked_collect(
        nodes.select("model_id", "tree_id", "path", "kind", "feature", "threshold",
                     "left_categories", "prediction", "stats"),
        max_nodes, "forest node table",
    )
    trees: dict[str, dict[int, dict[str, Node]]] = {}
    for r in rows:
        node = Node(r["kind"], r["feature"], r["threshold"],
                    list(r["left_categories"]) if r["left_categories"] is not None else None,
                    r["prediction"], list(r["stats"]) if r["stats"] is not None else None)
        trees.setdefault(r["model_id"], {}).setdefault(int(r["tree_id"]), {})[r["path"]] = node
    models = {
        m: ForestModel(m, [t[k] for k in sorted(t)]) for m, t in trees.items()
    }
    if label_maps is not None:
        for r in _checked_collect(label_maps.select("model_id", "label_index", "label"), max_nodes, "label map"):
            if r["model_id"] in models:
                models[r["model_id"]].labels[int(r["label_index"])] = float(r["label"])
    if category_maps is not None:
        for r in _checked_collect(
            category_maps.select("model_id", "feature", "raw_value", "category"), max_nodes, "category map"
        ):
            if r["model_id"] in models:
                models[r["model_id"]].category_maps.setdefault(int(r["feature"]), {})[float(r["raw_value"])] = int(
                    r["category"]
                )
    for m in models.values():
        m.validate()
    return models


def stored_values(keys, values, slots: list[int]) -> np.ndarray:
    """One row for each profile: its values at ``slots`` (ascending), NaN where it has none.

    ``keys`` and ``values`` hold an array for each profile, the slots and values of its entries.
    """
    out = np.full((len(keys), len(slots)), np.nan)
    if slots:
        row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        key = np.concatenate(list(keys)).astype(np.int64)
        place = np.minimum(np.searchsorted(slots, key), len(slots) - 1)
        tested = np.asarray(slots)[place] == key
        out[row[tested], place[tested]] = np.concatenate(list(values)).astype(np.float64)[tested]
    return out


def normalized_stats(stats: list[float], k: int) -> list[float]:
    """Leaf statistics divided by their sum (zeros when the sum is 0), as MLlib does."""
    s = list(stats) + [0.0] * (k - len(stats))
    total = 0.0
    for v in s:
        total += v
    return [v / total for v in s] if total != 0 else [0.0] * k


def _depth(tree: dict[str, Node]) -> int:
    return max(len(p) - 1 for p in tree)


class _Program:
    """All trees of a set of forests flattened into parallel arrays.

    Node ``n`` of the flattened forest has a value position ``vpos[n]`` (-1 for a
    leaf), a threshold or a list of left categories, and the global indices of its
    children; ``value_keys`` lists the (slot, category map) each position reads.
    """

    def __init__(self, models: list[ForestModel]):
        self.value_keys: list[tuple[int, int]] = []     # (slot, category-map index or -1)
        self.cat_maps: list[dict[float, int]] = []
        key_pos: dict[tuple, int] = {}
        vpos, thr, is_cat, cats, left, right, probs, preds = [], [], [], [], [], [], [], []
        self.roots: list[int] = []
        self.tree_span: list[tuple[int, int]] = []
        self.model_trees: list[tuple[int, int]] = []
        self.depth = 0
        for mi, m in enumerate(models):
            k = max(m.num_classes, 1)
            first = len(self.roots)
            for tree in m.trees:
                self.depth = max(self.depth, _depth(tree))
                order = sorted(tree)
                base = len(vpos)
                index = {p: base + i for i, p in enumerate(order)}
                self.roots.append(index["."])
                self.tree_span.append((base, base + len(order)))
                for p in order:
                    node = tree[p]
                    if node.kind == "leaf":
                        vpos.append(-1); thr.append(0.0); is_cat.append(False); cats.append([])
                        left.append(index[p]); right.append(index[p])
                        probs.append(normalized_stats(node.stats or [], k) if not m.regression else [0.0])
                        preds.append(float(node.prediction))
                        continue
                    f = int(node.feature)
                    if f in m.category_maps:
                        ck = ("cat", mi, f)
                        if ck not in key_pos:
                            key_pos[ck] = len(self.value_keys)
                            self.value_keys.append((f, len(self.cat_maps)))
                            self.cat_maps.append(m.category_maps[f])
                    else:
                        ck = ("raw", f)
                        if ck not in key_pos:
                            key_pos[ck] = len(self.value_keys)
                            self.value_keys.append((f, -1))
                    vpos.append(key_pos[ck])
                    numeric = node.kind == "numeric"
                    thr.append(float(node.threshold) if numeric else 0.0)
                    is_cat.append(not numeric)
                    cats.append([] if numeric else [float(c) for c in node.left_categories])
                    left.append(index[p + "l"]); right.append(index[p + "r"])
                    probs.append([]); preds.append(0.0)
            self.model_trees.append((first, len(self.roots)))
        self.arrays = dict(vpos=vpos, thr=thr, is_cat=is_cat, cats=cats, left=left, right=right,
                           probs=probs, preds=preds)
        self.slots = sorted({slot for slot, _cm in self.value_keys})


def _decode(model: ForestModel, class_index: Column) -> Column:
    if not model.labels:
        return class_index.cast("double")
    pairs = []
    for k, v in sorted(model.labels.items()):
        pairs += [F.lit(k), F.lit(float(v))]
    label = F.try_element_at(F.create_map(*pairs), class_index)
    return F.when(label.isNotNull(), label).otherwise(
        F.raise_error(F.concat(F.lit(f"no label for a class index of {model.model_id}: "),
                               class_index.cast("string"))).cast("double")
    )


class ForestKernel:
    """Vectorised tree walk over a batch of rows, for use inside a Spark task.

    ``values`` is the (rows x tested-values) matrix made from the profiles. Every tree is walked for all rows at once, ``depth`` steps; votes are
    summed tree by tree in tree order, as MLlib sums them, so near ties break the
    same way. The kernel holds only the model arrays (bounded by the node limit).
    """

    def __init__(self, prog: "_Program", models: list[ForestModel], vote: str):
        a = prog.arrays
        self.models, self.vote, self.prog = models, vote, prog
        self.vpos = np.asarray(a["vpos"], dtype=np.int64)
        self.thr = np.asarray(a["thr"], dtype=np.float64)
        self.is_cat = np.asarray(a["is_cat"], dtype=bool)
        width = max([len(c) for c in a["cats"]] + [1])
        self.cats = np.full((len(self.vpos), width), np.nan)
        for n, c in enumerate(a["cats"]):
            self.cats[n, : len(c)] = c
        self.left = np.asarray(a["left"], dtype=np.int64)
        self.right = np.asarray(a["right"], dtype=np.int64)
        self.roots = np.asarray(prog.roots, dtype=np.int64)
        k = max([len(p) for p in a["probs"]] + [1])
        self.probs = np.zeros((len(self.vpos), k))
        for n, p in enumerate(a["probs"]):
            self.probs[n, : len(p)] = p
        self.preds = np.asarray(a["preds"], dtype=np.float64)
        self.cat_keys = []
        for m in prog.cat_maps:
            items = sorted(m.items())
            self.cat_keys.append((np.asarray([k for k, _c in items], dtype=np.float64),
                                  np.asarray([float(c) for _k, c in items], dtype=np.float64)))

    def tested_values(self, stored: np.ndarray) -> np.ndarray:
        """Map stored slot values (NaN = absent) to the values the splits test.

        Raw slots read absent as 0.0. Category-mapped slots map a stored value to its
        category, an unseen value to the extra category, and an absent slot to 0.
        """
        pos = {slot: i for i, slot in enumerate(self.prog.slots)}
        out = np.zeros((stored.shape[0], len(self.prog.value_keys)))
        for j, (slot, cm) in enumerate(self.prog.value_keys):
            raw = stored[:, pos[slot]]
            absent = np.isnan(raw)
            if cm < 0:
                out[:, j] = np.where(absent, 0.0, raw)
                continue
            keys, cats = self.cat_keys[cm]
            at = np.searchsorted(keys, raw)
            inside = at < len(keys)
            hit = inside & (keys[np.minimum(at, len(keys) - 1)] == raw) if len(keys) else np.zeros(len(raw), bool)
            mapped = np.where(hit, cats[np.minimum(at, max(len(keys) - 1, 0))] if len(keys) else 0.0,
                              float(len(keys)))
            out[:, j] = np.where(absent, 0.0, mapped)
        return out

    def step(self, values: np.ndarray, idx: np.ndarray) -> np.ndarray:
        """The child that each row takes from each of its nodes; a leaf stays where it is."""
        pos = self.vpos[idx]
        inner = pos >= 0
        v = values[np.arange(len(values))[:, None], np.where(inner, pos, 0)] if values.shape[1] else np.zeros(idx.shape)
        go_left = v <= self.thr[idx]
        cat = inner & self.is_cat[idx]
        if cat.any():
            r, t = np.nonzero(cat)
            node = idx[r, t]
            go_left[r, t] = (self.cats[node] == v[r, t][:, None]).any(axis=1)
        return np.where(inner, np.where(go_left, self.left[idx], self.right[idx]), idx)

    def leaves(self, values: np.ndarray) -> np.ndarray:
        idx = np.broadcast_to(self.roots, (len(values), len(self.roots)))
        for _ in range(self.prog.depth):
            idx = self.step(values, idx)
        return idx

    def predict(self, stored: np.ndarray) -> dict[str, np.ndarray]:
        values = self.tested_values(stored)
        leaves = self.leaves(values)
        out: dict[str, np.ndarray] = {}
        for mi, m in enumerate(self.models):
            a, b = self.prog.model_trees[mi]
            if m.regression:
                total = np.zeros(len(values))
                for t in range(a, b):
                    total = total + self.preds[leaves[:, t]]
                out[f"_r{mi}"] = total / float(b - a)
                continue
            k = max(m.num_classes, 1)
            acc = np.zeros((len(values), k))
            if self.vote == "soft":
                for t in range(a, b):
                    acc = acc + self.probs[leaves[:, t], :k]
            else:
                for t in range(a, b):
                    acc[np.arange(len(values)), self.preds[leaves[:, t]].astype(np.int64)] += 1
            best = acc.argmax(axis=1)
            out[f"_c{mi}"] = best.astype(np.int32)
            out[f"_p{mi}"] = acc[np.arange(len(values)), best] / (float(b - a) if self.vote == "soft" else 1.0)
        return out


def _node_count(m: ForestModel) -> int:
    return sum(len(t) for t in m.trees)


def model_groups(models: list[ForestModel], max_nodes: int) -> list[list[ForestModel]]:
    """Consecutive groups of models holding at most ``max_nodes`` nodes each."""
    groups: list[list[ForestModel]] = [[]]
    size = 0
    for m in models:
        n = _node_count(m)
        if groups[-1] and size + n > max_nodes:
            groups.append([])
            size = 0
        groups[-1].append(m)
        size += n
    return [g for g in groups if g]


def score_forests(
    df: DataFrame,
    models: list[ForestModel],
    features_col: str = "features",
    vote: str = "soft",
    out_col: str = "_preds",
    keep: list[str] | None = None,
    max_kernel_nodes: int = MAX_KERNEL_NODES,
) -> DataFrame:
    """Add ``out_col``: an array of one prediction struct per model, in model order.

    Models are scored in groups of at most ``max_kernel_nodes`` nodes, one kernel
    pass per group over the same rows (no shuffle); the groups' predictions are
    concatenated in model order.
    """
    keep = [c for c in df.columns if c != features_col] if keep is None else list(keep)
    groups = model_groups(models, max_kernel_nodes)
    if len(groups) <= 1:
        return _score_group(df, models, features_col, vote, out_col, keep)
    cur = df.select(*dict.fromkeys(keep + [features_col]))
    names = []
    for gi, group in enumerate(groups):
        name = f"{out_col}_{gi}"
        cur = _score_group(cur, group, features_col, vote, name, [c for c in cur.columns if c != features_col]
                           + [features_col])
        names.append(name)
    return cur.select(*keep, F.concat(*[F.col(n) for n in names]).alias(out_col))


def _score_group(
    df: DataFrame,
    models: list[ForestModel],
    features_col: str,
    vote: str,
    out_col: str,
    keep: list[str],
) -> DataFrame:
    """Add ``out_col``: an array of one prediction struct per model, in model order.

    Profiles reach the tasks as they are stored, with an entry for each slot they have: that is
    far less than a value for each slot the models test. A vectorised kernel applies the models'
    category maps and walks every tree for a whole Arrow batch in the task; decoding back to labels is again a built-in expression. The
    work is partitioned like the input: no shuffle, and streams work the same way.
    ``keep`` limits the columns carried through (default: all but the features).
    """
    prog = _Program(models)
    kernel = ForestKernel(prog, models, vote)
    features = F.coalesce(F.col(features_col), F.create_map().cast("map<int,double>"))
    staged = df.select(*keep, F.map_keys(features).alias("_slots"), F.map_values(features).alias("_values"))
    fields = []
    for mi, m in enumerate(models):
        if m.regression:
            fields.append(T.StructField(f"_r{mi}", T.DoubleType()))
        else:
            fields += [T.StructField(f"_c{mi}", T.IntegerType()), T.StructField(f"_p{mi}", T.DoubleType())]
    schema = T.StructType([f for f in staged.schema.fields if f.name in keep] + fields)
    rows_at_once = max(1, MAX_WALKS // max(1, len(prog.roots)))

    def run(batches):
        for pdf in (batch[start:start + rows_at_once] for batch in batches for start in range(0, len(batch), rows_at_once)):
            res = kernel.predict(stored_values(pdf["_slots"], pdf["_values"], prog.slots))
            out = pdf[keep].copy()
            for name, arr in res.items():
                out[name] = arr
            yield out

    flat = staged.mapInPandas(run, schema)
    structs = []
    for mi, m in enumerate(models):
        if m.regression:
            structs.append(F.struct(F.col(f"_r{mi}").alias("prediction")))
        elif vote == "soft":
            structs.append(F.struct(F.col(f"_c{mi}").alias("class_index"), F.col(f"_p{mi}").alias("probability"),
                                    _decode(m, F.col(f"_c{mi}")).alias("score")))
        else:
            structs.append(F.struct(F.col(f"_c{mi}").alias("class_index"), F.col(f"_p{mi}").cast("int").alias("votes"),
                                    _decode(m, F.col(f"_c{mi}")).alias("score")))
    return flat.select(*keep, F.array(*structs).alias(out_col))


def expand_single(df: DataFrame, preds_col: str = "_preds") -> DataFrame:
    """Replace the prediction array of a one-model scoring by the struct's fields."""
    others = [c for c in df.columns if c != preds_col]
    return df.select(*others, F.inline(F.col(preds_col)))


def score_linear_expr(features: Column, intercept: float, coefficients: list[float]) -> Column:
    """Intercept plus the weighted sum of an array of features, in feature order.

    A feature array of another length is an error; a null element gives null.
    """
    width = len(coefficients)
    coefs = F.array(*[F.lit(float(c)) for c in coefficients])
    total = F.aggregate(
        F.zip_with(features, coefs, lambda x, c: x * c),
        F.lit(float(intercept)),
        lambda acc, t: acc + t,
    )
    return F.when(features.isNull(), F.lit(None).cast("double")).when(
        F.size(features) == width, total
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"feature width differs from the model's {width}: "),
                               F.size(features).cast("string"))).cast("double")
    )


def nearest_centre_expr(features: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """``(cluster, distance)``: index of the nearest centre (Euclidean, lowest on ties).

    Width is taken from the centres; a row of another width is an error; a null
    point gets a null cluster.
    """
    dim = len(centres[0])
    checked = F.when(features.isNull(), F.lit(None).cast("array<double>")).when(F.size(features) == dim, features).otherwise(
        F.raise_error(F.concat(F.lit(f"point width differs from the centres' {dim}: "),
                               F.size(features).cast("string"))).cast("array<double>")
    )
    sq = []
    for c in centres:
        lit_c = F.array(*[F.lit(float(v)) for v in c])
        sq.append(F.aggregate(
            F.zip_with(checked, lit_c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, t: a + t
        ))
    best = F.least(*sq) if len(sq) > 1 else sq[0]
    idx = None
    for i in reversed(range(len(sq))):
        idx = F.lit(i) if idx is None else F.when(sq[i] == best, F.lit(i)).otherwise(idx)
    return F.when(best.isNotNull(), idx), F.sqrt(best)
