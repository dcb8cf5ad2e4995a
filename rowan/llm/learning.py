"""What the text classifiers share: bounded samples of labelled rows, and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_classes(labelled: DataFrame, key: str, label: str, per_class: int, seed: int = 0) -> DataFrame:
    """About ``per_class`` rows of each class, or all if there are fewer, by a hash of ``key``.

    Rows without a label are left out.
    """
    present = labelled.where(F.col(label).isNotNull())
    counts = present.groupBy(label).count().orderBy(F.desc("count"), label).collect()
    if not counts:
        return present.limit(0)
    share = F.coalesce(*[F.when(F.col(label) == F.lit(r[0]), F.lit(per_class / r["count"])) for r in counts])
    return present.where(hash_point(F.col(key), seed) < share)


def hash_point(key: Column, seed: int) -> Column:
    """A point in [0, 1) that ``key`` and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text: A-Z in lower case, cut at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def in_blocks(arrays: Iterable[np.ndarray], at_least: int) -> Iterator[list[np.ndarray]]:
    """Gather arrays until they hold ``at_least`` elements together."""
    block, held = [], 0
    for a in arrays:
        block.append(a)
        held += len(a)
        if held >= at_least:
            yield block
            block, held = [], 0
    if block:
        yield block


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
