"""How likely texts are under a word-pair model with Katz backoff, learnt from part of them.

Documents are dealt into blocks. Each block asks for the counts of its words and word pairs,
once each; the counts of all blocks are added up in tables partitioned by n-gram, and go back
to the blocks that asked. So no n-gram, however frequent, brings more than one count for each
block to a task.

A pair that the model has seen takes the share of its discounted count in the count of its
first word. Any other pair backs off: its second word takes its share of what the discounts
have left over, in proportion to its own probability. The weight for that is exact: it is
what is left of a first word's count, over the probability of all words not seen after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.llm.learning import word_hashes
from rowan.session import run_folder

BLOCK_BYTES = 8 * 2**20
TURING = 5  # counts up to this one are discounted by the numbers of n-grams with each count
# Two marks that no word can be equal to, since a word holds no space.
START, END = (np.uint64(xxhash.xxh3_64_intdigest(mark)) for mark in (b" start", b" end"))

ASKED = "block long, part long, pairs boolean, keys binary, learnt binary, held binary"
TOLD = "block long, part long, pairs boolean, size long, marked binary, tally array<double>"
FIGURES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
FOUND = f"kind string, block long, place long, {FIGURES}, context long, times long, left_over double, seen double"


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their distances, all first bytes before all second ones, so that zeros compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    bytes_of = np.frombuffer(packed, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(bytes_of).view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the greatest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // n}").astype(np.int64)


class Words:
    """The words and pairs of a block of texts; ``word``, ``before`` and ``pair`` number them for each token."""

    def __init__(self, texts: pd.Series):
        each = [np.append(word_hashes(t), END) for t in texts]
        self.doc = np.repeat(np.arange(len(each)), [len(e) for e in each])
        tokens = np.concatenate(each)
        first = np.append(True, self.doc[1:] != self.doc[:-1])
        before = np.where(first, START, np.roll(tokens, 1))
        self.words, number = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        number = number.astype(np.int32)
        self.word, self.before = number[: len(tokens)], number[len(tokens) :]
        pairs = (before * np.uint64(0x9E3779B97F4A7C15)) + tokens
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.example, self.pair = np.unique(pairs ^ (pairs >> np.uint64(32)), return_index=True, return_inverse=True)


def ask(block: int, parts: int, pairs: bool, keys: np.ndarray, learnt: np.ndarray, held: np.ndarray) -> pd.DataFrame:
    """Sorted keys with their counts, cut into ``parts`` ranges of keys."""
    edges = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
    cuts = [*np.searchsorted(keys, edges).tolist(), len(keys)]
    return pd.DataFrame([
        (block, p, pairs, pack_keys(keys[a:b]), pack_counts(learnt[a:b]), held[a:b].tobytes())
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
    ], columns=["block", "part", "pairs", "keys", "learnt", "held"])


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of one range of keys over all blocks, returned to each block in its own order.

    ``marked`` has twice each count, and 1 more for a word that a text not learnt from has, and for a
    pair if this is the one block that accounts for it. ``tally``, on one row, has the numbers of words
    and then of pairs with each small count, all learnt words, and different ones.
    """
    tally, out = np.zeros(2 * (TURING + 1) + 2), []
    for pairs, same in rows.sort_values("block").groupby("pairs"):
        sizes = [len(k) // 8 for k in same["keys"]]
        keys = np.concatenate([unpack_keys(k) for k in same["keys"]])
        unique, first, number = np.unique(keys, return_index=True, return_inverse=True)
        learnt = np.bincount(number, np.concatenate(list(map(unpack_counts, same["learnt"], sizes)))).astype(np.int64)
        if pairs:
            mark = np.zeros(len(keys), bool)
            mark[first] = True
        else:
            mark = (np.bincount(number, np.concatenate([np.frombuffer(h, bool) for h in same["held"]])) > 0)[number]
        counted = learnt if pairs else learnt[unique != START]
        at = (TURING + 1) * int(pairs)
        tally[at : at + TURING + 1] += np.bincount(counted[counted <= TURING + 1], minlength=TURING + 2)[1:]
        if not pairs:
            tally[-2:] += counted.sum(), np.count_nonzero(counted)
        ends = np.cumsum(sizes)
        for block, part, a, b in zip(same["block"], same["part"], [0, *ends[:-1]], ends):
            out.append((block, part, pairs, b - a, pack_counts(2 * learnt[number[a:b]] + mark[a:b]), None))
    out[0] = (*out[0][:-1], tally)
    return pd.DataFrame(out, columns=["block", "part", "pairs", "size", "marked", "tally"])


def discounted(counts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Good-Turing estimates of ``counts``, given the numbers of n-grams seen once, twice and so on.

    Large counts, and small ones for which the numbers allow no estimate between 0 and the count,
    lose half a count. So every count leaves something for what was not seen.
    """
    small = np.arange(TURING + 1, dtype=float)
    estimate = np.zeros(TURING + 1)
    np.divide((small[1:] + 1) * numbers[1:], numbers[:-1], out=estimate[1:], where=numbers[:-1] > 0)
    small[1:] = np.where((estimate[1:] > 0) & (estimate[1:] < small[1:]), estimate[1:], small[1:] - 0.5)
    return np.where(counts <= TURING, small[np.minimum(counts, TURING)], counts - 0.5)


def score_block(rows: pd.DataFrame, told: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Figures of each text, its backoff weights left out (``text``); how often each text needs the weight
    of which word (``need``); and what this block's pairs add to the weights (``weight``)."""
    has = Words(rows["text"])
    told = told.sort_values(["pairs", "part"])
    sides = [told[told["pairs"] == pairs] for pairs in (False, True)]
    marked = [np.concatenate(list(map(unpack_counts, side["marked"], side["size"]))) for side in sides]
    counts, marks = [m >> 1 for m in marked], [m % 2 == 1 for m in marked]
    *numbers, total, types = told["totals"].iat[0]
    of_words, of_pairs = np.array(numbers).reshape(2, -1)

    small = np.arange(1, TURING + 1)
    unseen = (of_words[:-1] * (small - discounted(small, of_words))).sum() + 0.5 * (types - of_words[:-1].sum())
    share = np.where(counts[0] > 0, discounted(counts[0], of_words), unseen) / total if total else np.ones(len(counts[0]))
    kept = discounted(counts[1], of_pairs)

    seen, known = counts[1][has.pair] > 0, counts[0][has.word] > 0
    context = np.maximum(counts[0][has.before], 1)  # a word never learnt has no weight: its pairs take the share of the second word
    backs_off = ~seen & (counts[0][has.before] > 0)
    score = np.log10(np.where(seen, kept[has.pair], share[has.word])) - np.where(seen | backs_off, np.log10(context), 0)
    base = np.log10((counts[0][has.word] + 0.1) / (total + 0.1 * (types + 1)))
    n = len(rows)
    yield pd.DataFrame({
        "kind": "text", "key": rows["key"], "place": np.arange(n), "n_tokens": np.bincount(has.doc, minlength=n),
        "n_known": np.bincount(has.doc, known, n).astype(int), "train_tokens": int(total),
        "base_score": np.bincount(has.doc, base, n), "score": np.bincount(has.doc, score, n),
    })
    needed, times = np.unique(np.stack([has.doc[backs_off], has.before[backs_off]]), axis=1, return_counts=True)
    yield pd.DataFrame({"kind": "need", "place": needed[0], "context": has.words[needed[1]].view(np.int64), "times": times})
    before, word = has.before[has.example], has.word[has.example]
    own = marks[1] & (counts[1] > 0) & marks[0][before]
    left_over = np.bincount(before[own], (counts[1] - kept)[own], len(has.words))
    after = np.bincount(before[own], share[word[own]], len(has.words))
    some = np.flatnonzero(left_over)
    yield pd.DataFrame({"kind": "weight", "context": has.words[some].view(np.int64), "left_over": left_over[some], "seen": after[some]})


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model learnt from the rows where ``learn`` holds.

    Tokens are the words, A-Z in lower case and cut at ASCII white space, and one end for each text.
    All words never learnt count as one unknown word. Returns ``key``, ``n_tokens``, ``n_known``
    (tokens that were learnt), ``train_tokens``, ``base_score`` (each word by its own frequency, with
    0.1 added to every count) and ``score``.

    A null text counts as empty; it has its end. Every row is scored for itself, whatever its key.
    If nothing is learnt, all scores are 0. Other columns are left out.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(size // BLOCK_BYTES) + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(parts))).repartition(parts, "block")

    def count(block: pd.DataFrame) -> pd.DataFrame:
        has, number = Words(block["text"]), int(block["block"].iat[0])
        learnt = block["learn"].to_numpy(bool)[has.doc]
        # A text's start counts as often as it comes before a word, the other words as often as they occur.
        first = np.append(True, has.doc[1:] != has.doc[:-1])
        places, taken = np.append(has.word, has.before[first]), np.append(learnt, learnt[first])
        words = [np.bincount(places, which, len(has.words)) for which in (taken, ~taken)]
        pairs = np.bincount(has.pair, learnt, len(has.pairs))
        return pd.concat([ask(number, parts, False, has.words, words[0], words[1] > 0),
                          ask(number, parts, True, has.pairs, pairs, np.zeros(0, bool))])

    summed = blocks.groupBy("block").applyInPandas(count, ASKED).repartition(parts, "part").groupBy("part").applyInPandas(add_up, TOLD)
    totals = summed.agg(F.array(*[F.sum(F.get("tally", F.lit(i))) for i in range(2 * (TURING + 1) + 2)])).scalar()
    told = summed.drop("tally").repartition(parts, "block").withColumn("totals", totals)
    kind_of_key = docs.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    schema = f"{FOUND}, key {kind_of_key}"
    columns = [c.split()[0] for c in schema.split(", ")]

    def score(block: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        found = pd.concat([part.reindex(columns=columns, fill_value=0) for part in score_block(block, told)])
        found["block"] = block["block"].iat[0]
        found["key"] = found["key"].astype(object).where(found["kind"] == "text", None)
        return found

    path = run_folder(docs.sparkSession, "text_scores")
    scored = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(score, schema)
    scored.write.partitionBy("kind").parquet(path)
    found = docs.sparkSession.read.schema(scored.schema).parquet(path)
    weights = found.where("kind = 'weight'").groupBy("context").agg(
        F.log10(F.sum("left_over") / (1 - F.sum("seen"))).alias("weight"))
    backed_off = found.where("kind = 'need'").join(weights, "context").groupBy("block", "place").agg(
        F.sum(F.col("times") * F.col("weight")).alias("weights"))
    score = F.col("score") + F.coalesce("weights", F.lit(0.0))
    return found.where("kind = 'text'").join(backed_off, ["block", "place"], "left").select(
        F.col("key").alias(key), "n_tokens", "n_known", "train_tokens", "base_score", score.alias("score"))
