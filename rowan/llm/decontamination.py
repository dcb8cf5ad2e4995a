"""Find benchmark items in training documents.

The items are held in inverted indexes with BM25 weights, each item's weights scaled to
add up to 1. An item is looked for in passages that follow from its own length, so items of
like length share an index. Its terms are pairs of neighbouring words: single words are so common that
nearly every passage would have to be scored. Every passage of every document is a query.
Block-max WAND retrieves all items above a threshold without scoring the others, and word
runs of the question and of the answer decide in the end.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import compress, count

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowan.session import materialize, run_folder

SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
RUN = 5  # words in a row that are compared
ITEMS_PER_INDEX = 50_000
POSTINGS_PER_BLOCK = 64


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case; ASCII white space and punctuation part them."""
    return text.lower().encode("utf-8", "surrogatepass").translate(SPACED).split()


def terms_of(words: list[bytes]) -> Iterable[tuple[bytes, ...]]:
    """Pairs of neighbouring words; a lone word is a term itself."""
    return zip(words, words[1:]) if len(words) != 1 else [(words[0],)]


def runs_of(words: list[bytes]) -> list[tuple[bytes, ...]]:
    """The runs of ``RUN`` words in order; fewer words are one run."""
    return [tuple(words[i : i + RUN]) for i in range(max(1, len(words) - RUN + 1))]


class Passage:
    """Part of a document, in which runs of words are looked up."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.places: dict[int, dict[tuple[bytes, ...], list[int]]] = {}

    def places_of(self, run: tuple[bytes, ...]) -> list[int]:
        """Where a run of any length begins."""
        if len(run) not in self.places:
            places = self.places[len(run)] = defaultdict(list)
            for i, held in enumerate(zip(*[self.words[n:] for n in range(len(run))])):
                places[held].append(i)
        return self.places[len(run)].get(run, [])

    def share(self, runs: list[tuple[bytes, ...]]) -> tuple[int, int]:
        """How many distinct runs occur here, and how many there are."""
        distinct = set(runs)
        return sum(bool(self.places_of(r)) for r in distinct), len(distinct)

    def follows(self, answer: tuple[bytes, ...], question: list[tuple[bytes, ...]]) -> bool:
        """Whether the answer stands where the question ends, as any of its runs tells."""
        to_end = range(len(question) - 1 + len(question[0]), 0, -1)
        ends = {at + n for run, n in zip(question, to_end) for at in self.places_of(run)}
        return not ends.isdisjoint(self.places_of(answer))


@dataclass
class Postings:
    """The items that hold a term, in order, their weights, and the highest weight of each block."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    blocks: list[float] = field(default_factory=list)
    highest: float = 0.0


@dataclass
class Statistics:
    """What BM25 weights need to know of a whole benchmark: its items, their usual number of terms, and how many hold a term."""

    items: int
    usual: float
    holding: Mapping[tuple[bytes, ...], int]


def statistics_of(texts: Iterable[str]) -> Statistics:
    terms = [list(terms_of(words)) for text in texts if (words := words_of(text))]
    return Statistics(len(terms), sum(map(len, terms)) / max(len(terms), 1), Counter(t for own in terms for t in set(own)))


class BenchmarkIndex:
    """BM25 index of items; without one of its ``telling`` terms no item reaches the threshold."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, known: Statistics | None = None, k1: float = 1.2, b: float = 0.75):
        known = known or statistics_of(text for _, text in items)
        self.threshold = threshold
        self.ids, self.questions, self.answers = [], [], []
        texts = []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            sentences = SENTENCE_END.split(text.strip())
            answer = words_of(sentences[-1]) if len(sentences) > 1 else []
            question = words[: len(words) - len(answer)]
            texts.append(words)
            self.ids.append(item_id)
            self.questions.append(runs_of(question or words))
            self.answers.append(runs_of(answer if question and answer else words))
        terms = [list(terms_of(words)) for words in texts]
        self.postings: dict[tuple[bytes, ...], Postings] = defaultdict(Postings)
        self.telling: set[tuple[bytes, ...]] = set()
        for item, own in enumerate(terms):
            damping = k1 * (1 - b + b * len(own) / known.usual)
            weights = {
                t: math.log(1 + (known.items - known.holding[t] + 0.5) / (known.holding[t] + 0.5)) * n * (k1 + 1) / (n + damping)
                for t, n in Counter(own).items()
            }
            total, without = sum(weights.values()), 0.0
            for t, weight in sorted(weights.items(), key=lambda x: (x[1], x[0])):
                without += weight / total
                if without >= threshold - 1e-9:
                    self.telling.add(t)
                self.postings[t].items.append(item)
                self.postings[t].weights.append(weight / total)
        for p in self.postings.values():
            p.blocks = [max(p.weights[i : i + POSTINGS_PER_BLOCK]) for i in range(0, len(p.weights), POSTINGS_PER_BLOCK)]
            p.highest = max(p.blocks)

    def retrieve(self, passage: set[tuple[bytes, ...]]) -> Iterator[tuple[int, float]]:
        """All items whose terms in the passage weigh at least the threshold (block-max WAND)."""
        lists = [[0, self.postings[t]] for t in passage if t in self.postings]
        limit = self.threshold - 1e-9
        while lists:
            lists.sort(key=lambda c: c[1].items[c[0]])
            bound, pivot = 0.0, None
            for n, (_, p) in enumerate(lists):
                bound += p.highest
                if bound >= limit:
                    pivot = n
                    break
            if pivot is None:
                return
            item = lists[pivot][1].items[lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1].items[lists[pivot + 1][0]] == item:
                pivot += 1
            upto = lists[: pivot + 1]
            for c in upto:
                c[0] = bisect_left(c[1].items, item, c[0])
            open_lists = [c for c in upto if c[0] < len(c[1].items)]
            following = item + 1
            if sum(p.blocks[at // POSTINGS_PER_BLOCK] for at, p in open_lists) >= limit:
                score = sum(p.weights[at] for at, p in open_lists if p.items[at] == item)
                if score >= limit:
                    yield item, score
            else:  # nothing before the next end of a block or the next list can reach it
                ends = [p.items[min((at // POSTINGS_PER_BLOCK + 1) * POSTINGS_PER_BLOCK, len(p.items)) - 1] + 1 for at, p in open_lists]
                others = [p.items[at] for at, p in lists[pivot + 1 :]]
                following = max(following, min(ends + others))
            for c in open_lists:
                c[0] = bisect_left(c[1].items, following, c[0])
            lists = [c for c in open_lists if c[0] < len(c[1].items)] + lists[pivot + 1 :]

    def contains(self, item: int, passage: Passage, overlap: float) -> tuple[float, float] | None:
        """The shares of an item's question and answer in a passage, if they are enough."""
        question, answer = self.questions[item], self.answers[item]
        in_question, of_question = passage.share(question)
        if answer != question and len(answer[0]) < RUN:  # a few words mean little elsewhere
            in_answer, of_answer = int(passage.follows(answer[0], question)), 1
        else:
            in_answer, of_answer = passage.share(answer)
        shares = in_question / of_question, in_answer / of_answer
        whole = (in_question + in_answer) / (of_question + of_answer)
        return shares if whole >= overlap and min(shares) >= 0.5 else None


class Benchmark:
    """The items of a benchmark, with one index for each power of two that their lengths reach up to."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, known: Statistics | None = None):
        known = known or statistics_of(text for _, text in items)
        by_step = defaultdict(list)
        for item_id, text in items:
            if words := words_of(text):
                by_step[1 << (len(words) - 1).bit_length()].append((item_id, text))
        self.indexes = {step: BenchmarkIndex(own, threshold, known) for step, own in sorted(by_step.items())}
        self.telling = defaultdict(list)
        for step, index in self.indexes.items():
            for term in index.telling:
                self.telling[term].append(step)

    def matches(self, text: str | None, overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Items in a whole text, by step and place in its index: score, and overlap of question and answer, of the best passage."""
        words = words_of(text or "")
        starts = defaultdict(set)
        for size in (1, 2):
            terms = zip(*[words[n:] for n in range(size)])
            for i in compress(count(), map(self.telling.__contains__, terms)):
                for step in self.telling[tuple(words[i : i + size])]:
                    # Passages of two steps overlap by one, so that each occurrence lies in one of them.
                    starts[step] |= {i // step * step, max(i // step - 1, 0) * step}
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for step, own in starts.items():
            index = self.indexes[step]
            for start in sorted(own):
                passage = Passage(words[start : start + 2 * step])
                terms = {*zip(passage.words, passage.words[1:]), *((w,) for w in passage.words if step == 1)}
                for item, score in index.retrieve(terms):
                    if shares := index.contains(item, passage, overlap):
                        best[step, item] = max(best.get((step, item), (0.0, 0.0, 0.0)), (score, *shares))
        return best


def load_parts(benchmark: DataFrame, item: str, text: str, threshold: float, items_per_index: int) -> Iterator[Benchmark]:
    """The benchmark in parts of about ``items_per_index`` items, all weighted by statistics of the whole."""
    items = benchmark.select(F.col(item).alias("id"), F.col(text).alias("text")).where("text is not null")
    parts = max(1, math.ceil(items.count() / items_per_index))
    items = items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(part, b" ".join(t), n) for part, text in zip(batch["part"], batch["text"]) if (words := words_of(text))
                     for t, n in Counter(terms_of(words)).items()]
            yield pd.DataFrame(found, columns=["part", "term", "times"])

    if parts == 1:
        yield Benchmark([(r["id"], r["text"]) for r in items.collect()], threshold)
        return
    held = materialize(items.mapInPandas(terms, "part long, term binary, times long"), run_folder(benchmark.sparkSession, "benchmark-terms"))
    full = items.where(has_words(F.col("text"))).count()
    usual = (held.agg(F.sum("times")).first()[0] or 0) / max(full, 1)
    holding = held.groupBy("term").count()
    for part in range(parts):
        own = held.where(F.col("part") == part).select("term").distinct().join(holding, "term").collect()
        known = Statistics(full, usual, {tuple(r["term"].split(b" ")): r["count"] for r in own})
        yield Benchmark([(r["id"], r["text"]) for r in items.where(F.col("part") == part).collect()], threshold, known)


def has_words(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\s\p{Punct}]", "")) > 0


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    threshold: float = 0.5,
    overlap: float = 0.8,
    items_per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """One row for each document and benchmark item that the document contains.

    The last sentence of an item is its answer and the rest its question; an item of one
    sentence is both. A passage contains an item if word pairs that make up ``threshold`` of its
    BM25 weight occur there, and ``overlap`` of its runs of five words, and at least half of
    those of the question and of the answer. Case and punctuation don't count. A question or an
    item of fewer than five words is one run; such an answer must follow the end of the question.

    Returns ``key`` and ``item`` as they are, ``score``, ``question_overlap`` and
    ``answer_overlap`` (0 to 1). Null and empty texts on either side match nothing. Repeated
    documents and repeated items each give their own rows. Whether an item is found depends on
    the text and on the item's own length, not on how long the others are. A larger benchmark is
    searched in several passes of ``items_per_index`` items, so that each part fits every task.
    """
    spark = documents.sparkSession
    kinds = {f.name: f.dataType.simpleString() for f in [*documents.schema, *benchmark.select(item).schema]}
    schema = f"`{key}` {kinds[key]}, `{item}` {kinds[item]}, score double, question_overlap double, answer_overlap double"

    def search(part: Benchmark) -> DataFrame:
        shared = spark.sparkContext.broadcast(part)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = shared.value
            for batch in batches:
                rows = [
                    (doc, held.indexes[step].ids[i], *found)
                    for doc, text in zip(batch["key"], batch["text"])
                    for (step, i), found in held.matches(text, overlap).items()
                ]
                yield pd.DataFrame(rows, columns=[key, item, "score", "question_overlap", "answer_overlap"])

        return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(find, schema)

    return reduce(DataFrame.unionAll, map(search, load_parts(benchmark, item, item_text, threshold, items_per_index)))


def remove_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    threshold: float = 0.5,
    overlap: float = 0.8,
    items_per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """The documents that contain no benchmark item, as ``find_benchmark_items`` finds them.

    Each row is judged by its text alone, whatever its key; a null text contains nothing.
    """
    for part in load_parts(benchmark, item, item_text, threshold, items_per_index):
        documents = documents.where(~contains_item(F.col(text), documents.sparkSession.sparkContext.broadcast(part), overlap))
    return documents


def contains_item(text: Column, shared: Broadcast, overlap: float) -> Column:
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(shared.value.matches(t, overlap)) for t in texts], dtype=bool)

    return found(text)
