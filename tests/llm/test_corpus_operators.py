"""The corpus operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from rowan.llm import decontamination as bench
from rowan.llm import jobs
from rowan.llm import repeated_text as repeats
from rowan.llm.jaccard_join import join_similar, keep_one_of_each, shingles
from rowan.llm.mixing import mix_sources, tempered_weights
from rowan.llm.preferences import format_preferences
from rowan.llm.sharding import shard_of, shuffle_into_shards
from rowan.llm.vector_search import quantize, search

ODD = [(None, "a row without a key"), (901, None), (902, ""), (903, "  \n"), (904, "one"), (904, "one")]


def texts(seed: int, n: int, words: int = 60) -> list[tuple[int, str]]:
    """Made-up documents: random ones, edited copies of earlier ones, and a passage in many."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choice(vocabulary) for _ in range(15))
    made: list[tuple[int, str]] = []
    for i in range(n):
        own = [draw.choice(vocabulary) for _ in range(draw.randint(1, words))]
        if made and draw.random() < 0.5:
            own = draw.choice(made)[1].split()
            for _ in range(draw.randint(0, 2)):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
        made.append((i, " ".join(own) + (f" {passage}" if draw.random() < 0.3 else "")))
    return made


def test_similar_documents_are_grouped_as_by_comparing_all(make):
    rows = texts(1, 150) + [r for r in ODD if r[0]]
    sets = {k: set(shingles(t, 4).tolist()) for k, t in rows}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                near = sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
                if near and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = {tuple(r) for r in join_similar(make(rows), n=4, percent=85).collect()}
    assert got == {(k, len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group)


def test_near_copies_of_odd_and_empty_tables(make):
    assert join_similar(make(ODD)).count() == len(ODD)
    assert keep_one_of_each(make([])).count() == 0
    own = [f"{w} one two three four five six seven eight" for w in ("red", "blue", "green")]
    rows = [(1, own[0]), (1, own[0]), (2, f"{own[0]} "), (None, own[1]), (None, own[1]), (3, None), (4, None), (None, own[2] * 2)]
    kept = keep_one_of_each(make(rows))
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(1, own[0]), (0, own[1]), (3, ""), (4, ""), (0, own[2] * 2)])


def test_suffix_array_and_common_prefixes():
    draw = random.Random(3)
    for _ in range(100):
        data = bytes(draw.choice([0, 1, 97, 98]) for _ in range(draw.randint(1, 150)))
        data = data[:4] * 30 if draw.random() < 0.3 else data
        order = repeats.suffix_array(np.frombuffer(data, np.uint8))
        assert list(order) == sorted(range(len(data)), key=lambda i: data[i:])
        shared = repeats.common_prefixes(np.frombuffer(data, np.uint8), order, 50)
        for n, (a, b) in enumerate(zip(order, order[1:])):
            same = next((i for i, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), len(data) - max(a, b))
            assert shared[n + 1] == min(same, 50)


def cut_by_brute_force(rows):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(key, first.get(data[i : i + 50], key))
    out = set()
    for key, text in rows:
        data = (text or "").encode()
        keep = bytearray(b"\1" * len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key:
                keep[i : i + 50] = bytes(50)
        out.add((key, len(data), bytes(b for b, k in zip(data, keep) if k)))
    return out


def test_repeated_text_is_cut_as_by_comparing_all_strings(make, monkeypatch):
    rows = texts(2, 120) + [(200, "ab" * 300), (201, "b" + "ab" * 200), (202, "é" * 80), (203, "é" * 60)] + [r for r in ODD if r[0]]
    got = {(r[0], r[1], bytes(r[2])) for r in repeats.remove_repeated_text(make(rows)).collect()}
    assert got == cut_by_brute_force(rows)
    assert repeats.remove_repeated_text(make(ODD)).count() == len(ODD)


def test_shards_of_one_anchor_are_merged():
    import pandas as pd

    draw = random.Random(5)
    base = bytes(draw.randrange(97, 100) for _ in range(90))
    pieces = [(1, d, 0, 0, base[draw.randrange(20):][: draw.randint(50, 70)]) for d in range(60)]
    table = pd.DataFrame(pieces, columns=["anchor", "doc", "start", "end", "piece"])

    def covered(parts):
        found, state = set(), repeats.Repeats()
        for n, part in enumerate(parts):
            for r in state.find(part.reset_index(drop=True), n + 1 < len(parts)).itertuples():
                found |= {(r.doc, i) for i in range(r.start, r.end)}
        return found

    assert covered([table]) == covered([table[:10], table[10:35], table[35:]])


def test_ranges_of_copies_are_dealt_out_by_document():
    import pandas as pd

    text = "the same sixty or more bytes of text stand in every one of these documents"
    data = text.encode()
    told = repeats.piece_names(data, repeats.anchors(data)[1]).astype("int64")
    copies = pd.DataFrame({"doc": range(20), "text": text, "told": [told] * 20})
    rows = pd.concat(repeats.cut_pieces(iter([copies])))
    assert list(zip(rows["start"], rows["end"])) == [(0, len(data))] * 20
    assert rows["anchor"].nunique() == 20


def test_pieces_of_a_frequent_anchor_take_little_memory():
    import tracemalloc

    import pandas as pd

    draw = random.Random(6)
    base = bytes(draw.randrange(97, 123) for _ in range(4200))
    pieces = [(1, d, 0, 0, base[d : d + 2000]) for d in range(2200)]
    table = pd.DataFrame(pieces, columns=["anchor", "doc", "start", "end", "piece"])
    tracemalloc.start()
    found = pd.concat(repeats.find_repeats(iter([table])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All but the last 50 bytes of a piece stand in the one before it, and so do the 49 after its last whole string.
    assert sorted(zip(found["doc"], found["start"], found["end"])) == [(d, 0, 1999) for d in range(1, 2200)]
    assert peak < 300 << 20


def test_block_max_wand_finds_what_a_full_scan_finds():
    draw = random.Random(1)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(1500)]
    items = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(1, 30)))) for i in range(500)]
    index = bench.BenchmarkIndex(items, 0.5)
    for _ in range(60):
        said = " ".join(" ".join(draw.choice(items)[1].split()[: draw.randint(1, 30)]) for _ in range(4))
        passage = set(bench.terms_of(bench.words_of(said)))
        scores: dict[int, float] = {}
        for term in passage & index.postings.keys():
            for item, weight in zip(index.postings[term].items, index.postings[term].weights):
                scores[item] = scores.get(item, 0) + weight
        assert set(dict(index.retrieve(passage))) == {i for i, s in scores.items() if s >= 0.5 - 1e-9}


def test_benchmark_items_are_found_inside_documents_only_where_they_are(make, spark):
    rows = texts(4, 40)
    question = "Which river runs past the old mill near Tarn? The slow one runs past it."
    rows += [(100, f"{rows[0][1]}. {question.upper()} {rows[1][1]}"), (101, "Which river runs past the sea?"), *ODD]
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "Two words")], "item_id int, text string")
    for per_index in (1, 100):
        found = bench.find_benchmark_items(make(rows), items, items_per_index=per_index).collect()
        assert [(r["doc_id"], r["item_id"]) for r in found] == [(100, 1)]
    holding = [(None, f"So: {question}"), (100, "another row of that key"), (None, None)]
    kept = bench.remove_benchmark_items(make(rows + holding), items)
    assert kept.count() == len(rows) + 1 and kept.where("doc_id = 100").count() == 1


def found_by_trying_every_passage(rows, items):
    """Each item in each passage of twice the power of two above its length, without an index."""
    known, out = bench.statistics_of(t for _, t in items), set()
    for item in items:
        size = len(bench.words_of(item[1]))
        step = 1 << (size - 1).bit_length()
        alone = bench.BenchmarkIndex([item], 0.5, known)
        for key, text in rows:
            words = bench.words_of(text)
            for start in range(0, len(words), step):
                passage = bench.Passage(words[start : start + 2 * step])
                terms = set(bench.terms_of(passage.words))
                weight = sum(p.weights[0] for t, p in alone.postings.items() if t in terms)
                if weight >= 0.5 - 1e-9 and alone.contains(0, passage, 0.8):
                    out.add((key, item[0]))
    return out


def test_whether_an_item_is_found_does_not_depend_on_the_others(make, spark):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]

    def said(n):
        return " ".join(draw.choices(vocabulary, k=n))

    items = [(i, f"{said(draw.randint(6, 40))}? {said(draw.randint(1, 12))}.") for i in range(30)]
    rows = []
    for i in range(90):  # whole items, items with a changed word, and items torn apart
        words = draw.choice(items)[1].split()
        if i % 3 == 1:
            words[draw.randrange(len(words))] = "changed"
        if i % 3 == 2:
            words[len(words) // 2 : len(words) // 2] = said(draw.choice([3, 60])).split()
        rows.append((i, f"{said(draw.randint(0, 80))} {' '.join(words)} {said(30)}"))
    want = found_by_trying_every_passage(rows, items)
    assert 30 <= len({key for key, _ in want}) < 90
    long = (99, said(700))
    for benchmark, per_index in ((items, 100), (items, 7), ([*items, long], 100)):
        table = spark.createDataFrame(benchmark, "item_id int, text string")
        found = bench.find_benchmark_items(make(rows), table, items_per_index=per_index).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want


def test_short_benchmark_items_questions_and_answers_are_found(make, spark):
    # Benchmark items made up for the test.
    asked = "Which river runs past the old mill near Tarn?"
    items = [f"{asked} {' '.join(['Slow', 'Ouse', 'of', 'Tarn'][:n])}." for n in range(1, 5)]
    items += ["Who sang? It was the man from the old mill.", "Who? Ann.", "Seven grey herons", "Zyzzyva"]
    rows = texts(6, len(items))
    rows = [(i, f"{rows[i][1]} {item} {rows[-1 - i][1]}") for i, item in enumerate(items)]
    rows += [(100, f"{asked} The fast one. A slow boat."), (101, "Who? Bob. And Ann."), (102, "Seven herons, grey")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in bench.find_benchmark_items(make(rows), benchmark).collect()}
    # A longer answer here begins with the shorter ones.
    assert found == {(i, i) for i in range(len(items))} | {(i, j) for i in range(4) for j in range(i)}


def test_search_finds_the_best_of_all(spark):
    draw = np.random.default_rng(0)
    vectors = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.round(draw.normal(size=(400, 20)), 1))]
    vectors += [(500, None), (501, [float("nan")] * 20), (502, [1.0]), (503, vectors[3][1]), (550, []), (551, [])]
    table = spark.createDataFrame(vectors, "vec_id long, e array<float>").withColumn("v", quantize(F.col("e")))
    got = {tuple(r) for r in search(table, table.where("vec_id % 50 = 0"), "vec_id", "v", 5).collect()}
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors if v and len(v) == 20 and v[0] == v[0]}
    want = set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want | {(550, 1, 551, 0)}


def test_shards_have_gapless_slots_and_grow_into_the_new_one(make):
    rows = make(texts(5, 300) + ODD)
    out = shuffle_into_shards(rows, "doc_id", F.lit(100), 6, seed=1, bucket_bytes=1500)
    placed = out.withColumn("grown", shard_of(F.col("doc_id"), 7, 1)).collect()
    assert len(placed) == rows.count()
    for s in range(6):
        assert sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(sum(r["shard"] == s for r in placed)))
    assert {r["grown"] for r in placed if r["grown"] != r["shard"]} == {6}
    assert shuffle_into_shards(make([]), "doc_id", F.lit(100), 6).count() == 0


def test_whole_documents_are_shuffled(make, spark, monkeypatch):
    docs = make(texts(8, 50))

    def shuffle(records, *rest):  # texts that the shuffle changes must show in the result
        return shuffle_into_shards(records, *rest).withColumn("text", F.lit("changed"))

    monkeypatch.setattr(jobs, "read_table", lambda *_: docs)
    monkeypatch.setattr(jobs, "shuffle_into_shards", shuffle)
    sums = jobs.shard_documents(spark, "").select("size", "text_crc32").distinct().collect()
    assert [tuple(r) for r in sums] == [(15, zlib.crc32(b"changed"))]


def test_sources_reach_their_weights(make, spark):
    rows = make([(i, "t", None, ("big", "small", None)[0 if i < 9000 else 1 + i % 2]) for i in range(12_000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0)], "source string, weight double")
    out = mix_sources(rows, weights, "doc_id", "source", F.lit(1))
    share = {r["source"]: r["count"] / 12_000 for r in out.groupBy("source").count().collect()}
    assert abs(share["big"] - 0.25) < 0.02 and abs(share["small"] - 0.5) < 0.03 and abs(share[None] - 0.25) < 0.02
    assert out.columns.count("copy") == 1
    equal = tempered_weights(rows, "source", F.lit(1), 0.0)
    assert {r["weight"] for r in equal.collect()} == {1.0}
    assert mix_sources(make([]), weights, "doc_id", "source", F.lit(1)).count() == 0


def test_preferences_share_the_prompt_and_mask_other_turns(spark):
    # Chat turns made up for the test.
    said = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?"), ("assistant", "Because.")]
    rows = [(1, "chosen", n, *s) for n, s in enumerate(said)] + [(1, "rejected", n, *s) for n, s in enumerate(said[:3])]
    rows += [(1, "rejected", 3, "assistant", None), (2, "chosen", 0, None, "Alone"), (None, "chosen", 0, "user", "x"), rows[0]]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    one, two = sorted(format_preferences(turns).collect())
    assert one["prompt"] == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nWhy?\n"
    assert one["chosen"] == [("<|assistant|>\nBecause.\n", True)] and one["rejected"] == [("<|assistant|>\n\n", True)]
    assert (two["prompt"], two["chosen"], two["rejected"]) == ("", [("<|unknown|>\nAlone\n", False)], [])
    long = spark.range(6000).selectExpr("1 pair_id", "if(id % 2 = 0, 'chosen', 'rejected') side", "1999 + id div 2 turn", "'user' role", "'x' text")
    (whole,) = format_preferences(long).collect()
    assert whole["prompt"] == "<|user|>\nx\n" * 3000
