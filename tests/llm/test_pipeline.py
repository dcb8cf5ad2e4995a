"""The whole corpus run on documents made up for the test: what each stage takes out, and what stays."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(500)]

    def said(n):
        return " ".join(draw.choices(vocabulary, k=n))

    item = f"{said(12)}? {said(6)}."
    clean = {i: said(60) for i in range(300)}
    rows = [(i, text, "xx", f"s{i % 3}") for i, text in clean.items()]
    foreign = " ".join("".join(chr(0x4E00 + draw.randrange(2000)) for _ in range(6)) for _ in range(30))
    rows += [(1000, foreign, None, "s0"), (1001, None, "xx", "s0"), (1002, "12 ½", None, None)]  # no learned language
    rows += [(1003, f"{clean[5]} more", "xx", "s1"), (5, clean[5], "xx", "s2")]  # near copies and a repeated row
    rows += [(1004, f"{said(40)} {item} {said(40)}", None, "s1"), (None, f"{said(30)} {item}", None, "s1")]  # a benchmark item
    rows += [(None, said(50), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, folder, left = corpus_pipeline.read_table(spark, str(tmp_path), "documents"), str(tmp_path), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        left[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.select("doc_id").collect())
    others = [-1, -1, *clean, 1003, 1004]
    assert left["language"] == sorted([*others, 5])
    assert left["near copies"] == sorted([-1, -1, *clean, 1004])
    assert left["benchmark"] == sorted([-1, *clean])

    shards = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in shards} <= {None, *clean} and 200 < len(shards) < 420
    assert len({r["shard"] for r in shards}) > 15
    for shard in {r["shard"] for r in shards}:
        slots = sorted(r["slot"] for r in shards if r["shard"] == shard)
        assert slots == list(range(len(slots)))
