"""The corpus pipeline on a small folder of tables with one planted case for each stage."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    """All texts are random words, made up for this test."""
    draw = random.Random(21)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    clean = {k: text(draw.randint(30, 400)) for k in range(40)}
    item, shared = text(30), text(20)
    edited = " ".join("other" if k % 4 == 3 else word for k, word in enumerate(item.split()))
    near = clean[5].split()
    near[3] = "changed"
    kept = clean | {50: shared + "\n" + text(60), 51: text(1500)}
    planted = {60: "12 345 !!", 61: None, 62: "", 63: clean[4], 64: " ".join(near), 65: text(40) + " " + item + " " + text(40), 66: text(40) + " " + edited}
    partly = {70: shared + "\n" + text(60)}
    rows = [(i, t, None if i % 9 == 0 else "en", "web", len(t or "")) for i, t in (kept | planted | partly).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, words[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = {}
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r["piece"]):
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = kept | {70: partly[70].split("\n")[1]}
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in found.items()} == expected


def test_repeats_in_large_buckets_of_lines_are_taken_out(spark, monkeypatch):
    """Made-up texts of one template, each with a copy that ends differently; no bucket is split."""
    monkeypatch.setattr(corpus_pipeline.lines, "SPLIT_LEVELS", 0)
    draw = random.Random(21)
    stem, rows = "".join(draw.choices("abcdefghij", k=90)), []
    for k in range(0, 1000, 2):
        tail = "".join(draw.choices("klmnopqrst", k=30))
        rows += [(k, stem + tail, "en", "web", 120), (k + 1, stem + tail[:-5] + "".join(draw.choices("uvwxyz", k=5)), "en", "web", 120)]
    kept = corpus_pipeline.distinct_lines(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 1000, 2))
