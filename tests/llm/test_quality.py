"""Text statistics against a plain count, and quality verdicts on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gridlens.llm import quality


def _plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 50 or 100 * len(inside) > 50 * n)


def test_statistics_equal_a_plain_count(spark):
    draw = random.Random(1)
    parts = ["a ", "b ", "c ", "\n", "\t", "é# ", " ", "漢", " ", "\r", "x|y ", "🙂 "]
    texts = [None, "", " ", "a", "a a a a", "a b c a b c"] + ["".join(draw.choices(parts, k=draw.randrange(150))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = quality.judge(docs, [0.0] * 16).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _plain(texts[r.doc_id]), r
        assert r.kept == (not r.base_failed)


def test_keeping_leaves_columns_alone(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "r"), (1, text, "r"), (2, None, "s"), (None, text, None)], "doc_id long, text string, ratio string")
    assert sorted((r.doc_id or 0, r.ratio or "") for r in quality.keep_good(docs, [0.0] * 4).collect()) == [(0, ""), (1, "r"), (1, "r")]
    empty = docs.limit(0)
    assert quality.gram_ratios(empty, empty, 8) == [0.0] * 8 and quality.keep_good(empty, [0.0] * 8).count() == 0


def test_good_labelled_documents_stay(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.judge(docs, quality.gram_ratios(docs, labels.where("quality = 1"))).join(labels, "doc_id")
    good = judged.where("quality = 1 and not base_failed")
    assert good.where("kept").count() >= 0.97 * good.count()


def test_limit_parts_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = "pmod(xxhash64(doc_id, 7), 5) = 0"
    trusted = labels.where(f"quality = 1 and not ({held})")
    ratios = quality.gram_ratios(docs, trusted)
    judged = quality.judge(docs, ratios, quality.least_ratio(docs, trusted, ratios)).where("not base_failed")
    # Documents of low quality are never in the trusted counts.
    rows = judged.join(labels.where(f"quality = 0 or {held}"), "doc_id").select("quality", "kept").collect()
    good, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.01 * len(junk)


def test_the_limit_comes_from_every_trusted_document(spark):
    text = F.expr("array_join(transform(sequence(1, 60), i -> concat('w', pmod(hash(id, i), 1000))), ' ')")
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    draw = random.Random(2)
    ratios = [draw.gauss(0, 1) for _ in range(64)]
    scores = sorted(r.ratio for r in quality.judge(docs, ratios).where("not base_failed").collect())
    assert len(scores) == 6000
    assert abs(quality.least_ratio(docs, docs, ratios) + quality.MARGIN - scores[60]) < 1e-3


def test_the_limit_shuffles_no_texts(spark, capsys):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with ids too many to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.trusted_scores(docs, docs, [0.0] * 4).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)
