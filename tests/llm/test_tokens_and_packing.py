"""Token counts against the tokenizer itself, and properties of packed sequences."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from gridlens.llm import packing, tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_tokenizer(spark, model_path):
    draw = random.Random(3)
    parts = ["the", "tion", " ", "  ", "\n", "▁", "é", "漢字", "\t", "<s>", "</s>", "x", "9", "🙂", "\x00", ".", "     "]
    texts = [None, "", " ", "  ", "a" * 5000] + ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(1500)]
    merges = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for row in tokens.count_tokens(docs, model_path).collect():
        assert row.n_tokens == len(merges.encode(texts[row.doc_id] or "")), repr(texts[row.doc_id])


def test_sequences_hold_every_piece_once():
    draw = random.Random(4)
    for _ in range(60):
        lengths = [draw.choice([0, 1, 7, 30, draw.randrange(65)]) for _ in range(draw.randrange(80))]
        packed = packing.pack(lengths, (16, 32, 64), 2)
        assert sorted(i for _, contents in packed for i in contents) == list(range(len(lengths)))
        for capacity, contents in packed:
            used = sum(lengths[i] for i in contents)
            assert used <= capacity and (capacity == 16 or used > capacity // 2)


def test_one_capacity_gives_plain_best_fit():
    draw = random.Random(5)
    for _ in range(200):
        lengths = [draw.randrange(1, 61) for _ in range(draw.randrange(1, 60))]
        loads: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, used in enumerate(loads) if used + n <= 60]
            if fits:
                loads[max(fits, key=loads.__getitem__)] += n
            else:
                loads.append(n)
        packed = packing.pack(lengths, (60,))
        assert sorted(sum(lengths[i] for i in pieces) for _, pieces in packed) == sorted(loads)


def test_fitting_pieces_leave_no_waste():
    packed = packing.pack([40, 24, 32, 32, 50, 14], (32, 64), 2)
    assert sum(capacity for capacity, _ in packed) == 192


def test_documents_are_placed_whole(spark):
    rows = [(1, 100), (2, 64), (3, 0), (4, None), (5, 10), (5, 10), (None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    placed = packing.pack_documents(docs, (16, 64), 2, block_rows=3).collect()
    total = {}
    for r in placed:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        assert r.position + r.n_tokens <= r.capacity
    assert total == {1: 100, 2: 64, 3: 0, 4: 0, 5: 20, None: 7} and len(placed) == 8
    assert packing.pack_documents(docs.limit(0)).count() == 0
