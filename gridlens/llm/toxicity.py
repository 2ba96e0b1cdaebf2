"""Toxicity scores from averaged subword vectors.

A text is the average of the vectors of its character n-grams, followed by a
linear softmax.  Vectors and softmax are trained together, so a misspelt word
still shares most n-grams, and their vectors, with the words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

BUCKETS = 1 << 17
SIZES = (3, 4, 5, 6)
DIMENSIONS = 4
# Labelled documents the model is fitted on, half of them toxic where there are enough.
FIT_ROWS = 6000
EPOCHS = 8
# N-grams of fewer documents of the fit are left out: they would only be learnt by heart.
LEAST_DOCUMENTS = 5
# Step for the vectors; large, since an n-gram's share of a text is small.
RATE = 10_000.0
_PIECE = 1 << 20


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's character n-grams, piece by piece.

    N-grams lie inside a word and may hold the break before or after it.
    """
    text = " " + (text or "").lower() + " "
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[start:start + _PIECE + max(SIZES) - 1].encode("utf-32-le", "replace"), dtype="<u4")
        letter = (codes > 127) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
        codes = np.where(letter, codes, 32).astype(np.uint32)
        breaks = np.concatenate(([0], np.cumsum(~letter, dtype=np.int32)))
        rolled = codes.copy()
        for size in range(2, max(SIZES) + 1):
            n = len(codes) - size + 1
            if n <= 0:
                break
            rolled = rolled[:n] * np.uint32(0x01000193) + codes[size - 1:]
            if size in SIZES:
                inside = breaks[size - 1:size - 1 + n] == breaks[1:1 + n]
                mixed = rolled[inside][: None if n < _PIECE else _PIECE]
                yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)


def fit(texts: list[str | None], labels: np.ndarray, toxic_share: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train vectors and softmax; returns each bucket's part in the logit, and the intercept.

    The softmax is linear, so a bucket's vector enters a score only through one
    number.  The intercept is moved from the balance of the sample to ``toxic_share``.
    """
    rng = np.random.default_rng(seed)
    bags = []
    for text in texts:
        parts = list(subwords(text))
        buckets, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint32), return_counts=True)
        bags.append((buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    holding = np.zeros(BUCKETS)
    for buckets, _ in bags:
        holding[buckets] += 1
    rarity = (np.log((len(bags) + 1) / (holding + 1)) * (holding >= LEAST_DOCUMENTS)).astype(np.float32)
    bags = [(buckets, shares * rarity[buckets]) for buckets, shares in bags]
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    out = rng.normal(0, 1 / np.sqrt(2 * DIMENSIONS), (DIMENSIONS, 2)).astype(np.float32)
    bias, speed = np.zeros(2, np.float32), np.zeros_like(vectors)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 64):
            step = np.zeros_like(vectors)
            turn, lift = np.zeros_like(out), np.zeros_like(bias)
            for i in order[at:at + 64]:
                buckets, shares = bags[i]
                mean = shares @ vectors[buckets]
                logits = mean @ out + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[labels[i]] -= 1
                step[buckets] += shares[:, None] * (out @ error)
                turn += np.outer(mean, error)
                lift += error
            speed = 0.9 * speed + step / 64
            vectors -= RATE * (1 - epoch / EPOCHS) * speed
            out -= 0.01 * turn / 64
            bias -= 0.05 * lift / 64
    lean = out[:, 1] - out[:, 0]
    prior = np.clip(toxic_share, 1e-6, 1 - 1e-6)
    sample = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
    shift = np.log(prior / (1 - prior)) - np.log(sample / (1 - sample))
    return (rarity * (vectors @ lean)).astype(np.float32), float(bias[1] - bias[0] + shift)


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[np.ndarray, float]:
    """Fit on at most ``fit_rows`` labelled documents, drawn by hash from each class.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left
    out.  Without labelled text of both classes every score is the toxic share.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: r.doc_id)
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    target = np.array([r.toxic for r in rows], dtype=np.int64)
    if len(set(target.tolist())) < 2:
        return np.zeros(BUCKETS, np.float32), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    return fit([r.text for r in rows], target, share)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row of ``docs``.

    Texts without words, null ones included, get the score of the intercept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, intercept = shared.value
        for batch in batches:
            logits = []
            for text in batch["text"]:
                total = n = 0
                for part in subwords(text):
                    total += float(weights[part].sum(dtype=np.float64))
                    n += len(part)
                logits.append(intercept + (total / n if n else 0.0))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(logits, -500, 500)))})

    return docs.select("doc_id", "text").mapInPandas(apply, docs.select("doc_id").schema.add("score", "double"))
