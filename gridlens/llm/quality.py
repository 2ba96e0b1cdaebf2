"""Quality rules: base statistics of a text, and how much its n-grams look like trusted text.

Every document is scored by the log-likelihood ratio of its hashed word
n-grams (single words and neighbouring pairs) under two multinomials: one over
all trusted text, one over the whole corpus.  The sum is divided by the number
of n-grams, so long and short texts share one threshold.  Everything is a
DataFrame expression; a text never leaves its row except as n-gram counts,
which are summed before the shuffle into a fixed number of buckets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import words

BUCKETS = 8192
# A document reads as untrusted when its mean log-likelihood ratio is this far below that of nearly all trusted ones.
LOW_SHARE = 0.01
MARGIN = 0.035
# Decimals of the ratios whose percentile is taken, so that equal ones are counted together.
RATIO_DECIMALS = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Window starts are sorted by window hash, so equal windows are neighbours;
    the starts of repeated ones, back in text order, each cover three words
    less their overlap with the next.
    """
    def marked(windows: Column) -> Column:
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h))
            return F.array_sort(F.transform(same, lambda x: x.i))

        def covered(r: Column) -> Column:
            return F.aggregate(
                r,
                F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                lambda acc, i: F.struct((acc.n + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
                lambda acc: acc.n,
            )

        return _let(order, lambda s: _let(starts(s), covered))

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(marked(hashes))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _hashed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words``, their ``_hashes``, and ``_pairs``: the hash of each word with the next."""
    return (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_pairs", F.zip_with("_hashes", _after(1), lambda a, b: F.xxhash64(a, b)))
    )


def _after(n: int) -> Column:
    """The word hashes without the first ``n``."""
    return F.slice("_hashes", F.lit(n + 1), F.size("_hashes"))


def _grams(buckets: int) -> Column:
    """Bucket numbers of all words and all neighbouring pairs (the last word pairs with the text's end)."""
    # Every n-gram of the corpus is shuffled once, so its number takes no more bytes than it needs.
    kind = "smallint" if buckets <= 1 << 15 else "int"
    return F.transform(F.concat("_hashes", "_pairs"), lambda h: F.pmod(h, F.lit(buckets)).cast(kind))


def _ids(trusted: DataFrame) -> DataFrame:
    """The distinct trusted ids, to be joined by a shuffle: they grow with the corpus, so no task holds them all."""
    return trusted.select("doc_id").where("doc_id is not null").distinct().hint("shuffle_hash")


def gram_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per n-gram bucket, the log ratio of its probability in trusted text to that in the corpus.

    ``trusted`` holds the ``doc_id`` of trusted documents, which all count for
    the trusted multinomial.  Corpus counts cover every row of ``docs``.  Counts start at one, so unseen
    buckets are neutral; without a trusted row every ratio is 0.
    """
    counts = (
        _hashed(docs.select("doc_id", "text")).select("doc_id", _grams(buckets).alias("_grams"))
        .join(_ids(trusted).withColumn("_trusted", F.lit(1)), "doc_id", "left")
        .select(F.explode_outer("_grams").alias("bucket"), F.coalesce("_trusted", F.lit(0)).alias("t"))
        .where("bucket is not null")
        .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("t").alias("t"))
        .collect()
    )
    corpus, target = [1] * buckets, [1] * buckets
    for row in counts:
        corpus[row.bucket] += row.n
        target[row.bucket] += row.t
    if sum(target) == buckets:
        return [0.0] * buckets
    shift = math.log(sum(corpus) / sum(target))
    return [math.log(t / n) + shift for t, n in zip(target, corpus)]


def trusted_scores(docs: DataFrame, trusted: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id`` and ``passed`` of every trusted document: its rounded ratio, null if it fails the base rules.

    Only ids and ratios are shuffled.
    """
    # A filter on the base rules would split and hash every text again.
    passed = F.when(~F.col("base_failed"), F.round("ratio", RATIO_DECIMALS))
    scores = judge(docs.select("doc_id", "text"), ratios).select("doc_id", passed.alias("passed"))
    # A semi-join would be moved below the ratios and shuffle whole texts.
    return scores.join(_ids(trusted), "doc_id")


def least_ratio(docs: DataFrame, trusted: DataFrame, ratios: list[float]) -> float:
    """The ratio a document needs: ``MARGIN`` below the low percentile of all trusted documents.

    Only trusted documents that pass the base rules count, since short texts
    score unevenly.  Without any there is no limit.
    """
    low = trusted_scores(docs, trusted, ratios).agg(F.percentile("passed", F.lit(LOW_SHARE))).first()[0]
    return -math.inf if low is None else low - MARGIN


def judge(docs: DataFrame, ratios: list[float], min_ratio: float = -math.inf) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``ratio`` and ``kept``.

    ``ratio`` is the mean log-likelihood ratio of the document's n-grams; a
    text without words has none (null) and fails the base rules.  ``least_ratio``
    gives ``min_ratio``; by default the base rules alone decide.  Null text
    counts as empty.  Columns of ``docs`` named like an added one are replaced;
    every input row gives one output row, repeated rows included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n = F.size("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.slice(F.zip_with("_pairs", _after(2), lambda a, b: F.xxhash64(a, b)),
                      F.lit(1), F.greatest(n - 2, F.lit(0)))
    table = F.lit(np.array(ratios, dtype="float64"))
    total = F.aggregate(_grams(len(ratios)), F.lit(0.0), lambda acc, b: acc + F.get(table, b))
    return (
        _hashed(docs)
        .withColumns({"_lines": lines, "_windows": windows})
        .withColumns({
            "n_words": n.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_windows")).cast("long"),
            "ratio": F.when(n > 0, total / (2 * n)),
        })
        .drop("_words", "_hashes", "_pairs", "_lines", "_windows")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    )


def keep_good(docs: DataFrame, ratios: list[float], min_ratio: float = -math.inf) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns as they were."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    # A one-element generator keeps the filter from splitting and hashing every text again.
    judged = judge(whole, ratios, min_ratio).select(F.explode(F.array(F.struct("_row", "kept"))).alias("_judged"))
    return judged.where("_judged.kept").select("_judged._row.*")
