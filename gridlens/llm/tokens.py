"""Token counts of whole texts with a shortcut for words that are one token.

In a vocabulary where the word mark stands only at the start of a piece, no
merge crosses from one word to the next, so a text's count is the sum over its
words.  Which vocabulary strings encode alone as one token is proved once, on
the vocabulary itself; those words are counted by lookup, and only the rest go
through the merges.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

_MARK = "▁"
# Spaces belong to the word after them.
_WORD = re.compile(r" *[^ ]+| +")
# Counts of merged words kept per worker.
_KEPT = 500_000


class WordCounter:
    """Counts tokens with a SentencePiece model given as bytes."""

    def __init__(self, model: bytes, whole: frozenset[str] | None = None) -> None:
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = self._prove() if whole is None else whole
        self.merged: dict[str, int] = {}

    def _prove(self) -> frozenset[str]:
        """The words that encode as one token; fails for a model whose words do not encode apart."""
        pieces = [self.merges.id_to_piece(i) for i in range(self.merges.get_piece_size())]
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError("the vocabulary has pieces that span words")
        probe = " ﬁ  A "
        if self.merges.normalize(probe) != (" " + probe).replace(" ", _MARK):
            raise ValueError("the model changes texts before it encodes them")
        words = [p.replace(_MARK, " ") for p in pieces if p.startswith(_MARK) and p != _MARK]
        # Encoding adds one word mark in front, so the first space is left out.
        alone = self.merges.encode([w[1:] for w in words], num_threads=1)
        return frozenset([" "] + [w for w, ids in zip(words, alone) if len(ids) == 1])

    def count(self, text: str) -> int:
        if not text:
            return 0
        total, rest = 0, []
        for word, n in Counter(_WORD.findall(" " + text.replace(_MARK, " "))).items():
            if word in self.whole:
                total += n
            elif word in self.merged:
                total += n * self.merged[word]
            else:
                rest.append((word, n))
        if rest:
            if len(self.merged) > _KEPT:
                self.merged.clear()
            for (word, n), ids in zip(rest, self.merges.encode([w[1:] for w, _ in rest], num_threads=1)):
                total += n * len(ids)
                if len(word) < 64:
                    self.merged[word] = len(ids)
        return total


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` (long) of each row's whole text, without begin or end tokens.

    Null and empty texts have no tokens.  An ``n_tokens`` column of ``docs`` is
    replaced; all other columns and all rows stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = file.read()
    shared = spark.sparkContext.broadcast((model, WordCounter(model).whole))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(*shared.value)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return docs.withColumn("n_tokens", count(F.coalesce("text", F.lit(""))))
