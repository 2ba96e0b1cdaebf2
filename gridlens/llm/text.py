"""Column expressions for words, shared by the text operators.

A word is a maximal run of characters other than the space and the control
characters U+0009 to U+000D.  Null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order, repeats included."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")
