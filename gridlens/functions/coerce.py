"""Lenient value coercion, all as JVM-side column expressions.

Run logs and broker payloads are text written by many producers, so truth
labels, detector flags and numbers arrive in many spellings.  These helpers
turn them into typed columns without raising, which keeps every coercion
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as a true / false flag once trimmed and lower-cased.
TRUE_WORDS = ("true", "t", "yes", "y")
FALSE_WORDS = ("false", "f", "no", "n")

# A plain decimal number as text: optional sign, digits with an optional
# fraction, optional exponent.  Screening with it first keeps Spark's cast from
# accepting Java-style suffixes such as ``1d`` or ``1f``.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null (NaN compares as largest in Spark)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def to_number(c: Column | str) -> Column:
    """Text (or any value cast to text) parsed as a double; null when not a number."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def to_number_or(c: Column | str, default: float) -> Column:
    """Like :func:`to_number`, with ``default`` for null, empty or junk text."""
    return F.coalesce(to_number(c), F.lit(float(default)))


def to_flag(c: Column | str) -> Column:
    """Coerce a truth label or detector flag to an int.

    Trimmed and lower-cased, ``true/t/yes/y`` give 1 and ``false/f/no/n``
    give 0.  Anything else is read as a number and truncated toward zero, so
    ``"1.9"`` gives 1 and ``"-1"`` gives -1; values are not clamped to 0/1.
    Null, empty and unreadable text give 0.
    """
    s = F.lower(F.trim(_col(c).cast("string")))
    number = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return (
        F.when(s.isin(*TRUE_WORDS), F.lit(1))
        .when(s.isin(*FALSE_WORDS), F.lit(0))
        .otherwise(F.coalesce(number.try_cast("int"), F.lit(0)))
        .cast("int")
    )


def to_timestamp_iso(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; null when empty or invalid.

    Accepts a ``T`` or a space between date and time, fractions of a second,
    and a ``Z``, ``+hh:mm`` or ``+hhmm`` zone.  Text without a zone is read as
    UTC, whatever zone the session has.  A date or a time alone is invalid.
    """
    text = F.trim(_col(c).cast("string"))
    clock = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"
    s = F.when(text.rlike(clock + r"(:\d{1,2}(\.\d*)?)?$"), F.concat(text, F.lit("Z"))).when(text.rlike(clock), text)
    return F.coalesce(
        s.try_cast("timestamp"),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XX")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XX")),
    )


def non_empty(c: Column | str) -> Column:
    """The text when it is non-empty, else null."""
    s = _col(c).cast("string")
    return F.when(s != "", s)
