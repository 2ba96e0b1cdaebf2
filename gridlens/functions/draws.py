"""Deterministic uniform draws.

Injection and splitting need random numbers that do not change when a stage
is retried, when the data is repartitioned or when an executor is lost.  A
draw here is a pure function of a seed, a purpose tag and the row's identity:
the first 8 hex digits of an MD5 digest divided by 2**32, giving a value in
[0, 1).  The same formula is easy to state in SQL, so draws can be checked
outside Spark.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**32)


def uniform(seed: int, tag: str, *parts: Column | str) -> Column:
    """A draw in [0, 1) from ``seed``, ``tag`` and the given identity columns."""
    cols = [F.lit(str(seed)), F.lit(tag)]
    cols += [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]
    digest = F.md5(F.concat_ws("|", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_SCALE)


def draw(seed: int, tag: str, *parts: object) -> float:
    """The draw of :func:`uniform` for plain values, for functions that run in Python workers."""
    text = "|".join(["" if p is None else str(p) for p in (seed, tag, *parts)])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / _SCALE


def uniform_int(seed: int, tag: str, low: int, high: int, *parts: Column | str) -> Column:
    """An integer drawn uniformly from ``low`` to ``high`` inclusive."""
    span = high - low + 1
    return (F.floor(uniform(seed, tag, *parts) * F.lit(span)) + F.lit(low)).cast("int")


def uniform_sql(seed: int, tag: str, *parts: str) -> str:
    """The same draw as a DuckDB SQL expression over the named columns."""
    items = [f"'{seed}'", f"'{tag}'"] + [f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts]
    return "(CAST(('0x' || substr(md5(concat_ws('|', " + ", ".join(items) + ")), 1, 8)) AS BIGINT) / 4294967296.0)"
