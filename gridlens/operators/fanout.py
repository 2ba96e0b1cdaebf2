"""Replay streams: fan-out copies and per-stream limits.

Fan-out copies the telemetry table into several replay streams, each shifted
in time by whole hours.  The copies are made with ``explode`` over a small
literal array of (stream, offset) pairs, a narrow transformation that never
shuffles or joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stream_offsets(streams: int, offset_hours: Sequence[float] | None = None) -> list[int]:
    """Hour shift of each stream: 0, 24, 48, ... or the given list truncated to whole hours."""
    if streams < 1:
        raise ValueError("streams must be at least 1")
    if offset_hours is None:
        return [24 * k for k in range(streams)]
    if len(offset_hours) != streams:
        raise ValueError(f"expected {streams} hour offsets, got {len(offset_hours)}")
    return [int(h) for h in offset_hours]


def fan_out_streams(
    df: DataFrame,
    streams: int = 1,
    offset_hours: Sequence[float] | None = None,
    time_columns: Sequence[str] = ("ts", "ingest_ts"),
) -> DataFrame:
    """Copy ``df`` to ``stream_1..N``, shifting the time columns of copy k by its offset."""
    hours = stream_offsets(streams, offset_hours)
    copies = F.array(
        *[F.struct(F.lit(f"stream_{k + 1}").alias("stream_id"), F.lit(h).alias("hours")) for k, h in enumerate(hours)]
    )
    base = df.drop("stream_id") if "stream_id" in df.columns else df
    out = base.withColumn("__copy", F.explode(copies))
    shift = F.make_dt_interval(F.lit(0), F.col("__copy.hours"))
    shifted = {c: F.col(c) + shift for c in time_columns if c in df.columns}
    return out.withColumns(shifted).withColumn("stream_id", F.col("__copy.stream_id")).drop("__copy")


def limit_per_stream(
    df: DataFrame, n: int, keys: Sequence[str] = ("stream_id",), order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """The first ``n`` rows of each stream; ``n = 0`` gives no rows.

    ``row_number() <= n`` lets Spark apply a per-partition group limit before
    the shuffle, so at most ``n`` rows per stream per partition move.
    """
    if n <= 0:
        return df.limit(0)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")
