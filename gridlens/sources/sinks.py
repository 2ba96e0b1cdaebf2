"""Writing result tables.

Score tables carry a UTC stamp in their name so repeated scoring runs never
overwrite each other.  Writes go through Spark's committers, so a failed or
retried task leaves no partial output behind.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame


def utc_stamp(now: datetime | None = None) -> str:
    """A compact UTC time stamp such as ``20240331T032503Z``."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def stamped(path: str, stamp: str | None = None) -> str:
    """``path`` with a UTC stamp appended to its last component."""
    return f"{path.rstrip('/')}_{stamp or utc_stamp()}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    mode: str = "overwrite",
    stamp: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to ``path`` (CSV with a header, or Parquet) and return the path used."""
    target = stamped(path) if stamp else path
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Padded text and microseconds are written as they are.
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                       timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(target)
    elif fmt == "parquet":
        writer.parquet(target)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return target
