"""Ordered device series.

Every ordered operator works on a *series*: the rows of one device (or one
stream and device) in reading order.  Spark has no implicit row order, so each
operator takes ``keys`` (the columns naming a series) and ``order`` (the
columns sorting it, ending in a unique tie-breaker such as ``seq``).

All windows here are partitioned by the series keys, so a query with many
series spreads over the cluster; windows that share keys and order share one
exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEVICE_KEYS: tuple[str, ...] = ("node_id",)
STREAM_KEYS: tuple[str, ...] = ("stream_id", "node_id")
READING_ORDER: tuple[str, ...] = ("ts", "seq")


def series_window(keys: Sequence[str] = DEVICE_KEYS, order: Sequence[str] = READING_ORDER) -> WindowSpec:
    """The window of one series in reading order."""
    return Window.partitionBy(*keys).orderBy(*order)


def with_position(
    df: DataFrame,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    name: str = "idx",
    layout: str = "auto",
    width: float | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its series.

    Long series (see :func:`choose_layout`) are numbered in blocks of the
    leading order column by :func:`split_positions` instead of one window
    task per series; ``width`` fixes the block width in order units.
    """
    if order and order[0] in df.columns and choose_layout(df, keys, layout) == "split":
        return split_positions(df, None, keys, order, idx=name, width=width)
    return df.withColumn(name, (F.row_number().over(series_window(keys, order)) - 1).cast("long"))


def sample_std(values_count: Column, var_samp: Column, var_pop: Column, ddof: int) -> Column:
    """Standard deviation with divisor ``count - ddof``; 0.0 when ``count <= ddof``."""
    if ddof == 1:
        std = F.sqrt(var_samp)
    elif ddof == 0:
        std = F.sqrt(var_pop)
    else:
        std = F.sqrt(var_pop * values_count / (values_count - F.lit(ddof)))
    return F.when(values_count > F.lit(ddof), std).otherwise(F.lit(0.0))


# Series longer than this many rows are processed in blocks rather than one window task.
SPLIT_THRESHOLD_ROWS = 2_000_000
# Fixed width of the time blocks of long series, in seconds, when a caller asks for one.
TIME_BLOCK_SECONDS = 60
# Non-null values per block of the trailing-statistics pass over long series.
VALUE_BLOCK_ROWS = 1_000_000


def longest_series(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows in the longest series (one grouped count with partial aggregation; one number to the driver)."""
    row = df.groupBy(*keys).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def choose_layout(df: DataFrame, keys: Sequence[str], layout: str) -> str:
    """``plain`` or ``split``; ``auto`` measures the longest series first."""
    if layout in ("plain", "split"):
        return layout
    if layout != "auto":
        raise ValueError("layout must be 'plain', 'split' or 'auto'")
    return "split" if longest_series(df, keys) > SPLIT_THRESHOLD_ROWS else "plain"


# Fixed width of the key blocks of long series ordered by a number, when none is measured.
KEY_BLOCK_WIDTH = 65_536
# Rows aimed at in one order block of a long series.
BLOCK_TARGET_ROWS = 1_000_000


def _is_time(df: DataFrame, column: str) -> bool:
    from pyspark.sql.types import TimestampNTZType, TimestampType

    return isinstance(df.schema[column].dataType, (TimestampType, TimestampNTZType))


def order_units(df: DataFrame, column: str) -> Column:
    """The leading order column as a number: microseconds for times, the value itself for numbers."""
    if _is_time(df, column):
        return F.unix_micros(F.col(column).cast("timestamp"))
    return F.col(column).cast("double")


def block_width(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    target_rows: int | None = None,
    min_rows: int | None = None,
) -> float | None:
    """Width of order blocks, in order units, giving about ``target_rows`` rows per block.

    One grouped aggregate (partial aggregation before the shuffle, one
    number to the driver) measures each series' row count and order span; the
    densest series longer than ``min_rows`` sets the width, so even a series
    holding a large share of all rows is cut into blocks of about
    ``target_rows`` rows and its block table stays small.  ``None`` when no
    series is that long.  The defaults are :data:`BLOCK_TARGET_ROWS` and
    :data:`SPLIT_THRESHOLD_ROWS`.
    """
    target_rows = BLOCK_TARGET_ROWS if target_rows is None else target_rows
    min_rows = SPLIT_THRESHOLD_ROWS if min_rows is None else min_rows
    v = order_units(df, column)
    per_series = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), (F.max(v) - F.min(v)).alias("span"))
    width = (
        per_series.filter(F.col("n") > F.lit(min_rows))
        .agg(F.min((F.col("span") + F.lit(1.0)) * F.lit(float(target_rows)) / F.col("n")))
        .first()[0]
    )
    return None if width is None else max(float(width), 1.0)


def fixed_width(df: DataFrame, column: str, block_seconds: int | None = None) -> float:
    """A fixed block width in order units: ``block_seconds`` for times, :data:`KEY_BLOCK_WIDTH` for numbers."""
    if _is_time(df, column):
        return float((block_seconds or TIME_BLOCK_SECONDS) * 1_000_000)
    return float(KEY_BLOCK_WIDTH)


def series_block_width(df: DataFrame, keys: Sequence[str], column: str, block_seconds: int | None) -> float:
    """The given fixed width, else the measured one, else the fixed default."""
    if block_seconds is not None:
        return fixed_width(df, column, block_seconds)
    return block_width(df, keys, column) or fixed_width(df, column)


def order_block(df: DataFrame, column: str, width: float) -> Column:
    """Block number of the leading order column for blocks ``width`` order units wide."""
    return F.floor(order_units(df, column) / F.lit(float(width))).cast("long")


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``df`` with the columns of its group; ``groups`` has one row per key, and null keys match like any value."""
    right = groups.withColumnsRenamed({k: f"__group_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__group_{k}")) for k in keys]
    return df.join(right, same, how).drop(*[f"__group_{k}" for k in keys])


def split_positions(
    df: DataFrame,
    signal: str | None,
    keys: Sequence[str],
    order: Sequence[str],
    block_seconds: int | None = None,
    idx: str = "idx",
    count: str = "__nonnull_count",
    width: float | None = None,
) -> DataFrame:
    """Series positions (and running non-null counts) without one task per series.

    Rows are cut into blocks of the leading order column; a table with one
    row per (series, block) gives each block's offset, and positions inside a
    block come from a window partitioned by (series, block).  Blocks follow
    the order because they are ranges of its leading column.  Without
    ``block_seconds`` or ``width`` (in order units) the width is measured
    (:func:`block_width`).
    """
    width = width or series_block_width(df, keys, order[0], block_seconds)
    blocked = df.withColumn("__tblock", order_block(df, order[0], width))
    aggs = [F.count(F.lit(1)).alias("__n")]
    if signal:
        aggs.append(F.count(signal).alias("__nn"))
    sizes = blocked.groupBy(*keys, "__tblock").agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("__tblock").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__n_before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    if signal:
        offsets = offsets.withColumn("__nn_before", F.coalesce(F.sum("__nn").over(before), F.lit(0)))
    offsets = offsets.drop("__n", "__nn")
    joined = join_groups(blocked, offsets, [*keys, "__tblock"])
    w = Window.partitionBy(*keys, "__tblock").orderBy(*order)
    out = joined.withColumn(idx, (F.col("__n_before") + F.row_number().over(w) - 1).cast("long"))
    if signal:
        running = F.count(signal).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(count, (F.col("__nn_before") + running).cast("long"))
    return out.drop("__tblock", "__n_before", "__nn_before")


def trailing_stats(
    df: DataFrame,
    signal: str,
    stats: Sequence[tuple[str, str, int]],
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    ddof: int = 1,
    layout: str = "auto",
    time_block_seconds: int | None = None,
    value_block_rows: int = VALUE_BLOCK_ROWS,
) -> DataFrame:
    """Trailing means and standard deviations over the last non-null values.

    ``stats`` lists ``(output column, "mean" | "std", length)``.  The frame of
    a row holds the last ``length`` non-null values of ``signal`` up to and
    including it, fewer at the start of a series.  A row whose signal is null
    takes no slot and so repeats the previous row's statistics.  An empty
    frame gives a mean of 0.0, and a standard deviation is 0.0 while the frame
    holds ``ddof`` values or fewer.

    Frames are counted in non-null values by ordering a second window on the
    running non-null count and using a range frame on it.  In the ``plain``
    layout both windows share the series partitioning (one exchange).  In the
    ``split`` layout, for series too long for one task, the running count
    comes from :func:`split_positions` and the frames are computed in blocks
    of :data:`VALUE_BLOCK_ROWS` non-null values, each block also receiving a
    copy of the previous block's last values it needs.  ``auto`` picks by the
    measured longest series.
    """
    for name, kind, length in stats:
        if length < 1:
            raise ValueError(f"window length must be positive, got {length} for {name}")
        if kind not in ("mean", "std"):
            raise ValueError(f"unknown statistic {kind!r}")
    nn = "__nonnull_count"
    chosen = choose_layout(df, keys, layout)
    if chosen == "plain":
        counted = df.withColumn(
            nn,
            F.count(signal).over(series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        part_keys = list(keys)
    else:
        longest = max(length for _, _, length in stats)
        if value_block_rows < longest:
            raise ValueError("value_block_rows must be at least the longest frame")
        counted = split_positions(df, signal, keys, order, time_block_seconds, idx="__split_idx").drop("__split_idx")
        k = F.col(nn)
        counted = counted.withColumn("__vblock", F.floor((k - 1) / F.lit(value_block_rows)).cast("long"))
        in_tail = F.col(signal).isNotNull() & (
            F.pmod(k - 1, F.lit(value_block_rows)) >= value_block_rows - (longest - 1)
        )
        copies = F.when(
            in_tail,
            F.array(F.struct(F.col("__vblock").alias("b"), F.lit(False).alias("h")),
                    F.struct((F.col("__vblock") + 1).alias("b"), F.lit(True).alias("h"))),
        ).otherwise(F.array(F.struct(F.col("__vblock").alias("b"), F.lit(False).alias("h"))))
        counted = counted.withColumn("__copy", F.explode(copies)).withColumns(
            {"__vblock": F.col("__copy.b"), "__halo": F.col("__copy.h")}
        ).drop("__copy")
        part_keys = [*keys, "__vblock"]
    by_count = Window.partitionBy(*part_keys).orderBy(nn)
    x = F.col(signal)
    cols = {}
    for name, kind, length in stats:
        frame = by_count.rangeBetween(-(length - 1), 0)
        if kind == "mean":
            cols[name] = F.coalesce(F.avg(x).over(frame), F.lit(0.0))
        else:
            cols[name] = sample_std(
                F.count(x).over(frame), F.var_samp(x).over(frame), F.var_pop(x).over(frame), ddof
            )
    out = counted.withColumns(cols)
    if chosen == "split":
        out = out.filter(~F.col("__halo")).drop("__halo", "__vblock")
    return out.drop(nn)


# Rows per block when a long series is cut by position for row-frame windows.
POSITION_BLOCK_ROWS = 1_000_000


def position_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    halo: int,
    layout: str = "auto",
    block_rows: int | None = None,
) -> tuple[DataFrame, WindowSpec, Column]:
    """Prepare row-frame windows reaching ``halo`` rows back, for series of any length.

    Returns the rows, the window to use, and a predicate selecting the rows
    to keep after the window functions are applied.  In the ``plain`` layout
    the window is the series in order and every row is kept.  In the
    ``split`` layout rows get their series position, are grouped into blocks
    of ``block_rows`` positions, and each block also receives copies of the
    previous block's last ``halo`` rows; the window is (series, block) in
    position order and the copies are dropped afterwards.
    """
    if choose_layout(df, keys, layout) == "plain":
        return df, series_window(keys, order), F.lit(True)
    block_rows = block_rows or POSITION_BLOCK_ROWS
    if block_rows <= halo:
        raise ValueError("block_rows must exceed the halo")
    positioned = split_positions(df, None, keys, order, idx="__pos")
    block = F.floor(F.col("__pos") / F.lit(block_rows)).cast("long")
    tail = F.pmod(F.col("__pos"), F.lit(block_rows)) >= block_rows - halo
    own = F.struct(block.alias("b"), F.lit(False).alias("h"))
    copy = F.struct((block + 1).alias("b"), F.lit(True).alias("h"))
    copies = F.when(F.lit(halo > 0) & tail, F.array(own, copy)).otherwise(F.array(own))
    out = positioned.withColumn("__copy", F.explode(copies)).withColumns(
        {"__pblock": F.col("__copy.b"), "__halo": F.col("__copy.h")}
    ).drop("__copy")
    return out, Window.partitionBy(*keys, "__pblock").orderBy("__pos"), ~F.col("__halo")


def drop_blocks(df: DataFrame) -> DataFrame:
    """Remove the helper columns :func:`position_blocks` adds."""
    return df.drop("__pos", "__pblock", "__halo")


def ordered_lag(
    df: DataFrame,
    value: str,
    order: str,
    block_width: int = 1_000_000,
    name: str = "prev",
) -> DataFrame:
    """The previous row's ``value`` in the global order of a unique numeric key.

    A plain ``lag`` over a window with no partition runs in one task.  Here
    rows are cut into key blocks of ``block_width``; the lag is taken within
    each block, and a block's first row takes the last value of the nearest
    earlier block from a table with one row per block.  Adds ``name`` (null on
    the very first row, or where the previous row's value is null) and
    ``has_<name>`` (false only on the very first row).
    """
    block = F.floor(F.col(order) / F.lit(block_width)).cast("long")
    w = Window.partitionBy("__blk").orderBy(order)
    inner = (
        df.withColumn("__blk", block)
        .withColumn("__prev", F.lag(value, 1).over(w))
        .withColumn("__first_in_block", F.lag(F.lit(1), 1).over(w).isNull())
    )
    lasts = inner.groupBy("__blk").agg(F.max_by(F.col(value), F.col(order)).alias("__last"))
    # One row per block: the carried value is the last value of the previous non-empty block.
    carry = lasts.select(
        "__blk",
        F.lag("__last", 1).over(Window.orderBy("__blk")).alias("__carry"),
        F.lag(F.lit(1), 1).over(Window.orderBy("__blk")).isNotNull().alias("__has_carry"),
    )
    joined = inner.join(carry, on="__blk", how="left")
    return joined.withColumns(
        {
            name: F.when(F.col("__first_in_block"), F.col("__carry")).otherwise(F.col("__prev")),
            f"has_{name}": F.when(F.col("__first_in_block"), F.col("__has_carry")).otherwise(F.lit(True)),
        }
    ).drop("__blk", "__prev", "__first_in_block", "__carry", "__has_carry")


# Draw buckets used to rank rows by a uniform draw without one task per group.
DRAW_BUCKETS = 4096


def rank_by_draw(
    df: DataFrame,
    keys: Sequence[str],
    draw: str,
    tiebreak: str,
    name: str = "rank",
    limit: str | None = None,
    buckets: int = DRAW_BUCKETS,
) -> DataFrame:
    """Add the 0-based rank of each row within its group by ``draw``, ties by ``tiebreak``.

    ``draw`` must be uniform in [0, 1).  Rows are bucketed by draw; counts
    per (group, bucket), a table of at most groups x ``buckets`` rows, give
    each bucket's offset, and rows are ranked only inside one (group,
    bucket), so a group holding a large share of all rows is still spread
    over ``buckets`` tasks.  With ``limit`` (a column holding a per-row
    bound), only rows ranked below it are returned, and buckets that start at
    or past it are dropped before any sorting.
    """
    bucket = F.least(F.floor(F.col(draw) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    drawn = df.withColumn("__db", bucket)
    sizes = drawn.groupBy(*keys, "__db").agg(F.count(F.lit(1)).alias("__dn"))
    before = Window.partitionBy(*keys).orderBy("__db").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__db", F.coalesce(F.sum("__dn").over(before), F.lit(0)).alias("__doff"))
    joined = join_groups(drawn, offsets, [*keys, "__db"])
    if limit is not None:
        joined = joined.filter(F.col("__doff") < F.col(limit))
    w = Window.partitionBy(*keys, "__db").orderBy(draw, tiebreak)
    ranked = joined.withColumn(name, (F.col("__doff") + F.row_number().over(w) - 1).cast("long"))
    if limit is not None:
        ranked = ranked.filter(F.col(name) < F.col(limit))
    return ranked.drop("__db", "__doff")
