"""Rolling features of a frequency signal.

These are the inputs of every detector: trailing means and standard
deviations over several horizons, deviations from those means, their trend,
the fixed-length sequences a sequence model scores, and the control band a
chart draws.  Each function adds columns and keeps every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.coerce import nan_to_null
from gridlens.operators.series import (
    DEVICE_KEYS,
    READING_ORDER,
    drop_blocks,
    position_blocks,
    trailing_stats,
)

# Horizons of the trailing means and of the two trailing deviations.
MEAN_HORIZONS = (60, 120, 180, 240)
STD_HORIZONS = (60, 120)
# Order of the values in one sequence-model feature vector.
SEQUENCE_FEATURES = ("x", "ma60", "ma120", "ma180", "ma240", "ms60", "ms120")


def signal_column(df: DataFrame, source: str = "frequency_hz", name: str = "x") -> DataFrame:
    """Copy ``source`` into ``name`` with NaN turned into null."""
    return df.withColumn(name, nan_to_null(F.col(source).cast("double")))


def moving_stats(
    df: DataFrame,
    signal: str = "frequency_hz",
    window: int = 60,
    ddof: int = 1,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    mean_col: str | None = None,
    std_col: str | None = None,
    layout: str = "auto",
) -> DataFrame:
    """Trailing mean and standard deviation of ``signal`` over ``window`` values.

    The current row is included and partial windows count.  Nulls (and NaN)
    take no slot; see :func:`gridlens.operators.series.trailing_stats`.
    """
    mean_col = mean_col or f"moving_avg_{signal}"
    std_col = std_col or f"moving_std_{signal}"
    clean = "__signal"
    out = df.withColumn(clean, nan_to_null(F.col(signal).cast("double")))
    out = trailing_stats(out, clean, [(mean_col, "mean", window), (std_col, "std", window)], keys, order, ddof, layout)
    return out.drop(clean)


def horizon_features(
    df: DataFrame,
    signal: str = "x",
    cap: int = 240,
    ddof: int = 1,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    layout: str = "auto",
) -> DataFrame:
    """Means ``ma60..ma240`` and deviations ``ms60, ms120`` of ``signal``.

    Each statistic covers ``min(horizon, cap)`` non-null values, so a cap of
    60 makes all four means equal.  All six frames share one window operator.
    """
    stats = [(f"ma{h}", "mean", min(h, cap)) for h in MEAN_HORIZONS]
    stats += [(f"ms{h}", "std", min(h, cap)) for h in STD_HORIZONS]
    clean = "__signal"
    out = df.withColumn(clean, nan_to_null(F.col(signal).cast("double")))
    return trailing_stats(out, clean, stats, keys, order, ddof, layout).drop(clean)


def deviation_features(df: DataFrame, signal: str = "x") -> DataFrame:
    """``deviation_from_maN = signal - maN`` for the four mean horizons."""
    x = nan_to_null(F.col(signal).cast("double"))
    return df.withColumns({f"deviation_from_ma{h}": x - F.col(f"ma{h}") for h in MEAN_HORIZONS})


def trend_features(
    df: DataFrame,
    first: str = "zero",
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    layout: str = "auto",
) -> DataFrame:
    """Row-to-row change of the 60-row deviation and its ratio to the 240-row one.

    ``rate_of_change_60`` on a series' first row is 0 (``first="zero"``, as in
    training) or the deviation itself (``first="value"``, as live).  Nulls
    propagate.
    """
    if first not in ("zero", "value"):
        raise ValueError("first must be 'zero' or 'value'")
    dev60 = F.col("deviation_from_ma60")
    rows, w, keep = position_blocks(df, keys, order, halo=1, layout=layout)
    previous = F.lag(dev60, 1).over(w)
    opening = F.lit(0.0) if first == "zero" else dev60
    out = rows.withColumns(
        {
            "rate_of_change_60": F.when(F.lag(F.lit(1), 1).over(w).isNull(), opening).otherwise(dev60 - previous),
            "deviation_ratio_60_240": dev60 / (F.abs(F.col("deviation_from_ma240")) + F.lit(1e-8)),
        }
    )
    return drop_blocks(out.filter(keep))


def frequency_features(
    df: DataFrame,
    signal: str = "x",
    window: int = 20,
    nominal: float = 60.0,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    layout: str = "auto",
) -> DataFrame:
    """Deviation from nominal, rolling mean and sample std, and rate of change.

    Here a null occupies a frame slot but is ignored by the statistic, and every
    null left in the five outputs becomes 0 (the std of one value, the first
    row's change).
    """
    x = nan_to_null(F.col(signal).cast("double"))
    rows, w, keep = position_blocks(df, keys, order, halo=window - 1, layout=layout)
    frame = w.rowsBetween(-(window - 1), Window.currentRow)
    change = x - F.lag(x, 1).over(w)
    out = rows.withColumns(
        {
            "freq_deviation": x - F.lit(nominal),
            "freq_rolling_mean": F.avg(x).over(frame),
            "freq_rolling_std": F.stddev_samp(x).over(frame),
            "freq_rate_change": change,
            "freq_abs_rate_change": F.abs(change),
        }
    )
    names = ["freq_deviation", "freq_rolling_mean", "freq_rolling_std", "freq_rate_change", "freq_abs_rate_change"]
    return drop_blocks(out.filter(keep)).fillna(0.0, subset=names)


def sequence_windows(
    df: DataFrame,
    features: Sequence[str] = SEQUENCE_FEATURES,
    length: int = 240,
    keys: Sequence[str] = DEVICE_KEYS,
    order: Sequence[str] = READING_ORDER,
    name: str = "window",
    layout: str = "auto",
) -> DataFrame:
    """The last ``length`` feature vectors of each row's series, flattened.

    Oldest first, ``length * len(features)`` doubles, null until the series has
    ``length`` rows.
    """
    rows, w, keep = position_blocks(df, keys, order, halo=length - 1, layout=layout)
    frame = w.rowsBetween(-(length - 1), Window.currentRow)
    vec = F.array(*[F.col(f).cast("double") for f in features])
    out = rows.withColumn(
        name,
        F.when(F.count(F.lit(1)).over(frame) == F.lit(length), F.flatten(F.collect_list(vec).over(frame))),
    )
    return drop_blocks(out.filter(keep))


def control_band(df: DataFrame, mean: str, std: str, k: float = 1.0) -> DataFrame:
    """``upper, lower = mean +/- k * std``; null if either input is null or ``k <= 0``."""
    if k <= 0:
        none = F.lit(None).cast("double")
        return df.withColumns({"upper": none, "lower": none})
    m, s = F.col(mean), F.col(std)
    return df.withColumns({"upper": m + F.lit(k) * s, "lower": m - F.lit(k) * s})
