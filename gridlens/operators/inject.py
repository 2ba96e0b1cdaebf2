"""Labelled anomaly injection.

These turn a clean telemetry table into training or evaluation data by adding
known perturbations to the signal and recording ground truth.  Steps, drifts,
pulses and random spikes are pure functions of a row's series position
``idx`` (and, for random spikes, a deterministic draw), so they are single
projections with no shuffle.  Excursions and the attack mix need per-series
episode tables, which are joined back on ``(keys, idx)``.

Injected columns: ``Hz_adjusted`` (signal plus offset, null when the signal is
null), ``gt_anomaly`` (0/1), ``anomaly_type`` and ``anomaly_mag``; untouched
rows get the signal, 0, ``'none'`` and 0.0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.coerce import nan_to_null
from gridlens.functions.draws import uniform, uniform_int
from gridlens.operators.series import DEVICE_KEYS, join_groups, rank_by_draw

LABEL_COLUMNS = ("Hz_adjusted", "gt_anomaly", "anomaly_type", "anomaly_mag")


def _label(df: DataFrame, signal: str, hit: Column, mag: Column, kind: str) -> DataFrame:
    """Apply one injection to ``signal``, stacking on any earlier labels."""
    x = nan_to_null(F.col(signal).cast("double"))
    if "anomaly_mag" in df.columns:
        prev_mag = F.col("anomaly_mag")
        prev_gt = F.col("gt_anomaly")
        prev_type = F.col("anomaly_type")
    else:
        prev_mag, prev_gt, prev_type = F.lit(0.0), F.lit(0), F.lit("none")
    total = F.when(hit, prev_mag + mag).otherwise(prev_mag)
    return df.withColumns(
        {
            "anomaly_mag": total.cast("double"),
            "gt_anomaly": F.when(hit, F.lit(1)).otherwise(prev_gt).cast("int"),
            "anomaly_type": F.when(hit & (prev_gt != F.lit(1)), F.lit(kind)).otherwise(prev_type),
        }
    ).withColumn("Hz_adjusted", x + F.col("anomaly_mag"))


def inject_step(
    df: DataFrame, signal: str = "x", idx: str = "idx", start: int = 200, duration: int = 80, mag: float = 0.08
) -> DataFrame:
    """Add ``mag`` where ``start <= idx < start + duration``."""
    i = F.col(idx)
    hit = (i >= start) & (i < start + duration) if duration > 0 else F.lit(False)
    return _label(df, signal, hit, F.lit(float(mag)), "step")


def inject_drift(
    df: DataFrame, signal: str = "x", idx: str = "idx", start: int = 200, duration: int = 300, mag: float = 0.12
) -> DataFrame:
    """Add ``mag * (idx - start) / (duration - 1)`` over the range; ``mag`` if duration is 1.

    The first hit row is labelled although its offset is 0.
    """
    i = F.col(idx)
    hit = (i >= start) & (i < start + duration) if duration > 0 else F.lit(False)
    if duration == 1:
        offset = F.lit(float(mag))
    else:
        offset = F.lit(float(mag)) * (i - F.lit(start)).cast("double") / F.lit(float(max(duration - 1, 1)))
    return _label(df, signal, hit, offset, "drift")


def inject_pulse(
    df: DataFrame, signal: str = "x", idx: str = "idx", period: int = 300, duration: int = 20, mag: float = 0.08
) -> DataFrame:
    """Add ``mag`` where ``idx mod period < duration``; a series opens inside a pulse."""
    hit = (F.pmod(F.col(idx), F.lit(period)) < duration) if (period > 0 and duration > 0) else F.lit(False)
    return _label(df, signal, hit, F.lit(float(mag)), "pulse")


def inject_random(
    df: DataFrame,
    signal: str = "x",
    idx: str = "idx",
    prob: float = 0.0,
    mag: float = 0.05,
    seed: int = 0,
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Add ``mag`` to each row with probability ``prob``.

    The draw depends only on the seed, the series keys and ``idx``.  On top of
    an earlier injection the magnitudes add and the earlier type stays.
    """
    hit = (uniform(seed, "random", *keys, idx) < F.lit(float(prob))) if prob > 0 else F.lit(False)
    return _label(df, signal, hit, F.lit(float(mag)), "random")


def _series_lengths(df: DataFrame, keys: Sequence[str], idx: str) -> DataFrame:
    """One row per series with its row count (a partial aggregate per partition first)."""
    return df.groupBy(*keys).agg((F.max(idx) + 1).alias("__n"))


# Bump episodes per block when a series' episodes are generated and their starts summed.
EPISODE_BLOCK = 65_536


def excursion_offsets(
    df: DataFrame,
    idx: str = "idx",
    magnitude: float = 0.05,
    shape: str = "gaussian",
    period: int = 300,
    sigma: float | None = None,
    seed: int = 0,
    keys: Sequence[str] = DEVICE_KEYS,
    min_gap: int = 10,
    max_gap: int = 1000,
) -> DataFrame:
    """The ``(keys, idx, excursion)`` rows touched by recurring bumps.

    Bump ``j`` of a series lasts ``period`` rows; a quiet gap of ``min_gap`` to
    ``max_gap`` rows (drawn per bump) follows it, and the first bump starts at
    row 0.  Starts are a running sum of ``period + gap`` over the episode
    table, one row per bump, built in blocks of :data:`EPISODE_BLOCK`
    episodes so no row, array or task ever holds a whole long series.
    """
    if period <= 0:
        raise ValueError("period must be positive")
    if shape not in ("gaussian", "linear"):
        raise ValueError("shape must be 'gaussian' or 'linear'")
    sig = sigma if sigma else (period / 2) / math.sqrt(2 * math.log(100.0))
    lengths = _series_lengths(df, keys, idx)
    last_j = (F.col("__n") / F.lit(period + min_gap)).cast("long")
    blocks = lengths.select(
        *keys, "__n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last_j / F.lit(EPISODE_BLOCK)).cast("long"))).alias("__eb"),
    )
    # Spread the blocks of long series before each expands to its episodes.
    blocks = blocks.repartition(*keys, "__eb")
    first = F.col("__eb") * F.lit(EPISODE_BLOCK)
    episodes = blocks.select(
        *keys, "__n", "__eb",
        F.explode(F.sequence(first, F.least(first + F.lit(EPISODE_BLOCK - 1), last_j))).alias("__j"),
    )
    gap = uniform_int(seed, "gap", min_gap, max_gap, *keys, "__j")
    episodes = episodes.withColumn("__step", (F.lit(period) + gap).cast("long"))
    # Start of bump j = sum of the steps before it: block sums give each block's offset.
    sums = episodes.groupBy(*keys, "__eb").agg(F.sum("__step").alias("__bs"))
    before = Window.partitionBy(*keys).orderBy("__eb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "__eb", F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__boff"))
    within = Window.partitionBy(*keys, "__eb").orderBy("__j").rowsBetween(Window.unboundedPreceding, -1)
    episodes = join_groups(episodes, offsets, [*keys, "__eb"]).withColumn(
        "__start", (F.col("__boff") + F.coalesce(F.sum("__step").over(within), F.lit(0))).cast("long")
    )
    episodes = episodes.filter(F.col("__start") < F.col("__n"))
    t = F.explode(F.sequence(F.lit(0), F.lit(period - 1))).alias("__t")
    rows = episodes.select(*keys, "__start", "__n", t)
    rows = rows.withColumn(idx, F.col("__start") + F.col("__t")).filter(F.col(idx) < F.col("__n"))
    tt = F.col("__t").cast("double")
    if shape == "gaussian":
        value = F.lit(float(magnitude)) * F.exp(-F.pow(tt - F.lit(period / 2), 2) / F.lit(2 * sig * sig))
    else:
        value = tt * F.lit(float(magnitude))
    return rows.select(*keys, idx, value.alias("excursion"))


def add_excursions(
    df: DataFrame,
    signal: str = "x",
    idx: str = "idx",
    magnitude: float = 0.05,
    shape: str = "gaussian",
    period: int = 300,
    sigma: float | None = None,
    seed: int = 0,
    keys: Sequence[str] = DEVICE_KEYS,
    out: str | None = None,
) -> DataFrame:
    """Add unlabelled recurring bumps to ``signal`` (written to ``out``, default in place).

    The bump rows are joined back on ``(keys, idx)``; the join is a shuffle on
    both sides by a key that spreads even a single long series evenly.
    """
    offsets = excursion_offsets(df, idx, magnitude, shape, period, sigma, seed, keys)
    joined = join_groups(df, offsets, [*keys, idx], "left")
    x = nan_to_null(F.col(signal).cast("double"))
    return joined.withColumn(out or signal, x + F.coalesce(F.col("excursion"), F.lit(0.0))).drop("excursion")


# Attack kinds in order of precedence: where spans overlap, the later kind's
# label wins (as the last one applied), and all offsets add up.
ATTACK_KINDS = ("bias", "drift", "spike", "oscillation")
# Offsets of the single-row attacks, each drawn uniformly from its list.
BIAS_OFFSETS = (-0.3, -0.2, 0.2, 0.3)
SPIKE_OFFSETS = (-0.5, -0.4, 0.4, 0.5)
# Drift reaches +/-0.4 over 10 to 29 rows; oscillation alternates +/-0.2 over 5 to 14 rows.
DRIFT_AMOUNTS = (-0.4, 0.4)
DRIFT_LENGTHS = (10, 29)
OSCILLATION_STEP = 0.2
OSCILLATION_LENGTHS = (5, 14)


def _pick(values: Sequence[float], draw: Column) -> Column:
    arr = F.array(*[F.lit(float(v)) for v in values])
    return F.element_at(arr, (F.floor(draw * F.lit(len(values))) + F.lit(1)).cast("int"))


def inject_attack_mix(
    df: DataFrame,
    signal: str = "frequency_hz",
    idx: str = "idx",
    ratio: float = 0.15,
    seed: int = 0,
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Apply bias, drift, spike and oscillation attacks at drawn start rows.

    Per series of ``n`` rows, ``floor(n * ratio)`` distinct start rows are
    drawn; the first three kinds get a quarter each (rounded down) and
    oscillation the rest.  Spans stop at the end of the series, overlapping
    offsets add, and the last kind in :data:`ATTACK_KINDS` labels the row.
    ``signal`` is changed in place and ``label`` (0/1) and ``anomaly_type``
    (``'normal'`` when untouched) are added.  Note the ratio counts attack
    starts, not labelled rows.
    """
    draw = uniform(seed, "attack_start", *keys, idx)
    lengths = _series_lengths(df, keys, idx)
    candidates = (
        join_groups(df.select(*keys, idx).withColumn("__u", draw), lengths, keys)
        .withColumn("__k", F.floor(F.col("__n") * F.lit(float(ratio))).cast("long"))
    )
    ranked = rank_by_draw(candidates, keys, "__u", idx, name="__r", limit="__k")
    quarter = F.floor(F.col("__k") / 4)
    kind_no = (
        F.when(F.col("__r") < quarter, 0)
        .when(F.col("__r") < 2 * quarter, 1)
        .when(F.col("__r") < 3 * quarter, 2)
        .otherwise(3)
    )
    starts = ranked.withColumn("__kind", kind_no.cast("int"))
    span = (
        F.when(F.col("__kind") == 1, uniform_int(seed, "drift_len", *DRIFT_LENGTHS, *keys, idx))
        .when(F.col("__kind") == 3, uniform_int(seed, "osc_len", *OSCILLATION_LENGTHS, *keys, idx))
        .otherwise(F.lit(1))
    )
    starts = starts.withColumns(
        {
            "__len": span,
            "__bias": _pick(BIAS_OFFSETS, uniform(seed, "bias", *keys, idx)),
            "__spike": _pick(SPIKE_OFFSETS, uniform(seed, "spike", *keys, idx)),
            "__drift": _pick(DRIFT_AMOUNTS, uniform(seed, "drift_dir", *keys, idx)),
        }
    )
    i = F.col("__i")
    touched = starts.select(
        *keys,
        "__n",
        "__kind",
        "__len",
        "__bias",
        "__spike",
        "__drift",
        F.col(idx).alias("__start"),
        F.explode(F.sequence(F.lit(0), F.col("__len") - 1)).alias("__i"),
    ).withColumn(idx, F.col("__start") + i)
    touched = touched.filter(F.col(idx) < F.col("__n"))
    offset = (
        F.when(F.col("__kind") == 0, F.col("__bias"))
        .when(F.col("__kind") == 1, F.col("__drift") * i.cast("double") / F.col("__len").cast("double"))
        .when(F.col("__kind") == 2, F.col("__spike"))
        .otherwise(F.when(F.pmod(i, F.lit(2)) == 0, F.lit(OSCILLATION_STEP)).otherwise(F.lit(-OSCILLATION_STEP)))
    )
    per_row = touched.groupBy(*keys, idx).agg(
        F.sum(offset).alias("__offset"), F.max("__kind").alias("__kind")
    )
    kind_name = F.lit("normal")
    for number in reversed(range(len(ATTACK_KINDS))):
        kind_name = F.when(F.col("__kind") == number, F.lit(ATTACK_KINDS[number])).otherwise(kind_name)
    joined = join_groups(df, per_row, [*keys, idx], "left")
    x = F.col(signal).cast("double")
    return joined.withColumns(
        {
            signal: x + F.coalesce(F.col("__offset"), F.lit(0.0)),
            "label": F.when(F.col("__kind").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "anomaly_type": kind_name,
        }
    ).drop("__offset", "__kind")
