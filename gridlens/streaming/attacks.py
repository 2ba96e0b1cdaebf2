"""Attacks on live telemetry: natural excursions, labelled anomalies and rolling statistics as readings arrive.

A device's state holds how many readings it has sent, where its current bump
began, and the last values of every attacked signal.  Draws depend only on the
seed, the device and the position, so the result is the same however the stream
is cut into micro-batches, and equals the batch operators over arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.functions.draws import draw
from gridlens.streaming.judge import trailing
from gridlens.streaming.runner import arrivals

MODES = ("step", "drift", "random", "both")
WINDOW = 60
BUMP_ROWS, BUMP_HZ = 300, 0.05
QUIET_ROWS = (10, 1000)
ATTACKED_SCHEMA = (
    "seq long, mode string, node_id string, excursion double, Hz_adjusted double, gt_anomaly int, anomaly_type string, "
    "anomaly_mag double, moving_avg double, moving_std double"
)
STATE_SCHEMA = "arrived long, bump long, start long, tails array<double>"


def bumps(node: str | None, first: int, n: int, bump: int, start: int, seed: int = 0) -> tuple[np.ndarray, int, int]:
    """The excursion at ``n`` positions from ``first`` on, and the bump that is under way or next with its start.

    A bump is followed by a drawn number of quiet readings.
    """
    half, values = BUMP_ROWS / 2, np.zeros(n)
    width = half / math.sqrt(2 * math.log(100.0))
    while start < first + n:
        at = np.arange(max(start, first), min(start + BUMP_ROWS, first + n))
        values[at - first] = BUMP_HZ * np.exp(-((at - start - half) ** 2) / (2 * width * width))
        if start + BUMP_ROWS > first + n:
            break
        low, high = QUIET_ROWS
        start += BUMP_ROWS + math.floor(draw(seed, "gap", node, bump) * (high - low + 1)) + low
        bump += 1
    return values, bump, start


def anomalies(mode: str, node: str | None, at: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each position is attacked, by how much, and the kind of attack."""
    if mode == "step":
        hit = (at >= 200) & (at < 280)
        return hit, np.where(hit, 0.08, 0.0), np.where(hit, "step", "none")
    if mode == "drift":
        hit = (at >= 200) & (at < 500)
        return hit, np.where(hit, 0.12 * (at - 200) / 299, 0.0), np.where(hit, "drift", "none")
    spikes = np.fromiter((draw(seed, "random", node, i) < 0.01 for i in at.tolist()), bool, len(at))
    pulse = at % 300 < 20 if mode == "both" else np.zeros(len(at), bool)
    kinds = np.where(pulse, "pulse", np.where(spikes, "random", "none"))
    return spikes | pulse, np.where(pulse, 0.08, 0.0) + np.where(spikes, 0.05, 0.0), kinds


def attack_device(rows: pd.DataFrame, node: str | None, arrived: int, bump: int, start: int, tails: np.ndarray,
                  modes: Sequence[str] = MODES, seed: int = 0) -> tuple[pd.DataFrame, tuple]:
    """A device's new rows, once for every mode, and its new state.  ``tails`` has one row of last values per mode."""
    rows = rows.sort_values("seq", kind="stable").reset_index(drop=True)
    at = arrived + np.arange(len(rows))
    excursion, bump, start = bumps(node, arrived, len(rows), bump, start, seed)
    natural = rows["frequency_hz"].to_numpy("float64") + excursion
    valid = ~np.isnan(natural)
    # A null reading takes no slot and keeps the statistics of the reading before it.
    last = tails.shape[1] + np.cumsum(valid) - 1
    parts, kept = [], []
    for mode, tail in zip(modes, tails):
        hit, size, kinds = anomalies(mode, node, at, seed)
        signal = natural + size
        values = np.concatenate((tail, signal[valid]))
        mean, std = (np.append(stat, 0.0)[last] for stat in trailing(values, WINDOW))
        parts.append(rows[["seq"]].assign(mode=mode, node_id=node, excursion=excursion, Hz_adjusted=signal, gt_anomaly=hit.astype("int32"),
                                          anomaly_type=kinds, anomaly_mag=size, moving_avg=mean, moving_std=std))
        kept.append(values[-WINDOW:])
    return pd.concat(parts, ignore_index=True), (int(arrived + len(rows)), bump, start, np.concatenate(kept).tolist())


def attack_stream(readings: DataFrame, modes: Sequence[str] = MODES, seed: int = 0) -> DataFrame:
    """Every reading of a stream once per attack mode, with its excursion, label and rolling statistics."""

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived, bump, start, tails = state.get if state.exists else (0, 0, 0, [])
        for rows in arrivals(chunks):
            last = np.array(tails, float).reshape(len(modes), -1)
            result, (arrived, bump, start, tails) = attack_device(rows, key[0], arrived, bump, start, last, modes, seed)
            yield result
        state.update((arrived, bump, start, tails))

    return readings.select("seq", "node_id", "frequency_hz").groupBy("node_id").applyInPandasWithState(
        update, ATTACKED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
