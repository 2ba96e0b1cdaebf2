"""Attacks on live telemetry equal the batch operators over arrival order, across micro-batches and a restart."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from gridlens.functions.draws import draw, uniform
from gridlens.operators import features as feat
from gridlens.operators import inject
from gridlens.operators.series import with_position
from gridlens.sources.tables import read_table
from gridlens.streaming import attacks


def test_plain_draws_equal_column_draws(spark):
    rows = spark.createDataFrame([("n", 1), ("é", 20), (None, 3)], "k string, i long")
    for r in rows.withColumn("u", uniform(7, "tag", "k", "i")).collect():
        assert draw(7, "tag", r.k, r.i) == r.u


def test_a_device_is_attacked_alike_however_its_rows_are_cut():
    # Readings made up for the test.
    random_ = random.Random(1)
    rows = pd.DataFrame({"seq": range(5000), "frequency_hz": [float("nan") if random_.random() < 0.1 else random_.gauss(60, 0.01) for _ in range(5000)]})
    whole, _ = attacks.attack_device(rows, "n", 0, 0, 0, np.zeros((4, 0)))
    for _ in range(4):
        cuts = sorted({0, 5000, *(random_.randrange(5000) for _ in range(random_.randrange(40)))})
        state, parts = (0, 0, 0, []), []
        for a, b in zip(cuts, cuts[1:]):
            part, state = attacks.attack_device(rows[a:b], "n", *state[:3], np.array(state[3], float).reshape(4, -1))
            parts.append(part)
        found = pd.concat(parts).sort_values(["mode", "seq"], ignore_index=True)
        pd.testing.assert_frame_equal(found, whole.sort_values(["mode", "seq"], ignore_index=True), check_exact=True)


@pytest.fixture(scope="module")
def batch(spark, sf0001):
    """The batch operators over arrival order, one table per mode."""
    order = ("seq",)
    rows = with_position(feat.signal_column(read_table(spark, sf0001, "telemetry_readings")), order=order)
    rows = inject.add_excursions(rows, out="x")
    parts = {
        "step": inject.inject_step(rows), "drift": inject.inject_drift(rows), "random": inject.inject_random(rows, prob=0.01),
        "both": inject.inject_random(inject.inject_pulse(rows), prob=0.01),
    }
    return {mode: feat.moving_stats(df, "Hz_adjusted", order=order).toPandas().sort_values("seq", ignore_index=True) for mode, df in parts.items()}
