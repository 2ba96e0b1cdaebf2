"""Report operators against brute-force pandas answers on small hand-built tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import train
from gridlens.operators.train import dataset_profile


def test_dataset_profile_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, 49.5 + rnd.random(), int(rnd.random() < 0.2)) for i in range(200)]
    df = spark.createDataFrame(rows, "sample_id long, hz_adj double, label int")
    r = dataset_profile(df).collect()[0]
    hz = [x[1] for x in rows]
    anomalous = sum(x[2] for x in rows)
    assert (r.rows, r.normal, r.anomalous) == (200, 200 - anomalous, anomalous)
    assert (r.hz_min, r.hz_max) == (min(hz), max(hz))
    assert math.isclose(r.anomalous_share, anomalous / 200)
    empty = dataset_profile(df.limit(0)).collect()[0]
    assert (empty.rows, empty.normal, empty.anomalous, empty.anomalous_share) == (0, 0, 0, 0.0)


def test_fitted_rows_are_bounded_and_classes_keep_their_weight(spark):
    rows = spark.range(20_000).selectExpr("cast(id % 20 = 0 as double) as label", "id * 0.5 as x", "if(id % 20 = 0, 10.0d, 0.5d) as weight")
    found = {r.label: r for r in train.bounded_rows(rows, class_rows=2_000).groupBy("label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    assert found[1.0].n == 1_000 and found[1.0].weight == 10_000  # the small class stays whole
    assert 1_800 < found[0.0].n < 2_200 and abs(found[0.0].weight - 9_500) < 950
