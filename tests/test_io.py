"""Sources and sinks: vendor CSV exports, stamped tables and message encoding round trips."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime

from gridlens.sources.exports import normalize_export, read_export_csv
from gridlens.sources.sinks import write_table


def test_export_csv_to_clean_telemetry(spark, scratch):
    path = os.path.join(scratch, "export_20240222.csv")
    with open(path, "w") as f:
        f.write(" Time ,W,PhVphA,TmsHz\n")
        f.write("2024-02-22 13:33:33-06:00,4500,238.5,59.99\n")
        f.write("2024-02-22 13:33:34-06:00,oops,239.1,60.01\n")
        f.write(" Time ,W,PhVphA,TmsHz\n")
        f.write("2024-02-22 18:00:00-06:00,0,,0\n")
    raw = read_export_csv(spark, path)
    out = normalize_export(raw).orderBy("timestamp").collect()
    assert [(r.timestamp, r.power_kw, r.voltage) for r in out] == [
        (datetime(2024, 2, 22, 19, 33, 33), 4.5, 238.5), (datetime(2024, 2, 23, 0, 0, 0), 0.0, None)]


def test_stamped_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "id long, s string, v double")
    target = write_table(df, os.path.join(scratch, "scores"), fmt="csv", stamp=True)
    assert re.search(r"scores_\d{8}T\d{6}Z$", target)
    back = spark.read.schema(df.schema).option("header", "true").csv(target)
    assert sorted(back.collect()) == sorted(df.collect())
