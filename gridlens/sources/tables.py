"""Reading the analytics tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a data folder.
Reads are lazy; projections and filters applied later reach the Parquet scan
(column pruning and pushed filters), so jobs only read what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TELEMETRY = "telemetry_readings"
BROKER_MESSAGES = "broker_messages"
RUN_LOG = "run_log"
INVERTER_EXPORT = "inverter_export"
LABELLED_READINGS = "labelled_readings"
RUN_LOG_LINES = "run_log_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy DataFrame over table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
