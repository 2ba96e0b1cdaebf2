"""Jobs over raw vendor export lines: conforming, normalizing, quality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import scratch_path
from gridlens.sources import exports
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import INVERTER_EXPORT, read_table


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export lines table."""
    return read_table(spark, data_dir, INVERTER_EXPORT)


def conform_export_columns(spark: SparkSession, data_dir: str, config: Mapping[str, str] = exports.DEFAULT_MAP) -> DataFrame:
    """Export lines with the four fields resolved, still as text."""
    return exports.conform_columns(raw_export(spark, data_dir), config)


def normalized_export(spark: SparkSession, data_dir: str, config: Mapping[str, str] = exports.DEFAULT_MAP) -> DataFrame:
    """Clean UTC telemetry from the export lines (not written)."""
    return exports.normalize_export(raw_export(spark, data_dir), config)


def normalize_inverter_export(
    spark: SparkSession, data_dir: str, out_path: str | None = None, config: Mapping[str, str] = exports.DEFAULT_MAP
) -> DataFrame:
    """Normalize the export lines, write them as a CSV table with a header, and return it as read back."""
    df = normalized_export(spark, data_dir, config)
    target = write_table(df, out_path or scratch_path(spark, "normalized_export"), fmt="csv")
    return spark.read.schema(df.schema).option("header", "true").csv(target)


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, kept and dropped by reason per export file."""
    return exports.export_quality_report(raw_export(spark, data_dir))
