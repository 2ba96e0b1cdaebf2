"""Vendor inverter exports.

Exports name their columns differently per vendor and write power in watts
and local times with a zone.  Conforming resolves the four fields by a
configured name or an alias list; normalizing parses, converts and drops the
lines that cannot be used, keeping the file and line for identity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.coerce import nan_to_null, to_number, to_timestamp_iso

# Configured column names of the default export layout.
DEFAULT_MAP = {"timestamp": "time", "power_w": "W", "voltage": "PhVphA", "frequency_hz": "TmsHz"}
# Aliases tried in order after the configured name; names compare case-insensitively after trimming.
TIME_ALIASES = ("time", "timestamp", "datetime", "date_time", "datetimestamp", "datetimestampapha")
POWER_ALIASES = ("w", "watts", "activepower", "p", "power(w)", "real_power_w", "realpower")
VOLTAGE_ALIASES = ("phvpha", "voltage", "volts", "v", "vpha", "grid_voltage")
FREQUENCY_ALIASES = ("tmshz", "hz", "frequency", "gridhz", "freq", "grid_frequency")
# Values used when an export has no voltage or frequency column at all.
DEFAULT_VOLTAGE = 120.0
DEFAULT_FREQUENCY = 60.0
# Stamped on every normalized row.
DEFAULT_NODE = "inverter_1"
DEFAULT_TYPE = "solar"


def resolve_column(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """The first of ``candidates`` present in ``columns``, ignoring case and outer spaces."""
    by_key = {}
    for c in columns:
        by_key.setdefault(c.strip().lower(), c)
    for name in candidates:
        if name and name.strip().lower() in by_key:
            return by_key[name.strip().lower()]
    return None


def _candidates(config: Mapping[str, str], keys: Sequence[str], fallback: str, aliases: Sequence[str]) -> list[str]:
    preferred = next((config[k] for k in keys if config.get(k)), fallback)
    return [preferred, *aliases]


def conform_columns(
    raw: DataFrame,
    config: Mapping[str, str] = DEFAULT_MAP,
    identity: Sequence[str] = ("export_file", "line_no"),
) -> DataFrame:
    """Resolve time, power, voltage and frequency as text columns.

    Time and power are required; a missing one raises, naming it.  A missing
    voltage column gives ``'120.0'`` and a missing frequency column
    ``'60.0'`` on every row.
    """
    cols = [c for c in raw.columns if c not in identity]
    time_col = resolve_column(cols, _candidates(config, ("timestamp",), "", TIME_ALIASES))
    power_col = resolve_column(cols, _candidates(config, ("power_w", "power"), "W", POWER_ALIASES))
    if time_col is None:
        raise KeyError(f"required time column not found; tried {_candidates(config, ('timestamp',), '', TIME_ALIASES)}")
    if power_col is None:
        raise KeyError(f"required power column not found; tried {_candidates(config, ('power_w', 'power'), 'W', POWER_ALIASES)}")
    volt_col = resolve_column(cols, _candidates(config, ("voltage",), "PhVphA", VOLTAGE_ALIASES))
    freq_col = resolve_column(cols, _candidates(config, ("frequency_hz",), "TmsHz", FREQUENCY_ALIASES))

    def text(name: str | None, default: float) -> Column:
        return F.col(name).cast("string") if name else F.lit(str(default))

    keep = [c for c in identity if c in raw.columns]
    return raw.select(
        *keep,
        F.col(time_col).cast("string").alias("time_text"),
        F.col(power_col).cast("string").alias("power_text"),
        text(volt_col, DEFAULT_VOLTAGE).alias("voltage_text"),
        text(freq_col, DEFAULT_FREQUENCY).alias("frequency_text"),
    )


def parse_export_time(text: Column) -> Column:
    """Local time with a zone (``-06:00``, ``-0600`` or ``Z``) to UTC, cut to whole seconds; null without a zone."""
    return F.date_trunc("second", to_timestamp_iso(F.when(F.trim(text).rlike(r":\d.*(Z|[+-]\d{2}:?\d{2})$"), text)))


def _parsed(conformed: DataFrame) -> DataFrame:
    return conformed.withColumns(
        {
            "timestamp": parse_export_time(F.col("time_text")),
            "power_kw": to_number(F.col("power_text")) / F.lit(1000.0),
            "voltage": nan_to_null(to_number(F.col("voltage_text"))),
            "frequency_hz": nan_to_null(to_number(F.col("frequency_text"))),
        }
    )


def normalize_export(
    raw: DataFrame,
    config: Mapping[str, str] = DEFAULT_MAP,
    node_id: str = DEFAULT_NODE,
    device_type: str = DEFAULT_TYPE,
    identity: Sequence[str] = ("export_file", "line_no"),
) -> DataFrame:
    """Clean telemetry from raw export lines.

    Lines whose time or power does not parse are dropped (repeated header
    lines drop this way); an unparsable voltage or frequency stays null and
    never takes the default.
    """
    parsed = _parsed(conform_columns(raw, config, identity))
    keep = [c for c in identity if c in raw.columns]
    return parsed.filter(F.col("timestamp").isNotNull() & F.col("power_kw").isNotNull()).select(
        *keep,
        "timestamp",
        F.lit(node_id).alias("node_id"),
        F.lit(device_type).alias("type"),
        "power_kw",
        "voltage",
        "frequency_hz",
    )


def export_quality_report(raw: DataFrame, config: Mapping[str, str] = DEFAULT_MAP, file: str = "export_file") -> DataFrame:
    """Per export file: lines read, kept, and dropped by reason, plus nulls among kept lines."""
    parsed = _parsed(conform_columns(raw, config, (file, "line_no")))
    time_ok = F.col("timestamp").isNotNull()
    kept = time_ok & F.col("power_kw").isNotNull()
    return parsed.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept"),
        F.count_if(~time_ok).alias("bad_time"),
        F.count_if(time_ok & F.col("power_kw").isNull()).alias("bad_power"),
        F.count_if(kept & F.col("voltage").isNull()).alias("null_voltage"),
        F.count_if(kept & F.col("frequency_hz").isNull()).alias("null_frequency"),
    )


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw export CSV files as text columns, tagged with file path and a line order.

    All cells stay text; ``line_no`` orders lines within a file (taken at the
    scan, before any shuffle).
    """
    df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return df.select(
        F.col("_metadata.file_path").alias("export_file"),
        F.monotonically_increasing_id().alias("line_no"),
        *[F.col(f"`{c}`") for c in df.columns],
    )
