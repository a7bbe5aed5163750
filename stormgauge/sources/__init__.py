"""Readers and writers for the raw feeds, the silver and gold tables and ad hoc files."""

from stormgauge.sources.tables import (
    GOLD_COLUMNS,
    TRAFFIC_COLUMNS,
    TRAFFIC_SCHEMA,
    WEATHER_COLUMNS,
    WEATHER_SCHEMA,
    read_table,
)
from stormgauge.sources.files import (
    read_csv,
    read_parquet,
    require_columns,
    strip_headers,
    write_csv,
    write_parquet,
)

__all__ = [
    "GOLD_COLUMNS",
    "TRAFFIC_COLUMNS",
    "TRAFFIC_SCHEMA",
    "WEATHER_COLUMNS",
    "WEATHER_SCHEMA",
    "read_csv",
    "read_parquet",
    "read_table",
    "require_columns",
    "strip_headers",
    "write_csv",
    "write_parquet",
]
