"""Export jobs: the raw traffic feed as header CSV, read back losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgauge.session import run_dir
from stormgauge.sources.files import read_csv, write_csv
from stormgauge.sources.tables import TRAFFIC_COLUMNS, TRAFFIC_SCHEMA, read_table


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``traffic_readings`` as header CSV and read it back with the all-text schema."""
    path = run_dir(spark, "traffic-csv") + "/traffic.csv"
    write_csv(read_table(spark, data_dir, "traffic_readings").select(*TRAFFIC_COLUMNS), path)
    return read_csv(spark, path, TRAFFIC_SCHEMA)
