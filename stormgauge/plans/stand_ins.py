"""Dirty stand-ins of the merged and weather tables, and generated feeds sized like the real ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.text import strip
from stormgauge.operators import faults, synth
from stormgauge.session import run_dir
from stormgauge.sources.files import write_parquet
from stormgauge.sources.tables import WEATHER_COLUMNS, read_table


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merged_observations")


def inject_nulls(spark: SparkSession, data_dir: str, column: str = "humidity", p: float = 0.01, seed: int = 42) -> DataFrame:
    """The merged table with a random share of one column nulled."""
    return faults.inject_nulls(_merged(spark, data_dir), column, p, seed)


def inject_text(spark: SparkSession, data_dir: str, column: str = "vehicle_count", p: float = 0.01, seed: int = 42) -> DataFrame:
    """The merged table with one numeric column as text and a random share replaced by junk words."""
    return faults.inject_text(_merged(spark, data_dir), column, p, faults.DEFAULT_TEXT_TOKENS, seed)


def inject_outliers(spark: SparkSession, data_dir: str, column: str = "rain_mm", p: float = 0.02, low: float = 120.0, high: float = 200.0, seed: int = 42) -> DataFrame:
    """The merged table with a random share of one measure overwritten by extreme values."""
    return faults.inject_outliers(_merged(spark, data_dir), column, p, low, high, seed=seed)


def inject_outliers_exact(spark: SparkSession, data_dir: str, column: str = "rain_mm", p: float = 0.02, seed: int = 42) -> DataFrame:
    """The merged table with exactly ``round(p * n)`` values of one measure overwritten by extreme ones."""
    return faults.inject_outliers(_merged(spark, data_dir), column, p, seed=seed, exact=True)


def mix_date_formats(spark: SparkSession, data_dir: str, prob_invalid: float = 0.02, prob_null: float = 0.01, seed: int = 42) -> DataFrame:
    """The merged table with reading times written in mixed layouts, garbage and nulls."""
    return faults.mix_date_formats(_merged(spark, data_dir), "date_time", prob_invalid, prob_null, seed=seed)


def inject_duplicates(spark: SparkSession, data_dir: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    """The merged table plus exact copies of randomly drawn rows."""
    return faults.inject_duplicates(_merged(spark, data_dir), p, seed)


def shuffle_renumber(spark: SparkSession, data_dir: str, start: int = 5001, seed: int = 42) -> DataFrame:
    """The weather reports in random order with fresh consecutive report numbers."""
    weather = read_table(spark, data_dir, "weather_reports").select(*WEATHER_COLUMNS)
    return faults.shuffle_renumber(weather, "weather_id", start, seed)


def damage_weather(spark: SparkSession, data_dir: str, share: float = 0.02, seed: int = 42) -> DataFrame:
    """The weather reports with impossible values in a known number of rows per measure."""
    reports = read_table(spark, data_dir, "weather_reports").select(*WEATHER_COLUMNS)
    path = f"{run_dir(spark, 'damage')}/numbered.parquet"
    write_parquet(faults.numbered_copies(reports, "__copy"), path)
    return faults.damage_weather(spark.read.parquet(path), share, seed).drop("__copy")


def _cities(df: DataFrame) -> DataFrame:
    c = strip(F.col("city"))
    return df.select(c.alias("city")).where(c.isNotNull() & (c != "")).distinct()


def generate_traffic(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A generated dirty traffic feed with as many readings and the same cities as ``traffic_readings``."""
    raw = read_table(spark, data_dir, "traffic_readings")
    return synth.generate_traffic(spark, raw.count(), _cities(raw), seed)


def generate_weather(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A generated dirty weather table as large as ``weather_reports`` with the same cities."""
    raw = read_table(spark, data_dir, "weather_reports")
    return synth.generate_weather(spark, raw.count(), _cities(raw), seed)
