"""Attach cleaned weather to each traffic reading as it arrives on the stream.

The weather side is a static silver table, written once and then joined to
every micro-batch on trimmed city and merge hour (a stream-static inner
join).  Readings count as in the hourly totals stream: a time in the chosen
year, a non-empty city, exact copies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.times import round_to_hour
from stormgauge.operators import cleaning
from stormgauge.session import run_dir
from stormgauge.sources.files import write_parquet
from stormgauge.sources.tables import WEATHER_COLUMNS
from stormgauge.streaming.common import counted_readings, run_available, state_on_disk

OUTPUT_COLUMNS = [
    "traffic_id",
    "date_time",
    "city",
    "weather_id",
    "temperature_c",
    "rain_mm",
    "wind_speed_kmh",
    "visibility_m",
    "weather_condition",
]


def enrich(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Pair counted readings with silver weather reports of the same city and merge hour."""
    t = readings.select(
        F.col("traffic_id"), F.col("ts").alias("date_time"), F.col("city_key").alias("city"), round_to_hour(F.col("ts")).alias("merge_key")
    )
    w = weather.select(
        "weather_id", F.col("city").alias("w_city"), round_to_hour(F.col("date_time")).alias("w_key"),
        "temperature_c", "rain_mm", "wind_speed_kmh", "visibility_m", "weather_condition",
    )
    joined = t.join(w, (t["city"] == w["w_city"]) & (t["merge_key"] == w["w_key"]), "inner")
    return joined.select(*OUTPUT_COLUMNS)


def start_weather_enrich(
    spark: SparkSession,
    source: str,
    weather_silver: str,
    output: str,
    checkpoint: str,
    control: str,
    year: int = 2025,
    lateness: str = "7 days",
    available_now: bool = True,
):
    """Start the stream appending enriched readings to Parquet at ``output``."""
    weather = spark.read.parquet(weather_silver)
    pairs = enrich(counted_readings(spark, source, control, year, lateness), weather)
    writer = pairs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start(output)


def stream_weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of ``traffic_readings`` enriched on the stream with cleaned ``weather_reports``."""
    work = run_dir(spark, "stream-enrich")
    base = data_dir.rstrip("/")
    raw_weather = spark.read.parquet(f"{base}/weather_reports.parquet").select(*WEATHER_COLUMNS)
    silver, _ = cleaning.clean_weather_frame(raw_weather)
    write_parquet(silver, f"{work}/weather_silver.parquet")
    run_available(
        start_weather_enrich(
            spark, f"{base}/traffic_readings.parquet", f"{work}/weather_silver.parquet", f"{work}/pairs", f"{work}/checkpoint", f"{work}/control"
        )
    )
    return spark.read.parquet(f"{work}/pairs").select(*OUTPUT_COLUMNS)
