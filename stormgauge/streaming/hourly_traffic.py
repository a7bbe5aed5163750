"""Hourly per-city traffic totals kept by a stream that tolerates late and resent readings.

A reading counts when its repaired time lies in the chosen year and its
trimmed city is not empty; exact copies count once.  Windows are one hour of
the unrounded time and are appended to a Parquet table once the watermark
(the newest time seen minus the allowed lateness) passes their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.numbers import to_number
from stormgauge.functions.text import strip
from stormgauge.functions.times import epoch_micros, parse_timestamp
from stormgauge.sources.tables import TRAFFIC_COLUMNS
from stormgauge.session import run_dir
from stormgauge.streaming.common import counted_readings, finish, lateness_days, marker_time, run_available, state_on_disk, wall_time

OUTPUT_COLUMNS = ["city", "window_start", "readings", "vehicles", "accidents", "mean_speed"]


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Per city and hour window: readings, summed vehicles and accidents, and mean non-negative speed."""
    speed = to_number(F.col("avg_speed_kmh"), non_negative=True)
    grouped = readings.groupBy(F.col("city_key").alias("city"), F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(to_number(F.col("vehicle_count"))).alias("vehicles"),
        F.sum(to_number(F.col("accident_count"))).alias("accidents"),
        F.avg(speed).alias("mean_speed"),
    )
    return grouped.select(
        "city",
        wall_time(F.col("w.start")).alias("window_start"),
        F.col("readings").cast("bigint"),
        F.coalesce(F.col("vehicles"), F.lit(0.0)).alias("vehicles"),
        F.coalesce(F.col("accidents"), F.lit(0.0)).alias("accidents"),
        "mean_speed",
    )


def start_hourly_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    control: str,
    year: int = 2025,
    lateness: str = "7 days",
    available_now: bool = True,
):
    """Start the stream: hourly totals appended to Parquet at ``output``."""
    totals = hourly_totals(counted_readings(spark, source, control, year, lateness))
    writer = totals.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start(output)


def replay_hourly_traffic(spark: SparkSession, source: str, work: str, year: int = 2025, lateness: str = "7 days") -> DataFrame:
    """Replay a finished feed through the stream to the end and return the appended totals."""
    output, checkpoint, control = f"{work}/hourly", f"{work}/checkpoint", f"{work}/control"
    run_available(start_hourly_traffic(spark, source, output, checkpoint, control, year, lateness))
    end = marker_time(year, lateness_days(lateness))
    # One end marker moves the watermark past every window; the query's
    # follow-up batch without data then emits them.
    finish(spark, control, end)
    run_available(start_hourly_traffic(spark, source, output, checkpoint, control, year, lateness))
    return spark.read.parquet(output).select(*OUTPUT_COLUMNS)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-city totals of ``traffic_readings`` computed by the stream."""
    work = run_dir(spark, "stream-hourly")
    return replay_hourly_traffic(spark, f"{data_dir.rstrip('/')}/traffic_readings.parquet", work)


def hourly_traffic_batch(readings: DataFrame, year: int = 2025) -> DataFrame:
    """The same totals computed in one batch, for checking the stream."""
    parsed = readings.select(*TRAFFIC_COLUMNS).dropDuplicates().select(
        "*", parse_timestamp(F.col("date_time")).alias("ts"), strip(F.col("city")).alias("city_key")
    )
    kept = parsed.where(F.col("ts").isNotNull() & (F.year("ts") == year) & F.col("city_key").isNotNull() & (F.col("city_key") != ""))
    return hourly_totals(kept.withColumn("event_time", F.timestamp_micros(epoch_micros(F.col("ts")))))
