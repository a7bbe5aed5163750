"""The streams give the batch answer, and a restart neither loses nor repeats output."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from stormgauge.functions.times import parse_timestamp
from stormgauge.operators import cleaning
from stormgauge.session import run_dir
from stormgauge.streaming import hourly_traffic, weather_enrich


def _rounded(df):
    return df.select(
        "city", "window_start", "readings", F.round("vehicles", 6).alias("v"), F.round("accidents", 6).alias("a"), F.round("mean_speed", 6).alias("s")
    )


def test_hourly_stream_equals_batch_and_survives_restart(spark, small_dir):
    source = f"{small_dir}/traffic_readings.parquet"
    work = run_dir(spark, "test-stream")
    streamed = hourly_traffic.replay_hourly_traffic(spark, source, work)
    batch = hourly_traffic.hourly_traffic_batch(spark.read.parquet(source))
    assert streamed.count() == batch.count()
    assert _rounded(streamed).exceptAll(_rounded(batch)).count() == 0
    # Running the finished query again from its checkpoint adds nothing.
    before = streamed.count()
    q = hourly_traffic.start_hourly_traffic(spark, source, f"{work}/hourly", f"{work}/checkpoint", f"{work}/control")
    q.awaitTermination()
    assert spark.read.parquet(f"{work}/hourly").count() == before


def test_hourly_stream_restarts_in_the_middle(spark, small_dir, tmp_path):
    """Half of the feed is read, then the query stops; a new one goes on from its checkpoint."""
    feed = pd.read_parquet(f"{small_dir}/traffic_readings.parquet")
    source, work = tmp_path / "feed", run_dir(spark, "test-restart")
    source.mkdir()
    half = len(feed) // 2
    feed[:half].to_parquet(source / "a.parquet")
    hourly_traffic.start_hourly_traffic(spark, str(source), f"{work}/hourly", f"{work}/checkpoint", f"{work}/control").awaitTermination()
    feed[half:].to_parquet(source / "b.parquet")
    streamed = hourly_traffic.replay_hourly_traffic(spark, str(source), work)
    batch = hourly_traffic.hourly_traffic_batch(spark.read.parquet(str(source)))
    assert streamed.count() == batch.count() > 0
    assert _rounded(streamed).exceptAll(_rounded(batch)).count() == 0


def test_files_in_any_order_lose_no_reading(spark, small_dir, tmp_path):
    """Files that arrive with the newest readings first give the same totals."""
    feed = pd.read_parquet(f"{small_dir}/traffic_readings.parquet")
    size = -(-len(feed) // 4)
    for k in range(4):
        path = tmp_path / f"{k}.parquet"
        feed[k * size : (k + 1) * size].to_parquet(path)
        os.utime(path, (1_700_000_000 - 60 * k,) * 2)
    streamed = hourly_traffic.replay_hourly_traffic(spark, str(tmp_path), run_dir(spark, "test-order"))
    batch = hourly_traffic.hourly_traffic_batch(spark.read.parquet(str(tmp_path)))
    assert streamed.count() == batch.count() > 0
    assert _rounded(streamed).exceptAll(_rounded(batch)).count() == 0


def test_enrich_stream_pairs(spark, small_dir):
    """Every reading meets the weather of its city and nearest hour, as joined in pandas."""
    pairs = weather_enrich.stream_weather_enrich(spark, small_dir).toPandas()
    raw = spark.read.parquet(f"{small_dir}/traffic_readings.parquet").distinct()
    readings = raw.select("traffic_id", F.trim("city").alias("city"), parse_timestamp(F.col("date_time")).alias("date_time")).toPandas()
    readings = readings[(readings["date_time"].dt.year == 2025) & readings["city"].fillna("").ne("")]
    silver, _ = cleaning.clean_weather_frame(spark.read.parquet(f"{small_dir}/weather_reports.parquet"))
    weather = silver.toPandas().rename(columns={"date_time": "weather_time"})
    readings["hour_key"], weather["hour_key"] = readings["date_time"].dt.round("h"), weather["weather_time"].dt.round("h")
    want = readings.merge(weather, on=["city", "hour_key"])
    columns = weather_enrich.OUTPUT_COLUMNS
    assert list(pairs.columns) == columns and len(pairs) == len(want) > 0
    order = ["city", "date_time", "weather_id", "traffic_id"]
    pd.testing.assert_frame_equal(*(f[columns].sort_values(order).reset_index(drop=True) for f in (pairs, want)), check_dtype=False)
