"""CSV round trip, header checks, the hourly join law and the gold build."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from stormgauge.plans import exports, gold
from stormgauge.session import run_dir
from stormgauge.sources.files import read_csv, require_columns, strip_headers, write_csv
from stormgauge.sources.tables import TRAFFIC_SCHEMA


def test_csv_round_trip_awkward_text(spark):
    # Made-up cell texts chosen to stress the CSV writer and reader.
    awkward = ["", " ", "\t", "a,b", 'say "hi"', "two\nlines", "Zellbrook Saint Marée", "Østerby", "x" * 5000, None]
    rows = [tuple([v] + [str(i)] * 9) for i, v in enumerate(awkward)]
    df = spark.createDataFrame(rows + rows[:2], TRAFFIC_SCHEMA)
    path = run_dir(spark, "test-csv") + "/t.csv"
    write_csv(df, path)
    back = read_csv(spark, path, TRAFFIC_SCHEMA)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_round_trip_of_feed(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/traffic_readings.parquet")
    back = exports.csv_round_trip(spark, mid_dir)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_headers_trimmed_and_required(spark):
    df = spark.createDataFrame([(1, "x")], "` date_time ` int, `city ` string")
    fixed = strip_headers(df)
    assert fixed.columns == ["date_time", "city"]
    require_columns(fixed, ["date_time", "city"])
    with pytest.raises(ValueError):
        require_columns(fixed.drop("city"), ["date_time", "city"])


def test_hourly_join_size_law(spark, mid_dir):
    joined = gold.raw_hourly_join(spark, mid_dir)
    t = joined.select("city", "merge_key").groupBy("city", "merge_key").count()
    assert joined.count() == t.agg(F.sum("count")).first()[0]
    traffic_keys = gold.raw_hourly_join(spark, mid_dir).select("traffic_id", "traffic_time", "city").count()
    assert traffic_keys >= joined.select("traffic_id", "traffic_time", "city").distinct().count()


def test_validation_reports_and_raises(spark, mid_dir):
    report = gold.validate_timestamps(spark, mid_dir)
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["traffic_readings"]["invalid"] > 0 and not rows["traffic_readings"]["passed"]
    with pytest.raises(ValueError, match="traffic_readings"):
        gold.require_valid_timestamps(report)


def test_build_gold_features_and_keys(spark, small_dir):
    g = gold.build_gold(spark, small_dir)
    assert g.count() > 0
    assert g.where(F.col("date_time").isNull() | F.col("weather_id").isNull()).count() == 0
    bad_rush = g.where(F.col("is_rush_hour") != F.when(F.col("hour").between(7, 9) | F.col("hour").between(16, 19), 1).otherwise(0))
    assert bad_rush.count() == 0
    assert g.where(F.col("is_weekend") != F.col("day_of_week").isin("Saturday", "Sunday")).count() == 0
