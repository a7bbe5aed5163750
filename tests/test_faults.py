"""Fault injection and generators: rates within binomial bounds, exact counts, repeatability."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stormgauge.functions.times import parse_timestamp
from stormgauge.operators import faults, synth
from stormgauge.operators.profiling import replicate


def _merged(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/merged_observations.parquet")


def _within(count, n, p):
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_inject_nulls_rate_and_repeatability(spark, mid_dir):
    df = _merged(spark, mid_dir)
    out = faults.inject_nulls(df, "humidity", 0.05, seed=3)
    n = df.where(F.col("humidity").isNotNull()).count()
    nulled = out.where(F.col("humidity").isNull()).count() - df.where(F.col("humidity").isNull()).count()
    assert _within(nulled, n, 0.05)
    again = faults.inject_nulls(df.repartition(5), "humidity", 0.05, seed=3)
    assert out.exceptAll(again).count() == 0 and out.count() == df.count()


def test_inject_text_tokens(spark, mid_dir):
    df = _merged(spark, mid_dir)
    out = faults.inject_text(df, "vehicle_count", 0.1, seed=5)
    assert dict(out.dtypes)["vehicle_count"] == "string"
    tokens = out.where(F.col("vehicle_count").isin(*faults.DEFAULT_TEXT_TOKENS))
    assert _within(tokens.count(), df.count(), 0.1)
    numbers = out.where(~F.col("vehicle_count").isin(*faults.DEFAULT_TEXT_TOKENS))
    assert numbers.where(F.col("vehicle_count").isNotNull() & F.col("vehicle_count").try_cast("double").isNull()).count() == 0


def test_inject_outliers_range(spark, mid_dir):
    df = _merged(spark, mid_dir)
    out = faults.inject_outliers(df, "rain_mm", 0.05, 120.0, 200.0, seed=9)
    moved = out.where((F.col("rain_mm") >= 120) & (F.col("rain_mm") < 200)).count() - df.where((F.col("rain_mm") >= 120) & (F.col("rain_mm") < 200)).count()
    assert _within(moved, df.count(), 0.05)


def test_mixed_dates_parse_back(spark, mid_dir):
    df = _merged(spark, mid_dir).select("traffic_id", "date_time")
    out = faults.mix_date_formats(df.withColumnRenamed("date_time", "orig").withColumn("date_time", F.col("orig")), seed=2)
    parsed = out.select("orig", "date_time", parse_timestamp(F.col("date_time")).alias("p"))
    good = parsed.where(F.col("date_time").isNotNull() & ~F.col("date_time").isin(*faults.DEFAULT_GARBAGE_TIMES))
    bad = good.where(~((F.col("p") == F.date_trunc("minute", "orig").cast("timestamp_ntz")) | (F.col("p") == F.date_trunc("hour", "orig").cast("timestamp_ntz"))))
    assert bad.count() == 0
    garbage = parsed.where(F.col("date_time").isin(*faults.DEFAULT_GARBAGE_TIMES))
    assert garbage.where(F.col("p").isNotNull()).count() == 0


def test_inject_duplicates_exact_size(spark, mid_dir):
    df = _merged(spark, mid_dir)
    n = df.count()
    out = faults.inject_duplicates(df, 0.02, seed=4)
    k = round(0.02 * n)
    assert out.count() == n + k
    extra = out.exceptAll(df)
    assert extra.count() == k
    assert extra.distinct().exceptAll(df.distinct()).count() == 0


def test_shuffle_renumber_consecutive(spark, mid_dir):
    w = spark.read.parquet(f"{mid_dir}/weather_reports.parquet")
    out = faults.shuffle_renumber(w, "weather_id", 5001, seed=8)
    n = w.count()
    stats = out.agg(F.min("weather_id"), F.max("weather_id"), F.countDistinct("weather_id")).first()
    assert tuple(stats) == (5001, 5000 + n, n)
    rest = [c for c in w.columns if c != "weather_id"]
    assert out.select(*rest).exceptAll(w.select(*rest)).count() == 0
    pairs = w.join(out.select(F.col("weather_id").alias("new"), *rest), rest, "inner").select("weather_id", "new")
    rho = pairs.stat.corr("weather_id", "new")
    assert abs(rho) < 4 / math.sqrt(n) + 0.02


def test_generators_shape_and_dirt(spark):
    traffic = synth.generate_traffic(spark, 4000, ["Ash", "Birch"], seed=1)
    assert traffic.count() >= 4000 and all(t == "string" for _, t in traffic.dtypes)
    parsed = traffic.select(parse_timestamp(F.col("date_time")).alias("p"))
    assert parsed.where(F.col("p").isNull()).count() > 0
    weather = synth.generate_weather(spark, 3000, ["Ash"], seed=1)
    ids = weather.agg(F.min("weather_id"), F.max("weather_id"), F.count("*")).first()
    assert ids[0] == 5001 and ids[1] == 5000 + ids[2]


def test_exactly_k_rows_are_picked(spark):
    """Also where one row makes up a third of the table, and whatever the split."""
    rows = [(i, float(i % 7)) for i in range(2000)] + [(-1, 0.5)] * 1000
    df = spark.createDataFrame(rows, "id bigint, v double")
    for k in (0, 1, 700, 2999, 3000, 5000):
        picked = faults.pick_rows(df.repartition(3), k, seed=k)
        assert picked.count() == 3000 and picked.where("picked").count() == min(k, 3000)
        assert picked.exceptAll(faults.pick_rows(df.coalesce(1), k, seed=k)).count() == 0


def test_exact_outliers(spark, mid_dir):
    df = _merged(spark, mid_dir)
    out = faults.inject_outliers(df, "rain_mm", 0.03, 1000.0, 2000.0, seed=9, exact=True)
    assert out.where("rain_mm >= 1000").count() == round(0.03 * df.count()) and out.count() == df.count()
    assert out.drop("rain_mm").exceptAll(df.drop("rain_mm")).count() == 0


def test_equal_rows_are_numbered_in_many_tasks(spark, monkeypatch):
    """A table that is one third one row: its repeats leave the task that counted them in pieces."""
    df = spark.range(0, 90_000).select(F.greatest("id", F.lit(30_000)).alias("v"))
    numbered = faults.numbered_copies(df, "copy")
    assert numbered.where("v = 30000").agg(F.count("*"), F.min("copy"), F.max("copy"), F.count_distinct("copy")).first() == (30_001, 0, 30_000, 30_001)
    monkeypatch.setattr(faults, "replicate", lambda d, t, number: replicate(d, t, 1000, number))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = faults.numbered_copies(df, "copy").where("v = 30000").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spread) > 1 and max(r["count"] for r in spread) < 20_000
    index = faults.consecutive_index(df, seed=1)
    assert index.agg(F.min("row_index"), F.max("row_index"), F.count_distinct("row_index")).first() == (0, 89_999, 90_000)
    assert index.exceptAll(faults.consecutive_index(df.repartition(5), seed=1)).count() == 0
