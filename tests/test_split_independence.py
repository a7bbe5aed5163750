"""Results that must not depend on how a table is split or where the job is started."""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from stormgauge.operators import cleaning, faults, profiling
from stormgauge.plans import gold, risk, weather


def _rows(df):
    return sorted(map(str, df.collect()))


def test_copies_and_shuffled_numbers_ignore_the_split(spark, small_dir):
    reports = spark.read.parquet(f"{small_dir}/weather_reports.parquet").limit(300).union(
        spark.read.parquet(f"{small_dir}/weather_reports.parquet").limit(40)
    )
    reports = spark.createDataFrame(reports.collect(), reports.schema)
    dealt = reports.repartition(7)
    assert _rows(faults.inject_duplicates(reports, 0.1)) == _rows(faults.inject_duplicates(dealt, 0.1))
    assert _rows(faults.shuffle_renumber(reports, "weather_id")) == _rows(faults.shuffle_renumber(dealt, "weather_id"))


def test_filled_times_keep_their_wall_clock_in_any_zone(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        df = spark.createDataFrame([(None,)], "t timestamp_ntz")
        filled = cleaning.fill_nulls(df, {"t": datetime(2025, 3, 1, 8, 0)}).select(F.col("t").cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert filled == "2025-03-01 08:00:00"


def test_digits_followed_by_a_line_end_are_not_digits_only(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "c string")
    assert profiling.digit_check(df).first()["digit_cells"] == 1


def test_join_skew_adds_up_to_the_join(spark, small_dir):
    skew = gold.hourly_join_skew(spark, small_dir)
    assert skew.agg(F.sum("joined_rows")).first()[0] == gold.raw_hourly_join(spark, small_dir).count() > 0


def test_city_rates_add_up_to_the_overall_rates(spark, small_dir):
    by_city = risk.scenario_rates_by_city(spark, small_dir).groupBy("scenario").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("accident_prob")).alias("accidents")
    )
    got = {r["scenario"]: (r["rows"], round(r["accidents"])) for r in by_city.collect()}
    want = {r["scenario"]: (r["rows"], round(r["rows"] * r["accident_prob"])) for r in risk.scenario_rates(spark, small_dir).collect()}
    assert got == want


def test_sampled_reports_are_distinct_rows(spark, small_dir):
    ids = [r["weather_id"] for r in weather.sample_rows(spark, small_dir).collect()]
    assert len(set(ids)) == 5
    assert ids != [r["weather_id"] for r in weather.sample_rows(spark, small_dir, seed=1).collect()]
