"""Plan checks: no Python in cleaning or joining, and scans read only the needed columns."""

from __future__ import annotations

from stormgauge.operators import cleaning
from stormgauge.plans import gold, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_join_stay_in_the_jvm(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/traffic_readings.parquet")
    typed = cleaning.type_traffic(raw)
    for df in [typed, gold.raw_hourly_join(spark, small_dir)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_scan_prunes_columns(spark, small_dir):
    plan = _plan(profiles.numeric_ranges(spark, small_dir))
    assert "ReadSchema: struct<vehicle_count:string,avg_speed_kmh:string,accident_count:string,visibility_m:string>" in plan
