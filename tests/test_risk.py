"""Scenario thresholds, flags, rates and the bootstrap."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stormgauge.operators import risk
from stormgauge.sources.tables import GOLD_SCHEMA


def _gold(spark, rows):
    names = GOLD_SCHEMA.fieldNames()
    full = []
    for kw in rows:
        base = {c: None for c in names}
        base.update(kw)
        full.append(tuple(base[c] for c in names))
    return spark.createDataFrame(full, GOLD_SCHEMA)


def test_heavy_rain_threshold_is_interpolated_p90(spark):
    df = _gold(spark, [{"rain_mm": float(v), "traffic_id": v} for v in range(1, 12)])
    th = risk.scenario_thresholds(df)
    assert th["Heavy rain"] == 10.0
    flags = risk.scenario_flags(df, th).where("heavy_rain").collect()
    assert [r["traffic_id"] for r in flags] == [11]


def test_flags_are_never_null_and_severe_counts_as_congested(spark):
    df = _gold(spark, [{"avg_speed_kmh": 50.0, "congestion_level": " severe "}, {"avg_speed_kmh": None}])
    th = {s.threshold: 10.0 for s in risk.SCENARIOS}
    rows = risk.scenario_flags(df, th).collect()
    assert rows[0]["congested"] is True and rows[1]["congested"] is False
    for r in rows:
        assert all(r[c] is not None for c in risk.SCENARIO_FLAGS + risk.OUTCOMES)


def test_scenario_rows_one_copy_per_scenario(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/merged_observations.parquet")
    th = risk.scenario_thresholds(df)
    stacked = risk.scenario_rows(df, th)
    rates = {r["scenario"]: r["rows"] for r in risk.scenario_rates(df, th).collect()}
    per_label = {r["Scenario"]: r["count"] for r in stacked.groupBy("Scenario").count().collect()}
    for label, n in per_label.items():
        assert rates[label] == n


def test_bootstrap_matches_rates_and_is_repeatable(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/merged_observations.parquet")
    th = risk.scenario_thresholds(df)
    rates = {r["scenario"]: r for r in risk.scenario_rates(df, th).collect()}
    n = df.count()
    m = max(1, int(0.1 * n))
    boot = risk.bootstrap_risk(df, th, iterations=400, fraction=0.1, seed=7)
    summary = {r["scenario"]: r for r in risk.bootstrap_summary(boot).collect()}
    for label, s in summary.items():
        assert abs(s["mean_accident_prob"] - rates[label]["accident_prob"]) < 0.02
        assert abs(s["mean_congestion_prob"] - rates[label]["congestion_prob"]) < 0.02
        share = rates[label]["rows"] / n
        expected_kept = 400 * (1 - (1 - share) ** m)
        assert abs(s["iterations_kept"] - expected_kept) <= 0.03 * 400 + 1
        p = rates[label]["accident_prob"]
        k = share * m
        assert abs(s["std_accident_prob"] - math.sqrt(p * (1 - p) / k)) < 0.3 * math.sqrt(p * (1 - p) / k) + 1e-9
    assert summary["Congestion (low speed)"]["max_congestion_prob"] == 1.0
    assert summary["Congestion (low speed)"]["std_congestion_prob"] == 0.0
    again = risk.bootstrap_risk(df.repartition(3), th, iterations=400, fraction=0.1, seed=7)
    assert boot.exceptAll(again).count() == 0


def test_bootstrap_tiny_table_and_unmet_scenario(spark):
    df = _gold(spark, [{"rain_mm": float(v), "accident_count": 1.0, "avg_speed_kmh": 40.0} for v in range(5)])
    th = {s.threshold: None for s in risk.SCENARIOS}
    th["Heavy rain"] = -1.0
    boot = risk.bootstrap_risk(df, th, iterations=50, fraction=0.1, seed=1)
    assert {r["scenario"] for r in boot.select("scenario").distinct().collect()} == {"Heavy rain"}
    assert boot.count() == 50
    assert {r["accident_prob"] for r in boot.collect()} == {1.0}


def test_bootstrap_histogram_counts_add_up(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/merged_observations.parquet")
    th = risk.scenario_thresholds(df)
    boot = risk.bootstrap_risk(df, th, iterations=200, seed=3)
    hist = risk.bootstrap_histogram(boot)
    kept = {r["scenario"]: r["count"] for r in boot.groupBy("scenario").count().collect()}
    sums = {r["scenario"]: r["s"] for r in hist.groupBy("scenario").agg(F.sum("count").alias("s")).collect()}
    assert kept == sums
    low = hist.where(F.col("scenario") == "Congestion (low speed)").where("count > 0").collect()
    assert len(low) == 1 and low[0]["lower"] <= 1.0 <= low[0]["upper"]
