"""Nearest reports, lagged correlations, odds and exact damage against brute-force versions on invented rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormgauge.operators.faults import IMPOSSIBLE_WEATHER
from stormgauge.operators.joins import nearest_reports
from stormgauge.operators.lags import lagged_correlations
from stormgauge.operators.odds import odds_ratios
from stormgauge.operators.risk import adjusted_ratios, scenario_thresholds
from stormgauge.plans.stand_ins import damage_weather

START = dt.datetime(2025, 3, 1, 22)


def some_times(rng: random.Random, count: int, minutes: int) -> list[dt.datetime]:
    return [START + dt.timedelta(minutes=rng.randrange(0, minutes, 5)) for _ in range(count)]


def test_nearest_reports_against_all_pairs(spark):
    rng = random.Random(5)
    readings = [(k, t, rng.choice(["a", "b", "A ", None])) for k, t in enumerate(some_times(rng, 300, 2400))]
    readings += [(None, None, "a"), (7, START, "a"), (7, START, "a")]
    reports = [(rng.choice([None, *range(30)]), t, rng.choice(["a", "b", None]), float(k)) for k, t in enumerate(some_times(rng, 60, 2400))]
    want = Counter()
    for number, at, city in readings:
        near = [
            (abs(t - at), t, w is None, w or 0, rain)
            for w, t, c, rain in reports
            if at is not None and c is not None and c == city and abs(t - at) <= dt.timedelta(hours=1)
        ]
        gap, _, unnumbered, w, rain = min(near) if near else (None,) * 5
        want[number, at, city, None if unnumbered else w, rain, None if gap is None else gap.total_seconds() / 60] += 1
    left = spark.createDataFrame(readings, "traffic_id long, date_time timestamp_ntz, city string")
    right = spark.createDataFrame(reports, "weather_id long, date_time timestamp_ntz, city string, rain_mm double")
    assert Counter(map(tuple, nearest_reports(left, right, ["weather_id", "rain_mm"]).collect())) == want
    assert nearest_reports(left, right.limit(0), ["weather_id", "rain_mm"]).where("gap_minutes is null").count() == len(readings)


def test_lagged_correlations_against_all_pairs(spark):
    rng = random.Random(6)
    hours = [START + dt.timedelta(hours=rng.randrange(40)) for _ in range(160)]
    rain = [(rng.choice(["a", "b", None]), t, rng.random(), 1.0) for t in hours[:80]]
    speed = [(rng.choice(["a", "b"]), t, rng.choice([None, rng.random()])) for t in hours[80:]]

    def means(rows, at):
        held = defaultdict(list)
        for row in rows:
            if row[0] is not None and row[at] is not None:
                held[row[0], row[1]].append(row[at])
        return {k: sum(v) / len(v) for k, v in held.items()}

    x, y = means(rain, 2), means(speed, 2)
    found = lagged_correlations(
        spark.createDataFrame(rain, "city string, date_time timestamp_ntz, rain double, still double"),
        spark.createDataFrame(speed, "city string, date_time timestamp_ntz, speed double"),
        ["rain", "still"],
        ["speed"],
    )
    got = {(r.cause, r.lag_hours): r for r in found.collect()}
    assert len(got) == 14
    for lag in range(7):
        pairs = [(v, y[c, t + dt.timedelta(hours=lag)]) for (c, t), v in x.items() if (c, t + dt.timedelta(hours=lag)) in y]
        assert got["rain", lag].pairs == got["still", lag].pairs == len(pairs)
        assert math.isclose(got["rain", lag].r, np.corrcoef(np.array(pairs).T)[0, 1], abs_tol=1e-9)
        assert got["still", lag].r is None


def test_odds_against_newton_steps(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(3, (0.5, 20.0), (3000, 2))
    hit = rng.random(3000) < 1 / (1 + np.exp(2 - 1.5 * (x[:, 0] - 3) + 0.02 * x[:, 1]))
    inputs = np.column_stack((np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0)))
    slopes = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ slopes))
        slopes += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs, inputs.T @ (hit - p))
    rows = [(float(a), float(b), 4.0, bool(h)) for (a, b), h in zip(x, hit, strict=True)]
    df = spark.createDataFrame(rows, "a double, b double, same double, hit boolean")
    got = {r.measure: r for r in odds_ratios(df, ["a", "b", "same"], F.col("hit")).collect()}
    assert np.allclose([got["a"].odds_ratio, got["b"].odds_ratio], np.exp(slopes[1:]), rtol=1e-4)
    assert math.isclose(got["b"].std, x[:, 1].std(), rel_tol=1e-9)
    assert (got["same"].std, got["same"].odds_ratio) == (0.0, None)
    scaled = {r.measure: r.odds_ratio for r in odds_ratios(df.withColumn("a", F.col("a") * 1000), ["a", "b"], F.col("hit")).collect()}
    assert math.isclose(scaled["a"], got["a"].odds_ratio, rel_tol=1e-4)
    assert [r.odds_ratio for r in odds_ratios(df.limit(0), ["a"], F.col("hit")).collect()] == [None]


def test_ratios_agree_in_a_single_group(spark, small_dir):
    merged = spark.read.parquet(f"{small_dir}/merged_observations.parquet").withColumns({"city": F.lit("a"), "hour": F.lit(1)})
    rows = adjusted_ratios(merged, scenario_thresholds(merged)).collect()
    assert len(rows) == 14
    assert all(r.crude_ratio == pytest.approx(r.adjusted_ratio) for r in rows)
    none = merged.limit(0)
    assert {(r.compared_groups, r.adjusted_ratio) for r in adjusted_ratios(none, scenario_thresholds(none)).collect()} == {(0, None)}


def test_damage_has_an_exact_size(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/weather_reports.parquet")
    after = damage_weather(spark, small_dir, share=0.3)
    assert after.columns == before.columns
    n, k = before.count(), math.floor(0.3 * before.count())
    both = after.alias("x").join(before.alias("y"), "weather_id")
    assert both.count() == n
    changed = both.agg(*(F.count_if(~F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}"))).alias(c) for c in before.columns if c != "weather_id")).first().asDict()
    for column in IMPOSSIBLE_WEATHER:
        wanted = k // 2 if column == "temperature_c" else k
        # A few of the drawn rows may have held the same value before.
        assert 0.9 * wanted <= changed.pop(column) <= wanted
    assert not any(changed.values())
    assert after.exceptAll(damage_weather(spark, small_dir, share=0.3)).count() == 0
