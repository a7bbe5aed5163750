"""Generated feeds have the distributions and defect rates they are made with."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from stormgauge.operators import synth

ROWS = 20_000


def _near(share: float, p: float, n: int = ROWS) -> bool:
    return abs(share - p) <= 5 * math.sqrt(p * (1 - p) / n) + 1e-3


@pytest.fixture(scope="module")
def traffic(spark):
    return synth.generate_traffic(spark, ROWS, ["Ash", "Birch", "Elm"], seed=3).toPandas()


@pytest.fixture(scope="module")
def weather(spark):
    return synth.generate_weather(spark, ROWS, ["Ash", "Birch"], seed=3).toPandas()


def test_traffic_measures(traffic):
    number = {c: pd.to_numeric(traffic[c], errors="coerce") for c in ("vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m")}
    vehicles = number["vehicle_count"]
    usual = vehicles[vehicles < 5000]
    assert abs(usual.mean() - 200) < 0.6 and abs(usual.var() - 200) < 12
    assert _near((vehicles >= 20000).mean(), 0.005 * 0.975)
    speed = number["avg_speed_kmh"]
    assert abs(speed[speed > 0].mean() - 45) < 0.5 and abs(speed[speed > 0].std() - 12) < 0.4 and _near((speed < 0).mean(), 0.004)
    accidents = number["accident_count"]
    assert abs(accidents[accidents < 50].mean() - 0.2) < 0.02 and _near((accidents >= 50).mean(), 0.002)
    visibility = number["visibility_m"]
    assert visibility[visibility < 50000].between(50, 10000).all() and abs(visibility[visibility < 50000].mean() - 5025) < 110


def test_traffic_defects(traffic):
    rates = {"date_time": 0.01, "city": 0.01, "area": 0.06, "vehicle_count": 0.02, "avg_speed_kmh": 0.01, "accident_count": 0.01, "road_condition": 0.015, "visibility_m": 0.005}
    for column, p in rates.items():
        assert _near(traffic[column].isna().mean(), p), column
    assert _near((traffic["vehicle_count"] == "many").mean(), 0.0025) and _near(traffic["traffic_id"].str.endswith(".0").mean(), 0.14)
    assert _near(traffic.duplicated().sum() / ROWS, 0.01) and abs(traffic["city"].value_counts(normalize=True) - 1 / 3).max() < 0.02
    layouts = traffic["date_time"].str.contains("T.*Z", regex=True).mean(), traffic["date_time"].str.contains("[AP]M", regex=True).mean()
    assert all(abs(share - 0.97 / 0.99 / 3) < 0.02 for share in layouts)


def test_weather_measures(weather):
    for season, (mean, sd) in synth.SEASON_TEMPERATURE.items():
        t = weather.loc[weather["season"] == season, "temperature_c"].dropna()
        t = t[~t.isin([-30, -25, 55, 60])]
        assert abs(t.mean() - mean) < 0.4 and abs(t.std() - sd) < 0.3, season
    rain, wind, humidity = (weather[c].dropna() for c in ("rain_mm", "wind_speed_kmh", "humidity"))
    assert _near((rain >= 120).mean(), 0.02) and abs(rain[rain <= 50].mean() - 5) < 0.25
    assert _near((wind >= 200).mean(), 0.02) and abs(wind[wind <= 80].mean() - 20) < 0.6
    assert _near(humidity.isin([-10, 0, 120, 150]).mean(), 0.02) and humidity[humidity.between(1, 100)].between(30, 94).all()
    conditions = weather["weather_condition"].value_counts(normalize=True)
    assert all(abs(conditions[name] - p) < 0.02 for name, p in synth.WEATHER_CONDITIONS)


def test_weather_defects(weather):
    for column in ("date_time", "city", "season", "temperature_c", "humidity", "rain_mm", "weather_condition", "air_pressure_hpa"):
        assert _near(weather[column].isna().mean(), 0.03), column
    assert sorted(weather["weather_id"]) == list(range(5001, 5001 + len(weather)))
    assert _near(len(weather) / ROWS - 1, 0.02)
