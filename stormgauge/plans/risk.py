"""Scenario risk jobs: thresholds, flags, stacked scenario rows, rates and the bootstrap study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgauge.operators import odds, risk
from stormgauge.plans.gold import build_gold
from stormgauge.session import run_dir
from stormgauge.sources.files import write_csv, write_parquet
from stormgauge.sources.tables import read_table


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merged_observations")


def scenario_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven exact tail thresholds over the whole merged table."""
    return risk.thresholds_frame(spark, risk.scenario_thresholds(_merged(spark, data_dir)))


def approx_scenario_thresholds(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """The seven thresholds from one-pass approximate quantiles (rank error at most n / accuracy)."""
    return risk.thresholds_frame(spark, risk.scenario_thresholds(_merged(spark, data_dir), approximate=True, accuracy=accuracy))


def scenario_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged row's scenario flags and accident and congestion outcomes."""
    df = _merged(spark, data_dir)
    return risk.scenario_flags(df, risk.scenario_thresholds(df))


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows stacked once per scenario met, labelled in ``Scenario``, also written as CSV."""
    df = _merged(spark, data_dir)
    rows = risk.scenario_rows(df, risk.scenario_thresholds(df))
    out = run_dir(spark, "scenario-rows") + "/scenario_rows.csv"
    write_csv(rows, out)
    return rows


def scenario_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident and congestion probability given each scenario, and over all rows."""
    df = _merged(spark, data_dir)
    return risk.scenario_rates(df, risk.scenario_thresholds(df))


def scenario_rates_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scenario rates of every city, under thresholds of the whole table."""
    df = _merged(spark, data_dir)
    return risk.scenario_rates_by(df, "city", risk.scenario_thresholds(df))


def adjusted_scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each extreme condition raises both risks once city and hour of day are held equal."""
    df = _merged(spark, data_dir)
    return risk.adjusted_ratios(df, risk.scenario_thresholds(df))


ODDS_MEASURES = ["temperature_c", "rain_mm", "humidity", "wind_speed_kmh", "air_pressure_hpa", "visibility_m_weather", "avg_speed_kmh", "vehicle_count"]


def accident_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather and traffic measures that raise the odds of an accident, all weighed together."""
    return odds.odds_ratios(_merged(spark, data_dir), ODDS_MEASURES, risk.accident_indicator())


def bootstrap_risk(spark: SparkSession, data_dir: str, iterations: int = 5000, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bootstrap accident and congestion rates per scenario and iteration."""
    df = _merged(spark, data_dir)
    return risk.bootstrap_risk(df, risk.scenario_thresholds(df), iterations, fraction, seed)


def bootstrap_summary(spark: SparkSession, data_dir: str, iterations: int = 5000, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Kept iterations, means, population deviations and the largest congestion rate per scenario."""
    return risk.bootstrap_summary(bootstrap_risk(spark, data_dir, iterations, fraction, seed))


def bootstrap_histogram(spark: SparkSession, data_dir: str, iterations: int = 5000, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Thirty-bin distribution of the bootstrap congestion rate per scenario."""
    return risk.bootstrap_histogram(bootstrap_risk(spark, data_dir, iterations, fraction, seed), 30)


def scenario_risk_study(spark: SparkSession, data_dir: str, iterations: int = 2000, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The full scenario study: stacked rows as CSV, bootstrap histograms, and the per-scenario summary."""
    df = _merged(spark, data_dir)
    thresholds = risk.scenario_thresholds(df)
    out = run_dir(spark, "risk-study")
    write_csv(risk.scenario_rows(df, thresholds), f"{out}/scenario_rows.csv")
    boot_path = f"{out}/bootstrap.parquet"
    write_parquet(risk.bootstrap_risk(df, thresholds, iterations, fraction, seed), boot_path)
    boot = spark.read.parquet(boot_path)
    write_csv(risk.bootstrap_histogram(boot, 30), f"{out}/congestion_histogram.csv")
    return risk.bootstrap_summary(boot)


def dashboard_risk(
    spark: SparkSession,
    data_dir: str,
    scenario: str = "Heavy rain",
    iterations: int = 2000,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap one chosen scenario and report its congestion-rate mean, maximum and spread."""
    if not 500 <= iterations <= 5000:
        raise ValueError("iterations must be between 500 and 5000")
    if not 0.05 <= fraction <= 0.5:
        raise ValueError("fraction must be between 0.05 and 0.5")
    df = _merged(spark, data_dir)
    thresholds = risk.scenario_thresholds(df)
    out = run_dir(spark, "dashboard-risk")
    boot_path = f"{out}/bootstrap.parquet"
    write_parquet(risk.bootstrap_risk(df, thresholds, iterations, fraction, seed, scenarios=[scenario]), boot_path)
    boot = spark.read.parquet(boot_path)
    write_csv(risk.bootstrap_histogram(boot, 30), f"{out}/congestion_histogram.csv")
    return risk.bootstrap_summary(boot)


def risk_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the raw tables, then each scenario's conditional accident and congestion rates."""
    gold = build_gold(spark, data_dir)
    return risk.scenario_rates(gold, risk.scenario_thresholds(gold), include_all=False)


# Reference SQL (DuckDB, tables as views under their names) for the scenario jobs.
SCENARIO_THRESHOLDS_SQL = """
SELECT 'Heavy rain' AS threshold_name, 'rain_mm' AS column_name, 0.9::DOUBLE AS q, quantile_cont(rain_mm, 0.9) AS value FROM merged_observations
UNION ALL SELECT 'Temperature low extreme', 'temperature_c', 0.1, quantile_cont(temperature_c, 0.1) FROM merged_observations
UNION ALL SELECT 'Temperature high extreme', 'temperature_c', 0.9, quantile_cont(temperature_c, 0.9) FROM merged_observations
UNION ALL SELECT 'Low visibility', 'visibility_m_weather', 0.1, quantile_cont(visibility_m_weather, 0.1) FROM merged_observations
UNION ALL SELECT 'High humidity', 'humidity', 0.9, quantile_cont(humidity, 0.9) FROM merged_observations
UNION ALL SELECT 'Strong winds', 'wind_speed_kmh', 0.9, quantile_cont(wind_speed_kmh, 0.9) FROM merged_observations
UNION ALL SELECT 'Congestion', 'avg_speed_kmh', 0.1, quantile_cont(avg_speed_kmh, 0.1) FROM merged_observations
"""

_FLAGS_CTE = """
WITH t AS (
  SELECT quantile_cont(rain_mm, 0.9) AS rain, quantile_cont(temperature_c, 0.1) AS cold, quantile_cont(temperature_c, 0.9) AS hot,
         quantile_cont(visibility_m_weather, 0.1) AS vis, quantile_cont(humidity, 0.9) AS hum,
         quantile_cont(wind_speed_kmh, 0.9) AS wind, quantile_cont(avg_speed_kmh, 0.1) AS slow
  FROM merged_observations),
f AS (
  SELECT m.*,
         coalesce(rain_mm > t.rain, false) AS heavy_rain,
         coalesce(visibility_m_weather < t.vis, false) AS low_visibility,
         coalesce(humidity > t.hum, false) AS high_humidity,
         coalesce(wind_speed_kmh > t.wind, false) AS strong_winds,
         coalesce(temperature_c < t.cold, false) AS cold_temperature,
         coalesce(temperature_c > t.hot, false) AS hot_temperature,
         coalesce(avg_speed_kmh < t.slow, false) AS low_speed,
         coalesce(accident_count > 0, false) AS accident,
         coalesce(avg_speed_kmh < t.slow, false)
           OR coalesce(upper(left(trim(congestion_level), 1)) || lower(substr(trim(congestion_level), 2)) IN ('High', 'Severe'), false) AS congested
  FROM merged_observations m, t)
"""

SCENARIO_FLAGS_SQL = _FLAGS_CTE + """
SELECT traffic_id, weather_id, heavy_rain, low_visibility, high_humidity, strong_winds, cold_temperature,
       hot_temperature, low_speed, accident, congested FROM f
"""

_LABELS = [
    ("heavy_rain", "Heavy rain"),
    ("low_visibility", "Low visibility"),
    ("high_humidity", "High humidity"),
    ("strong_winds", "Strong winds"),
    ("cold_temperature", "Cold temperature"),
    ("hot_temperature", "Hot temperature"),
    ("low_speed", "Congestion (low speed)"),
]

_GOLD_SELECT = (
    "traffic_id, date_time, city, area, vehicle_count, avg_speed_kmh, accident_count, congestion_level, road_condition, "
    "visibility_m_traffic, weather_id, season, temperature_c, humidity, rain_mm, wind_speed_kmh, visibility_m_weather, "
    "weather_condition, air_pressure_hpa, day_of_week, is_weekend, hour, is_rush_hour"
)

SCENARIO_ROWS_SQL = _FLAGS_CTE + " UNION ALL ".join(
    f"SELECT {_GOLD_SELECT}, '{label}' AS Scenario FROM f WHERE {flag}" for flag, label in _LABELS
)

SCENARIO_RATES_SQL = _FLAGS_CTE + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{label}' AS scenario, count(*)::BIGINT AS rows, avg(accident::INTEGER) AS accident_prob, "
    f"avg(congested::INTEGER) AS congestion_prob FROM f WHERE {cond}"
    for cond, label in _LABELS + [("true", "All")]
) + ") WHERE rows > 0"

ADJUSTED_RISK_SQL = _FLAGS_CTE + ", s AS (" + " UNION ALL ".join(
    f"SELECT '{label}' AS scenario, '{name}' AS outcome, city, hour, {flag} AS met, {outcome} AS hit FROM f"
    for flag, label in _LABELS
    for name, outcome in (("accident", "accident"), ("congestion", "congested"))
) + """),
g AS (
  SELECT scenario, outcome, city, hour, count(*) AS n, count(*) FILTER (WHERE met) AS n1, count(*) FILTER (WHERE NOT met) AS n0,
         count(*) FILTER (WHERE met AND hit) AS a, count(*) FILTER (WHERE NOT met AND hit) AS b
  FROM s GROUP BY ALL)
SELECT scenario, outcome, count(*) FILTER (WHERE n1 > 0 AND n0 > 0) AS compared_groups,
       (sum(a) / nullif(sum(n1), 0)) / nullif(sum(b) / nullif(sum(n0), 0), 0) AS crude_ratio,
       sum(a * n0 / n) / nullif(sum(b * n1 / n), 0) AS adjusted_ratio
FROM g GROUP BY scenario, outcome
"""
