"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from stormgauge.plans import analysis, gold, profiles, risk, traffic, weather
from tests.oracle import compare

CASES = {
    "overview": (profiles.overview, profiles.OVERVIEW_SQL),
    "distinct_counts": (profiles.distinct_counts, profiles.DISTINCT_COUNTS_SQL),
    "top_values": (profiles.top_values, profiles.TOP_VALUES_SQL),
    "describe_categorical": (profiles.describe_categorical, profiles.DESCRIBE_CATEGORICAL_SQL),
    "unique_values": (profiles.unique_values, profiles.UNIQUE_VALUES_SQL),
    "digit_check": (profiles.digit_check, profiles.DIGIT_CHECK_SQL),
    "numeric_ranges": (profiles.numeric_ranges, profiles.NUMERIC_RANGES_SQL),
    "duplicate_rows": (profiles.duplicate_rows, profiles.DUPLICATE_ROWS_SQL),
    "duplicate_keys": (profiles.duplicate_keys, profiles.DUPLICATE_KEYS_SQL),
    "describe_numeric": (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL),
    "null_profile": (weather.null_profile, weather.NULL_PROFILE_SQL),
    "column_summary": (weather.column_summary, weather.COLUMN_SUMMARY_SQL),
    "dedupe_reports": (weather.dedupe_reports, weather.DEDUPE_REPORTS_SQL),
    "clip_weather_ranges": (weather.clip_weather_ranges, weather.CLIP_WEATHER_RANGES_SQL),
    "preview_rows": (weather.preview_rows, weather.PREVIEW_ROWS_SQL),
    "category_counts": (analysis.category_counts, analysis.CATEGORY_COUNTS_SQL),
    "nested_counts": (analysis.nested_counts, analysis.NESTED_COUNTS_SQL),
    "aggregate_by_time": (analysis.aggregate_by_time, analysis.AGGREGATE_BY_TIME_SQL),
    "weekday_hour_pivot": (analysis.weekday_hour_pivot, analysis.WEEKDAY_HOUR_PIVOT_SQL),
    "histogram": (analysis.histogram, analysis.HISTOGRAM_SQL),
    "kde": (analysis.kde, analysis.KDE_SQL),
    "box_stats": (analysis.box_stats, analysis.BOX_STATS_SQL),
    "dashboard_charts": (analysis.dashboard_charts, analysis.DASHBOARD_CHARTS_SQL),
    "standardize": (analysis.standardize, analysis.STANDARDIZE_SQL),
    "correlation_matrix": (analysis.correlation_matrix, analysis.CORRELATION_MATRIX_SQL),
    "scenario_thresholds": (risk.scenario_thresholds, risk.SCENARIO_THRESHOLDS_SQL),
    "scenario_flags": (risk.scenario_flags, risk.SCENARIO_FLAGS_SQL),
    "scenario_rows": (risk.scenario_rows, risk.SCENARIO_ROWS_SQL),
    "scenario_rates": (risk.scenario_rates, risk.SCENARIO_RATES_SQL),
    "adjusted_scenario_risk": (risk.adjusted_scenario_risk, risk.ADJUSTED_RISK_SQL),
    "map_categories": (traffic.map_categories, traffic.MAP_CATEGORIES_SQL),
    "impute_median": (traffic.impute_median, traffic.IMPUTE_MEDIAN_SQL),
    "coerce_numeric": (traffic.coerce_numeric, traffic.COERCE_NUMERIC_SQL),
    "dedupe_rows": (traffic.dedupe_rows, traffic.DEDUPE_ROWS_SQL),
    "parse_timestamps": (traffic.parse_timestamps, traffic.PARSE_TIMESTAMPS_SQL),
    "calendar_features": (gold.calendar_features, traffic.CALENDAR_FEATURES_SQL),
    "invalid_dates": (profiles.invalid_dates, traffic.INVALID_DATES_SQL),
    "season_check": (weather.season_check, weather.SEASON_CHECK_SQL),
    "validate_timestamps": (gold.validate_timestamps, gold.VALIDATE_TIMESTAMPS_SQL),
    "hourly_join": (gold.raw_hourly_join, gold.HOURLY_JOIN_SQL),
    "round_to_hour": (gold.round_to_hour_keys, gold.ROUND_TO_HOUR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, mid_dir, name):
    job, sql = CASES[name]
    n_got, n_exp, only_got, only_exp = compare(job(spark, mid_dir), mid_dir, sql)
    assert n_got == n_exp
    assert not only_got and not only_exp, (only_got[:3], only_exp[:3])


@pytest.mark.parametrize("name", ["parse_timestamps", "overview", "duplicate_rows", "describe_numeric", "scenario_rates", "adjusted_scenario_risk", "dedupe_reports", "top_values", "dashboard_charts"])
def test_matches_reference_sql_on_dirty_copy(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    job, sql = CASES[name]
    _, _, only_got, only_exp = compare(job(spark, odd), odd, sql)
    assert not only_got and not only_exp
