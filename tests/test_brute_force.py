"""Jobs without reference SQL against brute-force pandas versions on the small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stormgauge.functions.text import title_case
from stormgauge.functions.times import parse_timestamp
from stormgauge.plans import analysis, gold, profiles, risk, traffic, weather


def _pandas(spark, path, cols):
    return spark.read.parquet(path).select(*cols).toPandas()


def test_impute_timestamp(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/traffic_readings.parquet")
    times = raw.select(parse_timestamp(F.col("date_time")).alias("t")).toPandas()["t"]
    got = traffic.impute_timestamp(spark, small_dir).first()
    valid = times.dropna().sort_values().reset_index(drop=True)
    n = len(valid)
    mid = valid[n // 2] if n % 2 else valid[n // 2 - 1] + (valid[n // 2] - valid[n // 2 - 1]) / 2
    assert got["rows"] == len(times) and got["filled"] == times.isna().sum()
    assert abs((pd.Timestamp(got["median_time"]) - mid).total_seconds()) < 1e-3


def test_invalid_dates(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/traffic_readings.parquet")
    pdf = raw.select("date_time", parse_timestamp(F.col("date_time")).alias("t")).toPandas()
    bad = pdf[pdf["date_time"].notna() & pdf["t"].isna()]["date_time"]
    got = profiles.invalid_dates(spark, small_dir).first()
    assert got["invalid"] == len(bad) and got["null_times"] == pdf["date_time"].isna().sum()
    assert abs(got["invalid_pct"] - 100 * len(bad) / len(pdf)) < 1e-9
    expected = sorted(set(bad), key=lambda s: [ord(ch) for ch in s])[:10]
    assert list(got["examples"]) == expected


def test_approx_distinct_within_five_percent(spark, mid_dir):
    exact = {r["column_name"]: r["distinct"] for r in profiles.distinct_counts(spark, mid_dir).collect()}
    approx = {r["column_name"]: r["distinct_estimate"] for r in profiles.approx_distinct_counts(spark, mid_dir).collect()}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n


def test_approx_thresholds_within_rank_error(spark, mid_dir):
    m = spark.read.parquet(f"{mid_dir}/merged_observations.parquet").toPandas()
    for r in risk.approx_scenario_thresholds(spark, mid_dir).collect():
        v = m[r["column_name"]].dropna().to_numpy()
        lo, hi = np.quantile(v, [max(0.0, r["q"] - 0.01), min(1.0, r["q"] + 0.01)])
        assert lo - 1e-9 <= r["value"] <= hi + 1e-9


def test_impute_mode_and_clip_iqr(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/traffic_readings.parquet")
    pdf = raw.select("area", title_case(F.col("road_condition")).alias("road")).toPandas()
    got = {r["column_name"]: r for r in traffic.impute_mode(spark, small_dir).collect()}
    for col, name in [("area", "area"), ("road", "road_condition")]:
        counts = pdf[col].dropna().value_counts()
        top = counts.max()
        mode = min((v for v, c in counts.items() if c == top), key=lambda s: [ord(ch) for ch in s])
        assert got[name]["mode"] == mode and got[name]["mode_count"] == top and got[name]["filled"] == pdf[col].isna().sum()
    medians = {r["column_name"]: r["median"] for r in traffic.impute_median(spark, small_dir).collect()}
    typed = traffic.coerce_numeric(spark, small_dir)
    lookup = {(r["column_name"], r["raw"]): r["value"] for r in typed.collect()}
    raw_pdf = raw.toPandas()
    for r in traffic.clip_iqr(spark, small_dir).collect():
        c = r["column_name"]
        vals = np.array([lookup[(c, x)] if lookup[(c, x)] is not None else np.nan for x in raw_pdf[c]], dtype=float)
        vals = np.where(np.isnan(vals), medians[c], vals)
        q1, q3 = np.quantile(vals, [0.25, 0.75])
        assert abs(r["q1"] - q1) < 1e-9 and abs(r["q3"] - q3) < 1e-9
        assert r["clamped_low"] == int((vals < q1 - 3 * (q3 - q1)).sum())
        assert r["clamped_high"] == int((vals > q3 + 3 * (q3 - q1)).sum())


def test_season_check(spark, small_dir):
    rows = weather.season_check(spark, small_dir).toPandas()
    names = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
             6: "Summer", 7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Autumn"}
    assert (rows["month"].map(names) == rows["derived"]).all()
    known = rows[rows["given"].notna()]
    assert (known["agrees"] == (known["given"].str.lower() == known["derived"].str.lower())).all()
    assert rows[rows["given"].isna()]["agrees"].isna().all()


def test_columns_by_kind(spark, small_dir):
    kinds = {}
    for r in profiles.columns_by_kind(spark, small_dir).collect():
        kinds.setdefault(r["column_name"], set()).add(r["kind"])
    assert kinds["hour"] == {"numeric", "time"}
    assert kinds["traffic_id"] == {"excluded"} and kinds["date_time"] == {"excluded"}
    assert kinds["is_weekend"] == {"categorical"} and kinds["rain_mm"] == {"numeric"}


def test_top_loadings_follow_loadings(spark, mid_dir):
    load = analysis.factor_loadings(spark, mid_dir).toPandas()
    top = analysis.top_loadings(spark, mid_dir).toPandas()
    for f, grp in load.groupby("factor"):
        best = grp.sort_values(["loading", "variable"], ascending=[False, True]).head(3)["variable"].tolist()
        assert top[top["factor"] == f].sort_values("rank")["variable"].tolist() == best


def test_calendar_features_against_pandas(spark, small_dir):
    rows = gold.calendar_features(spark, small_dir).toPandas()
    ts = pd.to_datetime(rows["date_time"])
    assert (ts.dt.day_name() == rows["day_of_week"]).all()
    assert (ts.dt.dayofweek.ge(5) == rows["is_weekend"]).all()
    assert (ts.dt.hour == rows["hour"]).all()
    assert (ts.dt.hour.isin([7, 8, 9, 16, 17, 18, 19]).astype(int) == rows["is_rush_hour"]).all()
