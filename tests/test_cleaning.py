"""Cleaning operators on small hand-made tables, and their laws on the sample tables."""

from __future__ import annotations

import datetime as dt

import numpy as np

from stormgauge.operators import cleaning
from stormgauge.sources.tables import TRAFFIC_SCHEMA, WEATHER_SCHEMA


def _traffic(spark, rows):
    return spark.createDataFrame(rows, TRAFFIC_SCHEMA)


def _row(**kw):
    base = {c: None for c in TRAFFIC_SCHEMA.fieldNames()}
    base.update(kw)
    return tuple(base[c] for c in TRAFFIC_SCHEMA.fieldNames())


def test_speed_median_ignores_text_and_negatives(spark):
    raw = _traffic(spark, [_row(avg_speed_kmh=v) for v in ["10", "20", "-5", "stopped", None]])
    typed = cleaning.type_traffic(raw)
    stats = cleaning.measure_statistics(typed, ["avg_speed_kmh"])
    assert stats.medians["avg_speed_kmh"] == 15.0
    assert stats.filled["avg_speed_kmh"] == 3
    filled = cleaning.fill_nulls(typed, stats.medians)
    assert sorted(r[0] for r in filled.select("avg_speed_kmh").collect()) == [10.0, 15.0, 15.0, 15.0, 20.0]


def test_mode_ties_go_to_smallest_text(spark):
    raw = _traffic(spark, [_row(area=v) for v in ["b", "b", "a", "a", None]])
    stats = cleaning.measure_statistics(raw.select("area"), [], modes=["area"])
    assert stats.modes["area"] == ("a", 2, 1)


def test_iqr_bounds_clamp_without_dropping_rows(spark):
    raw = _traffic(spark, [_row(vehicle_count=v) for v in ["1", "2", "3", "4", "100"]])
    typed = cleaning.type_traffic(raw)
    stats = cleaning.measure_statistics(typed, ["vehicle_count"], clamped=["vehicle_count"], k=3.0)
    b = stats.bounds["vehicle_count"]
    assert (b["lower"], b["upper"], b["clamped_low"], b["clamped_high"]) == (-4.0, 10.0, 0, 1)
    clamped = cleaning.clamp_columns(typed, {"vehicle_count": (b["lower"], b["upper"])})
    assert sorted(r[0] for r in clamped.select("vehicle_count").collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_clamp_keeps_nulls(spark):
    df = spark.createDataFrame([(None,), (5.0,), (500.0,)], "x double")
    out = cleaning.clamp_columns(df, {"x": (0.0, 100.0)}).collect()
    assert [r[0] for r in out] == [None, 5.0, 100.0]


def test_clean_traffic_imputes_everything_and_dedupes(spark):
    rows = [
        _row(traffic_id="1", date_time="2025-01-01 08:00", city=" Ash ", area="North", vehicle_count="10", avg_speed_kmh="40",
             accident_count="0", congestion_level="low", road_condition="DRY", visibility_m="5000"),
        _row(traffic_id="2.0", date_time="02/01/2025 10AM", city="Ash", area=None, vehicle_count="lots", avg_speed_kmh="-3",
             accident_count="1", congestion_level=" hi", road_condition=None, visibility_m="N/A"),
        _row(traffic_id="3", date_time="TBD", city="Ash", area="North", vehicle_count="30", avg_speed_kmh="50",
             accident_count="2", congestion_level="Severe", road_condition="wet", visibility_m="7000"),
    ]
    raw = _traffic(spark, rows + rows[:1])  # the first row is resent once
    silver, stats = cleaning.clean_traffic_frame(raw)
    out = {r["traffic_id"]: r for r in silver.collect()}
    assert silver.count() == 3
    # Statistics count the resent row: vehicle counts 10, 10, 30 have median 10.
    assert out[2]["vehicle_count"] == 10.0 and out[2]["avg_speed_kmh"] == 40.0 and out[2]["visibility_m"] == 5000.0
    assert out[2]["area"] == "North" and out[2]["road_condition"] == "Dry" and out[2]["congestion_level"] == "High"
    assert out[1]["city"] == "Ash" and out[3]["congestion_level"] == "Unknown"
    assert out[2]["date_time"] == dt.datetime(2025, 1, 2, 10, 0)
    assert out[3]["date_time"] == stats.median_time == dt.datetime(2025, 1, 1, 8, 0)
    for r in silver.collect():
        assert all(r[c] is not None for c in ["date_time", "vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m", "area", "road_condition"])


def test_dedupe_is_idempotent(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/traffic_readings.parquet")
    once = cleaning.dedupe(raw)
    assert once.count() == cleaning.dedupe(once).count()
    assert once.exceptAll(cleaning.dedupe(once)).count() == 0


def test_clean_weather_caps_collapses_and_fills(spark):
    rows = [
        (10, "2025-07-01 10:00:00", " Ash ", "summer", 20.0, 150.0, 130.0, 250.0, "48000", " Rain ", 1000.0),
        (11, "2025-07-01 10:00:00", " Ash ", "summer", 20.0, 150.0, 130.0, 250.0, "48000", " Rain ", 1000.0),
        (12, "01/07/2025 11:00", "Ash", None, None, -5.0, float("nan"), 10.0, "haze", None, 1010.0),
        (13, "garbage", "Ash", "Summer", 10.0, 50.0, 1.0, 1.0, "100", "Clear", 990.0),
        (14, "2025-07-01 12:00:00", " ", "Summer", 10.0, 50.0, 1.0, 1.0, "100", "Clear", 990.0),
    ]
    raw = spark.createDataFrame(rows, WEATHER_SCHEMA)
    silver, _ = cleaning.clean_weather_frame(raw)
    out = {r["weather_id"]: r for r in silver.collect()}
    assert set(out) == {10, 12}
    assert out[10]["humidity"] == 100.0 and out[10]["rain_mm"] == 120.0 and out[10]["wind_speed_kmh"] == 200.0
    assert out[10]["visibility_m"] == 20000.0 and out[10]["city"] == "Ash" and out[10]["season"] == "Summer"
    assert out[10]["weather_condition"] == "Rain"
    assert out[12]["humidity"] == 0.0 and out[12]["season"] == "Summer" and out[12]["weather_condition"] == "Rain"
    assert out[12]["rain_mm"] == 120.0 and out[12]["temperature_c"] == 20.0 and out[12]["visibility_m"] == 20000.0


def test_normalize_null_tokens_keeps_other_text(spark):
    raw = _traffic(spark, [_row(area="N/A", city=" ", vehicle_count="lots", congestion_level="")])
    r = cleaning.normalize_null_tokens(raw).first()
    assert r["area"] is None and r["congestion_level"] is None and r["city"] == " " and r["vehicle_count"] == "lots"


def test_exact_quantiles_of_odd_values(spark):
    from stormgauge.operators import stats

    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(0, 100, 3000).round(1), [0.0, -0.0, 1e-300, -1e300], rng.integers(1e15, 9e15, 2000).astype(float)])
    df = spark.createDataFrame([(float(v), None if i % 3 else float(-v), None) for i, v in enumerate(values)], "a double, b double, none double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    found = stats.exact_quantiles(df, ["a", "b", "none"], qs)
    assert np.allclose(found["a"], np.quantile(values, qs), rtol=1e-12)
    assert np.allclose(found["b"], np.quantile(-values[::3], qs), rtol=1e-12)
    assert found["none"] == [None] * len(qs)


def test_exact_quantiles_of_close_values_sort_few(spark, monkeypatch):
    """Long numbers that differ only in their last digits are narrowed until few are left to rank."""
    from stormgauge.operators import stats

    ids = 9_007_199_254_000_000 + np.random.default_rng(2).permutation(60_000) * 3
    df = spark.createDataFrame([(int(i), 1.5) for i in ids], "id bigint, same double").repartition(6)
    monkeypatch.setattr(stats, "RANKED_VALUES", 100)
    cuts, narrow = [], stats._wanted_spans

    def watched(*args):
        spans = narrow(*args)
        cuts.append(spans.agg({"values": "max"}).first()[0])
        return spans

    monkeypatch.setattr(stats, "_wanted_spans", watched)
    qs = [0.0, 0.25, 0.5, 0.777, 1.0]
    found = stats.exact_quantiles(df, ["id", "same"], qs)
    assert found == {"id": np.quantile(ids.astype(float), qs).tolist(), "same": [1.5] * 5}
    assert cuts[0] == 60_000 and cuts[-1] <= 100 and len(cuts) <= 5


def test_legacy_cleaner_keeps_its_faults(spark):
    raw = _traffic(
        spark,
        [
            _row(traffic_id="1", date_time="05/03/2025 08PM", city="Ash", congestion_level="Medium", road_condition=None),
            _row(traffic_id="2", date_time="25/03/2025 08PM", city=None, congestion_level="med", road_condition="DRY"),
            _row(traffic_id=None, date_time="25/03/2025 08PM", city="Elm", congestion_level=None, road_condition="DRY"),
        ],
    )
    rows = {r["traffic_id"]: r for r in cleaning.clean_traffic_legacy_frame(raw).collect()}
    assert set(rows) == {1.0, 2.0, 1.5}
    assert {r["city"] for r in rows.values()} == {"London"}
    assert str(rows[1.0]["date_time"]) == "2025-05-03 20:00:00" and str(rows[2.0]["date_time"]) == "2025-03-25 20:00:00"
    assert [rows[k]["congestion_level"] for k in (1.0, 2.0, 1.5)] == ["Unknown", "Medium", "Unknown"]
    assert rows[1.0]["road_condition"] == "Nan" and rows[2.0]["road_condition"] == "Dry"


def test_cleaner_comparison_counts_every_row(spark):
    row = _row(city="Ash", congestion_level="Medium", date_time="2025-03-05 08:00", road_condition="Dry")
    raw = _traffic(spark, [row, row, _row(city=" London ", congestion_level="Low", date_time="05/03/2025 08PM", road_condition="Dry")])
    found = {r["column_name"]: (r["rows"], r["differing"]) for r in cleaning.compare_cleaners(raw).collect()}
    assert found["city"] == (3, 2) and found["congestion_level"] == (3, 2) and found["date_time"] == (3, 1)
    assert all(found[c] == (3, 0) for c in ("area", "vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m"))


def test_quarantine_names_faulty_columns(spark):
    sound = {"area": "Old Town", "vehicle_count": "5", "avg_speed_kmh": "40.5", "accident_count": "0.0", "road_condition": "DRY", "visibility_m": "900"}
    good = _row(**sound, traffic_id="1.0", date_time="2025-03-05 99:99", city=" Ash ", congestion_level="LOW")
    bad = _row(**sound | {"area": None, "avg_speed_kmh": "-4"}, traffic_id="x", date_time="never", city=" ", congestion_level="none")
    found = cleaning.quarantined(_traffic(spark, [good, good, bad])).collect()
    assert [r["faults"] for r in found] == [["traffic_id", "date_time", "city", "area", "avg_speed_kmh", "congestion_level"]]
    assert found[0]["traffic_id"] == "x" and found[0]["city"] == " "


def test_replicate_in_chunks(spark):
    from stormgauge.operators.profiling import replicate

    df = spark.createDataFrame([("a", 250001), ("b", 1), ("c", 0)], "k string, n bigint")
    counts = {r["k"]: r["count"] for r in replicate(df, "n", chunk=1000).groupBy("k").count().collect()}
    assert counts == {"a": 250001, "b": 1}


def test_legacy_congestion_spellings(spark):
    raw = _traffic(spark, [_row(congestion_level=v) for v in ["LOW", " low ", "High", "Medium", "MID", "hi", None]])
    levels = [r["congestion_level"] for r in cleaning.type_traffic(raw, case_insensitive_levels=False).collect()]
    assert levels == ["Low", "Low", "Unknown", "Unknown", "Medium", "High", "Unknown"]
