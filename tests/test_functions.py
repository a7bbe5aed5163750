"""Column functions: time repair and parsing, hour rounding, calendar, text and numerals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stormgauge.functions.numbers import to_integer_id, to_number
from stormgauge.functions.text import congestion_level, null_tokens_to_null, title_case
from stormgauge.functions.times import calendar_columns, parse_timestamp, round_to_hour

T = dt.datetime

PARSE_CASES = [
    ("2024-01-15 08:00", T(2024, 1, 15, 8, 0)),
    ("2024-01-15T08:00Z", T(2024, 1, 15, 8, 0)),
    ("15/01/2024 08AM", T(2024, 1, 15, 8, 0)),
    ("05/03/2025 08PM", T(2025, 3, 5, 20, 0)),
    ("05/03/2025T08PM", T(2025, 3, 5, 20, 0)),
    ("05/03/2025 08PMZ", T(2025, 3, 5, 20, 0)),
    ("05/03/2025 12AMZ", T(2025, 3, 5, 0, 0)),
    ("05/03/2025 08  PM", T(2025, 3, 5, 20, 0)),
    ("05/03/0000 08PM", None),
    ("2031-00-00 99:99", T(2031, 1, 1, 0, 0)),
    ("2024-01-15 99:61", T(2024, 1, 15, 0, 1)),
    ("2024-01-15", T(2024, 1, 15, 0, 0)),
    ("2025-03-01 01:05 PM", T(2025, 3, 1, 1, 5)),
    ("1/1/2025 12am", T(2025, 1, 1, 0, 0)),
    ("28/4/2025 12pm", T(2025, 4, 28, 12, 0)),
    ("  2025-01-01   07:14:00 ", T(2025, 1, 1, 7, 14)),
    ("23/09/2025 10:53", T(2025, 9, 23, 10, 53)),
    ("2099-13-40 25:61", None),
    ("2024-02-31 12:00", None),
    ("0000-00-00 00:00", None),
    ("00/00/0000 0am", None),
    ("31/02/2025 10AM", None),
    ("TBD", None),
    ("??/??/????", None),
    ("YYYY-MM-DD hh:mm", None),
    ("", None),
    (None, None),
]


def test_parse_timestamp_layouts(spark):
    df = spark.createDataFrame([(r,) for r, _ in PARSE_CASES], "raw string")
    got = {r["raw"]: r["p"] for r in df.select("raw", parse_timestamp(F.col("raw")).alias("p")).collect()}
    for raw, want in PARSE_CASES:
        assert got[raw] == want, raw


def test_parse_month_first_option(spark):
    df = spark.createDataFrame([("05/03/2024 08PM",)], "raw string")
    row = df.select(parse_timestamp(F.col("raw"), day_first=False).alias("p")).first()
    assert row["p"] == T(2024, 5, 3, 20, 0)


def test_round_to_hour_half_even(spark):
    cases = [
        (T(2025, 1, 1, 0, 30), T(2025, 1, 1, 0, 0)),
        (T(2025, 1, 1, 1, 30), T(2025, 1, 1, 2, 0)),
        (T(2025, 1, 1, 2, 30), T(2025, 1, 1, 2, 0)),
        (T(2025, 1, 1, 2, 30, 1), T(2025, 1, 1, 3, 0)),
        (T(2025, 1, 1, 23, 30), T(2025, 1, 2, 0, 0)),
        (T(2025, 1, 1, 7, 30), T(2025, 1, 1, 8, 0)),
        (T(2025, 1, 1, 18, 30), T(2025, 1, 1, 18, 0)),
        (T(2025, 1, 1, 23, 50), T(2025, 1, 2, 0, 0)),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "ts timestamp_ntz")
    got = {r["ts"]: r["k"] for r in df.select("ts", round_to_hour(F.col("ts")).alias("k")).collect()}
    for ts, want in cases:
        assert got[ts] == want, ts


def test_calendar_rush_hours(spark):
    times = [T(2025, 1, 6, h, m) for h, m in [(6, 59), (7, 0), (9, 59), (10, 0), (16, 0), (19, 59), (20, 0)]]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    rows = df.select(*calendar_columns(F.col("ts"))).collect()
    assert [r["is_rush_hour"] for r in rows] == [0, 1, 1, 0, 1, 1, 0]
    assert {r["day_of_week"] for r in rows} == {"Monday"}
    assert not any(r["is_weekend"] for r in rows)
    sat = spark.createDataFrame([(T(2025, 1, 4, 12, 0),)], "ts timestamp_ntz").select(*calendar_columns(F.col("ts"))).first()
    assert sat["day_of_week"] == "Saturday" and sat["is_weekend"] and sat["hour"] == 12


def test_title_case_keeps_padding(spark):
    cases = {"DRY": "Dry", "semi-wet": "Semi-Wet", "damaged\t": "Damaged\t", " wet ": " Wet ", "": "", "åsa ØL": "Åsa Øl"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r["raw"]: r["t"] for r in df.select("raw", title_case(F.col("raw")).alias("t")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want
    assert got[None] is None


def test_congestion_map(spark):
    cases = {"LOW": "Low", " med ": "Medium", "mid": "Medium", "hi": "High", "High": "High", "Medium": "Medium",
             "Severe": "Unknown", "l0w": "Unknown", "": "Unknown", " ": "Unknown"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r["raw"]: r["l"] for r in df.select("raw", congestion_level(F.col("raw")).alias("l")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want
    assert got[None] == "Unknown"


def test_numerals_and_ids(spark):
    rows = [("123",), ("123.0",), (" 12 ",), ("NaN",), ("inf",), ("-5",), (".5",), ("1e3",), ("halted",), ("",), (None,),
            ("281474976720488.0",), ("1234567890123456",)]
    df = spark.createDataFrame(rows, "raw string")
    got = {r["raw"]: (r["v"], r["nn"], r["id"]) for r in df.select(
        "raw", to_number(F.col("raw")).alias("v"), to_number(F.col("raw"), True).alias("nn"), to_integer_id(F.col("raw")).alias("id")
    ).collect()}
    assert got["123"] == (123.0, 123.0, 123)
    assert got["123.0"] == (123.0, 123.0, 123)
    assert got[" 12 "][0] == 12.0
    assert got["NaN"] == (None, None, None)
    assert got["inf"] == (None, None, None)
    assert got["-5"] == (-5.0, None, -5)
    assert got[".5"][0] == 0.5
    assert got["1e3"][2] == 1000
    assert got["halted"][0] is None and got[""][0] is None
    assert got["281474976720488.0"][2] == 281474976720488
    assert got["1234567890123456"][2] == 1234567890123456


def test_null_tokens_exact_text(spark):
    rows = [("N/A",), (" N/A",), ("",), (" ",), ("NaN",), ("nan",), ("lots",), ("null",), ("Null",)]
    df = spark.createDataFrame(rows, "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", null_tokens_to_null(F.col("raw")).alias("v")).collect()}
    assert got["N/A"] is None and got[""] is None and got["NaN"] is None and got["nan"] is None and got["null"] is None
    assert got[" N/A"] == " N/A" and got[" "] == " " and got["lots"] == "lots" and got["Null"] == "Null"


def test_times_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2025-03-09 does not exist in New York; wall-clock times must not care.
        df = spark.createDataFrame([("2025-03-09 02:30",), ("09/03/2025 02PM",), ("2025-07-01 10:31",)], "raw string")
        rows = df.select(parse_timestamp(F.col("raw")).alias("t")).select("t", round_to_hour(F.col("t")).alias("k")).collect()
        assert [r["t"] for r in rows] == [T(2025, 3, 9, 2, 30), T(2025, 3, 9, 14, 0), T(2025, 7, 1, 10, 31)]
        assert [r["k"] for r in rows] == [T(2025, 3, 9, 2, 0), T(2025, 3, 9, 14, 0), T(2025, 7, 1, 11, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
