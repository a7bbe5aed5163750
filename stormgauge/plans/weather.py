"""Jobs over the raw weather reports: caps, copied reports, the silver table, seasons, summaries."""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.numbers import nan_to_null, to_number
from stormgauge.functions.text import strip
from stormgauge.functions.times import parse_timestamp, season_of_month
from stormgauge.operators import cleaning, profiling
from stormgauge.plans.traffic import parse_times_sql
from stormgauge.session import run_dir
from stormgauge.sources.files import write_parquet
from stormgauge.sources.tables import WEATHER_COLUMNS, WEATHER_SCHEMA, read_table


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_reports").select(*WEATHER_COLUMNS)


def clip_weather_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each capped weather measure: its bounds and how many values fall below, above, or are null."""
    raw = _weather(spark, data_dir)
    vals = {
        "humidity": nan_to_null(F.col("humidity")),
        "rain_mm": nan_to_null(F.col("rain_mm")),
        "wind_speed_kmh": nan_to_null(F.col("wind_speed_kmh")),
        "visibility_m": to_number(F.col("visibility_m")),
    }
    exprs = []
    for c, v in vals.items():
        lo, hi = cleaning.WEATHER_CAPS[c]
        exprs += [
            F.count_if(v < lo).alias(f"{c}__below") if lo is not None else F.lit(0).alias(f"{c}__below"),
            F.count_if(v > hi).alias(f"{c}__above") if hi is not None else F.lit(0).alias(f"{c}__above"),
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
        ]
    row = raw.agg(*exprs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(cleaning.WEATHER_CAPS[c][0]).cast("double").alias("lower"),
            F.lit(cleaning.WEATHER_CAPS[c][1]).cast("double").alias("upper"),
            F.col(f"{c}__below").cast("bigint").alias("below"),
            F.col(f"{c}__above").cast("bigint").alias("above"),
            F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
        )
        for c in vals
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports equal in all but their number collapse into one, keeping the smallest number."""
    return cleaning.dedupe_ignoring(_weather(spark, data_dir), "weather_id")


def run_clean_weather(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean the raw weather Parquet at ``input_path`` and write silver Parquet to ``output_path``."""
    raw = spark.read.parquet(input_path).select(*WEATHER_COLUMNS)
    typed = cleaning.type_weather(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver, _ = cleaning.clean_weather_frame(None, typed=typed)
        write_parquet(silver, output_path)
    finally:
        typed.unpersist()
    return spark.read.parquet(output_path)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver weather table built from ``weather_reports`` and written as Parquet."""
    out = run_dir(spark, "silver-weather") + "/weather.parquet"
    return run_clean_weather(spark, f"{data_dir.rstrip('/')}/weather_reports.parquet", out)


def season_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each datable report's month, the season derived from it and whether the sent season agrees."""
    raw = _weather(spark, data_dir)
    ts = parse_timestamp(F.col("date_time"))
    dated = raw.select("weather_id", ts.alias("ts"), strip(F.col("season")).alias("given")).where(F.col("ts").isNotNull())
    month = F.month("ts")
    derived = season_of_month(month)
    return dated.select(
        "weather_id",
        month.cast("int").alias("month"),
        derived.alias("derived"),
        "given",
        F.when(F.col("given").isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(F.col("given")) == F.lower(derived)).alias("agrees"),
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, non-missing and distinct counts of each weather column."""
    return profiling.column_summary(_weather(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per weather column, most missing first."""
    return profiling.null_profile(_weather(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` reports by report number."""
    return profiling.preview(_weather(spark, data_dir), "weather_id", n)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` different reports drawn at random; a seed draws the same ones however the table is split."""
    draw = F.xxhash64(F.lit(seed), F.col("weather_id"))
    return _weather(spark, data_dir).orderBy(draw, "weather_id").limit(n)


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m stormgauge.plans.weather INPUT_PARQUET OUTPUT_PARQUET", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("clean-weather").getOrCreate()
    out = run_clean_weather(spark, argv[0], argv[1])
    print(f"silver weather rows: {out.count()} -> {argv[1]}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))


# Reference SQL (DuckDB, tables as views under their names) for the weather jobs.
_WEATHER_DOUBLES = ["temperature_c", "humidity", "rain_mm", "wind_speed_kmh", "air_pressure_hpa"]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _WEATHER_DOUBLES else f"({c} IS NULL)"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)})::BIGINT AS missing, "
    f"100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS missing_pct FROM weather_reports"
    for c in WEATHER_COLUMNS
)

DEDUPE_REPORTS_SQL = (
    "SELECT min(weather_id) AS weather_id, " + ", ".join(c for c in WEATHER_COLUMNS if c != "weather_id")
    + " FROM weather_reports GROUP BY ALL"
)

CLIP_WEATHER_RANGES_SQL = """
WITH v AS (
  SELECT CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(rain_mm) THEN NULL ELSE rain_mm END AS rain_mm,
         CASE WHEN isnan(wind_speed_kmh) THEN NULL ELSE wind_speed_kmh END AS wind_speed_kmh,
         CASE WHEN regexp_matches(regexp_replace(visibility_m, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(visibility_m, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS visibility_m
  FROM weather_reports)
SELECT 'humidity' AS column_name, 0.0 AS lower, 100.0 AS upper, count(*) FILTER (WHERE humidity < 0)::BIGINT AS below,
       count(*) FILTER (WHERE humidity > 100)::BIGINT AS above, (count(*) - count(humidity))::BIGINT AS nulls FROM v
UNION ALL SELECT 'rain_mm', NULL, 120.0, 0, count(*) FILTER (WHERE rain_mm > 120), count(*) - count(rain_mm) FROM v
UNION ALL SELECT 'wind_speed_kmh', NULL, 200.0, 0, count(*) FILTER (WHERE wind_speed_kmh > 200), count(*) - count(wind_speed_kmh) FROM v
UNION ALL SELECT 'visibility_m', NULL, 20000.0, 0, count(*) FILTER (WHERE visibility_m > 20000), count(*) - count(visibility_m) FROM v
"""

PREVIEW_ROWS_SQL = (
    "SELECT * FROM (SELECT 'head' AS \"end\", (row_number() OVER (ORDER BY weather_id))::INTEGER AS position, * FROM weather_reports) WHERE position <= 5 "
    "UNION ALL SELECT * FROM (SELECT 'tail' AS \"end\", (row_number() OVER (ORDER BY weather_id DESC))::INTEGER AS position, * FROM weather_reports) WHERE position <= 5"
)

# Spark SQL type names of the weather columns, in table order.
_WEATHER_TYPES = [(f.name, f.dataType.simpleString()) for f in WEATHER_SCHEMA.fields]

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(c)})::BIGINT AS non_null, "
    f"count(DISTINCT {c}) FILTER (WHERE NOT {_missing_sql(c)})::BIGINT AS \"distinct\" FROM weather_reports"
    for i, (c, t) in enumerate(_WEATHER_TYPES)
)

SEASON_CHECK_SQL = f"""
WITH p AS ({parse_times_sql("weather_reports")}),
d AS (SELECT w.weather_id, month(p.parsed)::INTEGER AS month, regexp_replace(w.season, '^\\s+|\\s+$', '', 'g') AS given
      FROM weather_reports w JOIN p ON w.date_time = p.raw WHERE p.parsed IS NOT NULL),
s AS (SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                     WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS derived FROM d)
SELECT weather_id, month, derived, given, CASE WHEN given IS NULL THEN NULL ELSE lower(given) = lower(derived) END AS agrees FROM s
"""
