"""Gold: cleaned traffic paired with cleaned weather of the same city and nearest hour.

Run as a job::

    python -m stormgauge.plans.gold TRAFFIC_PARQUET WEATHER_PARQUET OUTPUT_FOLDER

which writes ``gold.parquet`` and ``gold.csv`` (with a header row) into the
output folder and prints the audit: row count, total null cells, columns.
"""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.text import strip
from stormgauge.functions.times import calendar_columns, parse_timestamp, round_to_hour
from stormgauge.operators import cleaning
from stormgauge.operators.joins import hourly_join as join_on_hour
from stormgauge.operators.joins import nearest_reports, with_merge_key
from stormgauge.operators.lags import lagged_correlations
from stormgauge.plans.traffic import parse_times_sql
from stormgauge.session import run_dir
from stormgauge.sources.files import read_csv, require_columns, strip_headers, write_csv, write_parquet
from stormgauge.sources.tables import GOLD_COLUMNS, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA, WEATHER_COLUMNS, WEATHER_SCHEMA, read_table

log = logging.getLogger(__name__)

WEATHER_FIELDS = [
    "weather_id",
    "season",
    "temperature_c",
    "humidity",
    "rain_mm",
    "wind_speed_kmh",
    "visibility_m_weather",
    "weather_condition",
    "air_pressure_hpa",
]


def timestamp_report(tables: dict[str, DataFrame], time_column: str = "date_time") -> DataFrame:
    """Per table: rows, times that are null or unreadable, and whether none are."""
    parts = []
    for name, df in tables.items():
        col = F.col(time_column)
        ts = col if df.schema[time_column].dataType.simpleString() == "timestamp_ntz" else parse_timestamp(col)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(ts.isNull()).alias("invalid")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint"),
                F.col("invalid").cast("bigint"),
                (F.col("invalid") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_valid_timestamps(report: DataFrame) -> None:
    """Raise ``ValueError`` naming each table with null or unreadable times and their count."""
    bad = [(r["table_name"], r["invalid"]) for r in report.where(~F.col("passed")).collect()]
    if bad:
        detail = "; ".join(f"{t}: {n} null or unparseable time values" for t, n in bad)
        raise ValueError(f"timestamp validation failed: {detail}")


def validate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw times in traffic and weather; a warning names each failing table."""
    report = timestamp_report(
        {
            "traffic_readings": read_table(spark, data_dir, "traffic_readings"),
            "weather_reports": read_table(spark, data_dir, "weather_reports"),
        }
    )
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            log.warning("timestamp validation failed for %s: %d null or unparseable values", r["table_name"], r["invalid"])
    return spark.createDataFrame(rows, report.schema)


def round_to_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct merged reading time and its nearest whole hour."""
    times = read_table(spark, data_dir, "merged_observations").select("date_time").distinct()
    return times.select("date_time", round_to_hour(F.col("date_time")).alias("merge_key"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day name, weekend flag, hour and rush-hour flag of each distinct parsed traffic time."""
    raw = read_table(spark, data_dir, "traffic_readings")
    times = raw.select(parse_timestamp(F.col("date_time")).alias("date_time")).where(F.col("date_time").isNotNull()).distinct()
    return times.select("date_time", *calendar_columns(F.col("date_time")))


def _keyed_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both raw feeds with parsed times, stripped cities and merge hours; rows without a city are left out."""
    traffic = read_table(spark, data_dir, "traffic_readings").select(
        F.col("traffic_id"), parse_timestamp(F.col("date_time")).alias("traffic_time"), strip(F.col("city")).alias("city")
    )
    weather = read_table(spark, data_dir, "weather_reports").select(
        F.col("weather_id"), parse_timestamp(F.col("date_time")).alias("weather_time"), strip(F.col("city")).alias("city")
    )
    usable = F.col("city").isNotNull() & (F.col("city") != "")
    return with_merge_key(traffic.where(usable), "traffic_time"), with_merge_key(weather.where(usable), "weather_time")


def hourly_join_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each feed and of their join per city and merge hour, to size the handling of skew."""
    traffic, weather = _keyed_feeds(spark, data_dir)
    sides = traffic.select("city", "merge_key", F.lit(1).alias("t"), F.lit(0).alias("w")).unionByName(
        weather.select("city", "merge_key", F.lit(0).alias("t"), F.lit(1).alias("w"))
    )
    counts = sides.groupBy("city", "merge_key").agg(F.sum("t").alias("traffic_rows"), F.sum("w").alias("weather_rows"))
    return counts.where(F.col("merge_key").isNotNull()).withColumn("joined_rows", F.col("traffic_rows") * F.col("weather_rows"))


def raw_hourly_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw traffic row paired with every raw weather report of its city and merge hour.

    Times are parsed and cities stripped; rows without a time or city take no
    part, and nothing is de-duplicated.
    """
    # Rows without a time get a null key, which the join never matches.
    joined = join_on_hour(*_keyed_feeds(spark, data_dir))
    return joined.select("t.traffic_id", "t.traffic_time", "t.city", "w.weather_id", "w.weather_time", "t.merge_key")


def assemble_gold(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Join silver traffic and weather on city and merge hour and add calendar features."""
    t = with_merge_key(traffic)
    w = with_merge_key(weather.withColumnRenamed("visibility_m", "visibility_m_weather"))
    joined = join_on_hour(t, w)
    traffic_cols = [F.col(f"t.{c}").alias("visibility_m_traffic" if c == "visibility_m" else c) for c in TRAFFIC_COLUMNS]
    weather_cols = [F.col(f"w.{c}") for c in WEATHER_FIELDS]
    paired = joined.select(*traffic_cols, *weather_cols)
    return paired.select(*paired.columns, *calendar_columns(F.col("date_time")))


@dataclass
class GoldAudit:
    rows: int
    null_cells: int
    columns: list[str]
    input_shapes: dict[str, tuple[int, int]]


def write_silver(traffic_raw: DataFrame, weather_raw: DataFrame, silver_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean both raw tables, write them under ``silver_dir`` and read them back."""
    typed_traffic = cleaning.type_traffic(traffic_raw.select(*TRAFFIC_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver_traffic, _ = cleaning.clean_traffic_frame(None, typed=typed_traffic)
        write_parquet(silver_traffic, f"{silver_dir}/traffic.parquet")
    finally:
        typed_traffic.unpersist()
    typed_weather = cleaning.type_weather(weather_raw.select(*WEATHER_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver_weather, _ = cleaning.clean_weather_frame(None, typed=typed_weather)
        write_parquet(silver_weather, f"{silver_dir}/weather.parquet")
    finally:
        typed_weather.unpersist()
    spark = traffic_raw.sparkSession
    return spark.read.parquet(f"{silver_dir}/traffic.parquet"), spark.read.parquet(f"{silver_dir}/weather.parquet")


def run_build_gold(
    spark: SparkSession,
    traffic_path: str,
    weather_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> tuple[DataFrame, GoldAudit]:
    """Clean both raw inputs, validate their times, join, add features and write gold twice.

    Writes ``gold.parquet`` and ``gold.csv`` (header row) under ``output_dir``
    and returns the written gold table and its audit.
    """
    if input_format == "csv":
        traffic_raw = read_csv(spark, traffic_path, TRAFFIC_SCHEMA)
        weather_raw = read_csv(spark, weather_path, WEATHER_SCHEMA)
    else:
        traffic_raw = spark.read.parquet(traffic_path)
        weather_raw = spark.read.parquet(weather_path)
    traffic_raw = require_columns(strip_headers(traffic_raw), ["date_time", "city"], "traffic")
    weather_raw = require_columns(strip_headers(weather_raw), ["date_time", "city"], "weather")
    # Typed columns are parsed once per table and kept for the statistics and
    # final passes; silver tables are written once so validation and the join
    # reuse them.
    silver_dir = f"{output_dir.rstrip('/')}/silver"
    traffic, weather = write_silver(traffic_raw, weather_raw, silver_dir)
    shapes = {"traffic": (traffic.count(), len(traffic.columns)), "weather": (weather.count(), len(weather.columns))}
    require_valid_timestamps(timestamp_report({"traffic": traffic, "weather": weather}))
    gold = assemble_gold(traffic, weather)
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in gold.columns), F.lit(0).cast("bigint"))
    obs = Observation("gold_audit")
    observed = gold.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum(null_cells).alias("null_cells"))
    parquet_path = f"{output_dir.rstrip('/')}/gold.parquet"
    write_parquet(observed, parquet_path)
    written = spark.read.parquet(parquet_path)
    write_csv(written, f"{output_dir.rstrip('/')}/gold.csv")
    metrics = obs.get
    audit = GoldAudit(int(metrics.get("rows") or 0), int(metrics.get("null_cells") or 0), list(written.columns), shapes)
    log.info("gold rows=%d null_cells=%d columns=%s inputs=%s", audit.rows, audit.null_cells, audit.columns, shapes)
    return written, audit


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table built from the raw traffic and weather tables, written as Parquet and CSV."""
    out = run_dir(spark, "gold")
    base = data_dir.rstrip("/")
    gold, _ = run_build_gold(spark, f"{base}/traffic_readings.parquet", f"{base}/weather_reports.parquet", out)
    return gold.select(*GOLD_COLUMNS)


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row about the gold table: its rows, null cells and columns, and the shapes of the cleaned tables it pairs."""
    base = data_dir.rstrip("/")
    _, audit = run_build_gold(spark, f"{base}/traffic_readings.parquet", f"{base}/weather_reports.parquet", run_dir(spark, "gold"))
    row = (audit.rows, audit.null_cells, audit.columns, *audit.input_shapes["traffic"], *audit.input_shapes["weather"])
    return spark.createDataFrame(
        [row],
        "gold_rows bigint, null_cells bigint, gold_columns array<string>, traffic_rows bigint, traffic_columns int, "
        "weather_rows bigint, weather_columns int",
    )


def coverage(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Per city of the cleaned readings: how many there are, how many have a weather report of their hour, and the gold rows they give.

    Both tables are counted by city and hour first, so no pair of rows is formed.
    A null city is a row of its own and matches nothing.
    """
    keys = ["city", "merge_key"]
    readings = with_merge_key(traffic).groupBy(*keys).agg(F.count("*").alias("n"))
    reports = with_merge_key(weather).groupBy(*keys).agg(F.count("*").alias("reports"))
    paired = readings.join(reports, keys, "left").withColumn("reports", F.coalesce("reports", F.lit(0)))
    counts = paired.groupBy("city").agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(F.col("reports") > 0, F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.col("n") * F.col("reports")).alias("gold_rows"),
    )
    return counts.withColumn("matched_share", F.col("matched") / F.col("readings"))


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the share of cleaned traffic readings that reach gold, and those that the join loses."""
    return coverage(*_silver(spark, data_dir, "coverage"))


def _silver(spark: SparkSession, data_dir: str, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Both raw tables cleaned and written to a fresh folder."""
    raw = (read_table(spark, data_dir, name) for name in ("traffic_readings", "weather_reports"))
    return write_silver(*raw, f"{run_dir(spark, purpose)}/silver")


def nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned reading once, with the one report of its city nearest in time, at most an hour away."""
    traffic, weather = _silver(spark, data_dir, "nearest")
    reports = weather.withColumnRenamed("visibility_m", "visibility_m_weather")
    return nearest_reports(traffic.withColumnRenamed("visibility_m", "visibility_m_traffic"), reports, WEATHER_FIELDS)


LAG_CAUSES = ["temperature_c", "humidity", "rain_mm", "wind_speed_kmh", "visibility_m", "air_pressure_hpa"]
LAG_EFFECTS = ["vehicle_count", "avg_speed_kmh", "accident_count"]


def weather_lag_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether traffic follows the weather at once or up to six hours later."""
    traffic, weather = _silver(spark, data_dir, "lags")
    found = lagged_correlations(weather, traffic, LAG_CAUSES, LAG_EFFECTS)
    return found.withColumnsRenamed({"cause": "weather_measure", "effect": "traffic_measure"})


def main(argv: list[str]) -> int:
    if len(argv) not in (3, 4):
        print("usage: python -m stormgauge.plans.gold TRAFFIC WEATHER OUTPUT_FOLDER [parquet|csv]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("build-gold").getOrCreate()
    fmt = argv[3] if len(argv) == 4 else "parquet"
    _, audit = run_build_gold(spark, argv[0], argv[1], argv[2], input_format=fmt)
    print(f"gold rows: {audit.rows}")
    print(f"total null cells: {audit.null_cells}")
    print(f"columns: {', '.join(audit.columns)}")
    for name, (r, c) in audit.input_shapes.items():
        print(f"{name} input: {r} rows x {c} columns")
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))


# Reference SQL (DuckDB, tables as views under their names): nearest hour with ties to the even hour.
ROUND_TO_HOUR_SQL = """
WITH t AS (SELECT DISTINCT date_time, epoch_us(date_time) AS us FROM merged_observations),
h AS (SELECT date_time, us, floor(us / 3600000000)::BIGINT AS hours FROM t)
SELECT date_time,
       make_timestamp((hours + CASE WHEN us - hours * 3600000000 > 1800000000
                                      OR (us - hours * 3600000000 = 1800000000 AND hours % 2 = 1) THEN 1 ELSE 0 END) * 3600000000) AS merge_key
FROM h
"""

VALIDATE_TIMESTAMPS_SQL = f"""
SELECT 'traffic_readings' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE p.parsed IS NULL)::BIGINT AS invalid,
       count(*) FILTER (WHERE p.parsed IS NULL) = 0 AS passed
FROM traffic_readings t LEFT JOIN ({parse_times_sql("traffic_readings")}) p ON t.date_time = p.raw
UNION ALL
SELECT 'weather_reports', count(*)::BIGINT, count(*) FILTER (WHERE p.parsed IS NULL)::BIGINT, count(*) FILTER (WHERE p.parsed IS NULL) = 0
FROM weather_reports w LEFT JOIN ({parse_times_sql("weather_reports")}) p ON w.date_time = p.raw
"""


def _hour_key_sql(ts: str) -> str:
    """DuckDB nearest whole hour of ``ts``, exact halves to the even hour."""
    us = f"epoch_us({ts})"
    hours = f"floor({us} / 3600000000)::BIGINT"
    rest = f"({us} - {hours} * 3600000000)"
    return (
        f"make_timestamp(({hours} + CASE WHEN {rest} > 1800000000 OR ({rest} = 1800000000 AND {hours} % 2 = 1) "
        f"THEN 1 ELSE 0 END) * 3600000000)"
    )


HOURLY_JOIN_SQL = f"""
WITH tp AS ({parse_times_sql("traffic_readings")}),
wp AS ({parse_times_sql("weather_reports")}),
t AS (SELECT r.traffic_id, tp.parsed AS traffic_time, regexp_replace(r.city, '^\\s+|\\s+$', '', 'g') AS city
      FROM traffic_readings r JOIN tp ON r.date_time = tp.raw WHERE tp.parsed IS NOT NULL),
w AS (SELECT r.weather_id, wp.parsed AS weather_time, regexp_replace(r.city, '^\\s+|\\s+$', '', 'g') AS city
      FROM weather_reports r JOIN wp ON r.date_time = wp.raw WHERE wp.parsed IS NOT NULL),
tk AS (SELECT *, {_hour_key_sql('traffic_time')} AS merge_key FROM t WHERE city IS NOT NULL AND city <> ''),
wk AS (SELECT *, {_hour_key_sql('weather_time')} AS merge_key FROM w WHERE city IS NOT NULL AND city <> '')
SELECT tk.traffic_id, tk.traffic_time, tk.city, wk.weather_id, wk.weather_time, tk.merge_key
FROM tk JOIN wk ON tk.city = wk.city AND tk.merge_key = wk.merge_key
"""
