"""Jobs over the raw traffic feed: null tokens, parsing, coercion, imputation and the silver table.

Run the cleaner as a job::

    python -m stormgauge.plans.traffic INPUT_PARQUET OUTPUT_PARQUET
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormgauge.functions.numbers import to_number
from stormgauge.functions.text import congestion_level, title_case
from stormgauge.functions.times import parse_timestamp
from stormgauge.operators import cleaning
from stormgauge.session import run_dir
from stormgauge.sources.files import write_parquet
from stormgauge.sources.tables import TRAFFIC_COLUMNS, read_table

NUMERIC_TRAFFIC_COLUMNS = ["traffic_id", "vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m"]


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings").select(*TRAFFIC_COLUMNS)


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with missing-value tokens turned into nulls; all else byte for byte."""
    return cleaning.normalize_null_tokens(_traffic(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text and the wall-clock time it parses to (null if unreadable)."""
    raw = _traffic(spark, data_dir).select(F.col("date_time").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", parse_timestamp(F.col("raw")).alias("parsed"))


def impute_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median reading time that replaces unusable times, how many rows get it, and the row count."""
    typed = _traffic(spark, data_dir).select(parse_timestamp(F.col("date_time")).alias("date_time"))
    stats = cleaning.measure_statistics(typed, [], time_column="date_time")
    schema = "median_time timestamp_ntz, filled bigint, rows bigint"
    return spark.createDataFrame([(stats.median_time, stats.time_filled, stats.rows)], schema)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column and distinct raw text: the number it holds, or null for words and blanks."""
    raw = _traffic(spark, data_dir)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in NUMERIC_TRAFFIC_COLUMNS])
    )
    distinct = raw.select(cells.alias("cell")).select("cell.*").distinct()
    value = F.when(
        F.col("column_name") == "avg_speed_kmh", to_number(F.col("raw"), non_negative=True)
    ).otherwise(to_number(F.col("raw")))
    return distinct.select("column_name", "raw", value.alias("value"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact median filling each measure's nulls and the number of cells it fills."""
    typed = cleaning.type_traffic(_traffic(spark, data_dir))
    stats = cleaning.measure_statistics(typed, cleaning.TRAFFIC_MEASURES)
    rows = [(c, stats.medians[c], stats.filled[c]) for c in cleaning.TRAFFIC_MEASURES]
    return spark.createDataFrame(rows, "column_name string, median double, filled bigint")


def map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw congestion text and its level: Low, Medium, High or Unknown."""
    raw = _traffic(spark, data_dir).select(F.col("congestion_level").alias("raw")).distinct()
    return raw.select("raw", congestion_level(F.col("raw")).alias("level"))


def title_case_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw road condition and its title-cased text (untrimmed)."""
    raw = _traffic(spark, data_dir).select(F.col("road_condition").alias("raw")).distinct()
    return raw.select("raw", title_case(F.col("raw")).alias("title"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent district and title-cased road condition that fill their nulls."""
    raw = _traffic(spark, data_dir)
    typed = raw.select(F.col("area"), title_case(F.col("road_condition")).alias("road_condition"))
    stats = cleaning.measure_statistics(typed, [], modes=["area", "road_condition"])
    rows = [(c, *stats.modes.get(c, (None, 0, 0))) for c in ["area", "road_condition"]]
    return spark.createDataFrame(rows, "column_name string, mode string, mode_count bigint, filled bigint")


def clip_iqr(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Interquartile clamp bounds of the imputed measures and how many values each bound moves."""
    typed = cleaning.type_traffic(_traffic(spark, data_dir))
    stats = cleaning.measure_statistics(typed, cleaning.TRAFFIC_CLAMPED, clamped=cleaning.TRAFFIC_CLAMPED, k=k)
    rows = [
        (c, b["q1"], b["q3"], b["lower"], b["upper"], b["clamped_low"], b["clamped_high"])
        for c, b in ((c, stats.bounds[c]) for c in cleaning.TRAFFIC_CLAMPED)
    ]
    schema = "column_name string, q1 double, q3 double, lower double, upper double, clamped_low bigint, clamped_high bigint"
    return spark.createDataFrame(rows, schema)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed without whole-row repeats (exact text; nulls equal)."""
    return cleaning.dedupe(_traffic(spark, data_dir))


def run_clean_traffic(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean the raw traffic Parquet at ``input_path`` and write silver Parquet to ``output_path``."""
    raw = spark.read.parquet(input_path).select(*TRAFFIC_COLUMNS)
    # Typed columns are parsed once and kept (spilling to disk if needed) for
    # the statistics pass and the final pass; lost blocks are recomputed.
    typed = cleaning.type_traffic(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver, _ = cleaning.clean_traffic_frame(None, typed=typed)
        write_parquet(silver, output_path)
    finally:
        typed.unpersist()
    return spark.read.parquet(output_path)


def clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver traffic table built from ``traffic_readings`` and written as Parquet."""
    out = run_dir(spark, "silver-traffic") + "/traffic.parquet"
    return run_clean_traffic(spark, f"{data_dir.rstrip('/')}/traffic_readings.parquet", out)


def run_clean_traffic_legacy(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean the raw traffic Parquet at ``input_path`` as the legacy cleaner did; replaces any earlier table at ``output_path``."""
    raw = spark.read.parquet(input_path).select(*TRAFFIC_COLUMNS)
    write_parquet(cleaning.clean_traffic_legacy_frame(raw), output_path)
    return spark.read.parquet(output_path)


def clean_traffic_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table of the legacy cleaner, written as Parquet, to compare with the present one."""
    out = run_dir(spark, "legacy-traffic") + "/traffic.parquet"
    return run_clean_traffic_legacy(spark, f"{data_dir.rstrip('/')}/traffic_readings.parquet", out)


def cleaner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings each fault of the legacy cleaner changes, by silver column."""
    return cleaning.compare_cleaners(_traffic(spark, data_dir))


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with faulty values and the names of their faulty columns, written as a quarantine table."""
    out = run_dir(spark, "quarantine") + "/traffic.parquet"
    write_parquet(cleaning.quarantined(_traffic(spark, data_dir)), out)
    return spark.read.parquet(out)


SILVER_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("traffic_id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("vehicle_count", T.DoubleType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("accident_count", T.DoubleType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("road_condition", T.StringType()),
        T.StructField("visibility_m", T.DoubleType()),
    ]
)


def main(argv: list[str]) -> int:
    """Clean a raw table from one path to another; ``--legacy`` keeps the faults of the legacy cleaner."""
    paths = [a for a in argv if a != "--legacy"]
    if len(paths) != 2 or any(p.startswith("-") for p in paths):
        print("usage: python -m stormgauge.plans.traffic [--legacy] INPUT_PARQUET OUTPUT_PARQUET", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("clean-traffic").getOrCreate()
    run = run_clean_traffic_legacy if "--legacy" in argv else run_clean_traffic
    out = run(spark, *paths)
    print(f"silver traffic rows: {out.count()} -> {paths[1]}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))


# Reference SQL (DuckDB, tables as views under their names) for the traffic jobs.
_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUMERAL_SQL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number_sql(c: str) -> str:
    t = _TRIM_SQL.format(c=c)
    return f"CASE WHEN regexp_matches({t}, '{_NUMERAL_SQL}') THEN TRY_CAST({t} AS DOUBLE) END"


MAP_CATEGORIES_SQL = f"""
SELECT raw, CASE lower({_TRIM_SQL.format(c='raw')})
  WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'med' THEN 'Medium' WHEN 'mid' THEN 'Medium'
  WHEN 'high' THEN 'High' WHEN 'hi' THEN 'High' ELSE 'Unknown' END AS level
FROM (SELECT DISTINCT congestion_level AS raw FROM traffic_readings)
"""

IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont(v, 0.5) AS median, (count(*) - count(v))::BIGINT AS filled "
    f"FROM (SELECT {_number_sql(c) if c != 'avg_speed_kmh' else 'CASE WHEN ' + _number_sql(c) + ' >= 0 THEN ' + _number_sql(c) + ' END'} AS v FROM traffic_readings)"
    for c in cleaning.TRAFFIC_MEASURES
)

COERCE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw, "
    + (f"CASE WHEN {_number_sql(c)} >= 0 THEN {_number_sql(c)} END" if c == "avg_speed_kmh" else _number_sql(c))
    + " AS value FROM traffic_readings"
    for c in NUMERIC_TRAFFIC_COLUMNS
)

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM traffic_readings"


def _repaired_time_sql(col: str) -> str:
    """DuckDB text repair of a raw time, step for step as in the time parser."""
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    s = f"replace(replace(replace(replace({s}, '99:99', '00:00'), '99:61', '00:01'), 'T', ' '), 'Z', '')"
    s = f"regexp_replace(regexp_replace({s}, '^\\s+|\\s+$', '', 'g'), ' {{2,}}', ' ', 'g')"
    s = f"regexp_replace({s}, '^([^ -]*-[^ -]*-[^ -]*)$', '\\1 00:00')"
    s = f"regexp_replace({s}, '^([^ -]*-[^ -]*-[^ -]*) ([^ ]*)( .*)?$', '\\1 \\2')"
    s = f"regexp_replace({s}, '^([^ -]*)-00-', '\\1-01-')"
    return f"regexp_replace({s}, '^([^ -]*-[^ -]*)-00 ', '\\1-01 ')"


# Accepted layouts after repair: dash date with a 24-hour time, day-first slash
# date with a 24-hour time, day-first slash date with a 12-hour clock hour.
_DASH_SQL = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?$"
_SLASH_SQL = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$"
_CLOCK_SQL = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]) ?([AaPp][Mm])$"


def _field_sql(pattern: str, group: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(s, '{pattern}', {group}), '') AS INTEGER)"


def _pick_sql(dash: str, slash: str, clock: str) -> str:
    return (
        f"CASE WHEN regexp_matches(s, '{_DASH_SQL}') THEN {dash} WHEN regexp_matches(s, '{_SLASH_SQL}') THEN {slash} "
        f"WHEN regexp_matches(s, '{_CLOCK_SQL}') THEN {clock} END"
    )


def parse_times_sql(table: str) -> str:
    """DuckDB: each distinct non-null raw ``date_time`` of ``table`` and the time it parses to."""
    return _PARSE_TEMPLATE.replace("__TABLE__", table)


_PARSE_TEMPLATE = f"""
WITH r AS (SELECT DISTINCT date_time AS raw FROM __TABLE__ WHERE date_time IS NOT NULL),
s AS (SELECT raw, {_repaired_time_sql('raw')} AS s FROM r),
f AS (SELECT raw,
  {_pick_sql(_field_sql(_DASH_SQL, 1), _field_sql(_SLASH_SQL, 3), _field_sql(_CLOCK_SQL, 3))} AS y,
  {_pick_sql(_field_sql(_DASH_SQL, 2), _field_sql(_SLASH_SQL, 2), _field_sql(_CLOCK_SQL, 2))} AS mo,
  {_pick_sql(_field_sql(_DASH_SQL, 3), _field_sql(_SLASH_SQL, 1), _field_sql(_CLOCK_SQL, 1))} AS d,
  {_pick_sql(_field_sql(_DASH_SQL, 4), _field_sql(_SLASH_SQL, 4),
             _field_sql(_CLOCK_SQL, 4) + " % 12 + CASE WHEN lower(regexp_extract(s, '" + _CLOCK_SQL + "', 5)) = 'pm' THEN 12 ELSE 0 END")} AS h,
  {_pick_sql(_field_sql(_DASH_SQL, 5), _field_sql(_SLASH_SQL, 5), "0")} AS mi,
  CASE WHEN regexp_matches(s, '{_DASH_SQL}') THEN coalesce({_field_sql(_DASH_SQL, 6)}, 0) ELSE 0 END AS se
  FROM s)
SELECT raw, CASE WHEN y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND d >= 1 AND d <= day(last_day(make_date(y, mo, 1)))
                  AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND se BETWEEN 0 AND 59
             THEN make_timestamp(y, mo, d, h, mi, se) END AS parsed
FROM f
"""

PARSE_TIMESTAMPS_SQL = parse_times_sql("traffic_readings")

CALENDAR_FEATURES_SQL = f"""
SELECT DISTINCT parsed AS date_time, dayname(parsed) AS day_of_week, isodow(parsed) >= 6 AS is_weekend,
       hour(parsed)::INTEGER AS hour, CASE WHEN hour(parsed) IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END::INTEGER AS is_rush_hour
FROM ({PARSE_TIMESTAMPS_SQL}) WHERE parsed IS NOT NULL
"""

INVALID_DATES_SQL = f"""
WITH p AS ({PARSE_TIMESTAMPS_SQL}),
j AS (SELECT t.date_time, p.parsed FROM traffic_readings t LEFT JOIN p ON t.date_time = p.raw)
SELECT count(*) FILTER (WHERE date_time IS NOT NULL AND parsed IS NULL)::BIGINT AS invalid,
       100.0 * count(*) FILTER (WHERE date_time IS NOT NULL AND parsed IS NULL) / count(*) AS invalid_pct,
       count(*) FILTER (WHERE date_time IS NULL)::BIGINT AS null_times,
       (SELECT list(raw ORDER BY raw) FROM (SELECT raw FROM p WHERE parsed IS NULL ORDER BY raw LIMIT 10)) AS examples
FROM j
"""
