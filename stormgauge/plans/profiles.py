"""Profiling jobs: the raw traffic feed's quality report and the merged table's overview page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.numbers import to_integer_id
from stormgauge.functions.times import parse_timestamp
from stormgauge.operators import profiling
from stormgauge.sources.tables import TRAFFIC_COLUMNS, read_table

DIRTY_MEASURES = ["vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m"]


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings").select(*TRAFFIC_COLUMNS)


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merged_observations")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, surplus duplicate rows and missing cells of the raw traffic feed."""
    return profiling.overview(_traffic(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per raw traffic column, most first."""
    return profiling.distinct_counts(_traffic(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per raw traffic column (within a few percent; exact when few)."""
    return profiling.approx_distinct_counts(_traffic(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per raw traffic column."""
    return profiling.describe_categorical(_traffic(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surplus copy of a repeated raw traffic row."""
    return profiling.duplicate_rows(_traffic(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated reading numbers ('123' and '123.0' alike; unreadable ids form the null group)."""
    return profiling.duplicate_keys(_traffic(spark, data_dir), to_integer_id(F.col("traffic_id")))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each raw traffic column."""
    return profiling.top_values(_traffic(spark, data_dir), 10)


def unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct raw spellings of congestion level and road condition, null included."""
    return profiling.unique_values(_traffic(spark, data_dir), ["congestion_level", "road_condition"])


def digit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit-only cells against all others, per raw traffic column."""
    return profiling.digit_check(_traffic(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest numeral, text cells and null cells of each dirty measure."""
    return profiling.numeric_ranges(_traffic(spark, data_dir), DIRTY_MEASURES)


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw times cannot be read, their share, null times, and ten examples."""
    raw = _traffic(spark, data_dir)
    return profiling.invalid_values(raw, F.col("date_time"), parse_timestamp(F.col("date_time")), 10)


def traffic_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table of the feed's quality figures: ``(section, column_name, metric, value)``.

    Sections: shape, nulls, distinct, duplicates, top values, digit checks,
    numeric ranges and invalid dates.  Values are text so every figure fits one
    column.
    """
    raw = _traffic(spark, data_dir)
    parts = []
    ov = profiling.overview(raw)
    parts.append(
        ov.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit("shape").alias("section"), F.lit(None).cast("string").alias("column_name"), F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in ["rows", "columns", "duplicate_rows", "missing_cells"]]
                )
            ).alias("s")
        ).select("s.*")
    )
    nulls = profiling.null_profile(raw)
    parts.append(nulls.select(F.lit("nulls").alias("section"), "column_name", F.lit("missing").alias("metric"), F.col("missing").cast("string").alias("value")))
    dk = profiling.duplicate_keys(raw, to_integer_id(F.col("traffic_id")))
    parts.append(dk.select(F.lit("duplicates").alias("section"), F.lit("traffic_id").alias("column_name"), F.lit("repeated").alias("metric"), F.col("repeated").cast("string").alias("value")))
    tv = profiling.top_values(raw, 10)
    parts.append(tv.select(F.lit("top_values").alias("section"), "column_name", F.concat(F.lit("rank "), F.col("rank").cast("string"), F.lit(": "), F.col("value")).alias("metric"), F.col("count").cast("string").alias("value")))
    dc = profiling.digit_check(raw)
    parts.append(dc.select(F.lit("digit_check").alias("section"), "column_name", F.lit("digit_cells").alias("metric"), F.col("digit_cells").cast("string").alias("value")))
    nr = profiling.numeric_ranges(raw, DIRTY_MEASURES)
    for m in ["min_value", "max_value", "text_cells"]:
        parts.append(nr.select(F.lit("numeric_ranges").alias("section"), "column_name", F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")))
    inv = profiling.invalid_values(raw, F.col("date_time"), parse_timestamp(F.col("date_time")), 10)
    parts.append(inv.select(F.lit("invalid_dates").alias("section"), F.lit("date_time").alias("column_name"), F.lit("invalid").alias("metric"), F.col("invalid").cast("string").alias("value")))
    parts.append(inv.select(F.lit("invalid_dates").alias("section"), F.lit("date_time").alias("column_name"), F.lit("examples").alias("metric"), F.array_join("examples", " | ").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and quartiles of every numeric merged column."""
    return profiling.describe_numeric(_merged(spark, data_dir))


def columns_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table's columns sorted into numeric, categorical and time groups."""
    return profiling.columns_by_kind(_merged(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page of an uploaded table as ``(section, column_name, metric, value)`` rows.

    Shape and duplicates, then per column its type, non-null and distinct
    counts and missing share, then the first and last five rows by reading
    number rendered as JSON text.
    """
    df = _merged(spark, data_dir)
    ov = profiling.overview(df, nan_is_missing=True)
    shape = ov.select(
        F.explode(
            F.array(*[F.struct(F.lit("shape").alias("section"), F.lit(None).cast("string").alias("column_name"), F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in ["rows", "columns", "duplicate_rows", "missing_cells"]])
        ).alias("s")
    ).select("s.*")
    summary = profiling.column_summary(df)
    cols = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("columns").alias("section"), "column_name", F.lit("data_type").alias("metric"), F.col("data_type").alias("value")),
                F.struct(F.lit("columns").alias("section"), "column_name", F.lit("non_null").alias("metric"), F.col("non_null").cast("string").alias("value")),
                F.struct(F.lit("columns").alias("section"), "column_name", F.lit("distinct").alias("metric"), F.col("distinct").cast("string").alias("value")),
            )
        ).alias("s")
    ).select("s.*")
    nulls = profiling.null_profile(df).select(
        F.lit("columns").alias("section"), "column_name", F.lit("missing_pct").alias("metric"), F.col("missing_pct").cast("string").alias("value")
    )
    prev = profiling.preview(df, "traffic_id", 5).select(
        F.lit("preview").alias("section"),
        F.lit(None).cast("string").alias("column_name"),
        F.concat(F.col("end"), F.lit(" "), F.col("position").cast("string")).alias("metric"),
        F.to_json(F.struct(*df.columns)).alias("value"),
    )
    return shape.unionByName(cols).unionByName(nulls).unionByName(prev)


# Reference SQL (DuckDB, tables as views under their names) for the profiling jobs.
_RAW_TEXT = TRAFFIC_COLUMNS
_NUMERAL_SQL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

OVERVIEW_SQL = (
    "SELECT count(*)::BIGINT AS rows, 10::INTEGER AS columns, "
    "(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_readings)))::BIGINT AS duplicate_rows, "
    "(" + " + ".join(f"count(*) - count({c})" for c in _RAW_TEXT) + ")::BIGINT AS missing_cells "
    "FROM traffic_readings"
)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS \"distinct\" FROM traffic_readings" for c in _RAW_TEXT
)

TOP_VALUES_SQL = """
WITH cells AS (UNPIVOT traffic_readings ON COLUMNS(*) INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM counts)
SELECT column_name, rank::INTEGER AS rank, value, count::BIGINT AS count FROM ranked WHERE rank <= 10
"""

DESCRIBE_CATEGORICAL_SQL = """
WITH cells AS (UNPIVOT traffic_readings ON COLUMNS(*) INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rk FROM counts)
SELECT column_name, sum(count)::BIGINT AS count, count(*)::BIGINT AS "unique",
       max(CASE WHEN rk = 1 THEN value END) AS top, max(CASE WHEN rk = 1 THEN count END)::BIGINT AS freq
FROM ranked GROUP BY column_name
"""

UNIQUE_VALUES_SQL = (
    "SELECT DISTINCT 'congestion_level' AS column_name, congestion_level AS value FROM traffic_readings "
    "UNION ALL SELECT DISTINCT 'road_condition', road_condition FROM traffic_readings"
)

DIGIT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_full_match({c}, '\\p{{Nd}}+'))::BIGINT AS digit_cells, "
    f"(count(*) - count(*) FILTER (WHERE regexp_full_match({c}, '\\p{{Nd}}+')))::BIGINT AS other_cells FROM traffic_readings"
    for c in _RAW_TEXT
)

NUMERIC_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"min(CASE WHEN regexp_matches({_TRIM_SQL.format(c=c)}, '{_NUMERAL_SQL}') THEN TRY_CAST({_TRIM_SQL.format(c=c)} AS DOUBLE) END) AS min_value, "
    f"max(CASE WHEN regexp_matches({_TRIM_SQL.format(c=c)}, '{_NUMERAL_SQL}') THEN TRY_CAST({_TRIM_SQL.format(c=c)} AS DOUBLE) END) AS max_value, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({_TRIM_SQL.format(c=c)}, '{_NUMERAL_SQL}'))::BIGINT AS text_cells, "
    f"(count(*) - count({c}))::BIGINT AS null_cells FROM traffic_readings"
    for c in DIRTY_MEASURES
)

DUPLICATE_ROWS_SQL = (
    "SELECT " + ", ".join(_RAW_TEXT) + " FROM (SELECT *, row_number() OVER (PARTITION BY "
    + ", ".join(_RAW_TEXT) + ") AS copy FROM traffic_readings) WHERE copy > 1"
)

DUPLICATE_KEYS_SQL = f"""
WITH ids AS (
  SELECT CASE WHEN regexp_matches({_TRIM_SQL.format(c='traffic_id')}, '^[+-]?[0-9]+(\\.0*)?$')
              THEN TRY_CAST(regexp_extract({_TRIM_SQL.format(c='traffic_id')}, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS id
  FROM traffic_readings),
groups AS (SELECT id, count(*) AS n FROM ids GROUP BY id)
SELECT sum(n - 1)::BIGINT AS repeated, count(id)::BIGINT AS ids_seen, coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_ids FROM groups
"""

_MERGED_NUMERIC = [
    "traffic_id", "vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m_traffic", "weather_id",
    "temperature_c", "humidity", "rain_mm", "wind_speed_kmh", "visibility_m_weather", "air_pressure_hpa", "hour", "is_rush_hour",
]

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, "
    f"stddev_samp(s) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT v, v - min(v) OVER () AS s FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM merged_observations))"
    for c in _MERGED_NUMERIC
)
