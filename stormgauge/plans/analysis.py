"""Chart aggregates and multivariate statistics of the merged traffic x weather table."""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.operators import charts, distributions, factors
from stormgauge.session import run_dir
from stormgauge.sources.files import write_csv
from stormgauge.sources.tables import read_table


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merged_observations")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per raw congestion-level text, missing included."""
    return distributions.category_counts(read_table(spark, data_dir, "traffic_readings"), "congestion_level")


def nested_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per district within each city, with city totals."""
    return distributions.nested_counts(_merged(spark, data_dir), "city", "area")


def aggregate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, total and count of vehicle counts per hour of day."""
    return distributions.aggregate_by_time(_merged(spark, data_dir), "hour", "vehicle_count")


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vehicle count by day of week and hour of day."""
    return distributions.weekday_hour_pivot(_merged(spark, data_dir), "vehicle_count")


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of average speed."""
    if not 10 <= bins <= 100:
        raise ValueError("bins must be between 10 and 100")
    return distributions.histogram(_merged(spark, data_dir), F.col("avg_speed_kmh"), bins)


def kde(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Gaussian density of average speed on 200 points, scaled to histogram counts."""
    return distributions.kde(_merged(spark, data_dir), F.col("avg_speed_kmh"), bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the nine analysis measures."""
    return distributions.box_stats(_merged(spark, data_dir), factors.ANALYSIS_MEASURES)


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures behind every chart of the dashboard, for all columns of the merged table."""
    return charts.dashboard_charts(_merged(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures as population z-scores, keyed by reading and report number."""
    return factors.standardize(_merged(spark, data_dir), factors.ANALYSIS_MEASURES, keep=["traffic_id", "weather_id"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the nine measures, 81 rows."""
    r = factors.correlation_matrix(_merged(spark, data_dir), factors.ANALYSIS_MEASURES)
    return factors.matrix_rows(spark, r, factors.ANALYSIS_MEASURES, "r")


def _adequacy(spark: SparkSession, r: np.ndarray) -> DataFrame:
    found = factors.kmo(r)
    per, overall = found or ([None] * len(r), None)
    rows = [(n, None if v is None else float(v)) for n, v in zip([*factors.ANALYSIS_MEASURES, "overall"], [*per, overall], strict=True)]
    return spark.createDataFrame(rows, "variable string, kmo double")


def _ranked_eigenvalues(spark: SparkSession, r: np.ndarray) -> DataFrame:
    rows = [(i + 1, float(v), bool(v > 1.0)) for i, v in enumerate(factors.eigenvalues(r))]
    return spark.createDataFrame(rows, "rank int, eigenvalue double, retained boolean")


def _filled_correlation(merged: DataFrame) -> np.ndarray:
    return factors.correlation_matrix(factors.median_filled(merged, factors.ANALYSIS_MEASURES), factors.ANALYSIS_MEASURES)


def _wide_loadings(spark: SparkSession, load: np.ndarray, names: list[str] | None = None) -> DataFrame:
    names = names or [f"factor_{i + 1}" for i in range(load.shape[1])]
    rows = [(v, *map(float, row)) for v, row in zip(factors.ANALYSIS_MEASURES, load, strict=True)]
    return spark.createDataFrame(rows, ", ".join(["variable string", *(f"`{n}` double" for n in names)]))


def _top_variables(load: np.ndarray, k: int) -> list[list[tuple[str, float]]]:
    """Per factor the ``k`` measures with the highest signed loading, ties to the smaller name."""
    return [sorted(zip(factors.ANALYSIS_MEASURES, map(float, column), strict=True), key=lambda x: (-x[1], x[0]))[:k] for column in load.T]


def kmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaiser-Meyer-Olkin adequacy per measure and overall."""
    return _adequacy(spark, factors.correlation_matrix(_merged(spark, data_dir), factors.ANALYSIS_MEASURES))


def eigenvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the median-filled correlation matrix, largest first, marking those above one."""
    return _ranked_eigenvalues(spark, _filled_correlation(_merged(spark, data_dir)))


def factor_loadings(spark: SparkSession, data_dir: str, n_factors: int = 3) -> DataFrame:
    """Three-factor minimum-residual loadings with varimax rotation, one row per measure and factor."""
    load, _ = factors.factor_model(_filled_correlation(_merged(spark, data_dir)), n_factors)
    rows = [(v, j + 1, float(load[i, j])) for i, v in enumerate(factors.ANALYSIS_MEASURES) for j in range(load.shape[1])]
    return spark.createDataFrame(rows, "variable string, factor int, loading double")


def top_loadings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest signed loadings on each factor (ties to the smaller name)."""
    load, _ = factors.factor_model(_filled_correlation(_merged(spark, data_dir)))
    rows = [(j + 1, rank, v, x) for j, top in enumerate(_top_variables(load, k)) for rank, (v, x) in enumerate(top, 1)]
    return spark.createDataFrame(rows, "factor int, rank int, variable string, loading double")


def factor_table(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """The loadings as a wide table: one row per measure, one column per named factor."""
    load, _ = factors.factor_model(_filled_correlation(_merged(spark, data_dir)))
    return _wide_loadings(spark, load, names)


def run_factor_study(spark: SparkSession, input_path: str, output_dir: str, names: list[str] | None = None) -> DataFrame:
    """Study the merged Parquet table at ``input_path``: how much three factors explain, and what drives them.

    Writes header CSV tables into ``output_dir``: ``adequacy.csv`` (whether
    the measures suit a factor model), ``correlations.csv``,
    ``eigenvalues.csv`` and ``loadings.csv``, whose columns may be given
    ``names``.  Returns one row per factor with its explained variance, its
    share and its three highest measures.
    """
    merged = spark.read.parquet(input_path)
    raw = factors.correlation_matrix(merged, factors.ANALYSIS_MEASURES)
    filled = _filled_correlation(merged)
    load, _ = factors.factor_model(filled)
    tables = {
        "adequacy": _adequacy(spark, raw),
        "correlations": factors.matrix_rows(spark, raw, factors.ANALYSIS_MEASURES, "r"),
        "eigenvalues": _ranked_eigenvalues(spark, filled),
        "loadings": _wide_loadings(spark, load, names),
    }
    for name, table in tables.items():
        write_csv(table.coalesce(1), f"{output_dir.rstrip('/')}/{name}.csv")
    explained = (load**2).sum(axis=0)
    rows = [(j + 1, float(v), float(v) / len(load), [name for name, _ in top]) for j, (v, top) in enumerate(zip(explained, _top_variables(load, 3), strict=True))]
    return spark.createDataFrame(rows, "factor int, explained_variance double, explained_share double, top_variables array<string>")


def factor_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor study of the merged table; its CSV tables go to a fresh folder."""
    return run_factor_study(spark, f"{data_dir.rstrip('/')}/merged_observations.parquet", run_dir(spark, "factor-study"))


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 5):
        print("usage: python -m stormgauge.plans.analysis MERGED_PARQUET OUTPUT_DIR [NAME1 NAME2 NAME3]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("factor-study").getOrCreate()
    run_factor_study(spark, argv[0], argv[1], argv[2:] or None).show(truncate=False)
    return 0


# Reference SQL (DuckDB, tables as views under their names) for the chart and statistics jobs.
CATEGORY_COUNTS_SQL = (
    "SELECT congestion_level AS value, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share "
    "FROM traffic_readings GROUP BY congestion_level"
)

NESTED_COUNTS_SQL = """
SELECT 'area' AS level, city, area, count(*)::BIGINT AS count FROM merged_observations
WHERE city IS NOT NULL AND area IS NOT NULL GROUP BY city, area
UNION ALL
SELECT 'city', city, NULL, count(*)::BIGINT FROM merged_observations
WHERE city IS NOT NULL AND area IS NOT NULL GROUP BY city
"""

AGGREGATE_BY_TIME_SQL = (
    "SELECT hour, avg(vehicle_count) AS mean, quantile_cont(vehicle_count, 0.5) AS median, "
    "coalesce(sum(vehicle_count), 0)::DOUBLE AS total, count(vehicle_count)::BIGINT AS count "
    "FROM merged_observations WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour"
)

WEEKDAY_HOUR_PIVOT_SQL = (
    "SELECT day_of_week, "
    + ", ".join(f"avg(vehicle_count) FILTER (WHERE hour = {h}) AS hour_{h}" for h in range(24))
    + " FROM merged_observations GROUP BY day_of_week"
)

HISTOGRAM_SQL = """
WITH v AS (SELECT avg_speed_kmh AS v FROM merged_observations WHERE avg_speed_kmh IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT least(greatest(floor((v - lo) / ((hi - lo) / 20))::INTEGER + 1, 1), 20) AS bin FROM v, r),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / 20 AS lower, lo + g.bin * (hi - lo) / 20 AS upper,
       coalesce(c.count, 0)::BIGINT AS count
FROM r, generate_series(1, 20) AS g(bin) LEFT JOIN c ON c.bin = g.bin ORDER BY bin
"""

KDE_SQL = """
WITH v AS (SELECT avg_speed_kmh AS v FROM merged_observations WHERE avg_speed_kmh IS NOT NULL),
p AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i AS point, lo + (i - 1) * (hi - lo) / 199 AS x FROM p, generate_series(1, 200) AS s(i) WHERE n >= 2 AND h > 0)
SELECT g.point::INTEGER AS point, g.x,
       sum(exp(-((g.x - v.v) / p.h) * ((g.x - v.v) / p.h) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-((g.x - v.v) / p.h) * ((g.x - v.v) / p.h) / 2)) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 20 AS scaled
FROM g, v, p GROUP BY g.point, g.x, p.n, p.h, p.hi, p.lo ORDER BY point
"""


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, q1, median, q3,
       (SELECT min({c}) FROM merged_observations WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max({c}) FROM merged_observations WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CASE WHEN q1 IS NOT NULL THEN (SELECT count(*) FROM merged_observations WHERE {c} < q1 - 1.5 * (q3 - q1)) END::BIGINT AS outliers_low,
       CASE WHEN q1 IS NOT NULL THEN (SELECT count(*) FROM merged_observations WHERE {c} > q3 + 1.5 * (q3 - q1)) END::BIGINT AS outliers_high
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3 FROM merged_observations)"""


BOX_STATS_SQL = " UNION ALL ".join(_box_sql(c) for c in factors.ANALYSIS_MEASURES)

STANDARDIZE_SQL = (
    "SELECT traffic_id, weather_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in factors.ANALYSIS_MEASURES
    )
    + " FROM merged_observations"
)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS variable, '{b}' AS other, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
    f"OR stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
    f"ELSE corr({a}, {b}) END AS r FROM merged_observations"
    for a in factors.ANALYSIS_MEASURES
    for b in factors.ANALYSIS_MEASURES
)

# All charts together: the SQL of the single charts for every column the dashboard offers.
_CHART_NUMBERS = [
    "vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m_traffic", "temperature_c", "humidity", "rain_mm",
    "wind_speed_kmh", "visibility_m_weather", "air_pressure_hpa", "hour", "is_rush_hour",
]
_CHART_TEXTS = ["city", "area", "congestion_level", "road_condition", "season", "weather_condition", "day_of_week", "is_weekend"]
_BOX_FIGURES = ["q1", "median", "q3", "whisker_low", "whisker_high", "outliers_low", "outliers_high"]


def _chart_sql(columns: str, source: str) -> str:
    return f"SELECT {columns} FROM ({source})"


DASHBOARD_CHARTS_SQL = " UNION ALL ".join(
    [
        _chart_sql(f"'histogram' AS chart, '{c}' AS column_name, NULL AS label, bin AS slot, count, lower::DOUBLE AS value", HISTOGRAM_SQL.replace("avg_speed_kmh", c))
        for c in _CHART_NUMBERS
    ]
    + [_chart_sql(f"'density', '{c}', NULL, point, NULL, scaled", KDE_SQL.replace("avg_speed_kmh", c)) for c in _CHART_NUMBERS]
    + [
        _chart_sql(f"'box', '{c}', '{f}', NULL, " + (f"{f}, NULL" if f.startswith("outliers") else f"NULL, {f}"), _box_sql(c))
        for c in _CHART_NUMBERS
        for f in _BOX_FIGURES
    ]
    + [f"SELECT 'category', '{c}', {c}::VARCHAR, NULL, count(*), NULL FROM merged_observations GROUP BY {c}" for c in _CHART_TEXTS]
    + [f"SELECT 'hourly', '{c}', NULL, hour, NULL, avg({c}) FROM merged_observations WHERE hour IS NOT NULL GROUP BY hour" for c in _CHART_NUMBERS]
    + ["SELECT 'heatmap', 'vehicle_count', day_of_week, hour, NULL, avg(vehicle_count) FROM merged_observations GROUP BY day_of_week, hour"]
)


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
