"""Declared schemas of the domain tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw traffic feed: every column is text exactly as the sensors deliver it.
TRAFFIC_COLUMNS = [
    "traffic_id",
    "date_time",
    "city",
    "area",
    "vehicle_count",
    "avg_speed_kmh",
    "accident_count",
    "congestion_level",
    "road_condition",
    "visibility_m",
]
TRAFFIC_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRAFFIC_COLUMNS])

# The raw weather reports: numbered reports with typed measures and a text visibility.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("weather_id", T.LongType(), True),
        T.StructField("date_time", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("season", T.StringType(), True),
        T.StructField("temperature_c", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("rain_mm", T.DoubleType(), True),
        T.StructField("wind_speed_kmh", T.DoubleType(), True),
        T.StructField("visibility_m", T.StringType(), True),
        T.StructField("weather_condition", T.StringType(), True),
        T.StructField("air_pressure_hpa", T.DoubleType(), True),
    ]
)
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

# The gold table: one traffic reading paired with one weather report of its city and hour.
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("traffic_id", T.LongType(), True),
        T.StructField("date_time", T.TimestampNTZType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("area", T.StringType(), True),
        T.StructField("vehicle_count", T.DoubleType(), True),
        T.StructField("avg_speed_kmh", T.DoubleType(), True),
        T.StructField("accident_count", T.DoubleType(), True),
        T.StructField("congestion_level", T.StringType(), True),
        T.StructField("road_condition", T.StringType(), True),
        T.StructField("visibility_m_traffic", T.DoubleType(), True),
        T.StructField("weather_id", T.LongType(), True),
        T.StructField("season", T.StringType(), True),
        T.StructField("temperature_c", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("rain_mm", T.DoubleType(), True),
        T.StructField("wind_speed_kmh", T.DoubleType(), True),
        T.StructField("visibility_m_weather", T.DoubleType(), True),
        T.StructField("weather_condition", T.StringType(), True),
        T.StructField("air_pressure_hpa", T.DoubleType(), True),
        T.StructField("day_of_week", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("is_rush_hour", T.IntegerType(), True),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
