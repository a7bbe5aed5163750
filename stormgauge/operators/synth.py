"""Dirty test-data generators that produce tables of any size as Spark jobs.

Rows start from ``spark.range(n)``; every draw is a hash of the seed, the
row number and a purpose tag, so the output depends only on the parameters.
Distributions: Box-Muller normals, Poisson draws by inverse distribution,
exponential and gamma(2) from logarithms of uniforms, weighted categories from
cumulative thresholds.  Defects are added
with the fault-injection operators' conventions: nulls, junk text, outliers,
mixed time layouts, copies and a final shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.functions.hashing import uniform, uniform_index
from stormgauge.functions.times import epoch_micros, season_of_month
from stormgauge.operators.faults import consecutive_index

# Districts of the default city, and the categorical values a sensor reports.
DEFAULT_AREAS = ["Camden", "Chelsea", "Islington", "Southwark", "Kensington", "Greenwich", "Hackney", "Hammersmith"]
CONGESTION = ["Low", "Medium", "High"]
ROAD_CONDITIONS = ["Dry", "Wet", "Snowy", "Damaged"]
# Weather conditions and their probabilities.
WEATHER_CONDITIONS = [("Clear", 0.4), ("Rain", 0.25), ("Fog", 0.15), ("Storm", 0.1), ("Snow", 0.1)]
# Seasonal temperature mean and standard deviation (degrees C).
SEASON_TEMPERATURE = {"Winter": (5.0, 5.0), "Spring": (12.0, 6.0), "Summer": (22.0, 5.0), "Autumn": (13.0, 5.0)}


def _u(seed: int, purpose: str) -> Column:
    return uniform(seed, purpose, [F.col("id")])


def _normal(seed: int, purpose: str, mean: float, sd: float) -> Column:
    u1 = F.greatest(_u(seed, purpose + ":1"), F.lit(1e-300))
    u2 = _u(seed, purpose + ":2")
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _poisson(seed: int, purpose: str, lam: float) -> Column:
    """A Poisson draw by inverse distribution; values left out at either end have a chance below 1e-15."""
    reach = 9 * math.sqrt(lam) + 20
    first = max(0, int(lam - reach))
    chances = (math.exp(k * math.log(lam) - lam - math.lgamma(k + 1)) for k in range(first, int(lam + reach)))
    below = F.filter(F.array(*map(F.lit, accumulate(chances))), lambda c: c < _u(seed, purpose))
    return (F.size(below) + first).cast("double")


def _choice(seed: int, purpose: str, values: Sequence[str]) -> Column:
    idx = uniform_index(seed, purpose, [F.col("id")], len(values)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def _weighted(seed: int, purpose: str, weighted: Sequence[tuple[str, float]]) -> Column:
    u = _u(seed, purpose)
    out = F.lit(weighted[-1][0])
    acc = 0.0
    thresholds = []
    for v, w in weighted:
        acc += w
        thresholds.append((v, acc))
    for v, t in reversed(thresholds[:-1]):
        out = F.when(u < t, F.lit(v)).otherwise(out)
    return out


def _nulls(c: Column, seed: int, purpose: str, p: float) -> Column:
    return F.when(_u(seed, "null:" + purpose) >= p, c)


def _junk(c: Column, seed: int, purpose: str, p: float, tokens: Sequence[str]) -> Column:
    return F.when(_u(seed, "junk:" + purpose) < p, _choice(seed, "junkpick:" + purpose, tokens)).otherwise(c.cast("string"))


def _outliers(c: Column, seed: int, purpose: str, p: float, values: Sequence[float]) -> Column:
    return F.when(_u(seed, "out:" + purpose) < p, F.element_at(F.array(*[F.lit(float(v)) for v in values]), (uniform_index(seed, "outpick:" + purpose, [F.col("id")], len(values)) + 1).cast("int"))).otherwise(c)


def _times(seed: int, start: str, end: str) -> Column:
    lo = F.lit(start).cast("timestamp_ntz")
    minutes = F.floor((epoch_micros(F.lit(end).cast("timestamp_ntz")) - epoch_micros(lo)) / F.lit(60_000_000))
    offset = F.floor(_u(seed, "time") * (minutes + 1)).cast("bigint")
    return F.timestamp_add("MINUTE", offset, lo)


def _numeric_text(c: Column) -> Column:
    """Integral doubles as plain integers, others as their decimal text."""
    return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def generate_traffic(
    spark: SparkSession,
    rows: int,
    cities: DataFrame | Sequence[str] = ("London",),
    seed: int = 42,
    start: str = "2025-01-01 00:00:00",
    end: str = "2025-12-31 23:59:00",
    id_start: int = 9001,
    areas: Sequence[str] = DEFAULT_AREAS,
    duplicate_share: float = 0.01,
) -> DataFrame:
    """A dirty raw traffic table of ``rows`` readings (plus copies), all columns text.

    ``cities`` is a list of names or a one-column DataFrame of names; cities
    are drawn uniformly.
    """
    if isinstance(cities, DataFrame):
        city_df = consecutive_index(cities.toDF("city"), seed, "city_idx")
        n_cities = city_df.count()
    else:
        names = list(cities)
        city_df = spark.createDataFrame([(c, i) for i, c in enumerate(names)], "city string, city_idx bigint")
        n_cities = len(names)
    base = spark.range(rows)
    ts = _times(seed, start, end)
    speed = F.round(F.least(F.greatest(_normal(seed, "speed", 45.0, 12.0), F.lit(3.0)), F.lit(120.0)), 1)
    speed = F.when(_u(seed, "neg-speed") < 0.004, _choice(seed, "neg-speed-v", ["-5.0", "-20.0", "-50.0"]).cast("double")).otherwise(speed)
    vehicles = _outliers(F.least(_poisson(seed, "vehicles", 200.0), F.lit(5000.0)), seed, "vehicles", 0.005, [20000, 50000])
    accidents = _outliers(F.least(_poisson(seed, "accidents", 0.2), F.lit(10.0)), seed, "accidents", 0.002, [50, 99])
    visibility = _outliers((F.floor(_u(seed, "visibility") * 9951) + 50).cast("double"), seed, "visibility", 0.003, [50000, 999999])
    congestion = F.when(_u(seed, "level-dirt") < 0.03, _choice(seed, "level-dirt-v", ["", " ", "__null__"])).otherwise(_choice(seed, "level", CONGESTION))
    clean = base.select(
        "id",
        (F.col("id") + F.lit(id_start)).alias("traffic_id"),
        ts.alias("ts"),
        uniform_index(seed, "city", [F.col("id")], max(1, n_cities)).alias("city_idx"),
        _choice(seed, "area", list(areas)).alias("area"),
        vehicles.alias("vehicle_count"),
        speed.alias("avg_speed_kmh"),
        accidents.alias("accident_count"),
        congestion.alias("congestion_level"),
        _choice(seed, "road", ROAD_CONDITIONS).alias("road_condition"),
        visibility.alias("visibility_m"),
    )
    # The city table has one row per city name: broadcast when small, shuffled otherwise.
    joined = clean.join(city_df, "city_idx", "left")
    r = (F.col("id"),)
    layouts = ["yyyy-MM-dd HH:mm", "dd/MM/yyyy hha", "yyyy-MM-dd'T'HH:mm'Z'"]
    layout = uniform_index(seed, "layout", list(r), len(layouts))
    rendered = F.when(layout == 0, F.date_format("ts", layouts[0])).when(layout == 1, F.date_format("ts", layouts[1])).otherwise(F.date_format("ts", layouts[2]))
    u_date = _u(seed, "date-dirt")
    date_text = F.when(u_date < 0.01, F.lit(None).cast("string")).when(
        u_date < 0.03, _choice(seed, "date-junk", ["2099-13-40 25:61", "TBD", "??/??/????", "2099-00-00 99:99"])
    ).otherwise(rendered)
    dirty = joined.select(
        "id",
        F.when(_u(seed, "null-id") >= 0.01, F.when(_u(seed, "id-dot") < 0.14, F.concat(F.col("traffic_id").cast("string"), F.lit(".0"))).otherwise(F.col("traffic_id").cast("string"))).alias("traffic_id"),
        date_text.alias("date_time"),
        F.when(_u(seed, "null-city") >= 0.01, F.col("city")).alias("city"),
        _nulls(F.col("area"), seed, "area", 0.06).alias("area"),
        _junk(_nulls(_numeric_text(F.col("vehicle_count")), seed, "vehicles", 0.02), seed, "vehicles", 0.005, ["many", "N/A"]).alias("vehicle_count"),
        _junk(_nulls(F.col("avg_speed_kmh").cast("string"), seed, "speed", 0.01), seed, "speed", 0.005, ["stopped", "N/A"]).alias("avg_speed_kmh"),
        _junk(_nulls(_numeric_text(F.col("accident_count")), seed, "accidents", 0.01), seed, "accidents", 0.005, ["unknown", "N/A"]).alias("accident_count"),
        F.when(F.col("congestion_level") != "__null__", F.col("congestion_level")).alias("congestion_level"),
        _nulls(F.col("road_condition"), seed, "road", 0.015).alias("road_condition"),
        _junk(_nulls(_numeric_text(F.col("visibility_m")), seed, "visibility", 0.005), seed, "visibility", 0.005, ["unknown", "clear", "N/A"]).alias("visibility_m"),
    )
    copies = dirty.where(_u(seed, "copy") < duplicate_share)
    out = dirty.unionByName(copies)
    cols = [c for c in out.columns if c != "id"]
    return out.select(*cols)


def generate_weather(
    spark: SparkSession,
    rows: int,
    cities: DataFrame | Sequence[str] = ("London",),
    seed: int = 42,
    start: str = "2025-01-01 00:00:00",
    end: str = "2025-12-31 23:59:00",
    id_start: int = 5001,
    duplicate_share: float = 0.02,
) -> DataFrame:
    """A dirty raw weather table of ``rows`` reports plus copies, renumbered after a shuffle."""
    if isinstance(cities, DataFrame):
        city_df = consecutive_index(cities.toDF("city"), seed, "city_idx")
        n_cities = city_df.count()
    else:
        names = list(cities)
        city_df = spark.createDataFrame([(c, i) for i, c in enumerate(names)], "city string, city_idx bigint")
        n_cities = len(names)
    base = spark.range(rows).select("id", _times(seed, start, end).alias("ts"))
    season = season_of_month(F.month("ts"))
    temp = F.lit(None).cast("double")
    for name, (mu, sd) in SEASON_TEMPERATURE.items():
        temp = F.when(season == name, _normal(seed, "temp", mu, sd)).otherwise(temp)
    temp = _outliers(F.round(temp, 3), seed, "temp", 0.01, [-30, -25, 55, 60])
    humidity = _outliers((F.floor(_u(seed, "humidity") * 65) + 30).cast("double"), seed, "humidity", 0.02, [-10, 0, 120, 150])
    rain = F.least(F.round(-5.0 * F.log(F.greatest(_u(seed, "rain"), F.lit(1e-300))), 3), F.lit(50.0))
    rain = F.when(_u(seed, "out:rain") < 0.02, F.round(F.lit(120.0) + _u(seed, "rain-high") * 80.0, 3)).otherwise(rain)
    wind = F.least(F.round(-10.0 * (F.log(F.greatest(_u(seed, "wind1"), F.lit(1e-300))) + F.log(F.greatest(_u(seed, "wind2"), F.lit(1e-300)))), 3), F.lit(80.0))
    wind = F.when(_u(seed, "out:wind") < 0.02, F.round(F.lit(200.0) + _u(seed, "wind-high") * 100.0, 3)).otherwise(wind)
    vis = F.floor(F.least(F.greatest(_normal(seed, "vis", 5000.0, 3000.0), F.lit(50.0)), F.lit(10000.0)))
    vis = F.when(_u(seed, "out:vis") < 0.02, F.lit(50000.0)).otherwise(vis)
    pressure = F.round(F.least(F.greatest(_normal(seed, "pressure", 1013.0, 15.0), F.lit(950.0)), F.lit(1050.0)), 3)
    clean = base.select(
        "id",
        "ts",
        uniform_index(seed, "city", [F.col("id")], max(1, n_cities)).alias("city_idx"),
        season.alias("season"),
        temp.alias("temperature_c"),
        humidity.alias("humidity"),
        rain.alias("rain_mm"),
        wind.alias("wind_speed_kmh"),
        vis.cast("bigint").cast("string").alias("visibility_m"),
        _weighted(seed, "condition", WEATHER_CONDITIONS).alias("weather_condition"),
        pressure.alias("air_pressure_hpa"),
    ).join(city_df, "city_idx", "left")
    copies = clean.where(_u(seed, "copy") < duplicate_share).withColumn("id", F.col("id") + F.lit(rows))
    both = clean.unionByName(copies)
    u_date = _u(seed, "date-dirt")
    layout = uniform_index(seed, "date-layout", [F.col("id")], 4)
    damaged = (
        F.when(layout == 0, F.date_format("ts", "dd/MM/yyyy HH:mm"))
        .when(layout == 1, F.concat(F.date_format("ts", "d/M/yyyy h"), F.lower(F.date_format("ts", "a"))))
        .when(layout == 2, F.date_format("ts", "yyyy-MM-dd'T'HH:mm'Z'"))
        .otherwise(_choice(seed, "date-junk", ["Unknown", "Invalid Date", "TBD", "??/??/????"]))
    )
    date_text = F.when(u_date < 0.05, damaged).otherwise(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
    vis_text = F.when(_u(seed, "vis-word") < 0.002, F.lit("unclear")).otherwise(F.col("visibility_m"))
    dirty = both.select(
        F.lit(0).cast("bigint").alias("weather_id"),
        _nulls(date_text, seed, "date", 0.03).alias("date_time"),
        _nulls(F.col("city"), seed, "city", 0.03).alias("city"),
        _nulls(F.col("season"), seed, "season", 0.03).alias("season"),
        *[
            _nulls(F.col(c), seed, c, 0.03).alias(c)
            for c in ["temperature_c", "humidity", "rain_mm", "wind_speed_kmh"]
        ],
        _nulls(vis_text, seed, "visibility", 0.03).alias("visibility_m"),
        _nulls(F.col("weather_condition"), seed, "condition", 0.03).alias("weather_condition"),
        _nulls(F.col("air_pressure_hpa"), seed, "pressure", 0.03).alias("air_pressure_hpa"),
        F.col("id").alias("__id"),
    )
    indexed = consecutive_index(dirty, seed, "__n")
    return indexed.select(
        (F.col("__n") + F.lit(id_start)).cast("bigint").alias("weather_id"),
        *[c for c in dirty.columns if c not in ("weather_id", "__id")],
    )
