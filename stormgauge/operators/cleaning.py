"""Cleaning operators for the raw traffic feed and weather reports.

The traffic cleaner needs three kinds of statistics: the median time, per
column medians and modes, and interquartile bounds of the imputed values.  All
of them come from one scan: the typed columns are unpivoted into a value-count
table (one row per column and distinct value), which is small and cached, and
every statistic, including the quartiles after imputation, is derived from it
without reading the input again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.functions.numbers import clamp, nan_to_null, to_integer_id, to_number
from stormgauge.functions.text import (
    CONGESTION_LEVELS,
    capitalize_first,
    map_category,
    null_tokens_to_null,
    strip,
    title_case,
)
from stormgauge.functions.times import epoch_micros, from_epoch_micros, parse_timestamp
from stormgauge.operators.stats import exact_quantile_rows, modes_from_counts

TRAFFIC_MEASURES = ["vehicle_count", "avg_speed_kmh", "accident_count", "visibility_m"]
TRAFFIC_CLAMPED = ["vehicle_count", "avg_speed_kmh", "visibility_m"]
WEATHER_MEASURES = ["temperature_c", "humidity", "rain_mm", "wind_speed_kmh", "visibility_m", "air_pressure_hpa"]

# Fixed physical caps of the weather cleaner: column -> (lower, upper); None means no bound.
WEATHER_CAPS = {
    "humidity": (0.0, 100.0),
    "rain_mm": (None, 120.0),
    "wind_speed_kmh": (None, 200.0),
    "visibility_m": (None, 20000.0),
}

# The legacy congestion preset: nine spellings matched case-sensitively after
# stripping; everything else becomes Unknown.
LEGACY_CONGESTION_SPELLINGS = {
    "low": "Low",
    "Low": "Low",
    "LOW": "Low",
    "medium": "Medium",
    "med": "Medium",
    "MID": "Medium",
    "high": "High",
    "HIGH": "High",
    "hi": "High",
}


def normalize_null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null every text cell whose exact text is a missing-value token (``N/A``, ``NaN``, ``""`` ...)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = set(columns) if columns is not None else string_cols
    return df.select(*[null_tokens_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def traffic_columns(day_first: bool = True, case_insensitive_levels: bool = True) -> dict[str, Column]:
    """Typed traffic columns before imputation, by name.

    Ids and measures are read from their numerals (negative speeds become
    null), times are repaired and parsed, cities stripped, congestion mapped
    onto Low/Medium/High/Unknown and road conditions title-cased.
    """
    levels = (
        map_category(F.col("congestion_level"), CONGESTION_LEVELS)
        if case_insensitive_levels
        else map_category(F.col("congestion_level"), LEGACY_CONGESTION_SPELLINGS, case_sensitive=True)
    )
    return {
        "traffic_id": to_integer_id(F.col("traffic_id")),
        "date_time": parse_timestamp(F.col("date_time"), day_first=day_first),
        "city": strip(F.col("city")),
        "area": F.col("area"),
        "vehicle_count": to_number(F.col("vehicle_count")),
        "avg_speed_kmh": to_number(F.col("avg_speed_kmh"), non_negative=True),
        "accident_count": to_number(F.col("accident_count")),
        "congestion_level": levels,
        "road_condition": title_case(F.col("road_condition")),
        "visibility_m": to_number(F.col("visibility_m")),
    }


def legacy_traffic_columns() -> dict[str, Column]:
    """Typed columns as the legacy cleaner read them.

    Slash dates are month first where that is a date, every city is London, few
    congestion spellings are known, ids are numbers and a missing road condition
    is the text ``Nan``.
    """
    columns = traffic_columns(day_first=False, case_insensitive_levels=False)
    return columns | {
        "date_time": F.coalesce(columns["date_time"], parse_timestamp(F.col("date_time"))),
        "traffic_id": to_number(F.col("traffic_id")),
        "city": F.lit("London"),
        "road_condition": F.coalesce(columns["road_condition"], F.lit("Nan")),
    }


def type_traffic(df: DataFrame, day_first: bool = True, case_insensitive_levels: bool = True) -> DataFrame:
    """The columns of :func:`traffic_columns` of a raw feed."""
    return df.select(*[c.alias(name) for name, c in traffic_columns(day_first, case_insensitive_levels).items()])


@dataclass
class CleaningStats:
    """Statistics that drive imputation and clamping, all computed before any value changes."""

    rows: int = 0
    median_time: object = None
    time_filled: int = 0
    medians: dict[str, float | None] = field(default_factory=dict)
    filled: dict[str, int] = field(default_factory=dict)
    modes: dict[str, tuple[str | None, int, int]] = field(default_factory=dict)
    bounds: dict[str, dict[str, float | int | None]] = field(default_factory=dict)


def _cell_counts(df: DataFrame, numeric: Mapping[str, Column], text: Mapping[str, Column]) -> DataFrame:
    """One value-count table for numeric and text columns: (column_name, num, txt, count)."""
    cells = [
        F.struct(F.lit(n).alias("column_name"), c.cast("double").alias("num"), F.lit(None).cast("string").alias("txt"))
        for n, c in numeric.items()
    ] + [
        F.struct(F.lit(n).alias("column_name"), F.lit(None).cast("double").alias("num"), c.cast("string").alias("txt"))
        for n, c in text.items()
    ]
    return (
        df.select(F.explode(F.array(*cells)).alias("cell"))
        .select("cell.*")
        .groupBy("column_name", "num", "txt")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _per_column(values: Mapping[str, float | None]) -> Column:
    """The constant for each row's ``column_name`` from a small name -> number table."""
    pairs = [x for name, v in values.items() for x in (F.lit(name), F.lit(v).cast("double"))]
    return F.try_element_at(F.create_map(*pairs), F.col("column_name"))


def measure_statistics(
    typed: DataFrame,
    measures: Sequence[str],
    clamped: Sequence[str] = (),
    modes: Sequence[str] = (),
    time_column: str | None = None,
    k: float = 3.0,
) -> CleaningStats:
    """Medians, modes, the median time and imputed-value IQR bounds from one scan of ``typed``."""
    numeric: dict[str, Column] = {m: F.col(m) for m in measures}
    if time_column is not None:
        numeric["__time__"] = epoch_micros(F.col(time_column)).cast("double")
    counts = _cell_counts(typed, numeric, {m: F.col(m) for m in modes}).cache()
    try:
        num = counts.where(F.col("column_name").isin(*numeric.keys())).select(
            "column_name", F.col("num").alias("value"), "count"
        )
        med_rows = exact_quantile_rows(num, [0.5])
        null_rows = (
            num.groupBy("column_name")
            .agg(
                F.sum("count").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("nulls"),
            )
            .collect()
        )
        stats = CleaningStats()
        nulls = {r["column_name"]: int(r["nulls"]) for r in null_rows}
        stats.rows = int(null_rows[0]["rows"]) if null_rows else 0
        medians = {name: q[0] for name, q in med_rows.items()}
        for m in measures:
            stats.medians[m] = medians.get(m)
            stats.filled[m] = nulls.get(m, 0)
        if time_column is not None:
            micros = medians.get("__time__")
            stats.time_filled = nulls.get("__time__", 0)
            if micros is not None:
                stats.median_time = typed.sparkSession.range(1).select(
                    from_epoch_micros(F.lit(int(micros))).alias("t")
                ).collect()[0]["t"]
        if modes:
            txt = counts.where(F.col("column_name").isin(*modes)).select(
                "column_name", F.col("txt").alias("value"), "count"
            )
            for r in modes_from_counts(txt).collect():
                stats.modes[r["column_name"]] = (r["mode"], int(r["mode_count"] or 0), int(r["nulls"]))
        if clamped:
            fills = _per_column({c: stats.medians.get(c) for c in clamped})
            imputed = (
                num.where(F.col("column_name").isin(*clamped))
                .select("column_name", F.coalesce(F.col("value"), fills).alias("value"), "count")
                .groupBy("column_name", "value")
                .agg(F.sum("count").alias("count"))
                .cache()
            )
            try:
                quart = exact_quantile_rows(imputed, [0.25, 0.75])
                for c in clamped:
                    q = quart.get(c)
                    if q is None or q[0] is None:
                        stats.bounds[c] = {"q1": None, "q3": None, "lower": None, "upper": None, "clamped_low": 0, "clamped_high": 0}
                        continue
                    q1, q3 = float(q[0]), float(q[1])
                    lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
                    stats.bounds[c] = {"q1": q1, "q3": q3, "lower": lower, "upper": upper}
                lower = _per_column({c: stats.bounds[c]["lower"] for c in clamped})
                upper = _per_column({c: stats.bounds[c]["upper"] for c in clamped})
                moved = (
                    imputed.where(F.col("value").isNotNull())
                    .groupBy("column_name")
                    .agg(
                        F.sum(F.when(F.col("value") < lower, F.col("count")).otherwise(0)).alias("low"),
                        F.sum(F.when(F.col("value") > upper, F.col("count")).otherwise(0)).alias("high"),
                    )
                    .collect()
                )
                for r in moved:
                    stats.bounds[r["column_name"]]["clamped_low"] = int(r["low"] or 0)
                    stats.bounds[r["column_name"]]["clamped_high"] = int(r["high"] or 0)
                for c in clamped:
                    stats.bounds[c].setdefault("clamped_low", 0)
                    stats.bounds[c].setdefault("clamped_high", 0)
            finally:
                imputed.unpersist()
        return stats
    finally:
        counts.unpersist()


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns with the given constants (None leaves a column as is).

    Times are passed on as text, because a time literal would be moved by the
    time zone of the machine that builds the query.
    """
    values = {c: str(v) if isinstance(v, datetime) else v for c, v in values.items()}
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
            if c in values and values[c] is not None
            else F.col(c)
            for c in df.columns
        ]
    )


def clamp_columns(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp the named columns to ``(lower, upper)``; nulls stay null and the row count never changes."""
    return df.select(
        *[clamp(F.col(c), bounds[c][0], bounds[c][1]).alias(c) if c in bounds else F.col(c) for c in df.columns]
    )


def dedupe(df: DataFrame) -> DataFrame:
    """Drop whole-row repeats; nulls compare equal."""
    return df.dropDuplicates()


def dedupe_ignoring(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows equal in every column but ``key`` into one row keeping the smallest ``key``.

    Nulls compare equal to nulls and NaN to NaN, as in grouping.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(F.min(key).alias(key)).select(*df.columns)


def clean_traffic_frame(
    raw: DataFrame | None,
    day_first: bool = True,
    case_insensitive_levels: bool = True,
    k: float = 3.0,
    typed: DataFrame | None = None,
) -> tuple[DataFrame, CleaningStats]:
    """The silver traffic table and the statistics that produced it.

    Types the raw text, fills null times with the median time, null measures
    with their exact medians and null districts and road conditions with their
    modes, clamps vehicle count, speed and visibility to ``k`` IQRs of their
    imputed values, and finally drops exact repeats.  Every statistic counts
    repeated rows.  A caller that persists :func:`type_traffic` output can pass
    it as ``typed`` so the text is parsed once for the statistics and the
    result.
    """
    if typed is None:
        typed = type_traffic(raw, day_first=day_first, case_insensitive_levels=case_insensitive_levels)
    cleaned, stats = impute_traffic(typed, TRAFFIC_MEASURES, k)
    return dedupe(cleaned), stats


def impute_traffic(typed: DataFrame, measures: Sequence[str], k: float = 3.0) -> tuple[DataFrame, CleaningStats]:
    """Typed traffic rows with nulls filled and measures clamped, repeats kept, and the statistics used."""
    stats = measure_statistics(typed, measures, clamped=TRAFFIC_CLAMPED, modes=["area", "road_condition"], time_column="date_time", k=k)
    fills: dict[str, object] = dict(stats.medians)
    fills["date_time"] = stats.median_time
    fills["area"] = stats.modes.get("area", (None, 0, 0))[0]
    fills["road_condition"] = stats.modes.get("road_condition", (None, 0, 0))[0]
    bounds = {c: (stats.bounds[c]["lower"], stats.bounds[c]["upper"]) for c in TRAFFIC_CLAMPED}
    return clamp_columns(fill_nulls(typed, fills), bounds), stats


def clean_traffic_legacy_frame(raw: DataFrame) -> DataFrame:
    """The silver traffic table as the legacy cleaner made it, faults included (see :func:`legacy_traffic_columns`)."""
    typed = raw.select(*[c.alias(name) for name, c in legacy_traffic_columns().items()])
    return dedupe(impute_traffic(typed, ["traffic_id", *TRAFFIC_MEASURES])[0])


def compare_cleaners(raw: DataFrame) -> DataFrame:
    """Per silver column, the raw rows that the legacy cleaner turns into another value than the present one.

    Both cleaners' columns stand side by side in one row, so repeats need no matching.
    """
    now, legacy = traffic_columns(), legacy_traffic_columns()
    both = raw.select(*[c.alias(n) for n, c in now.items()], *[c.alias(f"legacy_{n}") for n, c in legacy.items()])
    old_names = {f"legacy_{n}": n for n in legacy}
    fills, bounds = {}, {}
    for prefix, measures in (("", TRAFFIC_MEASURES), ("legacy_", ["traffic_id", *TRAFFIC_MEASURES])):
        typed = both.select(*now) if not prefix else both.select(*old_names).withColumnsRenamed(old_names)
        stats = measure_statistics(typed, measures, clamped=TRAFFIC_CLAMPED, modes=["area", "road_condition"], time_column="date_time")
        values = stats.medians | {"date_time": stats.median_time} | {c: mode[0] for c, mode in stats.modes.items()}
        fills |= {prefix + c: v for c, v in values.items()}
        bounds |= {prefix + c: (b["lower"], b["upper"]) for c, b in stats.bounds.items()}
    cleaned = clamp_columns(fill_nulls(both, fills), bounds)
    counted = cleaned.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(~F.col(n).eqNullSafe(F.col(f"legacy_{n}"))).alias(n) for n in now])
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("differing")) for n in now])
    listed = counted.select("rows", F.inline(cells))
    return listed.select("column_name", "rows", "differing", F.try_divide("differing", "rows").alias("share"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows with a value that cleaning would fill, replace or clamp, and the names of those columns as ``faults``."""
    columns = traffic_columns()
    bounds = measure_statistics(type_traffic(raw), TRAFFIC_CLAMPED, clamped=TRAFFIC_CLAMPED).bounds
    faulty = {name: c.isNull() for name, c in columns.items()}
    faulty["traffic_id"] = to_number(F.col("traffic_id")).isNull()
    faulty["city"] = faulty["city"] | (columns["city"] == "")
    faulty["congestion_level"] = columns["congestion_level"] == "Unknown"
    for name, b in bounds.items():
        outside = (columns[name] < F.lit(b["lower"])) | (columns[name] > F.lit(b["upper"]))
        faulty[name] = faulty[name] | F.coalesce(outside, F.lit(False))
    faults = F.array_compact(F.array(*[F.when(is_faulty, F.lit(name)) for name, is_faulty in faulty.items()]))
    return raw.select("*", faults.alias("faults")).where(F.size("faults") > 0)


def type_weather(df: DataFrame, day_first: bool = True) -> DataFrame:
    """Typed weather columns: parsed time, stripped city, NaN as null, numeric visibility."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == "date_time":
            out.append(parse_timestamp(c, day_first=day_first).alias("date_time"))
        elif f.name == "city":
            out.append(strip(c).alias("city"))
        elif f.name == "visibility_m":
            out.append(to_number(c).alias("visibility_m"))
        elif f.dataType.simpleString() in ("double", "float"):
            out.append(nan_to_null(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def clean_weather_frame(raw: DataFrame | None, day_first: bool = True, typed: DataFrame | None = None) -> tuple[DataFrame, CleaningStats]:
    """The silver weather table and its statistics.

    Drops reports without a usable time or city, normalises season and
    condition text and fills their nulls with the mode, applies the physical
    caps, fills null measures with exact medians of the capped columns, and
    collapses reports that repeat another under a new number (keeping the
    smallest number).  ``typed`` may carry persisted :func:`type_weather` output.
    """
    if typed is None:
        typed = type_weather(raw, day_first=day_first)
    kept = typed.where(F.col("date_time").isNotNull() & F.col("city").isNotNull() & (F.col("city") != ""))
    kept = kept.select(
        *[
            capitalize_first(strip(F.col("season"))).alias("season")
            if c == "season"
            else strip(F.col("weather_condition")).alias("weather_condition")
            if c == "weather_condition"
            else F.col(c)
            for c in kept.columns
        ]
    )
    capped = clamp_columns(kept, WEATHER_CAPS)
    stats = measure_statistics(capped, WEATHER_MEASURES, modes=["season", "weather_condition"])
    fills: dict[str, object] = dict(stats.medians)
    fills["season"] = stats.modes.get("season", (None, 0, 0))[0]
    fills["weather_condition"] = stats.modes.get("weather_condition", (None, 0, 0))[0]
    filled = fill_nulls(capped, fills)
    return dedupe_ignoring(filled, "weather_id"), stats
