"""Fault injection: make dirty stand-ins of clean tables for testing cleaners.

Every random choice is a hash of the seed, a purpose tag and the row's
values, so the output is the same however the input is partitioned and when
lost tasks are recomputed.  Operators that need exact counts or a random
permutation (appended copies, fresh consecutive numbers) rank rows by a
hashed key inside hash buckets and add per-bucket offsets, so no step
gathers the table into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.functions.hashing import row_hash, uniform, uniform_index
from stormgauge.operators.profiling import replicate

DEFAULT_TEXT_TOKENS = ["N/A", "unknown", "error", "-"]
# Garbage time texts that no time parser reads as a valid time.
DEFAULT_GARBAGE_TIMES = ["TBD", "Unknown", "Invalid Date", "??/??/????", "not recorded", "#VALUE!", "2099-13-40 25:61"]
# Reading-time layouts a dirty feed mixes: minute precision, 12-hour with the minutes dropped, ISO with a Z.
DIRTY_TIME_LAYOUTS = ["yyyy-MM-dd HH:mm", "dd/MM/yyyy hha", "yyyy-MM-dd'T'HH:mm'Z'"]


def _row(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in df.columns]


def inject_nulls(df: DataFrame, column: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Null each value of ``column`` independently with probability ``p``."""
    u = uniform(seed, f"nulls:{column}", _row(df))
    return df.select(*[F.when(u >= p, F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns])


def inject_text(df: DataFrame, column: str, p: float = 0.01, tokens: Sequence[str] = DEFAULT_TEXT_TOKENS, seed: int = 42) -> DataFrame:
    """Turn ``column`` into text, replacing a share ``p`` of cells with a uniformly chosen junk token."""
    u = uniform(seed, f"text:{column}", _row(df))
    pick = uniform_index(seed, f"text-token:{column}", _row(df), len(tokens)) + 1
    token = F.element_at(F.array(*[F.lit(t) for t in tokens]), pick.cast("int"))
    value = F.when(u < p, token).otherwise(F.col(column).cast("string"))
    return df.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def inject_outliers(
    df: DataFrame,
    column: str,
    p: float = 0.02,
    low: float = 120.0,
    high: float = 200.0,
    values: Sequence[float] | None = None,
    seed: int = 42,
    exact: bool = False,
) -> DataFrame:
    """Overwrite a share ``p`` of ``column`` with a uniform draw from [low, high) or from ``values``.

    Each row is drawn on its own, so their number varies; with ``exact``,
    exactly ``round(p * n)`` of the ``n`` rows are overwritten.
    """
    if exact:
        rows = pick_rows(df, round(p * df.count()), seed, f"outlier:{column}", "__hit")
        hit = F.col("__hit")
    else:
        rows, hit = df, uniform(seed, f"outlier:{column}", _row(df)) < p
    if values:
        pick = uniform_index(seed, f"outlier-pick:{column}", _row(df), len(values)) + 1
        extreme = F.element_at(F.array(*[F.lit(float(v)) for v in values]), pick.cast("int"))
    else:
        extreme = F.lit(float(low)) + uniform(seed, f"outlier-value:{column}", _row(df)) * F.lit(float(high - low))
    dtype = df.schema[column].dataType
    value = F.when(hit, extreme.cast(dtype)).otherwise(F.col(column))
    return rows.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def mix_date_formats(
    df: DataFrame,
    column: str = "date_time",
    prob_invalid: float = 0.02,
    prob_null: float = 0.01,
    garbage: Sequence[str] = DEFAULT_GARBAGE_TIMES,
    layouts: Sequence[str] = DIRTY_TIME_LAYOUTS,
    seed: int = 42,
) -> DataFrame:
    """Write ``column`` as text in mixed layouts, with a share of garbage tokens and nulls."""
    u = uniform(seed, f"dates:{column}", _row(df))
    layout = uniform_index(seed, f"dates-layout:{column}", _row(df), len(layouts))
    junk = F.element_at(F.array(*[F.lit(g) for g in garbage]), (uniform_index(seed, f"dates-junk:{column}", _row(df), len(garbage)) + 1).cast("int"))
    rendered = F.lit(None).cast("string")
    for i in reversed(range(len(layouts))):
        rendered = F.when(layout == i, F.date_format(F.col(column), layouts[i])).otherwise(rendered)
    value = (
        F.when(u < prob_null, F.lit(None).cast("string"))
        .when(u < prob_null + prob_invalid, junk)
        .otherwise(F.when(F.col(column).isNotNull(), rendered))
    )
    return df.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def numbered_copies(df: DataFrame, name: str) -> DataFrame:
    """The same rows with ``name`` numbering equal ones from 0; the repeats of a frequent row are spread over tasks."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__times"))
    return replicate(counted, "__times", number=name)


def pick_rows(df: DataFrame, k: int, seed: int = 42, purpose: str = "pick", name: str = "picked", columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``name``, true in exactly ``k`` random rows (in all where there are fewer), the same ones for any split.

    The rows with the smallest hashes are picked.  Counts per range of hashes
    tell which range the last of them lies in, and that range is divided again,
    so the table is counted a few times but neither sorted nor exchanged.
    Equal rows are picked together, except that those equal to the last one
    are numbered where not all of them are needed.  Rows are told apart by
    ``columns``, all of them by default.
    """
    key = row_hash(seed, purpose, [F.col(c) for c in columns or df.columns])
    within, picked, last = F.lit(True), 0, None
    for bits in (48, 32, 16, 0):
        # At most 65,536 ranges come back.
        ranges = df.where(within).groupBy(F.shiftright(key, bits).alias("range")).agg(F.count(F.lit(1)).alias("rows")).collect()
        for last, rows in sorted(map(tuple, ranges)):
            if picked + rows > k:
                break
            picked += rows
        else:
            return df.withColumn(name, F.lit(True))
        within = F.shiftright(key, bits) == last
        if picked == k:
            break
    chosen = df.withColumn(name, F.shiftright(key, bits) < last)
    if picked == k:
        return chosen
    equal = numbered_copies(df.where(within), "__copy")
    return chosen.where(~within).unionByName(equal.withColumn(name, F.col("__copy") < k - picked).drop("__copy"))


#: Impossible values by weather measure: a list to choose from, or two bounds to draw between.
IMPOSSIBLE_WEATHER = {
    "humidity": [-10.0, 0.0, 120.0, 150.0],
    "rain_mm": (120.0, 200.0),
    "wind_speed_kmh": (200.0, 300.0),
    "visibility_m": ["50000"],
    "temperature_c": [-30.0, -25.0, 55.0, 60.0],
}


def damage_weather(reports: DataFrame, share: float = 0.02, seed: int = 42) -> DataFrame:
    """Overwrite each weather measure in exactly ``floor(share * n)`` random reports, temperature in half as many.

    The reports are drawn for each measure separately.  ``reports`` has a
    column that tells equal rows apart, so every row is drawn on its own.
    """
    k = math.floor(share * reports.count())
    rows = reports
    for column in IMPOSSIBLE_WEATHER:
        # Hashes are taken over the original columns only, so the draws do not depend on each other.
        rows = pick_rows(rows, k // 2 if column == "temperature_c" else k, seed, f"damage:{column}", f"__{column}", reports.columns)
    damaged = {}
    for column, extremes in IMPOSSIBLE_WEATHER.items():
        row = [F.col(c) for c in reports.columns]
        if isinstance(extremes, tuple):
            low, high = extremes
            value = F.lit(low) + uniform(seed, f"damage-value:{column}", row) * F.lit(high - low)
        else:
            pick = uniform_index(seed, f"damage-value:{column}", row, len(extremes)) + 1
            value = F.element_at(F.array(*map(F.lit, extremes)), pick.cast("int"))
        damaged[column] = F.when(F.col(f"__{column}"), value).otherwise(F.col(column)).alias(column)
    return rows.select(*(damaged.get(c, F.col(c)) for c in reports.columns))


def consecutive_index(
    df: DataFrame, seed: int = 42, name: str = "row_index", rows_per_bucket: int = 1_000_000, rows: int | None = None
) -> DataFrame:
    """Add ``name`` = 0 .. n-1 in a seeded random order of the rows.

    The order does not depend on how the table is split.  Equal rows are
    counted, and each is hashed with the number of its repeat, so no task has to
    hold all of them.  The hashes deal rows to buckets of about
    ``rows_per_bucket``; each bucket is ranked inside its own task, and
    per-bucket offsets (one small row per bucket, broadcast) make the numbers
    consecutive.  ``rows`` may pass an already known row count.
    """
    cols = df.columns
    keyed = numbered_copies(df, "__copy")
    keyed = keyed.withColumn("__key", row_hash(seed, "order", [F.col(c) for c in keyed.columns]))
    n = rows if rows is not None else df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    keyed = keyed.withColumn("__bucket", F.pmod(F.col("__key"), F.lit(buckets)))
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    w_off = Window.orderBy("__bucket")
    # The offsets table has one row per bucket, a number chosen above from the row count.
    offsets = sizes.select("__bucket", (F.sum("__size").over(w_off) - F.col("__size")).alias("__offset"))
    ranked = keyed.join(F.broadcast(offsets), "__bucket").withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__bucket").orderBy("__key", "__copy"))
    )
    return ranked.select(*cols, (F.col("__offset") + F.col("__rank") - 1).cast("bigint").alias(name))


def shuffle_renumber(df: DataFrame, id_column: str, start: int = 5001, seed: int = 42) -> DataFrame:
    """Replace ``id_column`` with ``start``, ``start + 1``, ... in a seeded uniformly random row order."""
    indexed = consecutive_index(df, seed, "__new")
    return indexed.select(
        *[(F.col("__new") + F.lit(start)).cast("bigint").alias(c) if c == id_column else F.col(c) for c in df.columns]
    ).orderBy(id_column)


def inject_duplicates(df: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Append ``round(p * n)`` exact copies of rows drawn uniformly with replacement."""
    spark = df.sparkSession
    n = df.count()
    k = int(round(p * n))
    if k == 0 or n == 0:
        return df
    indexed = consecutive_index(df, seed, "__idx", rows=n)
    draws = spark.range(k).select(uniform_index(seed, "copy", [F.col("id")], n).alias("__idx"))
    picks = draws.groupBy("__idx").agg(F.count(F.lit(1)).cast("int").alias("__times"))
    copies = indexed.join(picks, "__idx").select(
        *df.columns, F.explode(F.array_repeat(F.lit(1), F.col("__times"))).alias("__c")
    ).drop("__c")
    return df.unionByName(copies)
