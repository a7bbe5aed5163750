"""The traffic x weather pairing: an equi-join on city and nearest hour.

Rounding each time to its nearest hour turns "reports close in time" into
an equality, so Spark can plan an ordinary hash-partitioned join (or a
broadcast when one side is small at run time) instead of a range join.  Keys
include the hour, so even a city with a large share of the readings spreads
over thousands of join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgauge.functions.times import MICROS_PER_HOUR, epoch_micros, round_to_hour


def with_merge_key(df: DataFrame, time_column: str = "date_time", key: str = "merge_key") -> DataFrame:
    """Add ``merge_key``, the whole hour nearest to ``time_column`` (half hours to the even hour)."""
    return df.withColumn(key, round_to_hour(F.col(time_column)))


def hourly_join(
    traffic: DataFrame,
    weather: DataFrame,
    city: str = "city",
    key: str = "merge_key",
) -> DataFrame:
    """Pair every traffic row with every weather row of the same city and merge hour.

    Both inputs must already carry ``key``.  A null city or key matches
    nothing.  Both sides keep all their columns; the caller picks names.

    A null hour key is replaced by an hour long before any readable time that
    the other side never takes, so it cannot match; rows take one of a million
    such hours each, so they do not meet in one task.  They are kept instead of
    being filtered out: the join then needs no not-null filter on the key, which Spark would
    otherwise push below the projection and so evaluate the time parse
    behind the key a second time for every row.
    """
    t = traffic.alias("t")
    w = weather.alias("w")
    cond = (F.col(f"t.{city}") == F.col(f"w.{city}")) & (
        F.coalesce(F.col(f"t.{key}"), _never(0, f"t.{traffic.columns[0]}")) == F.coalesce(F.col(f"w.{key}"), _never(1, f"w.{weather.columns[0]}"))
    )
    return t.join(w, cond, "inner")


def _never(side: int, column: str):
    """One of a million hours some hundred million hours before 1970, even or odd by side; parsed years start at 1."""
    spread = F.pmod(F.xxhash64(column), F.lit(1_000_000))
    return F.timestamp_add("HOUR", (F.lit(-100_000_000 - side) - 2 * spread), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def nearest_reports(readings: DataFrame, reports: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every reading with the report of its city nearest in time, at most one hour away.

    Ties go to the earlier report, then to the smallest of ``fields``, the first
    of which is the report's number; a null number comes last.  Readings without
    a report keep nulls.  ``gap_minutes`` is the distance.

    The search runs over the distinct times of each city and hour, into which
    reports of the hours beside it are copied, so neither a busy city nor a time
    that many readings share meets in one task.
    """
    keys = ["city", "date_time"]
    known = F.col("city").isNotNull() & F.col("date_time").isNotNull()
    hour = F.date_trunc("hour", "date_time").cast("timestamp_ntz")
    named = F.struct(F.col(fields[0]).isNull().alias("unnumbered"), *fields)
    single = reports.where(known).groupBy(*keys).agg(F.min(named).alias("report"))
    found = single.select("*", F.struct(epoch_micros(F.col("date_time")).alias("at"), "report").alias("held"))
    beside = F.explode(F.array(*(F.timestamp_add("HOUR", F.lit(k), hour) for k in (-1, 0, 1)))).alias("block")
    asked = readings.where(known).select(*keys).distinct()
    events = asked.select(*keys, hour.alias("block"), F.lit(None).cast(found.schema["held"].dataType).alias("held"), F.lit(True).alias("asks")).unionByName(
        found.select(*keys, beside, "held", F.lit(False).alias("asks"))
    )
    block = Window.partitionBy("city", "block")
    upto = (Window.unboundedPreceding, Window.currentRow)
    near = events.select(
        *keys,
        "asks",
        F.last("held", ignorenulls=True).over(block.orderBy("date_time").rangeBetween(*upto)).alias("before"),
        F.last("held", ignorenulls=True).over(block.orderBy(F.desc("date_time")).rangeBetween(*upto)).alias("after"),
    ).where("asks")
    at = epoch_micros(F.col("date_time"))
    early, late = at - F.col("before.at"), F.col("after.at") - at
    first = F.col("after").isNull() | (early <= late)
    chosen = near.select(*keys, F.when(first, F.col("before")).otherwise(F.col("after")).alias("held"), F.when(first, early).otherwise(late).alias("gap"))
    close = chosen.where(F.col("gap") <= MICROS_PER_HOUR).select(*keys, *(F.col(f"held.report.{c}").alias(c) for c in fields), (F.col("gap") / 60_000_000).alias("gap_minutes"))
    return readings.join(close, keys, "left").select(*(readings[c] for c in readings.columns), *fields, "gap_minutes")
