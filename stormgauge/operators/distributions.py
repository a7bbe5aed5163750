"""Grouped aggregates and distributions behind the dashboard charts.

Histograms bin values with arithmetic on a broadcast one-row range and
count per bin; the density curve evaluates the kernel sum on a fixed grid of
points against the distinct values with their counts, so its cost follows the
number of distinct values rather than rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.operators.stats import exact_quantile_rows


def category_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of rows per exact value of ``column``; null is its own group."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col("value").cast("string").alias("value"),
        F.col("count").cast("bigint"),
        (F.col("count") / F.col("__total")).alias("share"),
    )


def nested_counts(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Counts per (outer, inner) pair plus per-outer totals; rows with a null key are left out."""
    kept = df.where(F.col(outer).isNotNull() & F.col(inner).isNotNull())
    rolled = kept.rollup(outer, inner).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("__g"))
    return rolled.where(F.col("__g") < 3).select(
        F.when(F.col("__g") == 0, F.lit(inner)).otherwise(F.lit(outer)).alias("level"),
        F.col(outer).alias(outer),
        F.col(inner).alias(inner),
        F.col("count").cast("bigint"),
    )


def aggregate_by_time(df: DataFrame, time_key: str, target: str) -> DataFrame:
    """Mean, exact median, sum (0 when all null) and non-null count of ``target`` per ``time_key``."""
    kept = df.where(F.col(time_key).isNotNull())
    counts = kept.groupBy(time_key, F.col(target).alias("value")).agg(F.count(F.lit(1)).alias("count")).cache()
    valued = F.when(F.col("value").isNotNull(), F.col("count"))
    try:
        medians = {k: q[0] for k, q in exact_quantile_rows(counts, [0.5], time_key).items()}
        sums = counts.groupBy(time_key).agg(
            F.try_divide(F.sum(F.col("value") * F.col("count")), F.sum(valued)).alias("mean"),
            F.coalesce(F.sum(F.col("value") * F.col("count")), F.lit(0.0)).cast("double").alias("total"),
            F.coalesce(F.sum(valued), F.lit(0)).cast("bigint").alias("count"),
        )
        # One row per hour, day or other time key.
        rows = [(r[time_key], r["mean"], medians.get(r[time_key]), r["total"], r["count"]) for r in sums.orderBy(time_key).collect()]
    finally:
        counts.unpersist()
    key_type = df.schema[time_key].dataType.simpleString()
    return df.sparkSession.createDataFrame(rows, f"{time_key} {key_type}, mean double, median double, total double, count bigint").orderBy(time_key)


def weekday_hour_pivot(df: DataFrame, value: str, day: str = "day_of_week", hour: str = "hour") -> DataFrame:
    """Mean ``value`` per day (rows) and hour 0-23 (columns ``hour_0`` .. ``hour_23``)."""
    hours = list(range(24))
    pivot = df.groupBy(day).pivot(hour, hours).agg(F.avg(value))
    return pivot.select(day, *[F.col(str(h)).cast("double").alias(f"hour_{h}") for h in hours])


def _range(df: DataFrame, value: Column) -> DataFrame:
    return df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n"))


def histogram(df: DataFrame, value: Column, bins: int = 20, group: str | None = None) -> DataFrame:
    """Equal-width bins over [min, max] (v - 0.5 .. v + 0.5 for a constant), empty bins included.

    Returns ``(bin, lower, upper, count)``, with ``group`` first when given.
    The last bin also takes the maximum.
    """
    if not 1 <= bins <= 10_000:
        raise ValueError("bins must be between 1 and 10000")
    keys = [group] if group else []
    vals = df.select(*keys, value.cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    rng = rng.select(
        *keys,
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per group: the range table is as small as the number of groups.
    joined = vals.join(F.broadcast(rng), keys, "inner") if keys else vals.crossJoin(F.broadcast(rng))
    b = F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1
    binned = joined.select(*keys, F.least(F.greatest(b, F.lit(1)), F.lit(bins)).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.orderBy(*keys, "bin")


def kde(df: DataFrame, value: Column, bins: int = 20, points: int = 200) -> DataFrame:
    """Gaussian density on ``points`` grid points over [min, max], bandwidth s * n^(-1/5).

    ``scaled`` multiplies the density by n and the histogram bin width, so the
    curve overlays a ``bins``-bin histogram of counts.  No rows when n < 2 or
    the bandwidth is 0.
    """
    values = df.select(F.lit("value").alias("column_name"), value.cast("double").alias("value")).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return density_curves(counts, bins, points).drop("column_name").orderBy("point")


def density_curves(counts: DataFrame, bins: int = 20, points: int = 200) -> DataFrame:
    """``kde`` of every column of ``(column_name, value, count)`` rows without nulls."""
    lows = counts.groupBy("column_name").agg(F.min("value").alias("low"))
    # Differences to the smallest value keep the spread of large, close values; one row per column is broadcast and fetched.
    apart = F.col("value") - F.col("low")
    moments = counts.join(F.broadcast(lows), "column_name").groupBy("column_name").agg(
        F.sum("count").alias("n"), F.min("low").alias("low"), F.max("value").alias("high"),
        F.sum(apart * F.col("count")).alias("sum"), F.sum(apart * apart * F.col("count")).alias("squares"),
    )
    shapes = {}
    for r in moments.where("n >= 2 and high > low").collect():
        spread = math.sqrt(max(0.0, r["squares"] - r["sum"] ** 2 / r["n"]) / (r["n"] - 1))
        shapes[r["column_name"]] = r["n"], r["low"], r["high"], spread * r["n"] ** -0.2

    def kernel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The kernel sums of the partition's values at every point, as one row per column and point."""
        grids = {name: np.linspace(low, high, points) for name, (_, low, high, _) in shapes.items()}
        sums = {name: np.zeros(points) for name in shapes}
        for batch in batches:
            names, v, c = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for name in set(names) & shapes.keys():
                mine = names == name
                sums[name] += c[mine] @ np.exp(-0.5 * ((grids[name] - v[mine][:, None]) / shapes[name][3]) ** 2)
        for name in shapes:
            columns = [[name] * points, np.arange(1, points + 1), grids[name], sums[name]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["column_name", "point", "x", "k"])

    # Values are summed within their partition, which leaves one row per column, point and partition.
    partial = counts.select("column_name", "value", "count").mapInArrow(kernel_sums, "column_name string, point long, x double, k double")
    scales = [(name, 1 / (n * h * math.sqrt(2 * math.pi)), n * (high - low) / bins) for name, (n, low, high, h) in shapes.items()]
    known = counts.sparkSession.createDataFrame(scales, "column_name string, scale double, area double")
    curves = partial.groupBy("column_name", "point", "x").agg(F.sum("k").alias("k")).join(F.broadcast(known), "column_name")
    density = F.col("k") * F.col("scale")
    return curves.select("column_name", F.col("point").cast("int"), "x", density.alias("density"), (density * F.col("area")).alias("scaled"))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per column (nulls ignored)."""
    cols = list(columns)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]))
    counts = (
        df.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ).cache()
    try:
        return box_from_counts(cols, counts)
    finally:
        counts.unpersist()


def box_from_counts(cols: Sequence[str], counts: DataFrame) -> DataFrame:
    """``box_stats`` of ``(column_name, value, count)`` rows without nulls; the result is a small local table."""
    spark = counts.sparkSession
    quart = exact_quantile_rows(counts, [0.25, 0.5, 0.75])
    q = spark.createDataFrame(
        [(c, *quart.get(c, [None] * 3)) for c in cols], "column_name string, q1 double, median double, q3 double"
    )
    fences = q.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    # One fence row per column: a tiny broadcast side.
    tails = counts.join(F.broadcast(fences.select("column_name", "lo_fence", "hi_fence")), "column_name").groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("whisker_high"),
        F.sum(F.when(F.col("value") < F.col("lo_fence"), F.col("count")).otherwise(0)).alias("outliers_low"),
        F.sum(F.when(F.col("value") > F.col("hi_fence"), F.col("count")).otherwise(0)).alias("outliers_high"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, __pos int")
    result = (
        names.join(fences, "column_name", "left")
        .join(tails, "column_name", "left")
        .select(
            "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
            F.when(F.col("q1").isNotNull(), F.col("outliers_low").cast("bigint")).alias("outliers_low"),
            F.when(F.col("q1").isNotNull(), F.col("outliers_high").cast("bigint")).alias("outliers_high"),
            "__pos",
        )
        .orderBy("__pos")
        .drop("__pos")
    )
    # One row per column, built now so the counts can be released.
    return spark.createDataFrame(result.collect(), result.schema)
