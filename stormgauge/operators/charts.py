"""The figures behind every dashboard chart of a table, for all its columns at once.

The table is read once: its cells are counted by column, value, hour and, for
the heat map, day.  Histograms, density curves, box plots, hourly means and
category bars all follow from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgauge.operators.distributions import box_from_counts, density_curves
from stormgauge.operators.profiling import column_kinds
from stormgauge.session import run_dir
from stormgauge.sources.files import write_parquet

CHART_SCHEMA = "chart string, column_name string, label string, slot int, count bigint, value double"


def cell_counts(df: DataFrame, numeric: list[str], categorical: list[str], heat: str, day: str, hour: str) -> DataFrame:
    """``(column_name, is_number, label, value, day, hour, count)`` of all cells; NaN counts as null."""

    def cell(column: str, is_number: bool):
        number = F.col(column).cast("double") if is_number else F.lit(None).cast("double")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(is_number).alias("is_number"),
            F.lit(None).cast("string").alias("label") if is_number else F.col(column).cast("string").alias("label"),
            F.when(~F.isnan(number), number).alias("value"),
            F.when(F.lit(column == heat), F.col(day)).cast("string").alias("day"),
            F.when(F.lit(is_number), F.col(hour)).cast("int").alias("hour"),
        )

    cells = F.array(*[cell(c, True) for c in numeric], *[cell(c, False) for c in categorical])
    parted = df.select(F.explode(cells).alias("cell")).select("cell.*")
    return parted.groupBy(*parted.columns).agg(F.count(F.lit(1)).alias("count"))


def histograms(counts: DataFrame, bins: int) -> DataFrame:
    """``bins`` equal-width bins of every column of ``(column_name, value, count)``, empty ones included: lower edge and count."""
    spans = counts.groupBy("column_name").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    same = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
    spans = spans.select("column_name", (F.col("low") - same).alias("low"), ((F.col("high") - F.col("low") + 2 * same) / bins).alias("width"))
    slot = F.least(F.floor((F.col("value") - F.col("low")) / F.col("width")) + 1, F.lit(bins)).cast("int")
    # One span per column is broadcast.
    held = counts.join(F.broadcast(spans), "column_name").groupBy("column_name", slot.alias("slot")).agg(F.sum("count").alias("count"))
    every = spans.withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(bins)))).join(held, ["column_name", "slot"], "left")
    return every.select("column_name", "slot", F.coalesce("count", F.lit(0)).alias("count"), (F.col("low") + (F.col("slot") - 1) * F.col("width")).alias("value"))


def chart_rows(df: DataFrame, chart: str) -> DataFrame:
    """``df`` in the common layout of all charts; columns it lacks are null."""
    types = dict(part.split() for part in CHART_SCHEMA.split(", "))
    named = df.withColumn("chart", F.lit(chart))
    return named.select(*[(F.col(c) if c in named.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])


def dashboard_charts(
    df: DataFrame, bins: int = 20, heat: str = "vehicle_count", day: str = "day_of_week", hour: str = "hour"
) -> DataFrame:
    """Rows ``(chart, column_name, label, slot, count, value)`` of the charts histogram, density, box, category, hourly and heatmap.

    Every numeric column has a histogram, a density curve scaled to it and box
    figures, unless it has no values, and its mean per hour; every categorical
    column has counts of its exact texts, null being one of them.  The heat map
    holds the mean of ``heat`` per day and hour.
    """
    numeric, categorical = ([c for c, kind in column_kinds(df.schema) if kind == k] for k in ("numeric", "categorical"))
    path = run_dir(df.sparkSession, "charts") + "/cells.parquet"
    write_parquet(cell_counts(df, numeric, categorical, heat, day, hour), path)
    cells = df.sparkSession.read.parquet(path)

    numbers = cells.where("is_number")
    values = numbers.where("value is not null").groupBy("column_name", "value").agg(F.sum("count").alias("count")).cache()
    try:
        figures = box_from_counts(numeric, values).where("q1 is not null")
        amounts = ("q1", "median", "q3", "whisker_low", "whisker_high")
        boxes = [F.struct(F.lit(n).alias("label"), F.lit(None).cast("bigint").alias("count"), F.col(n).alias("value")) for n in amounts]
        boxes += [F.struct(F.lit(n).alias("label"), F.col(n).alias("count"), F.lit(None).cast("double").alias("value")) for n in ("outliers_low", "outliers_high")]
        curves = density_curves(values, bins).select("column_name", F.col("point").alias("slot"), F.col("scaled").alias("value"))
        shapes = (
            chart_rows(histograms(values, bins), "histogram")
            .unionByName(chart_rows(curves, "density"))
            .unionByName(chart_rows(figures.select("column_name", F.explode(F.array(*boxes)).alias("b")).select("column_name", "b.*"), "box"))
        )
        # A few hundred rows per numeric column, fetched so that the counts can be released.
        shapes = df.sparkSession.createDataFrame(shapes.toArrow(), CHART_SCHEMA)
    finally:
        values.unpersist()

    mean = F.try_divide(F.sum(F.col("value") * F.col("count")), F.sum(F.when(F.col("value").isNotNull(), F.col("count")))).alias("value")
    timed = numbers.where("hour is not null").withColumnRenamed("hour", "slot")
    hourly = timed.groupBy("column_name", "slot").agg(mean)
    heated = timed.where(F.col("column_name") == heat).groupBy("column_name", F.col("day").alias("label"), "slot").agg(mean)
    texts = cells.where("not is_number").select("column_name", "label", "count")
    return (
        shapes.unionByName(chart_rows(texts, "category")).unionByName(chart_rows(hourly, "hourly")).unionByName(chart_rows(heated, "heatmap"))
    )
