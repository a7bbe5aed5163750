"""How strongly one hourly series follows another some hours later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgauge.operators.joins import with_merge_key


def hourly_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean of each column per city and nearest hour; rows without a city or time take no part."""
    keyed = with_merge_key(df.where(F.col("city").isNotNull() & F.col("date_time").isNotNull()))
    return keyed.groupBy("city", "merge_key").agg(*(F.avg(c).alias(c) for c in columns))


def _long(df: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    cells = F.array(*(F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns))
    return df.select("*", F.explode(cells).alias("cell")).select(*(c for c in df.columns if c not in columns), "cell.*")


def lagged_correlations(causes: DataFrame, effects: DataFrame, cause_columns: Sequence[str], effect_columns: Sequence[str], lags: int = 6) -> DataFrame:
    """Correlation of every cause with every effect 0 to ``lags`` hours later, in the same city.

    Both tables are first reduced to means per city and hour, so a busy hour
    counts once and no pair of rows is formed.  ``r`` is null with fewer than
    two pairs or where one side never changes.
    """
    spark = causes.sparkSession
    before = hourly_means(causes, cause_columns).withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    before = before.withColumn("merge_key", F.timestamp_add("HOUR", F.col("lag_hours").cast("bigint"), F.col("merge_key")))
    renamed = {c: f"later_{c}" for c in effect_columns}
    met = before.join(hourly_means(effects, effect_columns).withColumnsRenamed(renamed), ["city", "merge_key"]).drop("city", "merge_key")
    cells = _long(_long(met, cause_columns, "cause", "x"), list(renamed.values()), "effect", "y").where("x is not null and y is not null")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = cells.groupBy("cause", "effect", "lag_hours").agg(
        F.count("*").alias("pairs"),
        F.when(varies, F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias("r"),
    )
    every = spark.createDataFrame([(c, e, renamed[e], lag) for c in cause_columns for e in effect_columns for lag in range(lags + 1)], "cause string, name string, effect string, lag_hours int")
    joined = every.join(found, ["cause", "effect", "lag_hours"], "left")
    return joined.select("cause", F.col("name").alias("effect"), "lag_hours", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "r")
