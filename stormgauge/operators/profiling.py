"""Profiling operators that work on any table: shape, nulls, distinct values, duplicates, previews.

Each operator is one or two distributed aggregations.  Per-column results
come from unpivoting cells into ``(column_name, value)`` rows and grouping,
which keeps wide tables to one scan and lets partial aggregation combine
repeated values before the shuffle.  Top-k results use a ranking window
limited to k rows, which Spark evaluates as a partial per-partition limit
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormgauge.functions.numbers import NUMERAL
from stormgauge.functions.text import strip
from stormgauge.operators.stats import exact_quantile_rows

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    c = F.col(name)
    if _is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_text(df: DataFrame, name: str) -> Column:
    """The cell as exact text, null when missing (NaN counts as missing)."""
    return F.when(~missing(df, name), F.col(name).cast("string"))


def text_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value)`` for every cell, as exact text; missing cells give null values."""
    cols = list(columns) if columns is not None else df.columns
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), present_text(df, c).alias("value")) for c in cols]))
    return df.select(cells.alias("cell")).select("cell.column_name", "cell.value")


def text_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, count)`` per distinct exact text, missing as a null value."""
    return text_cells(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(columns)],
        "column_name string, position int, data_type string",
    )


def overview(df: DataFrame, nan_is_missing: bool = False) -> DataFrame:
    """One row: rows, columns, surplus duplicate rows and missing cells, from one grouping pass."""
    cols = df.columns
    per_row_missing = sum(
        ((missing(df, c) if nan_is_missing else F.col(c).isNull()).cast("bigint") for c in cols), F.lit(0).cast("bigint")
    )
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).select(
        "n", per_row_missing.alias("m")
    )
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(cols)).cast("int").alias("columns"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("missing_cells"),
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, non-missing count and distinct non-missing values."""
    counts = text_value_counts(df)
    per_col = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.count(F.col("value")).cast("bigint").alias("distinct"),
    )
    return _positions(df, df.columns).join(per_col, "column_name", "left").select(
        "column_name", "position", "data_type", "non_null", "distinct"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column (null or NaN) as count and percent of rows, most missing first."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(missing(df, c)).alias(c) for c in cols]
    )
    stacked = row.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(c).alias("missing")) for i, c in enumerate(cols)])).alias("s"),
    ).select("__rows", "s.*")
    return stacked.select(
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        F.try_divide(F.col("missing") * 100.0, F.col("__rows")).alias("missing_pct"),
        "position",
    ).orderBy(F.desc("missing"), "position").drop("position")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column by exact text, most distinct first."""
    counts = text_cells(df).where(F.col("value").isNotNull()).distinct()
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct"))
    return (
        _positions(df, df.columns)
        .join(per_col, "column_name", "left")
        .select("column_name", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"), "position")
        .orderBy(F.desc("distinct"), "position")
        .drop("position")
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++, relative error ``rsd``).

    Cells are unpivoted so one sketch per column is built by a grouped
    aggregate, instead of one wide row of sketches.  Columns whose estimate is
    below ``exact_below`` are then counted exactly, which is cheap because
    they have few values.
    """
    cols = df.columns
    cells = text_cells(df).where(F.col("value").isNotNull())
    est = {r["column_name"]: int(r["e"]) for r in cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("e")).collect()}
    small = [c for c in cols if est.get(c, 0) < exact_below]
    exact: dict[str, int] = {}
    if small:
        for r in text_cells(df, small).where(F.col("value").isNotNull()).distinct().groupBy("column_name").count().collect():
            exact[r["column_name"]] = int(r["count"])
    rows = [(c, int(exact.get(c, 0)) if c in small else est[c]) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, distinct_estimate bigint")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column (NaN as missing)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    cols = list(columns)
    vals = {c: F.when(~missing(df, c), F.col(c).cast("double")) for c in cols}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in vals.items()]))
    counts = (
        df.select(cells.alias("cell"))
        .select("cell.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    ).cache()
    try:
        return _describe_from_counts(df, cols, counts)
    finally:
        counts.unpersist()


def _describe_from_counts(df: DataFrame, cols: list[str], counts: DataFrame) -> DataFrame:
    lows = counts.groupBy("column_name").agg(F.min("value").alias("lo"))
    # Values are shifted by the column minimum before summing, so large
    # offsets (such as 16-digit ids) do not swamp the spread.
    shifted = counts.join(F.broadcast(lows), "column_name").withColumn("s", F.col("value") - F.col("lo"))
    moments = shifted.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.first("lo").alias("lo"),
        (F.sum(F.col("s") * F.col("count")) / F.sum("count")).alias("s_mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).withColumn("mean", F.col("lo") + F.col("s_mean"))
    centred = shifted.join(moments.select("column_name", "s_mean"), "column_name").groupBy("column_name").agg(
        F.sum(F.col("count") * (F.col("s") - F.col("s_mean")) * (F.col("s") - F.col("s_mean"))).alias("ss")
    )
    quartiles = exact_quantile_rows(counts, [0.25, 0.5, 0.75])
    qrows = df.sparkSession.createDataFrame(
        [(c, quartiles.get(c, [None] * 3)) for c in cols], "column_name string, q array<double>"
    )
    out = (
        _positions(df, cols)
        .join(moments, "column_name", "left")
        .join(centred, "column_name", "left")
        .join(qrows, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.sqrt(F.col("ss") / (F.col("count") - 1))).alias("std"),
            "min",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            "max",
            "position",
        )
        .orderBy("position")
        .drop("position")
    )
    # The summary has one row per column; it is built now so the counts can be released.
    return df.sparkSession.createDataFrame(out.collect(), out.schema)


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value (ties to smallest) and its count."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cols = list(columns)
    counts = text_value_counts(df, cols).where(F.col("value").isNotNull())
    per_col = counts.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by(F.col("value"), F.struct(-F.col("count"), F.col("value"))).alias("top"),
        F.max("count").cast("bigint").alias("freq"),
    )
    return (
        _positions(df, cols)
        .join(per_col, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top",
            "freq",
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def replicate(df: DataFrame, times: str, chunk: int = 100_000, number: str | None = None) -> DataFrame:
    """Each row repeated ``times`` times (the column is dropped); ``number`` names a column that counts a row's repeats from 0.

    Repeats are produced in chunks of at most ``chunk`` rows, and the chunks
    are spread over tasks before they are expanded, so a row repeated a huge
    number of times neither builds one huge array nor lands in one task.
    """
    cols = [c for c in df.columns if c != times]
    pieces = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(times) - 1) / F.lit(chunk)).cast("bigint"))
    chunks = df.where(F.col(times) > 0).select(*cols, times, F.explode(pieces).alias("__chunk"))
    size = F.least(F.lit(chunk).cast("bigint"), F.col(times) - F.col("__chunk") * F.lit(chunk))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("__chunk")))
    repeats = spread.select(*cols, "__chunk", F.posexplode(F.array_repeat(F.lit(1), size.cast("int"))).alias("__place", "__one"))
    return repeats.select(*cols, *([(F.col("__chunk") * chunk + F.col("__place")).alias(number)] if number else []))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every surplus copy of a repeated row: a row seen k times appears k - 1 times.

    Rows are counted per distinct row with map-side partial aggregation, so a
    row repeated very many times costs one counter per task; its surplus
    copies are then expanded in chunks spread over tasks.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return replicate(groups.select(*cols, (F.col("__n") - 1).alias("__surplus")), "__surplus")


def duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Repeated keys: surplus rows over key groups (nulls form one group), distinct keys and null keys."""
    groups = df.groupBy(key.alias("__k")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated"),
        F.count("__k").cast("bigint").alias("ids_seen"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
    )


def top_values(df: DataFrame, k: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values per column, ties to the smaller text, ranked from 1."""
    counts = text_value_counts(df, columns).where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))


def unique_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct exact values of each named column, null included."""
    return text_cells(df, columns).distinct()


def digit_check(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: cells made only of decimal digits (any script) against all other cells."""
    cols = list(columns) if columns is not None else df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.coalesce(F.col(c).cast("string").rlike(r"^\p{Nd}+\z"), F.lit(False))).alias(c) for c in cols],
    )
    stacked = row.select(
        "__rows", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("d")) for c in cols])).alias("s")
    ).select("__rows", "s.*")
    return stacked.select(
        "column_name",
        F.col("d").cast("bigint").alias("digit_cells"),
        (F.col("__rows") - F.col("d")).cast("bigint").alias("other_cells"),
    )


def numeric_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: min and max of the numerals present, cells holding other text, and nulls."""
    cols = list(columns)
    exprs = []
    for c in cols:
        s = strip(F.col(c))
        num = F.when(s.rlike(NUMERAL), s.try_cast("double"))
        exprs += [
            F.min(num).alias(f"{c}__min"),
            F.max(num).alias(f"{c}__max"),
            F.count_if(F.col(c).isNotNull() & ~F.coalesce(s.rlike(NUMERAL), F.lit(False))).alias(f"{c}__text"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    row = df.agg(*exprs)
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value"),
                        F.col(f"{c}__text").cast("bigint").alias("text_cells"),
                        F.col(f"{c}__null").cast("bigint").alias("null_cells"),
                    )
                    for c in cols
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.*")


def invalid_values(df: DataFrame, raw: Column, parsed: Column, examples: int = 10) -> DataFrame:
    """Count, percent and the smallest distinct examples of non-null values that fail to parse."""
    flagged = df.select(raw.alias("raw"), parsed.alias("parsed"))
    bad = F.col("raw").isNotNull() & F.col("parsed").isNull()
    summary = flagged.agg(
        F.count_if(bad).cast("bigint").alias("invalid"),
        F.try_divide(F.count_if(bad) * 100.0, F.count(F.lit(1))).alias("invalid_pct"),
        F.count_if(F.col("raw").isNull()).cast("bigint").alias("null_times"),
    )
    sample = [r["raw"] for r in flagged.where(bad).select("raw").distinct().orderBy("raw").limit(examples).collect()]
    return summary.select("*", F.array(*[F.lit(s) for s in sample]).cast("array<string>").alias("examples"))


def preview(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` first and last rows by ``order``, labelled ``head``/``tail`` with positions from 1."""
    head = df.orderBy(F.asc(order)).limit(n)
    tail = df.orderBy(F.desc(order)).limit(n)
    wh = Window.orderBy(F.asc(order))
    wt = Window.orderBy(F.desc(order))
    # Both windows see at most n rows each, after the limits.
    head = head.select(F.lit("head").alias("end"), F.row_number().over(wh).cast("int").alias("position"), *df.columns)
    tail = tail.select(F.lit("tail").alias("end"), F.row_number().over(wt).cast("int").alias("position"), *df.columns)
    return head.unionByName(tail)


def column_kinds(
    schema: T.StructType,
    ids: Sequence[str] = ("traffic_id", "weather_id"),
    time_names: Sequence[str] = ("hour", "day", "month", "year"),
    excluded_text: Sequence[str] = ("date_time",),
) -> list[tuple[str, str]]:
    """Every column with its kind: numeric, categorical, time or excluded; an hour column has two kinds."""
    rows = []
    for f in schema.fields:
        kinds = []
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in ids:
            kinds.append("numeric")
        if isinstance(f.dataType, (T.StringType, T.BooleanType)) and f.name not in excluded_text:
            kinds.append("categorical")
        if f.name in time_names:
            kinds.append("time")
        rows += [(f.name, k) for k in kinds or ["excluded"]]
    return rows


def columns_by_kind(df: DataFrame) -> DataFrame:
    """Sort columns into numeric, categorical and time groups from the schema alone."""
    return df.sparkSession.createDataFrame(column_kinds(df.schema), "column_name string, kind string")
