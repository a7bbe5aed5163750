"""Distributed statistics shared by the cleaning, profiling and risk operators.

Exact quantiles and modes are computed from a value-count table: the input is
unpivoted into ``(column_name, value)`` pairs and grouped, so partial
aggregation collapses repeated values on the map side and the shuffle carries
one row per distinct value per partition.  Quantiles are located by counts per
slice of the value range, so no buffer grows with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_columns(columns: Sequence[str] | Mapping[str, Column]) -> dict[str, Column]:
    if isinstance(columns, Mapping):
        return dict(columns)
    return {c: F.col(c) for c in columns}


def long_values(df: DataFrame, columns: Sequence[str] | Mapping[str, Column], value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, one per input cell."""
    cols = _as_columns(columns)
    cells = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), c.cast(value_type).alias("value")) for name, c in cols.items()])
    )
    return df.select(cells.alias("cell")).select("cell.column_name", "cell.value")


def value_counts(df: DataFrame, columns: Sequence[str] | Mapping[str, Column], value_type: str = "double") -> DataFrame:
    """``(column_name, value, count)`` for every distinct value of each column, null included."""
    return long_values(df, columns, value_type).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str] | Mapping[str, Column], qs: Sequence[float]
) -> dict[str, list[float | None]]:
    """Exact quantiles ``qs`` of each column (nulls ignored), interpolated at rank (n-1)q.

    The result is small (one list per column) and is returned to the caller.
    """
    cols = _as_columns(columns)
    counts = value_counts(df, cols).cache()
    try:
        found = exact_quantile_rows(counts, qs)
    finally:
        counts.unpersist()
    return {name: found.get(name, [None] * len(qs)) for name in cols}


def approx_quantiles(
    df: DataFrame, columns: Sequence[str] | Mapping[str, Column], qs: Sequence[float], accuracy: int = 10000
) -> dict[str, list[float | None]]:
    """Approximate quantiles with rank error at most n / ``accuracy`` (one pass, bounded memory)."""
    cols = _as_columns(columns)
    exprs = [
        F.percentile_approx(c.cast("double"), [float(q) for q in qs], accuracy).alias(name) for name, c in cols.items()
    ]
    row = df.agg(*exprs).collect()[0]
    return {name: (list(row[name]) if row[name] is not None else [None] * len(qs)) for name in cols}


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Most frequent non-null value per column (ties to the smallest value) with its count and nulls.

    Returns ``(column_name, mode, mode_count, nulls)``.
    """
    nulls = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("nulls")
    )
    valued = counts.where(F.col("value").isNotNull())
    best = valued.groupBy("column_name").agg(
        F.min_by(F.col("value"), F.struct(-F.col("count"), F.col("value"))).alias("mode"),
        F.max("count").cast("bigint").alias("mode_count"),
    )
    return nulls.join(best, "column_name", "left")


def exact_modes(df: DataFrame, columns: Sequence[str] | Mapping[str, Column]) -> dict[str, tuple[str | None, int, int]]:
    """``{column: (mode, mode_count, nulls)}`` over string values, ties to the smallest text."""
    cols = _as_columns(columns)
    rows = modes_from_counts(value_counts(df, cols, "string")).collect()
    return {r["column_name"]: (r["mode"], int(r["mode_count"] or 0), int(r["nulls"])) for r in rows}


def stats_row(df: DataFrame, exprs: Sequence[Column]) -> dict:
    """Evaluate one global aggregate and return its single row as a dict."""
    return df.agg(*exprs).collect()[0].asDict()


#: Slices per doubling of a value, in which quantiles are located first.
SLICES_PER_OCTAVE = 1024
#: Slices that a part of the value range is cut into each time it is narrowed.
SLICES = 4096
#: Most distinct values that are ranked one by one; a slice that holds more is narrowed again.
RANKED_VALUES = 1 << 16


def _slice_of(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises; infinities and NaN come last."""
    size = F.floor((F.least(F.log2(F.abs(value)), F.lit(1100.0)) + 1100) * SLICES_PER_OCTAVE)
    return F.when(value == 0, F.lit(0)).when(value < 0, -size).otherwise(size).cast("bigint")


def _holds(rank: Column, rows: str) -> Column:
    return (rank >= F.col("before")) & (rank < F.col("before") + F.col(rows))


def _wanted_spans(sliced: DataFrame, key: str, ranks: Sequence[tuple[Column, Column]]) -> DataFrame:
    """The slices that hold wanted ranks, as spans ``(key, start, n, before, values, low, high)`` of the value range.

    ``sliced`` has the columns ``key``, ``start`` (rows before the span that is
    cut), ``n`` (rows of the key, null in the first round), ``slice``, ``value`` and ``count``.
    """
    tallies = sliced.groupBy(key, "start", "n", "slice").agg(
        F.sum("count").alias("rows"), F.count("*").alias("values"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    span = Window.partitionBy(key, "start")
    ranked = tallies.withColumn("n", F.coalesce("n", F.sum("rows").over(span))).withColumn(
        "before", F.col("start") + F.sum("rows").over(span.orderBy("slice")) - F.col("rows")
    )
    return ranked.where(reduce(Column.__or__, (_holds(r, "rows") for pair in ranks for r in pair))).select(key, "n", "before", "values", "low", "high")


def exact_quantile_rows(counts: DataFrame, qs: Sequence[float], key: str = "column_name") -> dict[object, list[float | None]]:
    """Exact quantiles of ``(key, value, count)`` rows per ``key``, interpolated linearly at rank (n-1)q.

    Keys without values are left out; nulls are ignored.  ``counts`` is read a
    few times, so it should be cached.

    The ranks are found by radix selection: counts per slice of the value
    range tell which slices hold them, and those slices are cut again until
    none holds more than ``RANKED_VALUES`` distinct values.  Only these are
    sorted, however close to each other the column's values lie.
    """
    valued = counts.where(F.col("value").isNotNull()).select(key, F.col("value").cast("double").alias("value"), "count")
    positions = [(F.col("n") - 1) * F.lit(float(q)) for q in qs]
    ranks = [(F.floor(p), F.ceil(p)) for p in positions]
    first = valued.select("*", F.lit(0).cast("bigint").alias("start"), F.lit(None).cast("bigint").alias("n"), _slice_of(F.col("value")).alias("slice"))
    wanted = _wanted_spans(first, key, ranks)
    while True:
        # At most two spans for each quantile of each key come back.
        spans = wanted.toArrow()
        known = counts.sparkSession.createDataFrame(spans, wanted.schema).withColumnRenamed(key, "span_key")
        inside = F.col(key).eqNullSafe(F.col("span_key")) & F.col("value").between(F.col("low"), F.col("high"))
        held = valued.join(F.broadcast(known), inside).drop("span_key")
        if max(spans.column("values").to_pylist(), default=0) <= RANKED_VALUES:
            break
        place = F.coalesce(F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
        cut = held.select(key, F.col("before").alias("start"), "n", F.floor(place * SLICES).alias("slice"), "value", "count")
        wanted = _wanted_spans(cut, key, ranks)
    earlier = F.sum("count").over(Window.partitionBy(key, "low").orderBy("value")) - F.col("count")
    ranked = held.withColumn("before", F.col("before") + earlier)
    ends = [F.max(F.when(_holds(r, "count"), F.col("value"))).alias(f"{end}{i}") for i, pair in enumerate(ranks) for end, r in zip(("low", "high"), pair, strict=True)]
    found = ranked.groupBy(key).agg(F.max("n").alias("n"), *ends)
    between = [
        F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise(F.col(f"low{i}") * (1 - p + F.floor(p)) + F.col(f"high{i}") * (p - F.floor(p)))
        for i, p in enumerate(positions)
    ]
    return {r[0]: list(r[1]) for r in found.select(key, F.array(*between)).collect()}
