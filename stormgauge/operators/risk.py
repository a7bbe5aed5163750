"""Extreme-weather scenarios and a distributed bootstrap of accident and congestion rates.

Scenario thresholds are tail quantiles of the whole table, computed once.
Rows are flagged with plain comparisons against those constants, so flags,
scenario rows and conditional rates are single scans with map-side partial
aggregation.

The bootstrap resamples rows with replacement.  Only the nine flags of a row
matter to the statistic, so the table is first reduced to at most 2**9 flag
cells with their row counts; drawing m rows with replacement from n rows is
then exactly a multinomial draw of m over the cells' shares.  Iterations are
spread over Spark tasks (``spark.range`` + ``mapInPandas``), each seeded by
``(seed, iteration)``, so results do not depend on partitioning and a
recomputed task gives the same numbers.  After the one pass over the table
the cost depends on the iteration count, not on the table size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.functions.text import strip, title_case
from stormgauge.operators.distributions import histogram
from stormgauge.operators.stats import approx_quantiles, exact_quantiles


@dataclass(frozen=True)
class Scenario:
    flag: str
    label: str
    threshold: str
    column: str
    q: float
    above: bool


# The seven extreme-condition scenarios: flag column, output label, threshold
# name, measured column, tail quantile, and whether the tail is above it.
SCENARIOS = [
    Scenario("heavy_rain", "Heavy rain", "Heavy rain", "rain_mm", 0.9, True),
    Scenario("low_visibility", "Low visibility", "Low visibility", "visibility_m_weather", 0.1, False),
    Scenario("high_humidity", "High humidity", "High humidity", "humidity", 0.9, True),
    Scenario("strong_winds", "Strong winds", "Strong winds", "wind_speed_kmh", 0.9, True),
    Scenario("cold_temperature", "Cold temperature", "Temperature low extreme", "temperature_c", 0.1, False),
    Scenario("hot_temperature", "Hot temperature", "Temperature high extreme", "temperature_c", 0.9, True),
    Scenario("low_speed", "Congestion (low speed)", "Congestion", "avg_speed_kmh", 0.1, False),
]
SCENARIO_FLAGS = [s.flag for s in SCENARIOS]
OUTCOMES = ["accident", "congested"]
CONGESTED_LEVELS = ["High", "Severe"]


def scenario_thresholds(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> dict[str, float | None]:
    """Threshold name -> tail quantile of its column over the whole table (nulls ignored)."""
    cols = sorted({s.column for s in SCENARIOS})
    qs = [0.1, 0.9]
    if approximate:
        values = approx_quantiles(df, cols, qs, accuracy)
    else:
        values = exact_quantiles(df, cols, qs)
    return {s.threshold: values[s.column][qs.index(s.q)] for s in SCENARIOS}


def thresholds_frame(spark, thresholds: Mapping[str, float | None]) -> DataFrame:
    """The thresholds as rows ``(threshold_name, column_name, q, value)``."""
    rows = [(s.threshold, s.column, s.q, thresholds[s.threshold]) for s in SCENARIOS]
    return spark.createDataFrame(rows, "threshold_name string, column_name string, q double, value double")


def _compare(s: Scenario, thresholds: Mapping[str, float | None]) -> Column:
    t = thresholds[s.threshold]
    if t is None:
        return F.lit(False)
    c = F.col(s.column)
    return F.coalesce(c > F.lit(t) if s.above else c < F.lit(t), F.lit(False))


def accident_indicator() -> Column:
    """A reading with at least one accident (null counts as none)."""
    return F.coalesce(F.col("accident_count") > 0, F.lit(False))


def congestion_indicator(thresholds: Mapping[str, float | None], level_column: str | None = "congestion_level") -> Column:
    """Speed below the congestion threshold, or a High/Severe level (trimmed, title-cased)."""
    slow = _compare(SCENARIOS[-1], thresholds)
    if level_column is None:
        return slow
    level = F.coalesce(title_case(strip(F.col(level_column))).isin(*CONGESTED_LEVELS), F.lit(False))
    return slow | level


def flag_columns(thresholds: Mapping[str, float | None], level_column: str | None = "congestion_level") -> list[Column]:
    """The seven scenario flags and two outcomes as named boolean columns, never null."""
    return [_compare(s, thresholds).alias(s.flag) for s in SCENARIOS] + [
        accident_indicator().alias("accident"),
        congestion_indicator(thresholds, level_column).alias("congested"),
    ]


def scenario_flags(df: DataFrame, thresholds: Mapping[str, float | None], keep: Sequence[str] = ("traffic_id", "weather_id")) -> DataFrame:
    """``keep`` columns plus the seven scenario flags and the accident and congestion outcomes."""
    level = "congestion_level" if "congestion_level" in df.columns else None
    return df.select(*keep, *flag_columns(thresholds, level))


def scenario_rows(df: DataFrame, thresholds: Mapping[str, float | None], label: str = "Scenario") -> DataFrame:
    """Each row once per scenario it meets, with the scenario label in ``label``."""
    labels = F.array(*[F.when(_compare(s, thresholds), F.lit(s.label)) for s in SCENARIOS])
    met = F.filter(labels, lambda x: x.isNotNull())
    return df.select(*df.columns, F.explode(met).alias(label))


def scenario_rates_by(df: DataFrame, column: str, thresholds: Mapping[str, float | None]) -> DataFrame:
    """Rows, accident share and congestion share per value of ``column`` and scenario met there, over all rows as ``All``."""
    level = "congestion_level" if "congestion_level" in df.columns else None
    flagged = df.select(column, *flag_columns(thresholds, level))
    labels = F.array(F.lit("All"), *(F.when(F.col(s.flag), F.lit(s.label)) for s in SCENARIOS))
    met = flagged.select(column, "accident", "congested", F.explode(F.array_compact(labels)).alias("scenario"))
    share = lambda outcome: F.count_if(F.col(outcome)) / F.count("*")
    return met.groupBy(column, "scenario").agg(
        F.count("*").alias("rows"), share("accident").alias("accident_prob"), share("congested").alias("congestion_prob")
    )


def scenario_rates(df: DataFrame, thresholds: Mapping[str, float | None], include_all: bool = True) -> DataFrame:
    """Rows, accident share and congestion share per scenario met (and over all rows).

    One global aggregate of conditional counts, then an unpivot of its one row.
    """
    level = "congestion_level" if "congestion_level" in df.columns else None
    flagged = df.select(*flag_columns(thresholds, level))
    groups = [(s.label, F.col(s.flag)) for s in SCENARIOS]
    if include_all:
        groups.append(("All", F.lit(True)))
    exprs = []
    for i, (_, cond) in enumerate(groups):
        exprs += [
            F.count_if(cond).alias(f"r{i}"),
            F.count_if(cond & F.col("accident")).alias(f"a{i}"),
            F.count_if(cond & F.col("congested")).alias(f"c{i}"),
        ]
    row = flagged.agg(*exprs)
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(lbl).alias("scenario"),
                        F.col(f"r{i}").cast("bigint").alias("rows"),
                        F.try_divide(F.col(f"a{i}").cast("double"), F.col(f"r{i}")).alias("accident_prob"),
                        F.try_divide(F.col(f"c{i}").cast("double"), F.col(f"r{i}")).alias("congestion_prob"),
                    )
                    for i, (lbl, _) in enumerate(groups)
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.*").where(F.col("rows") > 0)


def adjusted_ratios(df: DataFrame, thresholds: Mapping[str, float | None], strata: Sequence[str] = ("city", "hour")) -> DataFrame:
    """Risk ratio of every scenario and outcome, over all rows and with ``strata`` held equal.

    The adjusted ratio is that of Mantel and Haenszel: rows that meet the
    scenario are compared with the others of their own group only.  One pass
    counts each group; a null ratio has no rows or no outcome to divide by.
    """
    level = "congestion_level" if "congestion_level" in df.columns else None
    flagged = df.select(*strata, *flag_columns(thresholds, level))
    counts = [F.count_if(F.col(o)).alias(o) for o in OUTCOMES] + [F.count_if(s).alias(s) for s in SCENARIO_FLAGS]
    both = [F.count_if(F.col(s) & F.col(o)).alias(f"{s}_{o}") for s in SCENARIO_FLAGS for o in OUTCOMES]
    groups = flagged.groupBy(*strata).agg(F.count("*").alias("n"), *counts, *both)
    names = {"accident": "accident", "congested": "congestion"}
    cells = [
        F.struct(F.lit(s.label).alias("scenario"), F.lit(names[o]).alias("outcome"), F.col(s.flag).alias("n1"), F.col(f"{s.flag}_{o}").alias("a"), F.col(o).alias("hits"))
        for s in SCENARIOS
        for o in OUTCOMES
    ]
    each = groups.select("n", F.explode(F.array(*cells)).alias("c")).select("n", "c.*").withColumn("n0", F.col("n") - F.col("n1")).withColumn("b", F.col("hits") - F.col("a"))
    total = each.groupBy("scenario", "outcome").agg(
        F.count_if((F.col("n1") > 0) & (F.col("n0") > 0)).alias("compared_groups"),
        F.try_divide(F.try_divide(F.sum("a"), F.sum("n1")), F.try_divide(F.sum("b"), F.sum("n0"))).alias("crude_ratio"),
        F.try_divide(F.sum(F.col("a") * F.col("n0") / F.col("n")), F.sum(F.col("b") * F.col("n1") / F.col("n"))).alias("adjusted_ratio"),
    )
    every = df.sparkSession.createDataFrame([(s.label, names[o]) for s in SCENARIOS for o in OUTCOMES], "scenario string, outcome string")
    return every.join(total, ["scenario", "outcome"], "left").fillna(0, ["compared_groups"])


def flag_cells(df: DataFrame, thresholds: Mapping[str, float | None]) -> pd.DataFrame:
    """Row counts per combination of the nine flags: at most 2**9 rows, returned as pandas."""
    level = "congestion_level" if "congestion_level" in df.columns else None
    cells = df.select(*flag_columns(thresholds, level)).groupBy(*SCENARIO_FLAGS, *OUTCOMES).agg(
        F.count(F.lit(1)).alias("rows")
    )
    rows = cells.collect()
    frame = pd.DataFrame([r.asDict() for r in rows], columns=SCENARIO_FLAGS + OUTCOMES + ["rows"])
    # A fixed cell order makes seeded draws independent of how the table was partitioned.
    return frame.sort_values(SCENARIO_FLAGS + OUTCOMES, kind="stable").reset_index(drop=True)


BOOTSTRAP_SCHEMA = "scenario string, iteration int, accident_prob double, congestion_prob double"


def _bootstrap_batches(cells: pd.DataFrame, labels: list[str], m: int, seed: int):
    counts = cells["rows"].to_numpy(dtype=np.int64)
    n = int(counts.sum())
    shares = counts / n
    member = np.stack([cells[s.flag].to_numpy(dtype=bool) for s in SCENARIOS if s.label in labels])
    chosen = [s.label for s in SCENARIOS if s.label in labels]
    acc = cells["accident"].to_numpy(dtype=bool)
    cong = cells["congested"].to_numpy(dtype=bool)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out_s, out_i, out_a, out_c = [], [], [], []
            for it in batch["id"].to_numpy():
                rng = np.random.default_rng([int(seed), int(it)])
                draws = rng.multinomial(m, shares)
                kept = member @ draws
                acc_k = member @ (draws * acc)
                cong_k = member @ (draws * cong)
                for j, lbl in enumerate(chosen):
                    if kept[j] > 0:
                        out_s.append(lbl)
                        out_i.append(int(it) + 1)
                        out_a.append(acc_k[j] / kept[j])
                        out_c.append(cong_k[j] / kept[j])
            yield pd.DataFrame(
                {
                    "scenario": pd.Series(out_s, dtype="object"),
                    "iteration": pd.Series(out_i, dtype="int32"),
                    "accident_prob": pd.Series(out_a, dtype="float64"),
                    "congestion_prob": pd.Series(out_c, dtype="float64"),
                }
            )

    return run


def bootstrap_risk(
    df: DataFrame,
    thresholds: Mapping[str, float | None],
    iterations: int = 5000,
    fraction: float = 0.1,
    seed: int = 42,
    scenarios: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per scenario and iteration: accident and congestion shares among the drawn rows meeting it.

    Each iteration draws ``m = max(1, floor(fraction * n))`` rows with
    replacement from all ``n`` rows; every scenario sees the same draws; an
    iteration in which no drawn row meets a scenario yields no row for it.
    """
    labels = list(scenarios) if scenarios is not None else [s.label for s in SCENARIOS]
    unknown = set(labels) - {s.label for s in SCENARIOS}
    if unknown:
        raise ValueError(f"unknown scenarios: {sorted(unknown)}")
    cells = flag_cells(df, thresholds)
    spark = df.sparkSession
    n = int(cells["rows"].sum()) if len(cells) else 0
    if n == 0:
        return spark.createDataFrame([], BOOTSTRAP_SCHEMA)
    m = max(1, int(np.floor(fraction * n)))
    parts = partitions or max(1, min(iterations // 250 + 1, spark.sparkContext.defaultParallelism * 4))
    ids = spark.range(0, iterations, 1, parts)
    return ids.mapInPandas(_bootstrap_batches(cells, labels, m, seed), BOOTSTRAP_SCHEMA)


def bootstrap_summary(boot: DataFrame) -> DataFrame:
    """Iterations kept, mean and population deviation of both rates, and the largest congestion rate."""
    return boot.groupBy("scenario").agg(
        F.count(F.lit(1)).cast("bigint").alias("iterations_kept"),
        F.avg("accident_prob").alias("mean_accident_prob"),
        F.stddev_pop("accident_prob").alias("std_accident_prob"),
        F.avg("congestion_prob").alias("mean_congestion_prob"),
        F.stddev_pop("congestion_prob").alias("std_congestion_prob"),
        F.max("congestion_prob").alias("max_congestion_prob"),
    )


def bootstrap_histogram(boot: DataFrame, bins: int = 30) -> DataFrame:
    """A ``bins``-bin histogram of the congestion rate per scenario."""
    return histogram(boot, F.col("congestion_prob"), bins, group="scenario")
