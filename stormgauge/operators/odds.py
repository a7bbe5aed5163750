"""What raises the odds of an outcome when all measures are weighed together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgauge.operators.factors import median_filled

ODDS_SCHEMA = "measure string, std double, odds_ratio double"


def odds_ratios(df: DataFrame, columns: Sequence[str], outcome: Column) -> DataFrame:
    """Per column its spread and the factor by which one standard deviation more changes the odds of ``outcome``.

    Nulls take the column's median.  The model is an unpenalised logistic
    regression over all rows.  A column with a single value takes no part and
    has no ratio; neither has any column where all outcomes are equal.
    """
    cols = list(columns)
    filled = median_filled(df.withColumn("__outcome", outcome.cast("double")), [*cols, "__outcome"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        figures = [f(c).alias(f"{c}__{f.__name__}") for c in filled.columns for f in (F.avg, F.stddev_pop, F.min, F.max)]
        seen = filled.agg(*figures).first()
        varied = [c for c in cols if seen[f"{c}__min"] != seen[f"{c}__max"]]
        ratios: dict[str, float] = {}
        if varied and seen["__outcome__min"] != seen["__outcome__max"]:
            # Steps of one standard deviation make the coefficients logarithms of the ratios.
            steps = [((F.col(c) - seen[f"{c}__avg"]) / seen[f"{c}__stddev_pop"]).alias(c) for c in varied]
            rows = VectorAssembler(inputCols=varied, outputCol="features").transform(filled.select("__outcome", *steps))
            model = LogisticRegression(labelCol="__outcome", regParam=0.0, maxIter=500, tol=1e-12).fit(rows.select("__outcome", "features"))
            ratios = dict(zip(varied, np.exp(model.coefficients.toArray()).tolist(), strict=True))
    finally:
        filled.unpersist()
    spread = {c: 0.0 if seen[f"{c}__min"] is not None and c not in varied else seen[f"{c}__stddev_pop"] for c in cols}
    return df.sparkSession.createDataFrame([(c, spread[c], ratios.get(c)) for c in cols], ODDS_SCHEMA)
