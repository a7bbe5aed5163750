"""Standardisation, correlation and factor analysis of a fixed set of measures.

All work that grows with the rows is one distributed aggregation: column
moments for standardising, and pairwise co-moments for the correlation
matrix.  Only the resulting p x p matrix (p is the number of measures, not
rows) is finished with NumPy on the driver: the KMO index, eigenvalues and a
minimum-residual factor fit with varimax rotation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgauge.operators.stats import exact_quantiles

ANALYSIS_MEASURES = [
    "temperature_c",
    "rain_mm",
    "humidity",
    "wind_speed_kmh",
    "air_pressure_hpa",
    "visibility_m_weather",
    "accident_count",
    "avg_speed_kmh",
    "vehicle_count",
]


def _clean(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))


def standardize(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Z-scores with the population standard deviation; nulls stay null and a constant column gives 0."""
    cols = list(columns)
    stats = df.agg(*[F.avg(_clean(c)).alias(f"{c}__m") for c in cols], *[F.stddev_pop(_clean(c)).alias(f"{c}__s") for c in cols]).collect()[0]
    out = []
    for c in cols:
        mu, sd = stats[f"{c}__m"], stats[f"{c}__s"]
        x = _clean(c)
        if mu is None:
            z = F.lit(None).cast("double")
        elif sd is None or sd == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mu)) / F.lit(sd)
        out.append(z.alias(c))
    return df.select(*keep, *out)


def pair_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray]:
    """Sums over the rows in which both columns of a pair are present, as p x p arrays.

    For row ``i`` and column ``j``: ``n`` rows, ``sum`` and ``squares`` of
    column i, ``products`` of both, ``low`` and ``high`` of column i.  The sums
    are of differences to one of the column's values, which keeps them exact
    where values are large and close together.  Every partition adds up all
    pairs at once by matrix products, and one row for each pair and partition
    is exchanged.
    """
    cols = list(columns)
    kept = df.select(*[_clean(c).alias(f"v{i}") for i, c in enumerate(cols)])
    present = [F.first(c, ignorenulls=True) for c in kept.columns]
    some = kept.limit(1000).agg(*present).first()
    shift = np.array([v or 0.0 for v in (kept.agg(*present).first() if None in some else some)])
    names = ["n", "sum", "squares", "products", "low", "high"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = len(cols)
        sums, low, high = np.zeros((4, p, p)), np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - shift
            here = ~np.isnan(values)
            x, m = np.where(here, values, 0.0), here.astype(float)
            sums += np.stack((m.T @ m, x.T @ m, (x * x).T @ m, x.T @ x))
            for j in range(p):
                both = values[here[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(both, axis=0, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(both, axis=0, initial=-np.inf))
        i, j = np.indices((p, p)).reshape(2, -1)
        arrays = [i, j, *(part.ravel() for part in (*sums, low, high))]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["i", "j", *names])

    added = kept.mapInArrow(add_up, ", ".join(["i long, j long", *(f"{n} double" for n in names)]))
    merged = added.groupBy("i", "j").agg(*(F.sum(n).alias(n) for n in names[:4]), F.min("low").alias("low"), F.max("high").alias("high"))
    found = {n: np.zeros((len(cols), len(cols))) for n in names}
    for r in merged.collect():
        for n in names:
            found[n][r["i"], r["j"]] = r[n]
    return found


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Pearson correlations on pairwise-complete rows as a p x p array (NaN where undefined)."""
    m = pair_moments(df, columns)
    spread = np.where(m["high"] > m["low"], m["n"] * m["squares"] - m["sum"] ** 2, 0.0)
    defined = (spread > 0) & (spread.T > 0)
    scale = np.sqrt(np.where(defined, spread, 1.0)) * np.sqrt(np.where(defined, spread.T, 1.0))
    r = np.clip((m["n"] * m["products"] - m["sum"] * m["sum"].T) / scale, -1.0, 1.0)
    np.fill_diagonal(r, 1.0)
    return np.where(defined, r, np.nan)


def matrix_rows(spark, matrix: np.ndarray, names: Sequence[str], value: str = "r") -> DataFrame:
    """A p x p matrix as long rows ``(variable, other, value)``; NaN becomes null."""
    rows = [
        (a, b, None if np.isnan(matrix[i, j]) else float(matrix[i, j]))
        for i, a in enumerate(names)
        for j, b in enumerate(names)
    ]
    return spark.createDataFrame(rows, f"variable string, other string, {value} double")


def median_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns with NaN as null and nulls replaced by the column's exact median."""
    cols = list(columns)
    med = exact_quantiles(df, {c: _clean(c) for c in cols}, [0.5])
    return df.select(*[F.coalesce(_clean(c), F.lit(med[c][0]).cast("double")).alias(c) for c in cols])


def kmo(r: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Kaiser-Meyer-Olkin adequacy per variable and overall, or None if R is singular or incomplete."""
    if np.isnan(r).any():
        return None
    try:
        q = np.linalg.inv(r)
    except np.linalg.LinAlgError:
        return None
    if not np.isfinite(q).all() or np.linalg.cond(r) > 1e12:
        return None
    d = np.sqrt(np.outer(np.diag(q), np.diag(q)))
    partial = -q / d
    off = ~np.eye(r.shape[0], dtype=bool)
    r2 = np.where(off, r**2, 0.0)
    p2 = np.where(off, partial**2, 0.0)
    per_var = r2.sum(axis=0) / (r2.sum(axis=0) + p2.sum(axis=0))
    overall = r2.sum() / (r2.sum() + p2.sum())
    return per_var, float(overall)


def eigenvalues(r: np.ndarray) -> np.ndarray:
    """Eigenvalues of a symmetric matrix, largest first."""
    return np.sort(np.linalg.eigvalsh(r))[::-1]


def _loadings_for(r: np.ndarray, psi: np.ndarray, k: int) -> np.ndarray:
    reduced = r.copy()
    np.fill_diagonal(reduced, 1.0 - psi)
    vals, vecs = np.linalg.eigh(reduced)
    order = np.argsort(vals)[::-1][:k]
    return vecs[:, order] * np.sqrt(np.maximum(vals[order], 0.0))


def _off_diagonal_residual(r: np.ndarray, psi: np.ndarray, k: int) -> float:
    load = _loadings_for(r, psi, k)
    res = r - load @ load.T
    np.fill_diagonal(res, 0.0)
    return float((res**2).sum())


def minres(r: np.ndarray, k: int, lower: float = 0.005, upper: float = 1.0, max_iter: int = 5000, tol: float = 1e-12) -> tuple[np.ndarray, bool]:
    """Minimum-residual loadings: uniquenesses in [lower, upper] minimising off-diagonal residuals.

    Starts from iterated principal-axis factoring (squared multiple
    correlations as first communalities), then polishes with projected
    gradient steps on the off-diagonal objective.  Returns the unrotated
    loadings and whether the fit converged.
    """
    p = r.shape[0]
    smc = 1.0 - 1.0 / np.diag(np.linalg.pinv(r))
    psi = np.clip(1.0 - smc, lower, upper)
    converged = False
    for _ in range(max_iter):
        load = _loadings_for(r, psi, k)
        new = np.clip(1.0 - (load**2).sum(axis=1), lower, upper)
        if np.max(np.abs(new - psi)) < 1e-10:
            psi = new
            converged = True
            break
        psi = new
    f = _off_diagonal_residual(r, psi, k)
    step = 0.01
    for _ in range(2000):
        grad = np.zeros(p)
        h = 1e-7
        for i in range(p):
            e = np.zeros(p)
            e[i] = h
            grad[i] = (_off_diagonal_residual(r, np.clip(psi + e, lower, upper), k) - _off_diagonal_residual(r, np.clip(psi - e, lower, upper), k)) / (2 * h)
        improved = False
        while step > 1e-12:
            cand = np.clip(psi - step * grad, lower, upper)
            fc = _off_diagonal_residual(r, cand, k)
            if fc < f - 1e-15:
                improved = True
                break
            step /= 2
        if not improved:
            converged = True
            break
        if f - fc < tol:
            psi, f = cand, fc
            converged = True
            break
        psi, f = cand, fc
        step *= 2
    return _loadings_for(r, psi, k), converged


def varimax(load: np.ndarray, normalize: bool = True, max_iter: int = 1000, tol: float = 1e-8) -> np.ndarray:
    """Varimax rotation, with Kaiser row normalisation while rotating."""
    a = load.copy()
    p, k = a.shape
    if k < 2:
        return a
    h = np.sqrt((a**2).sum(axis=1)) if normalize else np.ones(p)
    h = np.where(h == 0, 1.0, h)
    a = a / h[:, None]
    rot = np.eye(k)
    d = 0.0
    for _ in range(max_iter):
        lr = a @ rot
        u, s, vt = np.linalg.svd(a.T @ (lr**3 - lr @ np.diag((lr**2).sum(axis=0)) / p))
        rot = u @ vt
        d_old, d = d, s.sum()
        if d_old != 0 and d < d_old * (1 + tol):
            break
    return (a @ rot) * h[:, None]


def orient(load: np.ndarray) -> np.ndarray:
    """Sign each factor so its loadings sum positive; order factors by explained variance."""
    signs = np.where(load.sum(axis=0) < 0, -1.0, 1.0)
    out = load * signs
    order = np.argsort(-(out**2).sum(axis=0), kind="stable")
    return out[:, order]


def factor_model(r: np.ndarray, k: int = 3) -> tuple[np.ndarray, bool]:
    """Rotated, oriented minimum-residual loadings (p x k) and a convergence flag."""
    load, ok = minres(r, k)
    return orient(varimax(load)), ok
