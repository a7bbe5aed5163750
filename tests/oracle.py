"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["traffic_readings", "weather_reports", "merged_observations"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.7g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _alike(row: tuple, other: tuple) -> bool:
    return all(a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1.1e-6)) for a, b in zip(row, other, strict=True))


def compare(df, data_dir: str, sql: str) -> tuple[int, int, list, list]:
    """Multiset difference of Spark and DuckDB rows after normalising floats to 7 digits.

    Returns (spark rows, duckdb rows, only in spark, only in duckdb), with the
    columns of the Spark result taken by name from the DuckDB result.
    """
    names, ref = duckdb_rows(data_dir, sql)
    cols = df.columns
    idx = [names.index(c) for c in cols]
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    exp = Counter(tuple(_norm(r[i]) for i in idx) for r in ref)
    only_got = list((got - exp).elements())
    only_exp = list((exp - got).elements())
    # Two nearly equal numbers can round to different last digits.
    for row in list(only_got):
        if near := next((other for other in only_exp if _alike(row, other)), None):
            only_got.remove(row)
            only_exp.remove(near)
    return sum(got.values()), sum(exp.values()), only_got, only_exp
