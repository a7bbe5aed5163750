"""Seeded pseudo-random draws computed from row values.

A draw is a 64-bit xxHash of the seed, a purpose tag and the row's values, so
the same seed gives the same draws however the table is partitioned and when
a lost task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def row_hash(seed: int, purpose: str, cols: list[Column]) -> Column:
    """A signed 64-bit hash of ``(seed, purpose, *cols)``."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def uniform(seed: int, purpose: str, cols: list[Column]) -> Column:
    """A draw uniform on [0, 1) from the row's values."""
    return row_hash(seed, purpose, cols).bitwiseAND(F.lit(_MANTISSA)) / F.lit(_SCALE)


def uniform_index(seed: int, purpose: str, cols: list[Column], n: int | Column) -> Column:
    """An integer uniform on ``0 .. n-1`` from the row's values."""
    return F.pmod(row_hash(seed, purpose, cols).bitwiseAND(F.lit(_MANTISSA)), F.lit(n) if not isinstance(n, Column) else n)
