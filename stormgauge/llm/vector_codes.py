"""Compress vectors to a few bytes by product quantisation in whole numbers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Parts and entries are compared through
their Walsh-Hadamard transforms, which keep distances up to a known factor and
need only additions.  Squared differences are added up a few coefficients at a
time, slowly changing ones first, and an entry is given up as soon as its sum
exceeds the distance of one already known.  All sums are whole
numbers, so the codes are the same on every machine and however the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import stored
from stormgauge.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Coefficients that are compared before entries are given up, and rows compared at once, for speed alone.
_COEFFICIENTS_AT_ONCE = 12
_ROWS_AT_ONCE = 256
_LARGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, whole)`` with every component as floor(``SCALE`` * x); vectors that are null or not finite go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", whole.alias("whole"))


def cut_parts(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as an array (row, part, position); shorter vectors end in zeros."""
    parts = np.zeros((len(column), PARTS * width), np.int64)
    parts[np.arange(PARTS * width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return parts.reshape(len(column), PARTS, width)


@cache
def sequency_order(size: int) -> np.ndarray:
    """Coefficients of a transform of ``size`` by how often their signs change."""
    return np.argsort((np.diff(butterflies(np.eye(size, dtype=np.int64)), axis=0) != 0).sum(axis=0), kind="stable")


def butterflies(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform along the last axis, whose size is a power of two, by sums and differences."""
    size, half = values.shape[-1], 1
    while half < size:
        pairs = values.reshape(*values.shape[:-1], size // (2 * half), 2, half)
        values = np.stack((pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]), axis=-2).reshape(values.shape)
        half *= 2
    return values


def transformed(parts: np.ndarray) -> np.ndarray:
    """Parts padded with zeros to a power of two and transformed; squared distances grow by the padded size."""
    width = parts.shape[-1]
    size = 1 << max(0, width - 1).bit_length()
    # Where 64 bits could overflow, NumPy holds Python's integers of any size.
    if parts.size and max(int(parts.max()), -int(parts.min())) > isqrt((1 << 60) // size**3):
        parts = parts.astype(object)
    padded = np.concatenate((parts, np.zeros((*parts.shape[:-1], size - width), parts.dtype)), axis=-1)
    return butterflies(padded)[..., sequency_order(size)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row its nearest transformed entry, the first of equal ones, and their squared distance."""
    index, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.result_type(rows, entries))
    for at in range(0, len(rows), _ROWS_AT_ONCE):
        some = rows[at : at + _ROWS_AT_ONCE]
        sums = np.zeros((len(some), len(entries)), distance.dtype)
        for k in range(min(_COEFFICIENTS_AT_ONCE, rows.shape[1])):
            sums += (some[:, k, None] - entries[:, k]) ** 2
        known = ((some - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= known[:, None])
        sums = sums[row, entry]
        for k in range(_COEFFICIENTS_AT_ONCE, rows.shape[1], _COEFFICIENTS_AT_ONCE):
            more = slice(k, k + _COEFFICIENTS_AT_ONCE)
            sums = sums + ((some[row, more] - entries[entry, more]) ** 2).sum(axis=1)
            left = np.flatnonzero(sums <= known[row])
            row, entry, sums = row[left], entry[left], sums[left]
        least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(some))))
        best = np.flatnonzero(sums == least[row])
        index[at : at + len(some)] = entry[best[np.searchsorted(row[best], np.arange(len(some)))]]
        distance[at : at + len(some)] = least // rows.shape[1]
    return index, distance


def improved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, position) whose entries are the rounded-down means of the parts nearest to them."""
    entries, width = transformed(books), books.shape[2]
    names = [f"p{k}" for k in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, object), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = cut_parts(batch.column("whole"), width)
            changed = transformed(parts)
            parts = parts.astype(changed.dtype)
            for part, (rows, known) in enumerate(zip(changed.swapaxes(0, 1), entries, strict=True)):
                index, _ = nearest(rows, known)
                order = np.argsort(index, kind="stable")
                used, starts = np.unique(index[order], return_index=True)
                if len(used):
                    sums[part, used] += np.add.reduceat(parts[order, part], starts, axis=0).astype(object)
                    counts[part] += np.bincount(index, minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        columns = [pa.array(sums[part, entry, k].tolist(), pa.decimal128(38, 0)) for k in range(width)]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *columns], ["part", "entry", "rows", *names])

    added = whole.select("whole").mapInArrow(add_up, ", ".join(["part long, entry long, rows long", *(f"{n} decimal(38,0)" for n in names)]))
    better = books.copy()
    # One row per part and entry comes back, however many vectors there are.
    for r in added.groupBy("part", "entry").agg(F.sum("rows").alias("rows"), *(F.sum(n).alias(n) for n in names)).collect():
        better[r["part"], r["entry"]] = [int(r[n]) // r["rows"] for n in names]
    return better


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``(vec_id, label, code, error)``: two hexadecimal digits per part, and the squared distances summed over the parts."""
    entries, width = transformed(books), books.shape[2]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(rows, known) for rows, known in zip(transformed(cut_parts(batch.column("whole"), width)).swapaxes(0, 1), entries, strict=True)]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            errors = [min(int(e), _LARGEST) for e in sum(distance.astype(object) for _, distance in found)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of vectors ``(vec_id, embedding, label)``, one row for each finite vector.

    The codebooks start from the vectors with the smallest ``vec_id`` (null
    ones last, equal ones by their components), fewer than ``ENTRIES`` where
    the table has fewer, and are improved ``ROUNDS`` times over all vectors.
    Shorter vectors than the longest count as ending in zeros.  ``label_error``
    sums ``error`` over equal labels, null being one of them; a sum beyond
    64 bits is given as the largest number.  Other columns are ignored.
    """
    whole = stored(whole_vectors(vectors), "whole_vectors")
    width = -(-(whole.agg(F.max(F.size("whole"))).first()[0] or 0) // PARTS) or 1
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(ENTRIES).select("whole").toArrow()
    books = cut_parts(first.column("whole").combine_chunks(), width).swapaxes(0, 1)
    for _ in range(ROUNDS if len(first) else 0):
        books = improved(whole, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(whole, books), "vector_codes")
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(_LARGEST)).cast("long")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
