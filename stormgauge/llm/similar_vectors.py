"""Links between embeddings of high cosine, found by lattice hashing.

Each of several tables projects the unit vectors onto eight random directions
and decodes the result to the nearest point of the E8 lattice.  A vector enters
the cell of that point and the neighbouring cells it lies closest to.  Vectors
that share a cell and a label are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.graph import components
from stormgauge.llm.tables import stored, tells_rows_apart, with_row_ids
from stormgauge.sources.tables import read_table

LEAST_COSINE = 0.98
TABLES = 6
NEIGHBOURS = 3
#: Lattice units for a distance of 1 between unit vectors, after projection to eight of their dimensions.
SCALE = 11.3
#: Rows of one cell that are compared in one task at a time.
CHUNK = 2000


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of the E8 lattice to its nearest neighbours."""
    steps = [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((-1, 1), repeat=2)]
    halves = [h for h in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in h) % 2 == 0]
    return np.array([*steps, *halves], float)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_lattice(points: np.ndarray) -> np.ndarray:
    """The nearest points of E8: integers with an even sum, or those moved by a half in every direction."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


@lru_cache(maxsize=8)
def directions(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Projection and offset of every table for vectors of ``size`` components."""
    rng = np.random.default_rng(size)
    return [(rng.normal(0, SCALE / np.sqrt(8 * 8), (size, 8)) * np.sqrt(8 / size), rng.random(8)) for _ in range(TABLES)]


def cells(unit: np.ndarray) -> np.ndarray:
    """Hashes of the ``TABLES * (1 + NEIGHBOURS)`` cells of each unit vector."""
    found, factors = [], np.random.default_rng(8).integers(1, 1 << 62, 8) | 1
    for table, (project, offset) in enumerate(directions(unit.shape[1])):
        points = unit @ project + offset
        home = nearest_lattice(points)
        closest = np.argpartition(-(points - home) @ shortest_vectors().T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        for cell in (home, *(home + shortest_vectors()[closest[:, k]] for k in range(NEIGHBOURS))):
            found.append((2 * cell).astype(np.int64) @ factors + table * 0x9E3779B97F4A7C1)
    return np.column_stack(found)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by the largest component first keeps very large and very small vectors finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_cells(batches):
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            keys = cells(unit_vectors(part.column("embedding")))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys.tolist(), pa.list_(pa.int64()))], [*part.schema.names, "cells"])


def compare(table: pa.Table) -> pa.Table:
    """Links among the vectors of each cell of the table: how many each has, and the smallest vector it reaches there."""
    table = table.sort_by("block")
    block = table.column("block").to_numpy()
    bounds = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
    found = [compare_cell(table.slice(a, b - a)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table(dict(zip(("vec_id", "links", "root"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def compare_cell(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers, links and smallest reachable identifiers of one cell's linked vectors.

    A pair that shares several cells is counted in the one with the smallest hash.
    """
    ids, chunk = table.column("vec_id").to_numpy(), table.column("chunk").to_numpy()
    cell, first, second = (table.column(n)[0].as_py() for n in ("cell", "first", "second"))
    unit = unit_vectors(table.column("embedding"))
    linked = unit @ unit.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    if first != second:
        linked &= chunk[:, None] != chunk[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return ids[:0], ids[:0], ids[:0]
    ids, linked, keys = ids[some], linked[np.ix_(some, some)], cells(unit[some])
    earlier, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    at = at.reshape(keys.shape)
    useful = (earlier < cell) & (count > 1)
    column = np.cumsum(useful) - 1
    shared = np.zeros((len(some), int(useful.sum())), np.float32)
    row, place = np.nonzero(useful[at])
    shared[row, column[at[row, place]]] = 1
    counted = (linked & (shared @ shared.T == 0)).sum(axis=1)
    root, before = ids.copy(), None
    a, b = np.nonzero(linked)
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
    return ids, counted.astype(np.int64), root


def link_distinct(vectors: DataFrame) -> DataFrame:
    """``link_vectors`` for vectors whose ``vec_id`` is never null and differs in every row."""
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & (size > 0)).select("vec_id", "label", "embedding")
    kind = vectors.schema["embedding"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    hashed = usable.mapInArrow(hash_cells, f"vec_id long, label {label}, embedding {kind}, cells array<long>")
    entered = stored(hashed.withColumn("length", F.size("embedding")), "cells")
    block = ["label", "length", "cell"]
    each = entered.select("vec_id", "label", "length", F.explode("cells").alias("cell"))
    # A cell of many vectors is cut into chunks, and every two chunks meet in a task of their own.
    crowded = each.groupBy(*block).count().where("count > 1").select(*block, F.ceil(F.col("count") / CHUNK).alias("chunks"))
    rows = entered.select("*", F.explode("cells").alias("cell")).drop("cells").join(crowded, block)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    # Other cells are handed to tasks many at a time.
    tasks = entered.count() * TABLES * (1 + NEIGHBOURS) // (5 * CHUNK) + 1
    rows = rows.withColumn("block", F.xxhash64(*block)).withColumn("task", F.when(F.col("chunks") > 1, F.col("block")).otherwise(F.pmod("block", F.lit(tasks))))
    rows = rows.withColumn("first", F.least("chunk", "other")).withColumn("second", F.greatest("chunk", "other")).drop("chunks", "other")
    found = stored(rows.groupBy("task", "first", "second").applyInArrow(compare, "vec_id long, links long, root long"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    joined = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector ``(vec_id, embedding, label)`` its links, its component's smallest ``vec_id`` and whether it is that one.

    Only vectors of one label and length are compared.  Null and zero vectors,
    those with a null or non-finite component and those without a label link
    with nothing.  Rows with a null or repeated ``vec_id`` count as vectors of
    their own, of which one is kept in each component; a component's smallest
    identifier is null only where it has no other.  Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    if tells_rows_apart(vectors, "vec_id"):
        return link_distinct(vectors)
    numbered = with_row_ids(vectors, "vec_id")
    found = link_distinct(numbered.select(F.col("_row").alias("vec_id"), "embedding", "label")).withColumnsRenamed({"vec_id": "_row", "component_id": "_least"})
    least = numbered.select(F.col("_row").alias("_least"), F.col("vec_id").alias("component_id"))
    return found.join(numbered.select("_row", "vec_id"), "_row").join(least, "_least").select("vec_id", "n_links", "component_id", "kept")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and component."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
