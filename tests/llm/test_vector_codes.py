"""Product quantisation against a plain version with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from stormgauge.llm import vector_codes
from stormgauge.llm.vector_codes import compress_vectors, nearest, transformed

SCHEMA = "vec_id long, embedding array<float>, label int, whole string"


def plain_codes(rows: list[tuple], entries: int) -> tuple[dict, str]:
    """Codes, errors and label sums of finite vectors of one length, and the digest of the codebooks."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, v, _ in kept}
    books = [[parts[i][p] for i, *_ in kept[:entries]] for p in range(4)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            near: dict[int, list] = {}
            for i in parts:
                near.setdefault(closest(parts[i][p], books[p])[1], []).append(parts[i][p])
            books[p] = [[sum(c) // len(near[k]) for c in zip(*near[k], strict=True)] if k in near else entry for k, entry in enumerate(books[p])]
    found = {i: [closest(parts[i][p], books[p]) for p in range(4)] for i in parts}
    errors = {i: sum(e for e, _ in f) for i, f in found.items()}
    totals: dict = {}
    for i, _, label in kept:
        totals[label] = totals.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), errors[i], totals[label]) for i, _, label in kept}, digest


@pytest.mark.parametrize(("length", "scale"), [(12, 1.0), (64, 0.1), (4, 1e6)])
def test_codes_against_plain_version(spark, monkeypatch, length, scale):
    monkeypatch.setattr(vector_codes, "ENTRIES", 16)
    rng = random.Random(length)
    rows = [(3 * i, [float(np.float32(rng.choice([rng.gauss(0, scale), 0.25 * scale]))) for _ in range(length)], rng.choice([None, 1, 2])) for i in range(150)]
    rows += [(1000 + i, rows[0][1], 2) for i in range(20)]
    odd = [(1, None, 1), (2, [float("nan")] * length, 1), (4, [None] * length, None), (5, [float("-inf")] * length, 2)]
    want, digest = plain_codes(rows + odd, 16)
    got = compress_vectors(spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {digest} and len(got) == len(want)


def test_few_repeated_and_uneven_vectors(spark):
    rows = [(7, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (7, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (None, [1.0], None), (8, [], None)]
    got = compress_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    # Every vector has an entry of its own, equal ones share the first.
    assert sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in got) == [("7", "00000000", 0, 0), ("7", "00000000", 0, 0), ("8", "02020200", 0, 0), ("None", "03020200", 0, 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_entries_of_any_size():
    rng = np.random.default_rng(1)
    for size, large in ((1, 5), (7, 1000), (16, 1 << 30), (33, 1 << 40)):
        rows, entries = (rng.integers(-large, large, (n, size)) for n in (300, 40))
        entries[20:] = entries[:20]
        apart = ((rows[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(axis=2)
        index, distance = nearest(transformed(rows), transformed(entries))
        assert index.tolist() == [int(np.argmin(a)) for a in apart] and distance.tolist() == apart.min(axis=1).tolist()
