"""Words and word shingles of whole Arrow text columns, hashed with NumPy.

A word is a run of characters other than space and U+0009 to U+000D; A-Z count
as a-z.  Texts are read as the UTF-8 bytes of the Arrow column, so no text is
copied into a Python string and memory stays bounded by the Arrow batch.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_BLOCK_BYTES = 1 << 20
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2025).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word (one more entry than texts)."""
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, dtype=np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, read off running sums of a block of text."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    up, down, first = _powers(_BASE, _BLOCK_BYTES + 1), _powers(_INVERSE, _BLOCK_BYTES + 1), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _BLOCK_BYTES, "right")))
        size = int(ends[last - 1] - begin)
        if size >= len(up):
            up, down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin : begin + size]] * up[:size], out=sums[1:])
        at = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[at]) * down[at]
        first = last
    return mix(hashes)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the ascending distinct hashes of its word shingles.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    hashes = hash_words(data, starts, ends)
    factors = _powers(_BASE, words)
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined += hashes[k : k + len(joined)] * factors[k]
    joined = mix(joined)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= words:
            row = np.sort(joined[a : b - words + 1])
            sets.append(row[np.concatenate(([True], row[1:] != row[:-1]))])
        else:
            sets.append(mix(np.sum(hashes[a:b] * factors[: b - a], dtype=np.uint64, keepdims=True)) if b > a else joined[:0])
    return sets
