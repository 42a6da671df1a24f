"""Vectorised hashing of text bytes: words, word shingles and byte windows.

Everything works on slices of an Arrow text column: one ``uint8`` array with
the UTF-8 bytes of several documents and the offsets between them. Hashes are
64-bit polynomial hashes modulo 2**64 over random byte codes, so the hash of
any substring is a difference of two running sums times a power.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text hashed at once; a longer document is hashed on its own.
SLICE_BYTES = 2_000_000

BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 2**64)
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Rows that Spark hands to Python at once where each row may hold kilobytes.
BATCH_ROWS = 1_000


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs run inside use Arrow batches of at most ``rows`` rows, to bound the memory of wide ones."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below ``n``, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents: first row, their bytes, and offsets (nulls are empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums ``CODES[byte] * BASE**position`` before each position (one more than there are bytes)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def substring_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``, the same wherever the substring stands."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word.

    Words are runs of anything but blank, tab, line feed, vertical tab, form
    feed and carriage return; none crosses a document's end.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_WHITE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    return np.flatnonzero(inside & (first | ~before)), np.flatnonzero(before & (first | ~inside))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, ASCII letters in lower case, and the offsets of the documents' words."""
    starts, ends = word_places(data, offsets)
    hashes = substring_hash(running_hash(_LOWER[data]), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each document in turn the sorted distinct hashes of its ``width``-word shingles.

    A document of fewer words has its whole word sequence as the one shingle;
    a document without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            shingles += words[k : k + len(shingles)] * np.uint64(pow(BASE, k + 1, 2**64))
        shingles = mix(shingles)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                found = np.sort(shingles[a : b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                weights = np.array([pow(BASE, k + 1, 2**64) for k in range(b - a)], np.uint64)
                yield mix((words[a:b] * weights).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
