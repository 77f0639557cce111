"""Text columns of Arrow batches as flat numpy arrays, for work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 19
BATCH_ROWS = 1000

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Each word of a run of texts: byte range, index of its text, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def limit_batches(rows: DataFrame) -> DataFrame:
    """``rows``, in a session that hands Python at most BATCH_ROWS rows at once.

    The usual 10,000 rows of long texts take hundreds of megabytes in the JVM
    and again in Python.  A smaller setting of the session stays.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, BATCH_ROWS)
    return rows


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``limit`` bytes of text, whole texts only.

    A text longer than the limit makes a piece of its own, so memory follows
    the longest text and not the batch.
    """
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
        pa.default_memory_pool().release_unused()


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    values = np.full(1 << bits, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes."""
    bits = max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, bits)[:len(data)],
              out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, bits)[start])


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> Words:
    """Words are runs of bytes outside ``gaps``, by default of all but ASCII white space; none spans two texts."""
    inside = ~gaps[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, text, range_hashes(data, start, end))
