"""Numpy views of Arrow text columns: words, digests of stretches, sampled anchors.

A digest of any stretch of a sequence comes from one running sum of its
values times powers of an odd number (all arithmetic is modulo 2**64), so
bytes make words, and words make windows, without a Python loop per item.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from spokeyard.session import new_work_root

PIECE_BYTES = 1 << 19
BATCH_ROWS = 2_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = {_FACTOR: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def _power(factor: int, n: int) -> np.ndarray:
    """factor**0 .. factor**(n-1), kept for the next call."""
    if len(_powers[factor]) < n:
        table = np.full(max(n, 1 << 16), factor, np.uint64)
        table[0] = 1
        _powers[factor] = np.multiply.accumulate(table)
    return _powers[factor]


class Digests:
    """Digests of any stretches ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * _power(_FACTOR, self.size)[: self.size], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, self.size + 1)[starts])

    def windows(self, length: int) -> np.ndarray:
        """Digest of the window of ``length`` values at every start."""
        n = max(self.size - length + 1, 0)
        return mix((self.sums[length : length + n] - self.sums[:n]) * _power(_INVERSE, self.size + 1)[:n])


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the position of its least one, the leftmost of equals.

    Values are compared by their high bits; the low bits carry the position.
    """
    bits = np.uint64(max(len(values), 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & low).astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def pieces(column: pa.Array, budget: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows with their bytes and offsets, at most ``budget`` bytes at a time or one longer text."""
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and the first word of each row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    changes = inside[1:] != inside[:-1]
    cut = edge | changes
    starts = np.flatnonzero(cut & inside[1:])
    ends = np.flatnonzero(cut & inside[:-1])
    return starts, ends, np.searchsorted(starts, offsets)


def word_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One digest per word of all rows, and the first word of each row."""
    starts, ends, first = word_bounds(data, offsets)
    return Digests(BYTE_VALUES[data]).of(starts, ends), first


def sampled_runs(values: np.ndarray, first: np.ndarray, window: int, sample: int) -> tuple[np.ndarray, ...]:
    """Group the windows of each row by the sample that stands for them.

    Of the stretches of ``sample`` values inside a window, the one with the
    least digest stands for it, so equal windows have equal samples at equal
    offsets.  Neighbouring windows with one sample form a run.  Returns per
    run: the digest of its sample, the digest of all it covers, its row, its
    first window within the row and its number of windows.
    """
    n = len(values) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    digests = Digests(values)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    samples = digests.windows(sample)
    chosen = leftmost_least(samples, window - sample + 1)[:n]
    whole = row[:n] == row[window - 1 :]
    new = np.ones(n, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new & whole)
    borders = np.append(np.flatnonzero(new | ~whole), n)
    ends = borders[np.searchsorted(borders, starts, "right")]
    return (
        samples[chosen[starts]].view(np.int64),
        digests.of(starts, ends + window - 1).view(np.int64),
        row[starts],
        starts - first[row[starts]],
        ends - starts,
    )


def release_memory() -> None:
    """Return freed memory to the system at the end of a task, so that idle Python workers stay small."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks in small batches.

    Arrow's default of 10,000 rows is meant for short rows; with whole
    documents it holds several times that many kilobytes on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table once to the shared working folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing the table again.
    """
    path = f"{new_work_root(df.sparkSession, 'corpus')}/{label}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
