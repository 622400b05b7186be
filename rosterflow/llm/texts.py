"""Whole texts of Arrow batches as NumPy arrays: bytes, words and span hashes.

Tasks read texts as one byte array with document offsets, so that work on
words, shingles and windows is a few array passes rather than a Python loop.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHUNK_BYTES = 1 << 19
LONG = 128
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A truth table over the 256 bytes; each range includes both ends."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes of words that end at ASCII white space.
SPACED_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, small letters and every non-ASCII character.
PLAIN_WORDS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Lower-cases A to Z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def row_groups(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First and last row of runs of whole rows that hold about ``size`` elements; a larger row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``size`` bytes of text: (rows, bytes, offsets)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_bytes(batch.column(column))
        for first, last in row_groups(offsets, size):
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])


def find_words(data: np.ndarray, offsets: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``table`` bytes, and n + 1 word offsets by document."""
    inside = table[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    for factor in (0xD6E8FEB86659FD93, 0xA24BAED4963EE407):
        h = h ^ (h >> np.uint64(32))
        h *= np.uint64(factor)
    h ^= h >> np.uint64(32)
    return h


class SpanHasher:
    """64-bit hashes of any spans of an array, each in constant time after one pass.

    A span's hash is a polynomial in its elements modulo 2**64, found from prefix
    sums, so equal spans have equal hashes wherever they stand.
    """

    def __init__(self) -> None:
        self.bytes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) <= n:
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, _MASK + 1))):
                steps = np.full(2 * n + 2, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums over bytes or over 64-bit values, as ``spans`` needs them."""
        self._grow(len(values))
        out = np.zeros(len(values) + 1, np.uint64)
        codes = self.bytes[values] if values.dtype == np.uint8 else values
        np.cumsum(codes * self.powers[:len(values)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of words or stretches of ``data`` that stand for them.

        Long texts made of two strings in a certain pattern can have equal
        polynomials, so stretches from LONG bytes on are hashed byte by byte.
        """
        out = self.spans(self.sums(data), starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG):
            out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
        return out

    def every(self, sums: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` elements."""
        n = max(len(sums) - size, 0)
        return mixed((sums[size:] - sums[:n]) * self.inverses[:n])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.flatnonzero(values[1:] != values[:-1])
    return np.concatenate(([0], change + 1)), np.concatenate((change, [len(values) - 1]))


#: Positions that one search for minima can tell apart.
POSITIONS = 1 << 28


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of its leftmost smallest one.

    Hashes compare by their upper 36 bits; equal windows always give the same
    relative position.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    if len(hashes) >= POSITIONS:  # positions and hashes share 64 bits, so a longer array goes in overlapping parts
        step = POSITIONS // 2
        return np.concatenate([window_minima(hashes[i:i + min(step, n - i) + width - 1], width) + i for i in range(0, n, step)])
    low = np.uint64((1 << 28) - 1)
    keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    if size < width:
        keys = np.minimum(keys[:n], keys[width - size:width - size + n])
    return (keys[:n] & low).astype(np.int64)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` with these starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def list_column(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def typed(df: DataFrame, *columns: str) -> str:
    """These columns with their types, as the start of a schema."""
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by key over as many partitions as the session has for shuffles.

    For stages that hold a partition in arrays: adaptive execution doesn't join
    partitions of a stated number, so their size follows the session's setting.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value together with the code of its class; tasks call the result to get it.

    A plain broadcast only names the class, which executors may not have.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
