"""Bloom filters over 64-bit hashes, filled where the rows are and small enough for every task.

A hash sets four bits of one 64-bit word, so that a test reads memory once. A filter
never misses a value it holds; how often it takes a foreign value for its own
depends on the number of values for its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that travel in one row while filters are merged.
SEGMENT = 8192
ROW = "segment INT, once BINARY, twice BINARY"


class BitFilter:
    def __init__(self, size: int):
        self.words = np.zeros(size, np.uint64)

    def place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and bits of each hash."""
        h, one = hashes.view(np.uint64), np.uint64(1)
        bits = one << (h & np.uint64(63))
        for shift in (6, 12, 18):
            bits |= one << (h >> np.uint64(shift) & np.uint64(63))
        return ((h >> np.uint64(24)) % np.uint64(len(self.words))).astype(np.int64), bits

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self.place(hashes))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at, bits = self.place(hashes)
        return self.words[at] & bits == bits

    def test(self, hashed: Column) -> Column:
        """Whether the filter holds a column of hashes without NULLs."""
        @F.arrow_udf("boolean")
        def held(batch: pa.Array) -> pa.Array:
            return pa.array(self.has(batch.to_numpy(zero_copy_only=False)))
        return held(hashed)


def rows_of(once: np.ndarray, twice: np.ndarray, first: int) -> pa.RecordBatch:
    data = [pa.array([x.tobytes()], pa.binary()) for x in (once, twice)]
    return pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), *data], ["segment", "once", "twice"])


def seen_filters(hashes: DataFrame, size: int) -> tuple[BitFilter, BitFilter]:
    """Filters of ``size`` words for the values seen once or more, and for those seen twice or more.

    ``hashes`` has one column of 64-bit hashes without NULLs. Each core fills filters of its
    own. Merging them, a bit that two of them have set counts as seen twice. The driver gets
    no more than the two merged filters.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = BitFilter(size), BitFilter(size)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
            twice.add(values[(counts > 1) | once.has(values)])
            once.add(values)
        for at in range(0, size, SEGMENT):
            if once.words[at : at + SEGMENT].any():
                yield rows_of(once.words[at : at + SEGMENT], twice.words[at : at + SEGMENT], at // SEGMENT)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *parts in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = (np.frombuffer(part, np.uint64) for part in parts)
                seen, again = merged.get(at, (0 * once, 0 * twice))
                merged[at] = seen | once, again | twice | seen & once
        for at, parts in merged.items():
            yield rows_of(*parts, at)

    cores = hashes.sparkSession.sparkContext.defaultParallelism
    parts = hashes.coalesce(cores).mapInArrow(fill, ROW)
    filters = BitFilter(size), BitFilter(size)
    for row in parts.repartition(min(cores, -(-size // SEGMENT)), "segment").mapInArrow(merge, ROW).collect():
        for target, part in zip(filters, (row.once, row.twice)):
            words = np.frombuffer(part, np.uint64)
            target.words[row.segment * SEGMENT : row.segment * SEGMENT + len(words)] = words
    return filters


def filter_size(values: int, most_bytes: int, bits: float = 8) -> int:
    """Words for so many values at ``bits`` each, within ``most_bytes``."""
    return max(64, min(int(values * bits) // 64, most_bytes // 8))
