"""Exact nearest vectors by inner product over a bit-sliced index.

Vectors are dealt into blocks. A block keeps, for each attribute, one bitmap per
bit of its values: bit r of slice b tells whether row r has bit b set. The scores of a
query over a whole block come from adding shifted slices with bitmap full adders.
The best rows are then taken from the most significant score slice downward: rows
with the bit set beat those without. Rows that stay equal on every slice share the
boundary score and are resolved by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package, stage

#: Numbers in one block, which bounds a task's memory however wide the vectors are.
BLOCK_VALUES = 2 ** 22


class BitSlices:
    """Bitmaps of one block of integer vectors, rows in ascending order of id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], len(ids)
        values = vectors[order]
        self.base = values.min(0)
        values = (values - self.base).astype(np.uint64)
        self.bits = [int(v).bit_length() for v in values.max(0)]
        self.all = pack(np.ones(self.rows, bool))
        self.slices = [[pack((values[:, d] >> np.uint64(b)) & np.uint64(1)) for b in range(n)]
                       for d, n in enumerate(self.bits)]

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of score minus the returned constant, lowest bit first."""
        columns: list[list[np.ndarray]] = []
        constant = int(query @ self.base)
        for d, q in enumerate(query.tolist()):
            flip = q < 0  # q * x = |q| * (top - x) - |q| * top
            constant -= abs(q) * ((1 << self.bits[d]) - 1) if flip else 0
            for b, s in enumerate(self.slices[d]):
                part = s ^ self.all if flip else s
                for k in range(abs(q).bit_length()):
                    if abs(q) >> k & 1:
                        while len(columns) <= b + k:
                            columns.append([])
                        columns[b + k].append(part)
        out = []
        while len(out) < len(columns):
            weight = len(out)
            column = columns[weight]
            if len(column) > 1 and weight + 1 == len(columns):
                columns.append([])
            while len(column) > 1:  # three slices of a weight become a sum and a carry
                a, b = column.pop(), column.pop()
                c = column.pop() if column else None
                half, carry = a ^ b, a & b
                if c is not None:
                    carry |= half & c
                    half ^= c
                column.insert(0, half)
                columns[weight + 1].append(carry)
            out.append(column[0] if column else np.zeros_like(self.all))
        return out, constant

    def top(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows but ``skip``; ties go to the smaller id."""
        slices, constant = self.scores(query)
        open_rows = self.all & ~pack(self.ids == skip)
        chosen = np.zeros_like(self.all)
        if int(np.bitwise_count(open_rows).sum()) > k:
            for s in reversed(slices):
                ahead = chosen | (open_rows & s)
                n = int(np.bitwise_count(ahead).sum())
                if n > k:
                    open_rows &= s
                else:
                    chosen = ahead
                    open_rows &= ~s
                    if n == k:
                        break
        rows = unpack(chosen, self.rows)
        rows = np.concatenate([rows, unpack(open_rows, self.rows)[: k - len(rows)]])
        scores = np.full(len(rows), constant, np.int64)
        for b, s in enumerate(slices):
            scores += ((s[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << b
        return self.ids[rows], scores


def pack(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint8)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view("<u8")


def unpack(bitmap: np.ndarray, rows: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")[:rows])


def search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Read each block's rows, then answer the queries that follow them."""
    block, parts, index = None, [], None
    for batch in batches:
        for (at, asks), rows in batch.groupby(["block", "asks"], sort=True):
            if at != block:
                block, parts, index = at, [], None
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
            if not asks:
                parts.append((ids, vectors))
                continue
            if parts:
                index, parts = BitSlices(*map(np.concatenate, zip(*parts))), []
            if index:
                found = [index.top(vector, k, query_id) for query_id, vector in zip(ids.tolist(), vectors)]
                yield pd.DataFrame({"query_id": np.repeat(ids, [len(x) for x, _ in found]),
                                    "vec_id": np.concatenate([x for x, _ in found]),
                                    "score": np.concatenate([x for _, x in found])})


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
          embedding: str = "embedding", block_rows: int = 65_536) -> DataFrame:
    """The ``k`` best rows for every query row: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components become ``floor(scale * x)``; the score is their exact inner product,
    ties go to the smaller id, and a query never finds its own id. Rows with a NULL
    id or vector, or with NULL or non-finite components, take no part; shorter
    vectors count as padded with zeros. Repeated rows are candidates each for itself,
    but ask only once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(F.col(embedding), lambda x: F.when(
        F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale)))
    rows = stage(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("is_query")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"), "vector-integers")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    blocks = max(1, -(-n // min(block_rows, max(1, BLOCK_VALUES // width))))
    # With fewer blocks than cores, several tasks search one block, each for a part of the queries.
    parts = -(-spark.sparkContext.defaultParallelism // blocks)
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))

    def dealt(given: DataFrame, tasks: Column, asks: bool) -> DataFrame:
        return given.select(F.explode(tasks).alias("block"), F.lit(asks).alias("asks"), "vec_id", "vector")

    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    candidates = dealt(rows, F.sequence(number(blocks) * parts, number(blocks) * parts + (parts - 1)), False)
    queries = dealt(rows.where("is_query").dropDuplicates(["vec_id", "vector"]), F.sequence(
        number(parts), number(parts) + (blocks - 1) * parts, F.lit(parts)), True)
    found = candidates.union(queries).repartitionById(blocks * parts, "block").sortWithinPartitions("block", "asks").mapInPandas(
        lambda batches: search(batches, k), "query_id LONG, vec_id LONG, score LONG")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
