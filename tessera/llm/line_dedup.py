"""Lines that several documents share, kept only in the first of them.

One pass over the lines fills two Bloom filters, one for lines seen at least once and
one for lines seen again. Only lines that the second filter holds can be repeats. They alone
are shuffled, as digests, to confirm the repeat and to choose the first document.
A third filter holds the documents that lose lines, so that all other texts stay where they are.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bit_filter import filter_size, seen_filters
from tessera.session import ship_package, stage

LAST = 2 ** 63 - 1


def digests(text: bytes, min_chars: int) -> list[bytes]:
    """128-bit digest of each line without outer white space and case; empty for shorter lines.

    For bytes, only A-Z have a case, and only the space and the controls from tab to
    carriage return are white.
    """
    def long_enough(key: bytes) -> bool:
        return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)

    keys = map(bytes.strip, text.lower().split(b"\n"))
    return [xxhash.xxh3_128_digest(key) if long_enough(key) else b"" for key in keys]


def line_digests(text: Column, min_chars: int) -> Column:
    @F.arrow_udf("array<binary>")
    def of_texts(batch: pa.Array) -> pa.Array:
        return pa.array([[d for d in digests(t.as_py(), min_chars) if d] for t in batch], pa.list_(pa.binary()))
    return of_texts(text.cast("binary"))


def without(text: Column, dropped: Column, min_chars: int) -> Column:
    """Struct of the ``text`` without the lines of the given digests, and how many were ``dropped``."""
    @F.arrow_udf("text STRING, dropped LONG")
    def of_texts(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, counts = [], []
        for value, gone in zip(texts, keys):
            lines, gone = value.as_py().split(b"\n"), set(gone.as_py() or ())
            rest = [line for line, key in zip(lines, digests(value.as_py(), min_chars)) if key not in gone]
            kept.append(b"\n".join(rest))
            counts.append(len(lines) - len(rest))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["text", "dropped"])
    return of_texts(text.cast("binary"), dropped)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10,
                        filter_bytes: int = 2 ** 25) -> DataFrame:
    """Each row as struct ``doc``, with the ``text`` that stays, ``n_lines`` before and ``n_dropped``.

    Lines are compared without outer white space and A-Z case. A line of at least
    ``min_chars`` characters that several documents hold stays in the one with the smallest id,
    there as often as it occurs. Rows that share an id are one document; so are rows without
    an id, which comes last. A NULL text is an empty one, with one empty line.

    A filter takes at most ``filter_bytes``, enough for 32 million lines by default. With more
    lines it takes ever more of them for repeats; those are shuffled too, and the result stays exact.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    keys = stage(rows.select("id", line_digests(F.col("text"), min_chars).alias("keys")), "line-digests")
    total = keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    lines = keys.select("id", F.explode("keys").alias("key"))
    _, again = seen_filters(lines.select(F.xxhash64("key")), filter_size(total, filter_bytes))
    suspects = stage(lines.where(again.test(F.xxhash64("key"))), "line-suspects")
    repeated = stage(suspects.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").drop("last"), "line-repeats")
    drops = stage(suspects.join(repeated, "key").where("id > first").groupBy("id").agg(
        F.collect_set("key").alias("dropped")), "line-drops")
    losing, _ = seen_filters(drops.select(F.xxhash64("id")), filter_size(drops.count(), filter_bytes))
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    rows = rows.withColumn("loses", losing.test(F.xxhash64("id")))
    changed = rows.where("loses").join(drops, "id", "left").select(
        "doc", n_lines.cast("long").alias("n_lines"), without(F.col("text"), F.col("dropped"), min_chars).alias("rest"))
    return rows.where("NOT loses").select("doc", "text", n_lines.cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).union(
        changed.select("doc", "rest.text", "n_lines", F.col("rest.dropped").alias("n_dropped")))
