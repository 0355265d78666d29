"""Text measurements as SQL expressions, shared by the corpus operators.

Words are runs of characters other than the space and the five ASCII controls
from tab to carriage return. A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"


def use_small_batches(spark: SparkSession, rows: int = 1000, row_group: int = 2 ** 24) -> None:
    """Let Python functions of this session get at most ``rows`` rows at a time, as texts can be long.

    Parquet files get row groups of ``row_group`` bytes, unless the session names a size: whoever
    reads a file holds a whole group of it, outside the heap.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
    if spark.conf.get("parquet.block.size", None) is None:
        spark.conf.set("parquet.block.size", str(row_group))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+"), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that mark markup, tables and noise: ``# * $ % & | < >``."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), SYMBOLS, "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with at least one word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(word_array: Column, width: int = 8) -> Column:
    """Words inside windows of ``width`` words that occur twice or more, the first included.

    Windows are compared by 64-bit hash. Only texts with a repeat pay for the
    sort that locates the repeats; all steps are near linear in the text.
    """
    hashes = F.transform(word_array, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.when(F.size(h) >= width, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(h, i, width)))).otherwise(F.array().cast("array<long>"))

    def repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k: (
            (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"])))
        return F.aggregate(
            F.sort_array(F.transform(same, lambda x: x["at"])),
            F.struct(F.lit(-width).alias("last"), F.lit(0).alias("covered")),
            lambda acc, at: F.struct(at.alias("last"), (
                acc["covered"] + F.least(F.lit(width), at - acc["last"])).alias("covered")),
            lambda acc: acc["covered"])

    def covered(w: Column) -> Column:
        located = F.sort_array(F.transform(w, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), bind(located, repeats)).otherwise(0)

    return bind(bind(hashes, windows), covered).cast("long")


def chunks(texts: list[str], size: int) -> Iterator[list[str]]:
    """Neighbouring texts of about ``size`` characters together; a longer text is alone."""
    part, total = [], 0
    for text in texts:
        if part and total + len(text) > size:
            yield part
            part, total = [], 0
        part.append(text)
        total += len(text)
    if part:
        yield part
