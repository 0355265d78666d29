"""Exact search for names that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import large, stage


def word_set(text: Column) -> Column:
    """Distinct lower-case words of a text: its longest runs of letters and digits. NULL has none."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def shared_words(total: Column, percent: int) -> Column:
    """By how many of their rarest shared words two similar sets meet, from the sum of their sizes.

    Similar sets share at least as many. More words meet fewer strangers, but long sets would have too many choices of them.
    """
    most = F.when(total <= 30, 5).when(total <= 90, 3).otherwise(1)
    return F.least(F.ceil(total * percent / (100 + percent)), most).cast("int")


def meeting_points(ordered: Column, percent: int) -> Column:
    """Hashes of the word choices by which a set, ordered from its rarest word, meets all sets similar to it."""
    size = F.size(ordered)
    others = F.sequence(F.ceil(size * percent / 100), F.floor(size * 100 / percent))
    spare = size - F.ceil(size * percent / 100).cast("int")

    def choices(n: Column) -> Column:
        # The n rarest shared words stand among the first n + spare ones, as at most ``spare`` words are not shared.
        every = F.aggregate(F.slice(ordered, F.lit(1), n + spare), F.array(F.array().cast("array<string>")), lambda found, word: F.concat(
            found, F.transform(F.filter(found, lambda some: F.size(some) < n), lambda some: F.array_append(some, word))))
        return F.transform(F.filter(every, lambda some: F.size(some) == n), lambda some: F.xxhash64(some))

    return F.flatten(F.transform(F.array_distinct(F.transform(others, lambda other: shared_words(size + other, percent))), choices))


def similar_sets(left: DataFrame, right: DataFrame, percent: int = 80) -> DataFrame:
    """All pairs of rows whose ``words`` have ``percent`` of their union in common: ``a``, ``b``, ``common_words``, ``all_words``.

    Both sides have a key ``id`` and a word set ``words``. Equal sets are compared once. Two sets that are
    similar enough share several words among the rarest ones of each, so only sets that meet there, and whose
    sizes allow it, are compared in full. Sets without words match nothing.

    Similar sets may meet at many points, but are paired only at that of their rarest shared words. A pair
    holds the numbers of its sets, not their words.
    """
    sides = [stage(side.where(F.size("words") > 0).select("id", "words"), "word-sets") for side in (left, right)]
    every = sides[0].select("words").union(sides[1].select("words")).distinct()
    sets = stage(every.select(F.monotonically_increasing_id().alias("set"), "words"), "distinct-sets")
    words = sets.select("set", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    ordered = words.join(counts, "word").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered")).select(
        "set", F.col("ordered.word").alias("words"))
    rarest = stage(ordered.select("*", F.explode(F.array_distinct(meeting_points(F.col("words"), percent))).alias("point")), "rarest-words")
    x, y = F.col("x.words"), F.col("y.words")
    total, common = F.size(x) + F.size(y), F.array_intersect(x, y)  # from the rarest shared word, as x is ordered so
    near = (F.col("x.point") == F.col("y.point")) & (100 * F.size(x) >= percent * F.size(y)) & (100 * F.size(y) >= percent * F.size(x))
    similar = (100 + percent) * F.size(common) >= percent * total
    first = F.xxhash64(F.slice(common, F.lit(1), shared_words(total, percent))) == F.col("x.point")
    found = stage(rarest.alias("x").join(large(rarest.alias("y")), near & (F.col("x.set") <= F.col("y.set")) & similar & first).select(
        F.col("x.set").alias("x"), F.col("y.set").alias("y"), F.size(common).alias("common_words"), (total - F.size(common)).alias("all_words")), "similar-sets")
    both = found.union(found.where("x < y").select(F.col("y").alias("x"), F.col("x").alias("y"), "common_words", "all_words"))
    a, b = (side.join(large(sets), "words").select(F.col("id").alias(name), F.col("set").alias(of)) for side, name, of in zip(sides, "ab", "xy"))
    return both.join(large(a), "x").join(large(b), "y").select("a", "b", "common_words", "all_words")
