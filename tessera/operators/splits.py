"""Exact, seeded train/test splits and fixed-size batches at any scale.

Rows are ordered by a seeded 60-bit hash of a key: the first 15 hex digits of
``md5("<seed>:<key>")``. Positions within a group follow that order, so the
same seed and input give the same split on any partitioning.

A window numbering every row of a group would send a hot group (a label
holding a third of all rows, say) through one task. Instead each row gets a
bucket from the top bits of its hash. Counting rows per (group, bucket)
gives a small table whose cumulative sums are each bucket's starting
position. A row whose bucket ends before the group's cut is below it, one
whose bucket starts after is above it, and only rows of the one bucket that
straddles the cut are numbered, by a window partitioned by (group, bucket).
Rows sharing a hash are identical copies, so their relative order does not
change the result.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(key: Column | str, seed: int | str = 0) -> Column:
    """Non-negative 60-bit integer from ``md5("<seed>:<key>")``; equal in DuckDB as
    ``CAST(('0x' || substr(md5(s), 1, 15)) AS BIGINT)``."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _bucketed(df: DataFrame, key: str, seed: int | str, bits: int) -> DataFrame:
    h = seeded_hash(key, seed)
    return df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - bits))


def positions(df: DataFrame, group: list[str], key: str, seed: int | str = 0,
              bits: int = 14) -> DataFrame:
    """Adds ``_pos``, each row's 0-based position within its group in seeded order, and ``_size``, the group's rows.

    The window runs per (group, bucket), so a hot group is numbered by
    ``2 ** bits`` tasks; the bucket offsets come from a small count table.
    """
    b = _bucketed(df, key, seed, bits)
    counts = b.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumns({"_start": F.coalesce(F.sum("_n").over(w_cum), F.lit(0)),
                                  "_size": F.sum("_n").over(Window.partitionBy(*group))}).drop("_n")
    w_row = Window.partitionBy(*group, "_b").orderBy("_h")
    numbered = b.join(offsets, [*group, "_b"]).withColumn(
        "_pos", F.col("_start") + F.row_number().over(w_row) - 1)
    return numbered.drop("_h", "_b", "_start")


def below_cut(df: DataFrame, group: list[str], key: str, cuts: DataFrame,
              seed: int | str = 0, bits: int = 14, flag: str = "_below") -> DataFrame:
    """Adds boolean ``flag``: is the row among the first ``_cut`` rows of its group in seeded order?

    ``cuts`` holds one row per group with an integer column ``_cut``. Only the
    bucket that straddles a group's cut is numbered; every other row is
    decided from the count table alone.
    """
    b = _bucketed(df, key, seed, bits)
    counts = b.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_start", F.coalesce(F.sum("_n").over(w_cum), F.lit(0)))
               .join(cuts, group)
               .withColumn("_state", F.when(F.col("_start") + F.col("_n") <= F.col("_cut"), "below")
                           .when(F.col("_start") >= F.col("_cut"), "above").otherwise("straddle"))
               .select(*group, "_b", "_start", "_cut", "_state"))
    tagged = b.join(offsets, [*group, "_b"])
    decided = (tagged.where(F.col("_state") != "straddle")
               .withColumn(flag, F.col("_state") == "below"))
    w_row = Window.partitionBy(*group, "_b").orderBy("_h")
    straddling = (tagged.where(F.col("_state") == "straddle")
                  .withColumn(flag, F.col("_start") + F.row_number().over(w_row) <= F.col("_cut")))
    cols = [*df.columns, flag]
    return decided.select(*cols).unionByName(straddling.select(*cols))


def split_rows(df: DataFrame, key: str, test_size: float = 0.2, seed: int | str = 0,
               bits: int = 14) -> DataFrame:
    """Adds ``split``: exactly ceil(n x test_size) rows are ``test``, chosen by the seed."""
    n = df.count()
    n_test = math.ceil(Decimal(n) * Decimal(str(test_size)))
    cuts = df.sparkSession.createDataFrame([(1, int(n_test))], "_g INT, _cut BIGINT")
    flagged = below_cut(df.withColumn("_g", F.lit(1)), ["_g"], key, cuts, seed, bits, "_test")
    return (flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_g", "_test"))


def stratified_quotas(df: DataFrame, label: str, train_ratio: float = 0.8) -> DataFrame:
    """(label, _count, _cut): training quota per label by largest remainder.

    Each label gets floor(c x ratio); the labels with the largest fractional
    parts get one more until the quotas sum to floor(n x ratio); equal
    fractions favour the alphabetically first label. The arithmetic is exact
    decimal arithmetic over the small per-label count table.
    """
    ratio = F.lit(str(train_ratio)).cast("decimal(20,10)")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_count"))
    exact = counts.withColumn("_exact", F.col("_count").cast("decimal(30,0)") * ratio)
    floored = exact.withColumn("_floor", F.floor("_exact").cast("bigint")) \
        .withColumn("_frac", F.col("_exact") - F.floor("_exact"))
    floored = floored.persist()
    totals = floored.agg(F.sum("_count").alias("n"), F.sum("_floor").alias("floors")).first()
    n, floors = totals["n"] or 0, totals["floors"] or 0
    extra = math.floor(Decimal(n) * Decimal(str(train_ratio))) - floors
    # The window runs over the per-label count table, one row per label.
    w = Window.orderBy(F.col("_frac").desc(), F.col(label).asc())
    ranked = floored.withColumn("_rank", F.row_number().over(w))
    return ranked.select(label, "_count", (F.col("_floor") + F.when(F.col("_rank") <= F.lit(extra), 1)
                                           .otherwise(0)).cast("bigint").alias("_cut"))


def split_stratified(df: DataFrame, key: str, label: str, train_ratio: float = 0.8,
                     seed: int | str = 0, bits: int = 14) -> DataFrame:
    """Adds ``split``: exactly floor(n x ratio) ``train`` rows, keeping label proportions."""
    cuts = stratified_quotas(df, label, train_ratio).select(label, "_cut")
    flagged = below_cut(df, [label], key, cuts, seed, bits, "_train")
    return flagged.withColumn("split", F.when(F.col("_train"), "train").otherwise("test")).drop("_train")


def assign_batches(df: DataFrame, group: str, key: str, batch_size: int, seed: int | str = 0,
                   bits: int = 14) -> DataFrame:
    """Adds ``batch``: consecutive batches of ``batch_size`` within each group in seeded order.

    Only whole batches are kept; the remainder of each group is dropped, as a
    fixed-shape batch export needs.
    """
    numbered = positions(df, [group], key, seed, bits)
    return (numbered.where(F.col("_pos") < F.floor(F.col("_size") / batch_size) * batch_size)
            .withColumn("batch", F.floor(F.col("_pos") / batch_size).cast("int"))
            .drop("_pos", "_size"))
