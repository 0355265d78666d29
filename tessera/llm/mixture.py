"""Mixing sources to target weights by a low-discrepancy schedule.

The words of each source are put in a repeatable shuffled order and cut into
blocks of equal size, small sources into smaller ones. The mix is a row of slots of one
block each. The van der Corput sequence, which mirrors the binary digits of the slot
number behind the point, spreads the slots evenly over the blocks that the sources are
to give: any stretch of the mix has every source in nearly its share. The slots of a source are
ranked, and rank by rank each takes the next block, starting again after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.session import stage

#: Binary digits of a slot number, all of which a double holds exactly.
DIGITS = 52
#: The least number of blocks of a source, if it has so many words: a slot more or less then hardly matters.
LEAST_BLOCKS = 64
#: Equal cells of the unit interval, so that points meet source ranges by equality.
CELLS = 1024


def targets(sizes: DataFrame, weights: list[int], share: float, max_passes: int) -> DataFrame:
    """One row per source with ``number``, ``source_size`` and ``target`` words.

    Sources in code point order, NULL last, take the weights in turn. Together
    they aim at ``share`` times all words, each at most ``max_passes`` times its own;
    what a source can't give goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
    rows = rows.withColumn("weight", F.get(F.lit(weights), F.pmod(F.col("number") - 1, F.lit(len(weights)))))
    # Filled in the order in which sources run out, the level per weight rises to
    # its final height at the first source that doesn't run out, and falls after it.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "number")
    limit = max_passes * F.col("source_size")
    given = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("each", (share * F.sum("source_size").over(everything) - given) / left)
    return rows.select("source", "number", "source_size", F.least(
        limit.cast("double"), F.max("each").over(everything) * F.col("weight")).alias("target"))


def running(rows: DataFrame, group: str, chunk: str, order: list, amount: Column) -> DataFrame:
    """Adds ``start``: the sum of ``amount`` over the earlier rows of the group.

    Chunks must follow ``order``. Their sums are added up first, so that no task
    needs all rows of a large group.
    """
    rows = rows.withColumn("amount", amount)
    sums = rows.groupBy(group, chunk).agg(F.sum("amount").alias("chunk_amount"))
    before = sums.select(group, chunk, (F.sum("chunk_amount").over(
        Window.partitionBy(group).orderBy(chunk)) - F.col("chunk_amount")).alias("before"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, [group, chunk]).withColumn(
        "start", F.col("before") + F.sum("amount").over(inside) - F.col("amount")).drop("amount", "before")


def slots(spark, sources: DataFrame) -> DataFrame:
    """The schedule: ``slot``, source ``number``, ``block`` and ``turn`` (0 for the first pass)."""
    sources = sources.where("target > 0").withColumn("wanted", F.col("target") * F.col("blocks") / F.col("source_size"))
    total = sources.agg(F.sum("wanted")).first()[0] or 0.0
    upto = F.sum("wanted").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)) / (total or 1.0)
    ranges = sources.select("number", "blocks", upto.alias("high"))
    ranges = ranges.withColumn("high", F.when(F.row_number().over(Window.orderBy(F.desc("number"))) == 1, 1.0).otherwise(F.col("high")))
    ranges = ranges.withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("number"))).withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("id"), DIGITS, "0")), 2, 10).cast("double") / 2.0 ** DIGITS
    points = spark.range(round(total)).select(F.col("id").alias("slot"), mirrored.alias("point"))
    mapped = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(ranges, "cell").where(
        "point >= low AND point < high").select("slot", "number", "blocks", F.floor(F.col("slot") / 65536).alias("chunk"))
    ranked = running(mapped, "number", "chunk", ["slot"], F.lit(1).cast("long"))
    return ranked.select("slot", "number", F.pmod("start", "blocks").alias("block"), F.floor(F.col("start") / F.col("blocks")).alias("turn"))


def first_word(block: Column) -> Column:
    """Where a block begins: the first ``longer`` blocks of a source have one word more than ``width``."""
    return block * F.col("width") + F.least(block, F.col("longer"))


def block_of(word: Column) -> Column:
    """The block that holds a word of the source."""
    ahead = F.col("longer") * (F.col("width") + 1)
    return F.when(word < ahead, F.floor(word / (F.col("width") + 1))).otherwise(
        F.col("longer") + F.floor((word - ahead) / F.col("width")))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
        block_words: int = 64, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words for every row.

    ``taken`` counts repeats and stays within ``max_passes`` times the size. NULL
    and empty texts have size 0 and give nothing; a source of only such texts has
    target 0. NULL is a source of its own, and repeated rows count each for itself.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              texts.count_words(F.col(text)).alias("size")), "mixture-sizes")
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.least(F.lit(LEAST_BLOCKS), "source_size"))
    sources = stage(targets(sized, list(weights), share, max_passes).withColumn("blocks", blocks).withColumns({
        "width": F.expr("CASE WHEN blocks > 0 THEN source_size DIV blocks END"),
        "longer": F.expr("CASE WHEN blocks > 0 THEN source_size % blocks END")}), "mixture-sources")
    chunks = max(1, sized.count() // 2_000)
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "number", "source_size", "target", "width", "longer", shuffled.alias("place"))
    rows = rows.withColumn("chunk", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * chunks))
    placed = stage(running(rows, "number", "chunk", ["place", "doc_id", "size"], F.col("size")).withColumn(
        "row", F.monotonically_increasing_id()), "mixture-order")
    used = slots(spark, sources).where(F.col("turn") < max_passes).groupBy("number", "block").agg(F.count("*").alias("turns"))
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))))
    overlap = F.least(F.col("start") + F.col("size"), first_word(F.col("block") + 1)) - F.greatest("start", first_word(F.col("block")))
    taken = pieces.join(used, ["number", "block"]).groupBy("row").agg(F.sum(overlap * F.col("turns")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
