"""Near duplicates by SimHash fingerprints within a small bit distance.

A fingerprint holds the majority of each bit over the hashes of all word
shingles of a text. Equal fingerprints are merged first. The distinct ones are
dealt into tiles: two fingerprints that differ in at most ``radius`` bits agree
on one of ``radius + 1`` parts, so each is sent to one tile per part, chosen by
the part's value. Inside a tile all fingerprints are compared exactly, block by
block, by exclusive-or and bit counts; blocks whose population counts differ by
more than the radius cannot match and are skipped. Tiles that attract too many
fingerprints are split further by population count and hash. Every tile reports
a spanning forest of its links, and the forests are joined to components.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graphs import components
from tessera.session import ship_package, stage

SEED = 42
#: Rows compared at once, and shingles whose bits are counted at once.
BLOCK, SHINGLES = 512, 255 * 256


def majority(text: bytes, width: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()  # for bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    total = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)))) if len(words) >= width \
        else iter([b" ".join(words)])
    counts = np.zeros(64, np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, SHINGLES)), np.uint64)):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        # Eight one-byte counters per word hold the sums of up to 255 rows.
        sums = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
        counts += sums.view(np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """64-bit fingerprint of whole texts; NULL and wordless texts have 0."""
    @F.pandas_udf("long")
    def fingerprints(series: pd.Series) -> pd.Series:
        return pd.Series([majority(t or b"", width) for t in series], dtype="int64")
    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def tile_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """Smallest row linked with each row, directly or through others of the tile."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    values = prints[order]
    ones = np.bitwise_count(values).astype(np.int16)
    left, right = [], []
    for a in range(0, len(values), BLOCK):
        block = values[a : a + BLOCK, None]
        reach = np.searchsorted(ones, ones[min(a + BLOCK, len(values)) - 1] + radius, side="right")
        for b in range(a, reach, BLOCK):
            x, y = np.nonzero(np.bitwise_count(block ^ values[None, b : min(b + BLOCK, reach)]) <= radius)
            left.append((order[x + a]).astype(np.int32))
            right.append((order[y + b]).astype(np.int32))
    x, y = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(prints), dtype=np.int32)
    while True:
        low = np.minimum(label[x], label[y])
        after = label.copy()
        np.minimum.at(after, x, low)
        np.minimum.at(after, y, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def links(prints: DataFrame, radius: int, tile_rows: int = 2048) -> DataFrame:
    """Edges ``a``-``b`` between the nodes of distinct fingerprints up to ``radius`` bits apart.

    ``prints`` has one row per fingerprint with its integer ``node``. The edges
    connect what links connect, without listing every pair.
    """
    spark = prints.sparkSession
    ship_package(spark)
    tiles = max(1, prints.count() // tile_rows)
    width = -(-64 // (radius + 1))
    parts = F.array(*[F.struct(F.lit(k).alias("part"), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(
        F.lit((1 << min(width, 63)) - 1)).alias("value")) for k in range(radius + 1)])
    dealt = prints.select("fingerprint", "node", F.bit_count("fingerprint").alias("ones"), F.explode(parts).alias("p"))
    dealt = dealt.select("fingerprint", "node", "ones", (
        F.pmod(F.xxhash64("p.value"), F.lit(tiles)) * (radius + 1) + F.col("p.part")).alias("tile"))
    sizes = dealt.groupBy("tile", "ones").count().groupBy("tile").agg(F.sum("count").alias("n"), F.max("count").alias("most"))
    large = stage(sizes.where(F.col("n") > 2 * tile_rows).select(
        "tile", F.ceil(F.col("most") / tile_rows).cast("int").alias("splits")), "simhash-large-tiles")
    own = F.struct("ones", F.pmod(F.xxhash64("fingerprint"), F.col("splits")).cast("int").alias("k"))
    others = F.flatten(F.transform(F.sequence(F.col("ones") - radius, F.col("ones") + radius), lambda ones: F.transform(
        F.sequence(F.lit(0), F.col("splits") - 1), lambda k: F.struct(ones.alias("ones"), k.alias("k")))))
    pairs = F.transform(others, lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    nothing = F.lit(None).cast("struct<a: struct<ones: int, k: int>, b: struct<ones: int, k: int>>")
    placed = dealt.join(large, "tile", "left").select("fingerprint", "node", "tile", F.explode(
        F.when(F.col("splits").isNull(), F.array(nothing)).otherwise(pairs)).alias("pair"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        nodes = tile["node"].to_numpy()
        label = tile_links(tile["fingerprint"].to_numpy().view(np.uint64), radius)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})

    return placed.groupBy("tile", "pair").applyInPandas(compare, "a LONG, b LONG")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3,
                    radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    The component is the smallest integer key reachable over fingerprints at most
    ``radius`` bits apart; without a partner, the row's own. Texts without words
    share fingerprint 0 and form one component. Repeated rows stay; rows with a
    NULL key take the component of their fingerprint but can't name one.
    """
    ship_package(docs.sparkSession)
    rows = stage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), width).alias("fingerprint")),
                 "simhash-fingerprints")
    prints = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    found = components(links(prints.where("node IS NOT NULL"), radius))
    named = prints.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
