"""Frequent phrases by Toivonen's sampling method, with their cohesion.

A phrase can be frequent only if the phrases without its first and without its last word
are. A sample of the texts, mined one length after the other, proposes the frequent phrases.
A full pass then counts them together with their negative border: all phrases whose two
shorter parts were proposed, though they themselves were not. Most of these occur once or
twice, so this pass sends and counts only their hashes. Phrases that are as common in the sample as
frequent ones should be need no such count; being all over the texts, their hashes would travel
again and again. A last pass counts these by their words, and those that the hashes leave as
likely. If a border phrase is among them, longer ones may have been missed by the sample; the
same pass counts all that it newly allows.

Proposed and likely phrases travel as Bloom filters. Where these err, or hashes are equal by
chance, more phrases are counted, never fewer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bit_filter import BitFilter, filter_size, seen_filters
from tessera.llm.texts import use_small_batches
from tessera.session import ship_package, stage

#: Lower case for A-Z, a space for the tab, and a byte that no text holds for the ends of pieces.
END = b"\xff"
TO_TOKENS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
#: Words counted together, which bounds a task's memory.
CHUNK = 500_000
#: Ranges of hashes, each counted by one task, in which a chunk's hashes travel.
RANGES = 1024
KEY = ["lang", "phrase"]
#: Filter bits for each byte of the sample, which proposes about one phrase in 250 bytes.
PROPOSAL_BITS = 0.15


class Numbers(dict):
    """A number for every word, from 1 in order of appearance; 0 ends a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def mixed(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its prefix and its last word."""
    h = prefix * np.uint64(0x9E3779B97F4A7C15) + word
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, list[bytes], np.ndarray]]]:
    """Some ``CHUNK`` words at a time: for each language its words, and the texts as numbers of these."""
    numbers: dict[str, Numbers] = defaultdict(lambda: Numbers({END: 0}))
    texts: dict[str, list[np.ndarray]] = defaultdict(list)
    held = 0

    def taken() -> list[tuple[str, list[bytes], np.ndarray]]:
        runs = [(lang, list(numbers[lang]), np.concatenate(parts)) for lang, parts in texts.items()]
        numbers.clear()
        texts.clear()
        return runs

    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.translate(TO_TOKENS).replace(END, b" \xff ").split()
            texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, [*words, END]), np.int32, len(words) + 1))
            held += len(words)
            if held > CHUNK:
                yield taken()
                held = 0
    yield taken()


def count_chunk(lang: str, words: list[bytes], text: np.ndarray, longest: int, proposed: BitFilter,
                likely: BitFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of each length in one run of word numbers: the length, and a place, hash and count of each.

    They are all words, and all phrases whose shorter parts are ``proposed``. With ``likely``, only those of
    them that it holds are given, but also every phrase beyond the proposals whose two shorter parts are given.
    """
    of_word = word_hashes(words, lang)
    at = np.flatnonzero(text)
    codes, allowed = text[at], np.ones(len(at), bool)
    for length in range(1, longest + 1):
        if not len(at):
            return
        # Phrases are numbered per length, so that equal numbers mean equal phrases.
        _, first, number, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
        start, inside = at[first], allowed[first]
        last = of_word[text[start + length - 1]]
        hashes = last if length == 1 else mixed(hashes[phrases[start]], last)
        known = inside & proposed.has(hashes)
        if likely is None:
            yield length, start, hashes, counts
            given = known
        else:
            given = ~inside | likely.has(hashes)
            yield length, start[given], hashes[given], counts[given]
        phrases, grows, knows = (np.zeros(len(text), kind) for kind in (np.int64, bool, bool))
        phrases[at], grows[at], knows[at] = number, given[number], known[number]
        at = np.flatnonzero(grows[:-1] & grows[1:])
        codes, allowed = phrases[at] * len(words) + text[at + length], knows[at] & knows[at + 1]


def likely_phrases(docs: DataFrame, least: int, lengths: range, proposed: BitFilter, expected: BitFilter | None = None) -> DataFrame:
    """The ``hash`` and count ``n`` of every phrase of these lengths that the proposals allow and that occurs ``least`` times.

    Phrases that ``expected`` holds are left out.
    """
    edges = np.arange(1, RANGES, dtype=np.uint64) << np.uint64(64 - RANGES.bit_length() + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in chunks(batches):
            found = [(hashes, counts) for run in runs for length, _, hashes, counts in count_chunk(*run, lengths[-1], proposed) if length in lengths]
            if expected is not None:
                found = [(hashes[rest], counts[rest]) for hashes, counts in found for rest in [~expected.has(hashes)]]
            if found:
                hashes, counts = map(np.concatenate, zip(*found))
                order = np.argsort(hashes)
                ends = pa.array([0, *np.searchsorted(hashes, edges, sorter=order), len(order)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (hashes.view(np.int64), counts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), *lists], ["range", "hash", "n"])

    sent = docs.mapInArrow(partial, "range INT, hash ARRAY<LONG>, n ARRAY<INT>").repartition("range")
    counted = sent.select("range", F.inline(F.arrays_zip("hash", "n"))).groupBy("range", "hash").agg(F.sum("n").alias("n"))
    return stage(counted.where(F.col("n") >= least).select("hash", "n"), "phrase-hashes")


def propose(sample: DataFrame, least: int, often: float, longest: int, size: int) -> tuple[BitFilter, BitFilter]:
    """Filters of ``size`` words with all phrases of up to ``longest`` words that the sample has ``least`` times, and ``often``."""
    proposed, expected = BitFilter(size), BitFilter(size)
    for length in range(1, longest + 1):
        found = likely_phrases(sample, least, range(length, length + 1), proposed)
        hashes = found.select(F.explode(F.array_repeat("hash", F.when(F.col("n") >= often, 2).otherwise(1))))
        for held, more in zip((proposed, expected), seen_filters(hashes, size)):
            held.words |= more.words
    return proposed, expected


def count_phrases(docs: DataFrame, least: int, longest: int, proposed: BitFilter, likely: BitFilter) -> DataFrame:
    """Exact counts ``n`` of all phrases with at least ``least`` occurrences, by ``lang`` and ``phrase``.

    The empty phrase has the total of all words.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in chain.from_iterable(chunks(batches)):
            phrases, amounts = [b""], [np.array([np.count_nonzero(text)])]
            for length, start, _, counts in count_chunk(lang, words, text, longest, proposed, likely):
                phrases += [b" ".join([words[w] for w in text[i : i + length].tolist()]) for i in start.tolist()]
                amounts.append(counts)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(
                np.concatenate(amounts), pa.int64())], [*KEY, "n"])

    counted = docs.mapInArrow(partial, "lang STRING, phrase STRING, n LONG").groupBy(*KEY).agg(F.sum("n").alias("n"))
    return stage(counted.where(F.col("n") >= least), "phrase-counts")


def cohesion(frequent: DataFrame) -> DataFrame:
    """Every frequent phrase of several words at its weakest cut, unless a longer one always holds it.

    ``a``, ``l`` and ``r`` count the phrase, its part before the cut and the rest, ``n`` all words of
    the language; ``score`` is 1000 a n / (l r), rounded down.
    """
    words, join = F.split("phrase", " "), lambda part: F.array_join(part, " ")
    long = frequent.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", join(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        join(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))

    def counts(phrase: str, n: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))

    @F.arrow_udf("long")
    def exact(a: pa.Array, n: pa.Array, l: pa.Array, r: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (a, n, l, r)))  # Python's integers have no limit
        return pa.array([1000 * a * n // (l * r) for a, n, l, r in rows], pa.int64())

    totals = frequent.where("phrase = ''").select("lang", "n")
    scored = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    weakest = scored.select("lang", "phrase", "a", "n", F.struct(exact("a", "n", "l", "r").alias("score"), "k", "l", "r").alias("cut")).groupBy(
        "lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    # A longer phrase that always holds this one also holds one with a single word more.
    inner = F.explode(F.array(join(F.slice("words", F.lit(1), F.size("words") - 1)), join(F.slice("words", F.lit(2), F.size("words")))))
    held = long.where(F.size("words") > 2).select("lang", "a", inner.alias("phrase")).groupBy(*KEY).agg(F.max("a").alias("held"))
    return weakest.join(held, KEY, "left").where("held IS NULL OR held < a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best(scored: DataFrame, most: int, bucket_rows: int = 100_000) -> DataFrame:
    """The first ``most`` phrases per language, with their ``rank``; buckets are ranked before languages."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    buckets = scored.count() // bucket_rows + 1
    parted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(buckets))).orderBy(*order)
    first = scored.withColumn("place", F.row_number().over(parted)).where(F.col("place") <= most)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                     most: int = 2000, fraction: float = 0.1, slack: float = 0.6, filter_bytes: int = 2 ** 25, seed: int = 7) -> DataFrame:
    """The most cohesive phrases per language: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words, don't cross punctuation or line ends, and occur at least ``least``
    times, overlaps included. See ``cohesion`` for the numbers. A NULL language is ``und``; NULL and
    empty texts have no words. Repeated rows count each for itself.

    The sample of ``fraction`` proposes phrases with ``slack`` times the occurrences expected there of the rarest
    wanted one. Neither changes the result, only how many phrases are counted. The filters grow with the
    phrases they hold up to ``filter_bytes``; with many more than 16 million they let more phrases be counted.
    """
    ship_package(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where("text IS NOT NULL")
    sample = stage(rows.sample(fraction, seed), "phrase-sample")
    size = filter_size(sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0, filter_bytes, bits=PROPOSAL_BITS)
    proposed, expected = propose(sample, max(2, int(least * fraction * slack)), least * fraction, longest - 1, size)
    hashes = likely_phrases(rows, least, range(1, longest + 1), proposed, expected)
    likely, _ = seen_filters(hashes.select("hash"), size)
    likely.words |= expected.words
    frequent = count_phrases(rows, least, longest, proposed, likely)
    scored = stage(cohesion(frequent), "phrase-scores")
    return best(scored, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
