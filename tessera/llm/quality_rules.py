"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Every document gets a few ratios. Per language and source, each ratio is
summarised in a quantile sketch: counts of logarithmic buckets, which merge by
adding and bound the relative error of any quantile. The limit of a ratio is an
outer fence above its upper quartile, and documents beyond it are rejected by
a join with the limits. Every group's sketch is merged with a small share of its language's,
and that with one of the whole corpus, so that the limits of small groups follow their
language's and move smoothly towards their own as they grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.session import stage

#: Ratio and the smallest quartile distance that its fence assumes.
RATIOS = {"punctuation": 0.012, "upper_case": 0.015, "repetition": 0.045, "duplicate_lines": 0.065, "monotony": 0.01}


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
            source: str = "source") -> DataFrame:
    """One row per document: its key, group, base counts and ratios.

    A NULL or empty text has no words and zero ratios. Other columns are ignored,
    whatever their names.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"),
                        F.col(source).alias("source"), body.alias("body"), texts.words(body).alias("words"))
    counted = split.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        texts.symbol_count(F.col("body")).alias("n_symbols"),
        texts.duplicate_lines(F.col("body")).alias("n_dup_lines"),
        texts.repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(F.regexp_replace("body", r"[\p{L}\p{N}\s]+", "")).alias("marks"),
        F.length(F.regexp_replace("body", r"[^\p{Lu}]+", "")).alias("capitals"),
        (F.length("body") - F.length(F.translate("body", "\n", "")) + 1).alias("lines"))

    def ratio(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ratio("marks", "word_chars").alias("punctuation"), ratio("capitals", "word_chars").alias("upper_case"),
        ratio("n_repeat_words", "n_words").alias("repetition"),
        ratio("n_dup_lines", "lines").alias("duplicate_lines"),
        # Longer texts repeat more words; the ratio of logarithms hardly depends on length.
        (1 - F.log(F.greatest("n_distinct", F.lit(1))) / F.log(F.greatest("n_words", F.lit(2)))).alias("monotony"))


def sketch(rows: DataFrame, keys: list[str], ratios: list[str], accuracy: float = 0.01) -> DataFrame:
    """Counts per group, ratio and logarithmic bucket; bucket NULL holds the zeros."""
    step = math.log((1 + accuracy) / (1 - accuracy))
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("value")) for r in ratios]))
    return (rows.select(*keys, values.alias("v")).select(*keys, "v.ratio", F.when(
        F.col("v.value") > 0, F.ceil(F.log("v.value") / step)).alias("bucket"))
        .groupBy(*keys, "ratio", "bucket").agg(F.count("*").alias("n")))


def quantiles(sketches: DataFrame, keys: list[str], wanted: dict[str, float],
              accuracy: float = 0.01) -> DataFrame:
    """Merge the sketches down to ``keys`` and read quantiles; one row per group and ratio."""
    step = math.log((1 + accuracy) / (1 - accuracy))
    merged = sketches.groupBy(*keys, "ratio", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "ratio")
    value = F.coalesce(2 * F.exp(F.col("bucket") * step) / (1 + math.exp(step)), F.lit(0.0))
    ranked = merged.select(*keys, "ratio", value.alias("value"), F.sum("n").over(group).alias("total"),
                           F.sum("n").over(group.orderBy(F.asc_nulls_first("bucket"))).alias("upto"))
    return ranked.groupBy(*keys, "ratio").agg(F.first("total").alias("total"), *[
        F.min(F.when(F.col("upto") >= F.col("total") * q, F.col("value"))).alias(name)
        for name, q in wanted.items()])


def blend(sketches: DataFrame, keys: list[str], wider: DataFrame, shared: list[str], weight: float) -> DataFrame:
    """The sketches with a share of a ``wider`` group's added to each, as if ``weight`` documents came from there."""
    whole = Window.partitionBy(*shared, "ratio")
    prior = wider.groupBy(*shared, "ratio", "bucket").agg(F.sum("n").alias("n")).select(
        *[F.col(k).alias(f"wider_{k}") for k in shared], "ratio", "bucket", (weight * F.col("n") / F.sum("n").over(whole)).alias("n"))
    same = F.lit(True)
    for k in shared:
        same = same & F.col(k).eqNullSafe(F.col(f"wider_{k}"))
    added = sketches.select(*keys).distinct().join(prior, same).select(*keys, "ratio", "bucket", "n")
    return sketches.select(*keys, "ratio", "bucket", F.col("n").cast("double").alias("n")).union(added)


def limits(sketches: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """Upper fence of each ratio per group: a row with one column for each ratio."""
    parts = quantiles(sketches, keys, {"low": 0.25, "high": 0.75})
    least = F.coalesce(*[F.when(F.col("ratio") == r, F.lit(x)) for r, x in RATIOS.items()])
    fence = F.col("high") + reach * F.greatest(F.col("high") - F.col("low"), least)
    return parts.groupBy(*keys).agg(*[F.max(F.when(F.col("ratio") == r, fence)).alias(r) for r in RATIOS])


def apply_rules(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, reach: float = 6.0,
                prior: float = 100.0, **columns: str) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated`` percent of words in repeated windows; they are not kept
    and don't shape the limits. NULL languages and sources are groups of their own. ``prior`` is how many
    documents the language counts for in the limits of each of its sources.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    rows = stage(measure(docs, **columns).withColumn("base_failed", failed), "quality-measures")
    sketches = stage(sketch(rows.where("NOT base_failed"), ["lang", "source"], list(RATIOS)), "quality-sketches")
    corpus = sketches.withColumn("corpus", F.lit(1))
    languages = blend(corpus.groupBy("corpus", "lang", "ratio", "bucket").agg(F.sum("n").alias("n")), ["corpus", "lang"], corpus, ["corpus"], prior)
    groups = blend(sketches, ["lang", "source"], languages, ["lang"], prior)
    chosen = stage(limits(groups, ["lang", "source"], reach), "quality-limits")
    within = F.lit(True)
    for r in RATIOS:
        within = within & (F.col(f"d.{r}") <= F.col(f"t.{r}"))
    return rows.alias("d").join(chosen.alias("t"), F.col("d.lang").eqNullSafe(F.col("t.lang"))
                                & F.col("d.source").eqNullSafe(F.col("t.source")), "left").select(
        "d.doc_id", "d.n_words", "d.word_chars", "d.n_symbols", "d.n_dup_lines", "d.n_repeat_words",
        "d.base_failed", F.coalesce(~F.col("d.base_failed") & within, F.lit(False)).alias("kept"))
