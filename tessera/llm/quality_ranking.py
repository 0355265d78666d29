"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a worth: a weighted sum of text
features. The weights come from preference pairs, a good document against a poor
one, by logistic loss on the differences of their features. The worth at the
quantile that parts poor from good in training becomes the threshold, and a
document's score is the probability that it beats a document at the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.session import stage

FEATURES = ["length", "variety", "symbols", "punctuation", "upper_case", "digits", "duplicate_lines", "word_length"]


@dataclass(frozen=True)
class Ranking:
    weights: tuple[float, ...]
    threshold: float

    def worth(self) -> Column:
        return sum((F.col(f) * w for f, w in zip(FEATURES, self.weights)), F.lit(0.0))

    def score(self) -> Column:
        return 1 / (1 + F.exp(-(self.worth() - self.threshold)))


def features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Features of every whole text; a NULL text has those of an empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), texts.words(body).alias("words"))
    counts = split.select(
        "doc_id", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"),
        F.length(F.array_join("words", "")).alias("chars"), texts.symbol_count(F.col("body")).alias("symbols"),
        texts.duplicate_lines(F.col("body")).alias("repeats"),
        (F.length("body") - F.length(F.translate("body", "\n", "")) + 1).alias("lines"),
        F.length(F.regexp_replace("body", r"[\p{L}\p{N}\s]+", "")).alias("marks"),
        F.length(F.regexp_replace("body", r"[^\p{Lu}]+", "")).alias("capitals"),
        F.length(F.regexp_replace("body", r"[^0-9]+", "")).alias("digits"))
    chars, n = F.greatest("chars", F.lit(1)), F.greatest("n", F.lit(1))
    return counts.select(
        "doc_id", F.log1p("n").alias("length"),
        # Long texts repeat words anyway: compare with the square root of the length.
        F.least(F.col("distinct") / F.sqrt(n), F.lit(8.0)).alias("variety"),
        F.sqrt(F.col("symbols") / chars).alias("symbols"), F.sqrt(F.col("marks") / chars).alias("punctuation"),
        (F.col("capitals") / chars).alias("upper_case"), (F.col("digits") / chars).alias("digits"),
        (F.col("repeats") / F.col("lines")).alias("duplicate_lines"),
        F.least(F.col("chars") / n, F.lit(30.0)).alias("word_length"))


def pairs(labelled: DataFrame, n_rarer: int, per_document: int) -> DataFrame:
    """Feature differences, good minus poor; each document of the commoner quality meets about ``per_document`` others.

    With so many, no document is left without a partner. Every second pair is turned round, so that both outcomes occur.
    """
    slots = max(1, n_rarer // per_document)
    side = labelled.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)))
    good, poor = side.where("quality = 1").alias("g"), side.where("quality = 0").alias("p")
    turned = F.when(F.pmod(F.xxhash64("g.doc_id", "p.doc_id"), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    return good.join(poor, "slot").select(turned.alias("turned"), *[
        ((F.col(f"g.{f}") - F.col(f"p.{f}")) * turned).alias(f) for f in FEATURES]).select(
        ((F.col("turned") + 1) / 2).alias("label"), array_to_vector(F.array(*FEATURES)).alias("features"))


def fit(labelled: DataFrame, per_document: int = 20) -> Ranking:
    """Learn from rows of features with ``doc_id`` and ``quality`` (1 good, 0 poor).

    Rows with another or no quality don't count; all others do. Without both kinds of
    rows, there is nothing to compare and every document scores one half.
    """
    rows = stage(labelled.where("quality IN (0, 1)"), "ranking-rows")
    n = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(n) < 2:
        return Ranking((0.0,) * len(FEATURES), 0.0)
    found = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs(rows, min(n.values()), per_document))
    ranking = Ranking(tuple(map(float, found.coefficients.toArray())), 0.0)
    cut = rows.select(F.percentile_approx(ranking.worth(), n[0] / (n[0] + n[1]), 10_000)).first()[0]
    return Ranking(ranking.weights, float(cut))


def rank(rows: DataFrame, ranking: Ranking) -> DataFrame:
    """``score`` in 0 to 1 for each row of features and ``predicted``, 1 from one half on."""
    return rows.select("doc_id", ranking.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
