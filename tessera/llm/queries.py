"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (disclosure, language_id, line_dedup, mixture, phrases, piece_codec, quality_ranking,
                         quality_rules, simhash, vector_search, web_archive, whitening)
from tessera.llm.texts import use_small_batches
from tessera.session import run_dir, stage


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Repeatable fold number of a key, from the CRC-32 of its decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def adaptive_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality_rules.apply_rules(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, learned from four of five folds."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = language_id.train(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two of three folds."""
    rows = stage(quality_ranking.features(table(spark, sf_dir, "documents")), "ranking-features")
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    ranking = quality_ranking.fit(rows.where(fold("doc_id", 3) != 1).join(labels, "doc_id"))
    return quality_ranking.rank(rows, ranking).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data and disclosing terms of every document, as counts, spans and a digest."""
    found = disclosure.find_personal(table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = ["email", "ip", "card", "phone"]
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixture.mix(table(spark, sf_dir, "documents"))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    use_small_batches(spark)
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = table(spark, sf_dir, "documents").select("doc_id", piece_codec.encode(F.col("text"), model, decoded=True).alias("found"))
    ids = F.col("found.ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best vectors for every fiftieth id, against all vectors."""
    return vector_search.top_k(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as archives without repeated payloads and read them back."""
    path = run_dir(spark, "page-archives")
    web_archive.write_archives(web_archive.resolve(table(spark, sf_dir, "pages")), path)
    return web_archive.join_revisits(web_archive.read_archives(spark, path))


def cohesive_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 most cohesive frequent phrases of each language."""
    return phrases.frequent_phrases(table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, lines lost to earlier documents, and a digest of the rest."""
    found = line_dedup.drop_repeated_lines(table(spark, sf_dir, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every vector; a deviation beyond 64 bits is NULL."""
    found = whitening.whiten(table(spark, sf_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
