"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
their columns; the last returns token ids. ``run`` writes every stage to the shared
folder and reads it back, so that a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import disclosure, language_id, mixture, piece_codec, simhash
from tessera.llm.texts import use_small_batches
from tessera.session import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those mostly in scripts of no known language."""
    use_small_batches(spark)
    model = language_id.train(docs)
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), model).alias("found"))
    return found.where("found.lang <> 'und' AND found.known >= 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; those without an id come last.

    Rows are told apart by a number of their own, so none goes for lacking an id or sharing one.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "near-duplicate-rows")
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), doc_id="row")
    members = stage(groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row"),
                    "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row")
    firsts = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that Spark knows how small it is and shuffles the texts only if it must.
    copies = stage(members.join(firsts, "component_id").where("row <> first").select("row"), "near-duplicate-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by their kind; NULL texts stay."""
    found = disclosure.find_personal(docs).select("doc", disclosure.mask(F.col("text"), F.col("spans")).alias("masked"))
    changed = F.col("doc.text").isNotNull() & (F.col("masked") != F.col("doc.text"))
    values = {"text": F.when(changed, F.col("masked")).otherwise(F.col("doc.text")),
              "n_chars": F.when(changed, F.length("masked").cast("long")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[values.get(c, F.col(f"doc.{c}")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    The schedule cuts a source's words at a block border, so at most one document per
    source is taken in part; it counts as taken from one half on. Rows equal in id, source and
    text share what they are given.
    """
    rows = docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), F.struct("*").alias("doc"))
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int")
    taken = stage(mixture.mix(rows.select("key", "doc.text", "doc.source"), doc_id="key").where("size > 0").groupBy(
        F.col("doc_id").alias("key")).agg(copies.alias("copies")).where("copies > 0"), "mixture-copies")
    return rows.join(taken, "key").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its key, language and source."""
    use_small_batches(spark)
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "lang", "source", piece_codec.encode(F.col("text"), model).alias("found"))
    return encoded.select("doc_id", "lang", "source", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
