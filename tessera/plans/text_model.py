"""Tag classifier for question titles: training job and batch scoring.

Training: check and prepare the labelled posts, index labels, split exactly
by seed, fit the text features on the training rows, compute features for
both sides once and stage them as Parquet so every optimiser pass rereads
columnar vectors instead of re-tokenising, fit a network with one hidden
layer of 64 units and a softmax output, score every held-out row, and save
the model with its parameters, label index and training history in a
timestamped folder.

Scoring: load the bundle once, transform the titles, and keep the five most
probable tags per post.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import labels as lab
from tessera.operators import models as ml
from tessera.operators.matching import similar_sets, word_set
from tessera.plans.tag_preparation import (MIN_COUNT, SEED, TRAIN_RATIO, prepare_posts,
                                           read_tagged_posts, stratified)
from tessera.session import run_dir, spread, stage
from tessera.sources.files import write_parquet
from tessera.sources.schemas import table_path

HIDDEN_UNITS = 64
#: What a task of the trainer reads in each pass, at most.
TRAINING_PART_BYTES = 2 ** 27
TOP_K = 5


def run_text_training(spark: SparkSession, posts: DataFrame, root: str,
                      dim: int = ml.EMBEDDING_DIM, hidden: int = HIDDEN_UNITS,
                      max_iter: int = 50, seed: int = SEED) -> tuple[DataFrame, str]:
    """Train and save; returns (one-row summary, bundle folder)."""
    prepared = stage(prepare_posts(posts, MIN_COUNT), "text-model-posts")
    index = lab.label_index(prepared).persist()
    labels = [r.label for r in index.orderBy("label_index").collect()]
    encoded = lab.encode_labels(stratified(prepared, seed), index).withColumn(
        "label_index", F.col("label_index").cast("double"))
    staging = run_dir(spark, "text-model-input")
    write_parquet(encoded.select("post_id", "title", "label", "label_index", "split"), f"{staging}/split")
    rows = spark.read.parquet(f"{staging}/split")
    features = ml.fit_text_features(rows.where("split = 'train'"), "title", dim)
    write_parquet(features.transform(rows).select("post_id", "label_index", "split", "features"),
                  f"{staging}/features")
    staged = spark.read.parquet(f"{staging}/features")
    train, test = staged.where("split = 'train'"), staged.where("split = 'test'")
    counts = staged.groupBy("split").count().collect()
    n = {r.split: r["count"] for r in counts}
    # Every optimiser pass is a distributed aggregate over the training rows;
    # spread them over all cores even when the staged file is small. The trainer
    # keeps each row as a full vector of features and labels, far larger than its file.
    row_bytes = 8 * (dim + len(labels))
    train = spread(train, n.get("train", 0) * row_bytes // TRAINING_PART_BYTES + 1).persist()
    mlp = ml.train_text_classifier(train, dim, len(labels), hidden=hidden, max_iter=max_iter, seed=seed)
    scored = mlp.transform(test)
    acc = ml.accuracy(scored, "label_index", "prediction")
    model = PipelineModel(stages=[*features.stages, mlp])
    history = {"accuracy": acc, "objective_history": list(mlp.summary().objectiveHistory),
               "iterations": mlp.summary().totalIterations}
    params = {"dim": dim, "hidden": hidden, "max_iter": max_iter, "seed": seed,
              "min_count": MIN_COUNT, "train_ratio": TRAIN_RATIO}
    folder = ml.save_bundle(spark, model, root, params, labels, history)
    write_parquet(rows.where("split = 'test'").select("post_id", "title", "label"), f"{folder}/held_out")
    train.unpersist()
    summary = spark.createDataFrame(
        [(len(labels), n.get("train", 0), n.get("test", 0), acc)],
        "n_labels BIGINT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE")
    return summary, folder


def distinct_titles(posts: DataFrame) -> DataFrame:
    """One row per post with a title; a post's repeated rows share their title."""
    return posts.where(F.col("title").isNotNull()).select("post_id", "title").dropDuplicates(["post_id"])


def score_titles(model: PipelineModel, labels: list[str], titles: DataFrame,
                 k: int = TOP_K) -> DataFrame:
    """(post_id, tags): the ``k`` most probable tags per title, best first."""
    return ml.top_k_labels(model.transform(titles), labels, k).select("post_id", "tags")


def evaluate_tags(spark: SparkSession, bundle: str, k: int = TOP_K) -> DataFrame:
    """Per label, how often a saved model finds it on the rows held out from its training.

    n_test rows carry the label, n_predicted have it as first tag, hits are both, and
    hits_top5 carry it and have it among their ``k`` tags. Repeated rows count.
    """
    model, labels, _ = ml.load_bundle(spark, bundle)
    tagged = ml.top_k_labels(model.transform(spark.read.parquet(f"{bundle}/held_out")), labels, k)

    def count(label, test, predicted, hit, among) -> F.Column:
        names = ["n_test", "n_predicted", "hits", "hits_top5"]
        flags = [F.lit(x).cast("bigint") for x in (test, predicted)] + [F.coalesce(x, F.lit(False)).cast("bigint") for x in (hit, among)]
        return F.struct(label.alias("label"), *[f.alias(n) for f, n in zip(flags, names)])

    first, no = F.get("tags", 0), F.lit(False)
    rows = tagged.select(F.inline(F.array(
        count(F.col("label"), 1, 0, first == F.col("label"), F.array_contains("tags", F.col("label"))),
        count(first, 0, 1, no, no))))
    every = spark.createDataFrame([(label, 0, 0, 0, 0) for label in labels], rows.schema)
    sums = rows.union(every).groupBy("label").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
    return sums.withColumns({"precision": F.try_divide("hits", "n_predicted"), "recall": F.try_divide("hits", "n_test")})


def _posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_tagged_posts(spark, table_path(sf_dir, "tagged_posts"))


def text_tag_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the tag classifier; one summary row with held-out accuracy."""
    summary, _ = run_text_training(spark, _posts(spark, sf_dir), run_dir(spark, "text-model"))
    return summary


def trained_bundle(spark: SparkSession, sf_dir: str) -> str:
    """Train on the folder's posts and return the saved bundle's folder."""
    _, folder = run_text_training(spark, _posts(spark, sf_dir), run_dir(spark, "text-model"))
    return folder


def text_tag_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, reload the saved bundle, and tag every post title."""
    model, labels, _ = ml.load_bundle(spark, trained_bundle(spark, sf_dir))
    return score_titles(model, labels, distinct_titles(_posts(spark, sf_dir)))


def text_tag_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, reload the saved bundle, and report precision and recall per tag on held-out posts."""
    return evaluate_tags(spark, trained_bundle(spark, sf_dir))


def title_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One fixed-width vector per post title (hashed lower-cased words unless an encoder is given)."""
    titles = _posts(spark, sf_dir).select("post_id", "title").dropDuplicates(["post_id"])
    return ml.embed_text(titles, "title").select("post_id", "embedding")


def duplicate_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of posts whose titles share at least 80 percent of their words."""
    titles = _posts(spark, sf_dir).select("post_id", F.explode(word_set(F.col("title"))).alias("word"))
    sets = stage(titles.groupBy(F.col("post_id").alias("id")).agg(F.array_sort(F.collect_set("word")).alias("words")), "title-words")
    return similar_sets(sets, sets).where("a < b").withColumnsRenamed({"a": "post_a", "b": "post_b"})
