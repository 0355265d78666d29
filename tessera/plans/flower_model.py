"""Tabular species classifier for measured flower samples.

Standardisation, an exact seeded split, a 100-tree Gini random forest on the
four raw measurements, held-out scoring, saving, reloading and prediction of
the samples that await a label.
"""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as ml
from tessera.operators.splits import positions, split_rows
from tessera.session import run_dir, stage
from tessera.sources.schemas import FLOWER_SCHEMA, table_path
from tessera.sources.tables import write_text

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TEST_SIZE = 0.2
SEED = 0
N_TREES = 100
FOREST_SIZES = [10, 50, 100]
CRITERIA = ["gini", "entropy"]


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FLOWER_SCHEMA).parquet(path)


def _samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_samples(spark, table_path(sf_dir, "flower_samples"))


def _complete(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return cond


def labelled_split(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Labelled samples (repeats counted) with ``split``: exactly ceil(n x 0.2) test rows."""
    return split_rows(samples.where(F.col("species").isNotNull()), "sample_id", TEST_SIZE, seed)


def run_forest_training(spark: SparkSession, samples: DataFrame, model_dir: str,
                        seed: int = SEED) -> DataFrame:
    """Train on the training split, score the test split, save the model; one summary row."""
    split = labelled_split(samples, seed)
    staging = run_dir(spark, "flower-split")
    split.write.mode("overwrite").parquet(staging)
    rows = spark.read.parquet(staging)
    train = rows.where((F.col("split") == "train") & _complete(rows))
    test = rows.where((F.col("split") == "test") & _complete(rows))
    model = ml.train_forest(train, MEASUREMENTS, "species", n_trees=N_TREES, seed=seed)
    model.write().overwrite().save(model_dir)
    params = {"n_trees": N_TREES, "impurity": "gini", "features": MEASUREMENTS, "seed": seed}
    write_text(spark, f"{model_dir}/params.json", json.dumps(params))
    scored = ml.predict_labels(PipelineModel.load(model_dir), test)
    acc = ml.accuracy(scored, "species", "predicted_label")
    n_train, n_test = train.count(), test.count()
    n_labels = train.select("species").distinct().count()
    return spark.createDataFrame([(n_train, n_test, n_labels, acc)],
                                 "n_train BIGINT, n_test BIGINT, n_labels BIGINT, accuracy DOUBLE")


def predict_unlabelled(spark: SparkSession, samples: DataFrame, model_dir: str) -> DataFrame:
    """(sample_id, species) for each distinct unlabelled sample with all four measurements."""
    todo = (samples.where(F.col("species").isNull() & _complete(samples))
            .dropDuplicates(["sample_id"]).drop("species"))
    scored = ml.predict_labels(PipelineModel.load(model_dir), todo)
    return scored.select("sample_id", F.col("predicted_label").alias("species"))


def search_parameters(spark: SparkSession, samples: DataFrame, model_dir: str, folds: int = 5,
                      seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """Compare forests by cross-validation, then train and save the best on all samples.

    One row per number of trees and criterion. All use the same seeded folds, whose
    sizes differ by at most one, and each sample is scored by a forest that did not
    see it. Equal accuracies favour fewer trees, then ``gini``. ``parallelism`` fits run at once.
    """
    whole = samples.where(F.col("species").isNotNull() & _complete(samples)).dropDuplicates(["sample_id"])
    placed = positions(whole.withColumn("_all", F.lit(1)), ["_all"], "sample_id", seed)
    rows = stage(placed.withColumn("fold", F.col("_pos") % folds).drop("_all", "_pos", "_size"), "flower-folds")

    def score(task: tuple[int, str, int]) -> tuple[int, int]:
        trees, criterion, fold = task
        model = ml.train_forest(rows.where(F.col("fold") != fold), MEASUREMENTS, "species", trees, criterion, seed=seed)
        return tuple(ml.predict_labels(model, rows.where(F.col("fold") == fold)).agg(
            F.count(F.lit(1)), F.count_if(F.col("species") == F.col("predicted_label"))).first())

    sets = [(trees, criterion) for trees in FOREST_SIZES for criterion in CRITERIA]
    tasks = [(*s, fold) for s in sets for fold in range(folds)]
    with ThreadPool(parallelism) as pool:
        scores = pool.map(inheritable_thread_target(spark)(score), tasks)
    totals = {s: [sum(n) for n in zip(*(c for t, c in zip(tasks, scores) if t[:2] == s))] for s in sets}
    best = max(sets, key=lambda s: totals[s][1])  # the first of equals
    model = ml.train_forest(rows, MEASUREMENTS, "species", *best, seed=seed)
    model.write().overwrite().save(model_dir)
    write_text(spark, f"{model_dir}/params.json", json.dumps(
        {"n_trees": best[0], "impurity": best[1], "features": MEASUREMENTS, "seed": seed}))
    return spark.createDataFrame([(*s, n, hits / n, s == best) for s, (n, hits) in totals.items()],
                                 "n_estimators INT, criterion STRING, n_scored BIGINT, accuracy DOUBLE, best BOOLEAN")


def flower_parameter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validated accuracy per parameter set; the best forest is trained on all samples and saved."""
    return search_parameters(spark, _samples(spark, sf_dir), run_dir(spark, "flower-search"))


def flower_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements as z-scores fitted on all rows."""
    return ml.standardize(_samples(spark, sf_dir), MEASUREMENTS).select(
        "sample_id", *MEASUREMENTS, "species")


def flower_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded split of labelled samples."""
    return labelled_split(_samples(spark, sf_dir)).select("sample_id", "species", "split")


def flower_forest_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the forest; one summary row."""
    return run_forest_training(spark, _samples(spark, sf_dir), run_dir(spark, "flower-forest"))


def flower_species_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the forest, reload it, and label the waiting samples."""
    model_dir = run_dir(spark, "flower-forest")
    samples = _samples(spark, sf_dir)
    run_forest_training(spark, samples, model_dir)
    return predict_unlabelled(spark, samples, model_dir)


# --- the same results as DuckDB SQL, over a view named ``flower_samples`` -------------------------

_Z = ("CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
      "ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}")

STANDARDIZED_SQL = (
    "SELECT sample_id, " + ", ".join(_Z.format(c=c) for c in MEASUREMENTS)
    + ", species FROM flower_samples")

_HASH = "CAST(('0x' || substr(md5('0:' || CAST(sample_id AS VARCHAR)), 1, 15)) AS BIGINT)"

SPLIT_SQL = f"""
WITH l AS (SELECT sample_id, species FROM flower_samples WHERE species IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY {_HASH}) AS pos, count(*) OVER () AS n FROM l)
SELECT sample_id, species,
       CASE WHEN pos <= ceil(n * 0.2::DECIMAL(20,10)) THEN 'test' ELSE 'train' END AS split
FROM r
"""
