"""Feature preparation, model training, scoring and model bundles on MLlib.

Fitting and scoring are distributed: features are computed by JVM stages,
forests and multilayer perceptrons are fitted by MLlib's distributed
trainers, and scoring is ``model.transform``, whose model parameters travel
once per task, not per row. A caller's own text encoder runs through
``predict_batch_udf``, which loads it once per Python worker and feeds it
Arrow batches.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, Normalizer, RegexTokenizer,
                                SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tessera.session import ship_package
from tessera.sources.tables import read_text, write_text

EMBEDDING_DIM = 768
# Words of any script, lower-cased: the default encoder is uncased.
TOKEN_PATTERN = r"(?U)[^\w]+"


# --- numeric features ------------------------------------------------------------------

def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Z-scores fitted on ``df`` with the population deviation; a constant column gives 0.0.

    The fit is one aggregate of two numbers per column; NULL stays NULL.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        mean, dev = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            out[c] = F.col(c).cast("double")
        elif not dev:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(mean)) / F.lit(dev)
    return df.withColumns(out)


def train_forest(train: DataFrame, features: list[str], label: str, n_trees: int = 100,
                 impurity: str = "gini", max_depth: int = 10, seed: int = 0) -> PipelineModel:
    """Random forest over the given feature columns; labels indexed alphabetically.

    The fitted pipeline predicts ``predicted_label`` in the original label text.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label_index",
                            stringOrderType="alphabetAsc").fit(train)
    stages = [
        indexer,
        VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label_index", numTrees=n_trees,
                               impurity=impurity, featureSubsetStrategy="sqrt", maxDepth=max_depth,
                               seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_labels(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_label``; the label indexer is skipped, so rows need no label column."""
    stages = [s for s in model.stages if not isinstance(s, StringIndexerModel)]
    return PipelineModel(stages=stages).transform(df)


def accuracy(df: DataFrame, label: str, prediction: str) -> float:
    """Share of rows whose prediction equals the label."""
    row = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else 0.0


# --- text features and classifier --------------------------------------------------------

def text_feature_stages(text: str, dim: int = EMBEDDING_DIM, idf: bool = True) -> list:
    """Lower-cased word tokens hashed into ``dim`` buckets, optionally IDF-weighted, L2-normalised.

    A NULL text counts as empty text.
    """
    stages = [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text}`, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim),
    ]
    if idf:
        stages.append(IDF(inputCol="_tf", outputCol="_tfidf"))
    stages.append(Normalizer(inputCol="_tfidf" if idf else "_tf", outputCol="features", p=2.0))
    return stages


def embed_text(df: DataFrame, text: str, encoder: Callable | None = None,
               dim: int = EMBEDDING_DIM, out: str = "embedding", batch_size: int = 64) -> DataFrame:
    """Adds a fixed-width ``array<float>`` vector per text.

    ``encoder`` is a factory returning a function from a numpy array of texts
    to a (n, dim) array, such as a pretrained uncased encoder; it is built once
    per Python worker. Without one, texts are encoded by hashed lower-cased
    word counts, L2-normalised: lexical features, not a language model.
    """
    if encoder is not None:
        ship_package(df.sparkSession)
        embed = predict_batch_udf(encoder, return_type=ArrayType(FloatType()),
                                  batch_size=batch_size, input_tensor_shapes=[[]])
        return df.withColumn(out, embed(F.coalesce(F.col(text), F.lit(""))))
    stages = PipelineModel(stages=text_feature_stages(text, dim, idf=False))
    return (stages.transform(df)
            .withColumn(out, vector_to_array("features", "float32"))
            .drop("_text", "_tokens", "_tf", "features"))


def fit_text_features(train: DataFrame, text: str, dim: int = EMBEDDING_DIM) -> PipelineModel:
    return Pipeline(stages=text_feature_stages(text, dim)).fit(train)


def train_text_classifier(features: DataFrame, n_features: int, n_labels: int,
                          label: str = "label_index", hidden: int = 64, max_iter: int = 50,
                          seed: int = 0):
    """One hidden layer of ``hidden`` units and a softmax output over ``n_labels``."""
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol=label,
                                         layers=[n_features, hidden, n_labels],
                                         maxIter=max_iter, seed=seed, blockSize=128)
    return mlp.fit(features)


def top_k_labels(df: DataFrame, labels: list[str], k: int = 5, probabilities: str = "probability",
                 out: str = "tags") -> DataFrame:
    """Adds the ``k`` most probable labels per row, best first; ties go to the lower index."""
    probs = vector_to_array(probabilities)
    pairs = F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("idx")))
    best = F.slice(F.array_sort(pairs), 1, min(k, len(labels)))
    names = F.array(*[F.lit(x) for x in labels])
    return df.withColumn(out, F.transform(best, lambda s: F.element_at(names, s["idx"] + 1)))


# --- model bundles -----------------------------------------------------------------------

def save_bundle(spark: SparkSession, model: PipelineModel, root: str, params: dict,
                labels: list[str], history: dict, run_id: str | None = None) -> str:
    """Store the model, its parameters, label index and training history under a timestamped folder."""
    stamp = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d-%H-%M-%S-%f")
    folder = f"{root.rstrip('/')}/{stamp}"
    model.write().overwrite().save(f"{folder}/model")
    write_text(spark, f"{folder}/params.json", json.dumps(params, sort_keys=True))
    write_text(spark, f"{folder}/labels_index.json", json.dumps({x: i for i, x in enumerate(labels)}))
    write_text(spark, f"{folder}/train_output.json", json.dumps(history, sort_keys=True))
    return folder


def load_bundle(spark: SparkSession, folder: str) -> tuple[PipelineModel, list[str], dict]:
    """(model, labels in index order, parameters) of a saved bundle."""
    model = PipelineModel.load(f"{folder}/model")
    index = json.loads(read_text(spark, f"{folder}/labels_index.json"))
    labels = [label for label, _ in sorted(index.items(), key=lambda kv: kv[1])]
    return model, labels, json.loads(read_text(spark, f"{folder}/params.json"))
