import pytest
from helpers import assert_same_rows, duck_rows
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import models as ml
from tessera.plans import flower_model as flowers
from tessera.plans import text_model as text


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, None)], "a DOUBLE, b DOUBLE")
    out = ml.standardize(df, ["a", "b"]).collect()
    assert [round(r.a, 4) if r.a is not None else None for r in out] == [-1.2247, 0.0, 1.2247, None]
    assert [r.b for r in out] == [0.0, 0.0, 0.0, None]


def test_top_k_ties_go_to_lower_index(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([0.1, 0.4, 0.4, 0.1]),)], ["probability"])
    got = ml.top_k_labels(df, ["a", "b", "c", "d"], k=3).first().tags
    assert got == ["b", "c", "a"]
    assert len(ml.top_k_labels(df, ["a", "b", "c", "d"], k=9).first().tags) == 4


def test_embedding_has_fixed_width(spark):
    df = spark.createDataFrame([("How do I sort a list?",), (None,)], "t STRING")
    out = ml.embed_text(df, "t", dim=768).collect()
    assert [len(r.embedding) for r in out] == [768, 768]


def test_text_classifier_learns_two_titles_and_reloads(spark, tmp_path):
    rows = [(f"p{i}", "How to merge two dict objects", 0.0) for i in range(5)]
    rows += [(f"q{i}", "Segmentation fault when freeing pointer", 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "post_id STRING, title STRING, label_index DOUBLE")
    feats = ml.fit_text_features(df, "title", dim=64)
    mlp = ml.train_text_classifier(feats.transform(df), 64, 2, hidden=8, seed=1)
    assert ml.accuracy(mlp.transform(feats.transform(df)), "label_index", "prediction") == 1.0
    model = PipelineModel(stages=[*feats.stages, mlp])
    folder = ml.save_bundle(spark, model, str(tmp_path / "bundle"), {"dim": 64}, ["python", "c"], {})
    loaded, labels, params = ml.load_bundle(spark, folder)
    assert labels == ["python", "c"] and params == {"dim": 64}
    tags = text.score_titles(loaded, labels, df.select("post_id", "title")).collect()
    assert {r.post_id[0]: r.tags[0] for r in tags} == {"p": "python", "q": "c"}
    before = sorted(tuple(r) for r in text.score_titles(model, labels, df.select("post_id", "title")).collect())
    after = sorted(tuple(r) for r in tags)
    assert before == after


def test_text_training_beats_majority(spark, sf):
    summary = text.text_tag_training(spark, sf).first()
    counts = duck_rows(
        "SELECT n_rows, n_labels, train_rows, test_rows FROM (" +
        __import__("tessera.plans.tag_preparation", fromlist=["x"]).DATASET_SUMMARY_SQL + ")", sf)[0]
    assert (summary.n_labels, summary.n_train, summary.n_test) == (counts[1], counts[2], counts[3])
    from tessera.plans import tag_preparation as prep
    test_labels = prep.tag_stratified_split(spark, sf).where("split = 'test'")
    majority = test_labels.groupBy("label").count().agg(F.max("count")).first()[0] / summary.n_test
    assert summary.accuracy > majority


def test_prediction_top_tags(spark, sf):
    tags = text.text_tag_prediction(spark, sf)
    n_posts = duck_rows("SELECT count(DISTINCT post_id) FROM tagged_posts WHERE title IS NOT NULL", sf)[0][0]
    rows = tags.collect()
    assert len(rows) == n_posts == len({r.post_id for r in rows})
    assert all(len(r.tags) == len(set(r.tags)) == 5 for r in rows)


def test_flower_split_matches_sql(spark, sf):
    assert_same_rows(flowers.flower_split(spark, sf), flowers.SPLIT_SQL, sf)


def test_flower_standardize_matches_sql(spark, sf):
    assert_same_rows(flowers.flower_standardize(spark, sf), flowers.STANDARDIZED_SQL, sf)


def test_forest_accuracy_and_reload(spark, sf, tmp_path):
    samples = flowers.read_samples(spark, f"{sf}/flower_samples.parquet")
    model_dir = str(tmp_path / "forest")
    r = flowers.run_forest_training(spark, samples, model_dir).first()
    assert r.accuracy >= 0.85 and r.n_labels == 3 and r.n_train > r.n_test > 0
    first = sorted(tuple(x) for x in flowers.predict_unlabelled(spark, samples, model_dir).collect())
    again = sorted(tuple(x) for x in flowers.predict_unlabelled(spark, samples, model_dir).collect())
    assert first == again
    assert {x[1] for x in first} <= {"alba", "rubra", "caerulea"}
    n = duck_rows("SELECT count(DISTINCT sample_id) FROM flower_samples WHERE species IS NULL AND "
                  "sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL "
                  "AND petal_width IS NOT NULL", sf)[0][0]
    assert len(first) == n


@pytest.mark.parametrize("n_rows", [2])
def test_forest_fits_two_rows(spark, tmp_path, n_rows):
    df = spark.createDataFrame([(1.0, 2.0, "a"), (3.0, 4.0, "b")][:n_rows], "x DOUBLE, y DOUBLE, s STRING")
    model = ml.train_forest(df, ["x", "y"], "s", n_trees=5)
    model.write().overwrite().save(str(tmp_path / "m"))
    assert PipelineModel.load(str(tmp_path / "m")) is not None


def test_prediction_beats_majority_on_held_out_posts(spark, sf):
    from tessera.plans import tag_preparation as prep
    tags = {r.post_id: r.tags[0] for r in text.text_tag_prediction(spark, sf).collect()}
    held_out = prep.tag_stratified_split(spark, sf).where("split = 'test'").collect()
    hits = sum(tags.get(r.post_id) == r.label for r in held_out)
    counts = {}
    for r in held_out:
        counts[r.label] = counts.get(r.label, 0) + 1
    assert hits / len(held_out) > max(counts.values()) / len(held_out)


def test_tag_stream_scores_each_post_once_across_restarts(spark, tmp_path):
    from tessera.sources.schemas import TAGGED_POST_SCHEMA
    from tessera.streaming.text_tags import run_tag_stream
    rows = [(f"p{i}", "How to merge two dict objects", 0.0) for i in range(5)]
    rows += [(f"q{i}", "Segmentation fault when freeing pointer", 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "post_id STRING, title STRING, label_index DOUBLE")
    feats = ml.fit_text_features(df, "title", dim=64)
    mlp = ml.train_text_classifier(feats.transform(df), 64, 2, hidden=8, seed=1)
    bundle = ml.save_bundle(spark, PipelineModel(stages=[*feats.stages, mlp]), str(tmp_path / "b"),
                            {}, ["python", "c"], {})
    src = tmp_path / "posts"

    def drop(name, posts):
        spark.createDataFrame(posts, TAGGED_POST_SCHEMA).coalesce(1).write.parquet(str(src / name))

    drop("a", [("p1", "python", 1, 0, "merge two dict objects"), ("p1", "x", 2, 1, "merge two dict objects"),
               ("q1", "c", 3, 0, None)])
    drop("b", [("p1", "python", 1, 0, "merge two dict objects"), ("q2", "c", 3, 0, "freeing pointer fault")])
    root = str(tmp_path / "out")
    def stream():
        return (spark.readStream.schema(TAGGED_POST_SCHEMA).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(str(src)))
    sink = run_tag_stream(spark, stream(), bundle, root)
    got = sorted((r.post_id, r.tags[0]) for r in sink.results().collect())
    assert got == [("p1", "python"), ("q2", "c")]
    drop("c", [("q2", "c", 3, 0, "freeing pointer fault"), ("p9", "python", 1, 0, "merge dict")])
    sink = run_tag_stream(spark, stream(), bundle, root)
    got = sorted((r.post_id, r.tags[0]) for r in sink.results().collect())
    assert got == [("p1", "python"), ("p9", "python"), ("q2", "c")]


def test_no_task_of_the_text_trainer_reads_more_than_its_part(spark, monkeypatch, tmp_path):
    from tessera.plans import text_model
    parts, train = [], text_model.ml.train_text_classifier
    monkeypatch.setattr(text_model, "TRAINING_PART_BYTES", 8 * (16 + 2) * 20)
    monkeypatch.setattr(text_model.ml, "train_text_classifier",
                        lambda rows, *a, **how: parts.append(rows.rdd.getNumPartitions()) or train(rows, *a, **how))
    posts = spark.range(600).selectExpr("CAST(id AS STRING) AS post_id", "IF(id % 2 = 0, 'even', 'odd') AS tag_name", "id % 2 AS tag_id",
                                        "0L AS tag_position", "IF(id % 2 = 0, 'two by two', 'one left') AS title")
    summary, _ = text_model.run_text_training(spark, posts, str(tmp_path), dim=16, hidden=2, max_iter=2)
    assert summary.first().n_train == 480 and parts == [25]
