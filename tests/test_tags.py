import pytest
from helpers import assert_same_rows, normalized

from tessera.operators import labels as ops
from tessera.operators import splits
from tessera.plans import tag_preparation as plan


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id STRING, tag_name STRING, tag_id BIGINT, "
                                       "tag_position BIGINT, title STRING")


def test_primary_then_rare(spark):
    df = _posts(spark, [("1", "a", 1, 0, "x"), ("1", "b", 2, 1, "x")])
    out = plan.prepare_posts(df, min_count=1).collect()
    assert [(r.post_id, r.label) for r in out] == [("1", "a")]


def test_rare_counted_after_primary_filter(spark):
    rows = [("1", "a", 1, 0, "t"), ("2", "a", 1, 0, "t"), ("3", "b", 2, 0, "t"),
            ("3", "a", 1, 1, "t"), ("4", None, 3, 0, "t")]
    out = plan.prepare_posts(_posts(spark, rows), min_count=2).collect()
    assert sorted(r.post_id for r in out) == ["1", "2"]


def test_missing_columns_fail(spark):
    df = spark.createDataFrame([("1", "a")], "post_id STRING, tag_name STRING")
    with pytest.raises(ValueError, match="tag_id, tag_position, title"):
        plan.prepare_posts(df)


def test_label_index_and_encoding(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",)], "label STRING")
    index = ops.label_index(df)
    assert sorted(tuple(r) for r in index.collect()) == [("a", 0), ("b", 1), ("c", 2)]
    encoded = ops.encode_labels(df, index)
    assert [r.label_index for r in encoded.orderBy("label").collect()] == [0, 0, 1, 2]
    hot = ops.one_hot(encoded, 3).where("label = 'b'").first().one_hot
    assert hot == [0.0, 1.0, 0.0]
    with pytest.raises(Exception, match="unknown label"):
        ops.encode_labels(spark.createDataFrame([("z",)], "label STRING"), index).collect()


def test_quotas_largest_remainder(spark):
    rows = [(f"{lab}{i}", lab) for lab, n in [("a", 5), ("b", 3), ("c", 2)] for i in range(n)]
    df = spark.createDataFrame(rows, "post_id STRING, label STRING")
    quotas = {r.label: r._cut for r in splits.stratified_quotas(df, "label").collect()}
    assert quotas == {"a": 4, "b": 2, "c": 2}
    split = splits.split_stratified(df, "post_id", "label")
    got = {r.label: r["count"] for r in split.where("split = 'train'").groupBy("label").count().collect()}
    assert got == quotas


def test_split_ignores_partitioning(spark):
    rows = [(f"p{i}", "ab"[i % 2]) for i in range(500)]
    df = spark.createDataFrame(rows, "post_id STRING, label STRING")
    one = normalized(splits.split_stratified(df.repartition(1), "post_id", "label", bits=3).collect())
    many = normalized(splits.split_stratified(df.repartition(13), "post_id", "label", bits=3).collect())
    assert one == many and len(one) == 500
    assert sum(1 for r in one if r[2] == "train") == 400


def test_exact_test_size(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(23)], "k INT")
    out = splits.split_rows(df, "k", 0.2)
    assert out.where("split = 'test'").count() == 5 and out.count() == 23


def test_batches_are_whole(spark):
    df = spark.createDataFrame([(f"p{i}", "train" if i < 70 else "test") for i in range(90)],
                               "post_id STRING, split STRING")
    out = splits.assign_batches(df, "split", "post_id", 32)
    sizes = sorted((r.split, r.batch, r["count"]) for r in out.groupBy("split", "batch").count().collect())
    assert sizes == [("train", 0, 32), ("train", 1, 32)]


def test_summary_fails_without_whole_batch(spark):
    df = spark.createDataFrame([("p", "a")], "post_id STRING, label STRING")
    with pytest.raises(ValueError):
        ops.dataset_summary(df, "label", batch_size=20)
    big = spark.createDataFrame([(f"p{i}", "a") for i in range(100)], "post_id STRING, label STRING")
    r = ops.dataset_summary(big, "label", batch_size=20).first()
    assert (r.train_rows, r.train_batches, r.test_batches) == (80, 4, 1)


def test_map_text_identity_and_function(spark):
    df = spark.createDataFrame([(" a\t",), (None,), ("é 🙂",)], "t STRING")
    assert [r.t for r in ops.map_text(df, "t").collect()] == [" a\t", None, "é 🙂"]
    upper = ops.map_text(df, "t", lambda s: s.str.upper(), out="u")
    assert [r.u for r in upper.collect()] == [" A\t", None, "É 🙂"]


@pytest.mark.parametrize("query, sql", [
    (plan.tagged_posts_check, plan.TAGGED_POSTS_SQL),
    (plan.primary_tag_posts, plan.PRIMARY_TAG_POSTS_SQL),
    (plan.tag_label_index, plan.LABEL_INDEX_SQL),
    (plan.tag_one_hot, plan.ONE_HOT_SQL),
    (plan.tag_stratified_split, plan.STRATIFIED_SPLIT_SQL),
    (plan.tag_batches, plan.BATCHES_SQL),
    (plan.tag_dataset_summary, plan.DATASET_SUMMARY_SQL),
    (plan.title_map, plan.TITLES_SQL),
])
def test_tag_queries_match_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sql, sf)
