"""Preparation of labelled question titles for the tag classifier.

Steps: check the required columns; keep each post's primary tag and drop tags
with fewer than ``MIN_COUNT`` rows (counted after that filter); index the
surviving tags alphabetically; split exactly and by seed into train and test
keeping label proportions; cut each split into whole batches for export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import labels as ops
from tessera.operators.relational import require_columns
from tessera.operators.splits import assign_batches, split_stratified
from tessera.session import run_dir, stage
from tessera.sources.files import write_parquet
from tessera.sources.schemas import TAGGED_POST_SCHEMA, table_path

MIN_COUNT = 10
TRAIN_RATIO = 0.8
BATCH_SIZE = 32
SEED = 0


def read_tagged_posts(spark: SparkSession, path: str) -> DataFrame:
    """Labelled posts from Parquet, or headered CSV with the declared schema.

    Parquet is read with the file's own schema so that a missing required
    column is reported by the column check instead of turning into NULLs.
    """
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(TAGGED_POST_SCHEMA).option("header", "true").csv(path)


def prepare_posts(posts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(post_id, title, label, tag_id) of primary tags with enough rows."""
    checked = require_columns(posts, ops.REQUIRED_POST_COLUMNS)
    kept = ops.drop_rare_labels(ops.primary_labels(checked), "tag_name", min_count)
    return kept.select("post_id", "title", F.col("tag_name").alias("label"), "tag_id")


def _posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_tagged_posts(spark, table_path(sf_dir, "tagged_posts"))


def tagged_posts_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every input row, after checking the five required columns exist."""
    return require_columns(_posts(spark, sf_dir), ops.REQUIRED_POST_COLUMNS) \
        .select(*ops.REQUIRED_POST_COLUMNS)


def primary_tag_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Primary-tag rows of tags with at least ten such rows."""
    return prepare_posts(_posts(spark, sf_dir))


def tag_label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alphabetical dense index of the surviving tags."""
    return ops.label_index(prepare_posts(_posts(spark, sf_dir)))


def tag_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each surviving post's label as a full-width indicator array."""
    posts = prepare_posts(_posts(spark, sf_dir))
    index = ops.label_index(posts)
    encoded = ops.encode_labels(posts, index)
    return ops.one_hot(encoded, index.count()).select("post_id", "label", "label_index", "one_hot")


def stratified(posts: DataFrame, seed: int = SEED) -> DataFrame:
    """Prepared posts with ``split``: exactly floor(n x 0.8) train rows, label proportions kept."""
    return split_stratified(posts, "post_id", "label", TRAIN_RATIO, seed)


def tag_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded stratified train/test split of the surviving posts."""
    prepared = stage(prepare_posts(_posts(spark, sf_dir)), "tag-posts")
    return stratified(prepared).select("post_id", "label", "split")


def export_batches(posts_with_split: DataFrame, out_dir: str, batch_size: int = BATCH_SIZE,
                   seed: int = SEED) -> None:
    """Write whole batches, one folder per split."""
    batches = assign_batches(posts_with_split.select("post_id", "title", "label", "split"),
                             "split", "post_id", batch_size, seed)
    write_parquet(batches, out_dir, partition_by=["split"])


def tag_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole batches of 32 per split, written for export and read back."""
    out = run_dir(spark, "tag-batches")
    prepared = stage(prepare_posts(_posts(spark, sf_dir)), "tag-posts")
    export_batches(stage(stratified(prepared), "tag-split"), out)
    return spark.read.parquet(out).select("post_id", "title", "label", "split", "batch")


def tag_dataset_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row, label, split and batch counts; fails when a side has no whole batch."""
    return ops.dataset_summary(prepare_posts(_posts(spark, sf_dir)), "label", BATCH_SIZE, TRAIN_RATIO)


def title_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Titles passed through the batch text function (the identity by default)."""
    return ops.map_text(_posts(spark, sf_dir).select("post_id", "title"), "title")


# --- the same results as DuckDB SQL, over a view named ``tagged_posts`` ---------------------------

TAGGED_POSTS_SQL = "SELECT post_id, tag_name, tag_id, tag_position, title FROM tagged_posts"

TITLES_SQL = "SELECT post_id, title FROM tagged_posts"

PRIMARY_TAG_POSTS_SQL = """
WITH p AS (SELECT * FROM tagged_posts WHERE tag_position = 0 AND tag_name IS NOT NULL),
c AS (SELECT tag_name FROM p GROUP BY tag_name HAVING count(*) >= 10)
SELECT post_id, title, tag_name AS label, tag_id FROM p WHERE tag_name IN (SELECT tag_name FROM c)
"""

LABEL_INDEX_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT label FROM ({PRIMARY_TAG_POSTS_SQL}))
"""

ONE_HOT_SQL = f"""
WITH p AS ({PRIMARY_TAG_POSTS_SQL}), i AS ({LABEL_INDEX_SQL}),
n AS (SELECT count(*) AS k FROM i)
SELECT p.post_id, p.label, i.label_index,
       list_transform(range((SELECT k FROM n)),
                      lambda j: CASE WHEN j = i.label_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM p JOIN i USING (label)
"""

_HASH = "CAST(('0x' || substr(md5('0:' || post_id), 1, 15)) AS BIGINT)"

STRATIFIED_ROWS_SQL = f"""
WITH p AS ({PRIMARY_TAG_POSTS_SQL}),
c AS (SELECT label, count(*) AS cnt, floor(count(*) * 0.8::DECIMAL(20,10)) AS fl,
             count(*) * 0.8::DECIMAL(20,10) - floor(count(*) * 0.8::DECIMAL(20,10)) AS frac
      FROM p GROUP BY label),
t AS (SELECT floor(sum(cnt) * 0.8::DECIMAL(20,10)) - sum(fl) AS extra FROM c),
q AS (SELECT label, fl + CASE WHEN row_number() OVER (ORDER BY frac DESC, label) <= (SELECT extra FROM t)
                           THEN 1 ELSE 0 END AS quota FROM c),
r AS (SELECT p.*, row_number() OVER (PARTITION BY label ORDER BY {_HASH}) AS pos, {_HASH} AS h FROM p)
SELECT r.post_id, r.title, r.label, r.h,
       CASE WHEN r.pos <= q.quota THEN 'train' ELSE 'test' END AS split
FROM r JOIN q USING (label)
"""

STRATIFIED_SPLIT_SQL = f"SELECT post_id, label, split FROM ({STRATIFIED_ROWS_SQL})"

BATCHES_SQL = f"""
WITH s AS ({STRATIFIED_ROWS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY h) - 1 AS pos,
             count(*) OVER (PARTITION BY split) AS r FROM s)
SELECT post_id, title, label, split, CAST(pos // 32 AS INTEGER) AS batch
FROM n WHERE pos < (r // 32) * 32
"""

DATASET_SUMMARY_SQL = f"""
WITH p AS ({PRIMARY_TAG_POSTS_SQL}),
s AS (SELECT count(*) AS n_rows, count(DISTINCT label) AS n_labels,
             CAST(floor(count(*) * 0.8::DECIMAL(20,10)) AS BIGINT) AS train_rows FROM p)
SELECT n_rows, n_labels, train_rows, n_rows - train_rows AS test_rows,
       train_rows // 32 AS train_batches, (n_rows - train_rows) // 32 AS test_batches
FROM s
"""
