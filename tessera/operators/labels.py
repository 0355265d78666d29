"""Preparation of labelled text: primary labels, rare-label filtering, label
indexing, one-hot encoding, dataset arithmetic and batch text mapping."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tessera.session import ship_package, stage

REQUIRED_POST_COLUMNS = ["post_id", "tag_name", "tag_id", "tag_position", "title"]


def primary_labels(df: DataFrame, position: int = 0, label: str = "tag_name",
                   position_col: str = "tag_position") -> DataFrame:
    """Rows whose tag sits at ``position`` (0 is the post's primary tag), label present."""
    return df.where((F.col(position_col) == position) & F.col(label).isNotNull())


def drop_rare_labels(df: DataFrame, label: str, min_count: int = 100) -> DataFrame:
    """Keep rows whose label has at least ``min_count`` rows (repeats counted).

    The labels to keep are written first. Spark then knows their size and broadcasts
    them while they are few, instead of shuffling all rows by a skewed label.
    """
    keep = stage(df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") >= min_count).select(label), "frequent-labels")
    return df.join(keep, label, "left_semi")


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, label_index): distinct labels numbered 0..n-1 in binary (code point) order.

    The window runs over the distinct labels only, one row per label.
    """
    labels = df.select(label).where(F.col(label).isNotNull()).distinct()
    return labels.select(label, (F.row_number().over(Window.orderBy(label)) - 1)
                         .cast("int").alias("label_index"))


def encode_labels(df: DataFrame, index: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``label_index``; a label outside the index is an error."""
    joined = df.join(index, label, "left")
    return joined.withColumn("label_index", F.when(
        F.col("label_index").isNotNull() | F.col(label).isNull(), F.col("label_index"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown label: "), F.col(label)))).cast("int"))


def one_hot(df: DataFrame, size: int, index: str = "label_index", out: str = "one_hot") -> DataFrame:
    """Adds a full-width indicator array: 1.0 at ``index``, 0.0 elsewhere."""
    slots = F.sequence(F.lit(0), F.lit(size - 1))
    return df.withColumn(out, F.transform(slots, lambda i: F.when(i == F.col(index), 1.0).otherwise(0.0)))


def dataset_summary(df: DataFrame, label: str = "label", batch_size: int = 32,
                    train_ratio: float = 0.8) -> DataFrame:
    """One row: n_rows, n_labels, train_rows, test_rows, train_batches, test_batches.

    train_rows = floor(n x ratio); fails when the ratio is not below 1 or a
    side has no whole batch.
    """
    if not train_ratio < 1:
        raise ValueError(f"train_ratio must be below 1, got {train_ratio}")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(label).alias("k")).first()
    n, k = int(row["n"]), int(row["k"])
    train = math.floor(Decimal(n) * Decimal(str(train_ratio)))
    test = n - train
    train_batches, test_batches = train // batch_size, test // batch_size
    if train_batches == 0 or test_batches == 0:
        raise ValueError(f"{n} rows give {train_batches} training and {test_batches} test "
                         f"batches of {batch_size}; each side needs at least one")
    return df.sparkSession.createDataFrame(
        [(n, k, train, test, train_batches, test_batches)],
        "n_rows BIGINT, n_labels BIGINT, train_rows BIGINT, test_rows BIGINT, "
        "train_batches BIGINT, test_batches BIGINT")


def map_text(df: DataFrame, text: str, fn: Callable[[pd.Series], pd.Series] | None = None,
             return_type: DataType | str = StringType(), out: str | None = None) -> DataFrame:
    """Apply ``fn`` to Arrow batches of a text column on the executors; identity by default."""
    ship_package(df.sparkSession)
    func = fn or (lambda s: s)

    @F.pandas_udf(return_type)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield func(series)

    return df.withColumn(out or text, apply(F.col(text)))
