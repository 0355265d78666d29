"""File readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = False, multiline: bool = False) -> DataFrame:
    """Headered CSV with an explicit schema, an inferred one, or all strings.

    ``multiline`` allows quoted fields that span lines; such files are read by
    one task each, so convert them to Parquet early.
    """
    reader = (spark.read.option("header", "true").option("escape", '"')
              .option("multiLine", str(multiline).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet folder or file; partition folders become columns."""
    return spark.read.parquet(path)


def read_any(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Chooses the reader by extension: ``.parquet`` or headered ``.csv``."""
    name = path.rstrip("/").lower()
    if name.endswith(".parquet"):
        return read_parquet(spark, path)
    if name.endswith(".csv"):
        return read_csv(spark, path, schema=schema, infer=schema is None)
    raise ValueError(f"unsupported file type: {path!r} (expected .parquet or .csv)")


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Whole-file JSON documents, gzipped or not, one row per file, read in parallel across files."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a folder of headered CSV files, one subfolder per partition value if asked."""
    writer = (df.write.mode("overwrite").option("header", "true").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_snapshot(df: DataFrame, path: str, day, date_col: str = "snapshot_date") -> str:
    """Replace the rows of one day, also by none; returns the day's folder."""
    folder = f"{path}/{date_col}={day}"
    df.write.mode("overwrite").parquet(folder)
    return folder
