"""Catalog tables and small file-system helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Full paths of the folders directly under ``root``, sorted by name."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def holds_parquet(spark: SparkSession, folder: str) -> bool:
    """True when a Parquet data file lies in the folder or its partition folders."""
    fs, hpath = _fs(spark, folder)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database, optionally with its managed tables under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Overwrite a managed catalog table with the rows of ``df``."""
    df.write.format(fmt).mode("overwrite").saveAsTable(name)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                      replace: bool = True, schema: str | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Make files queryable in place as an unmanaged table; dropping it keeps the files.

    CSV needs a declared ``schema``, or every column is read as text.
    """
    if replace and spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its data")
        spark.sql(f"DROP TABLE {name}")
    opts = dict(options or ({"header": "true"} if fmt == "csv" else {}))
    struct = spark.createDataFrame([], schema).schema if schema else None
    return spark.catalog.createTable(name, path=path, source=fmt, schema=struct, **opts)


def create_table(spark: SparkSession, name: str, schema: StructType | str, fmt: str = "parquet",
                 path: str | None = None) -> None:
    """Create an empty table from a declared schema (struct or DDL text) unless it exists."""
    if spark.catalog.tableExists(name):
        return
    writer = spark.createDataFrame([], schema).write.format(fmt).mode("ignore")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (metadata, markers) on any Hadoop file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by ``write_text`` (any name, including ``_``-prefixed)."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)
