"""Relational database sinks over JDBC.

Appends go through Spark's JDBC writer from the executors in parallel, with
a bounded number of connections and a fixed insert batch size; no rows pass
through the driver. Statements that must run in one transaction (merge a
staging table into its target, then empty it) run on one connection opened
by the driver, which sends only SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                num_partitions: int = 8, properties: dict[str, str] | None = None,
                create_column_types: str | None = None) -> None:
    """Append rows, creating the table from the data's schema when absent.

    A rerun appends the rows again.
    """
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size))
              .option("numPartitions", str(num_partitions)))
    if create_column_types:
        writer = writer.option("createTableColumnTypes", create_column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def run_in_transaction(spark: SparkSession, url: str, statements: list[str],
                       properties: dict[str, str] | None = None) -> None:
    """Run SQL statements on one connection and commit them together, or roll back."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_statement(target: str, staging: str, key: str, columns: list[str],
                    newer: str | None = None) -> str:
    """Standard SQL MERGE: insert new keys, replace the other columns of existing keys.

    ``newer`` is a condition on ``s`` (staging) and ``t`` (target) rows; when
    given, an existing row is replaced only if it holds.
    """
    others = [c for c in columns if c != key]
    matched = f"WHEN MATCHED AND ({newer}) THEN" if newer else "WHEN MATCHED THEN"
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
            f"{matched} UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def merge_batch(spark: SparkSession, batch: DataFrame, url: str, target: str, staging: str,
                key: str, newer: str | None = None, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Empty staging, append the batch to it, then merge into target and empty staging in one transaction.

    ``batch`` must hold at most one row per key. Emptying staging first makes a
    retried batch safe after a failure between the append and the merge.
    """
    run_in_transaction(spark, url, [f"DELETE FROM {staging}"], properties)
    append_jdbc(batch, url, staging, batch_size=batch_size, properties=properties)
    run_in_transaction(spark, url, [
        merge_statement(target, staging, key, batch.columns, newer),
        f"DELETE FROM {staging}",
    ], properties)
