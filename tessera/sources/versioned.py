"""A keyed table on plain Parquet, replaced as a whole in numbered versions.

Plain Parquet has no MERGE, and a folder cannot be overwritten while a plan
still reads it. Each change therefore writes a complete new version folder
``v=<n>`` and then a commit marker ``_commits/<n>.<change>``; readers take the highest
committed version. A version whose marker is missing is ignored and rewritten
on retry, so a crash between the two steps loses nothing. Old versions are
kept; their retention is left to the table's owner.

Suited to current-state tables whose size follows the number of keys, not the
number of updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> list[tuple[int, str]]:
        folder = self._path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName().partition(".") for s in self._fs.listStatus(folder)]
        return sorted((int(number), change) for number, _, change in names if number.isdigit())

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [v for v, _ in self._commits()]

    def has(self, change: str) -> bool:
        """Whether the change with this name has been committed."""
        return any(c == change for _, c in self._commits())

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def create_if_absent(self) -> None:
        """Commit an empty version 0 with the declared schema unless a version exists."""
        if self.latest() is None:
            self.commit(0, self.spark.createDataFrame([], self.schema))

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a committed version, the latest by default."""
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v:020d}")

    def write(self, version: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/v={version:020d}")

    def commit(self, version: int, rows: DataFrame, change: str = "") -> None:
        """Write ``rows`` as ``version``, then its marker, which also names the change."""
        names = self.spark.createDataFrame([], self.schema).columns
        self.write(version, rows.select(*names))
        marker = f"{version:020d}.{change}" if change else f"{version:020d}"
        self._fs.create(self._path(f"{self.root}/_commits/{marker}"), True).close()
