"""Session helpers: building a session and finding the shared work folder.

Jobs that write intermediate or published data need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the running session and never invented there. Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off; ``conf`` adds settings."""
    builder = (SparkSession.builder.appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """The tables store UTC instants and zone-less wall-clock text; read both in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for reliable checkpoints and job outputs, shared by all executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def compute_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy stages: at least one task per core of the cluster."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def stage(df, name: str):
    """Write ``df`` once as Parquet under a fresh folder of the shared folder and read it back.

    Used where a plan would otherwise recompute an expensive input for each of
    several passes; the written copy also cuts the lineage, so a lost
    executor does not send the recomputation back to the source.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Lets one task list many folders and read many files, for reads that are planned and run inside.

    Otherwise Spark starts a task per folder to list it, and one for every few files,
    as it counts each file as 4 MB.
    """
    wanted = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
              "spark.sql.files.openCostInBytes": str(2 ** 16)}
    usual = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)


def large(df):
    """Marks a table that grows with the data, so that a join shuffles both sides.

    Ids and coordinates take little room in Parquet. By the size of its files, Spark may take
    such a table for a small one, build it whole in the driver's memory and copy it to every executor.
    """
    return df.hint("merge")


def spread(df, least: int = 1):
    """At least one partition per core, and ``least``, for iterative CPU-bound work; larger inputs keep theirs."""
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, least)
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    Python functions that run on executors (grouped pandas calls, Arrow batch
    functions) are pickled with references to this package's modules. When
    the package is not installed on the workers, a zip of it is written to
    the shared folder and added with ``addPyFile``, which Spark distributes.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{run_dir(spark, 'python-package')}/tessera.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
