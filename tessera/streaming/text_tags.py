"""Stream job: tag question titles as they arrive with a saved text model.

The model bundle is loaded once when the job starts; each micro-batch is
scored with ``model.transform``, which ships the model to each task once.
A post is scored only the first time it is seen: the stream drops repeated
post ids with a stateful ``dropDuplicates``, whose per-key state lives in the
checkpointed state store (use the RocksDB provider when the number of posts
is large), so a batch costs what it reads, not what was scored before.
Results of batch ``b`` go to their own folder, replaced if the batch is
delivered again, so a restart or a replay gives the same final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.models import load_bundle
from tessera.plans.text_model import score_titles
from tessera.sources.tables import list_folders

RESULT_SCHEMA = "post_id STRING, tags ARRAY<STRING>"


class TagStreamSink:
    def __init__(self, spark: SparkSession, bundle: str, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model, self.labels, _ = load_bundle(spark, bundle)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/results/batch={batch_id:020d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        score_titles(self.model, self.labels, batch).write.mode("overwrite").parquet(
            self._folder(batch_id))

    def results(self) -> DataFrame:
        """One row per post, also after a query with a new checkpoint has scored posts again."""
        folders = list_folders(self.spark, f"{self.root}/results")
        if not folders:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.schema(RESULT_SCHEMA).parquet(*folders).dropDuplicates(["post_id"])


def run_tag_stream(spark: SparkSession, stream: DataFrame, bundle: str, root: str,
                   checkpoint: str | None = None) -> TagStreamSink:
    """Score the stream until caught up; returns the sink holding the results."""
    sink = TagStreamSink(spark, bundle, root)
    first_seen = (stream.where(F.col("title").isNotNull()).select("post_id", "title")
                  .dropDuplicates(["post_id"]))
    query = (first_seen.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def read_post_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int = 1,
                     fmt: str = "parquet") -> DataFrame:
    """Posts arriving as files in ``source``, a few files per trigger."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", str(files_per_trigger)).load(source)
            .where(F.col("post_id").isNotNull()))
