"""Stream job: stretches in which an asset of the snapshot stream sent nothing.

Time is cut into slots as long as the shortest gap that counts, so a gap never lies
inside one. Spark's state store keeps the first and last record of every asset and slot,
however late records come. The slots that a batch changed are added to a table, from which
gaps can be read at any time; a late record changes its slot and thereby mends the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.messages import decode_messages
from tessera.streaming.changes import BatchLog

SLOT_SCHEMA = "id STRING, slot LONG, first TIMESTAMP, last TIMESTAMP"


def slots(records: DataFrame, hours: int) -> DataFrame:
    """First and last record per asset and slot, for a stream or a table."""
    slot = F.floor(F.unix_seconds("msg_time") / (hours * 3600))
    return records.groupBy("id", slot.alias("slot")).agg(F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))


def feed_gaps(written: DataFrame, hours: int = 3) -> DataFrame:
    """``id``, ``gap_start`` and ``gap_end`` of every gap of at least ``hours``, from the slots written so far.

    A gap that lasts until the newest record of all assets is open: its end is NULL.
    """
    rows = written.groupBy("id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("id").orderBy("slot"))
    newest = written.agg(F.max("last").alias("newest"))
    known = rows.withColumn("gap_end", following).join(F.broadcast(newest))
    long_enough = F.coalesce("gap_end", "newest") >= F.col("last") + F.make_interval(hours=F.lit(hours))
    return known.where(long_enough).select("id", F.col("last").alias("gap_start"), "gap_end")


def run_gap_stream(stream: DataFrame, root: str, checkpoint: str | None = None, hours: int = 3,
                   partitions: int | None = None) -> BatchLog:
    """Bring the table of slots up to date; ``feed_gaps(log.read())`` gives the gaps, also while the stream runs.

    ``partitions`` is the number of parts in which the state is kept; each batch opens and saves them all.
    """
    log = BatchLog(stream.sparkSession, f"{root}/slots", SLOT_SCHEMA, checkpoint or f"{root}/_checkpoint")
    log.start(slots(decode_messages(stream, dedupe=False), hours), "update", partitions=partitions).awaitTermination()
    return log
