"""Stream jobs over asset prices: weekly candles, and alerts on large moves.

Each micro-batch adds its priced records to a history, in a folder named by query and
batch, so that a batch delivered again replaces its own records. Readers count a
message once, whichever batches delivered it. Candles are aggregated from that
history. Alerts have their own table: a batch works out anew the alerts of the
assets it holds, because a late message changes what came just before its
successor. Neither result depends on arrival order or batch borders.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.messages import MESSAGE_KEY, decode_messages
from tessera.sources.tables import path_exists
from tessera.sources.versioned import VersionedTable
from tessera.streaming.changes import query_id

PRICE_SCHEMA = "topic STRING, partition INT, offset BIGINT, id STRING, msg_time TIMESTAMP, price DECIMAL(38,18)"
ALERT_SCHEMA = ("topic STRING, partition INT, offset BIGINT, id STRING, msg_time TIMESTAMP, "
                "previous_price DECIMAL(38,18), price DECIMAL(38,18), change_pct DOUBLE")
PRICE_ORDER = ["msg_time", *MESSAGE_KEY]


def weekly_candles(prices: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per asset and week from Monday."""
    order = F.struct(*PRICE_ORDER)
    return prices.groupBy("id", F.to_date(F.date_trunc("week", "msg_time")).alias("week")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("n_records"))


def price_moves(prices: DataFrame, percent: int = 5) -> DataFrame:
    """Records whose price differs from the asset's previous one by at least ``percent`` of it.

    The first record of an asset, and one after a price of 0 or less, are left out.
    """
    before = F.lag("price").over(Window.partitionBy("id").orderBy(*PRICE_ORDER))
    moved = prices.withColumn("previous_price", before).where("previous_price > 0")

    def far(price: F.Column, previous: F.Column) -> F.Column:
        hundred, up, down = (F.lit(Decimal(n)) for n in (100, 100 + percent, 100 - percent))
        return (price * hundred >= previous * up) | (price * hundred <= previous * down)

    # 32 digits leave room for exact products; only prices of 10^14 and more need all 38.
    short = [F.col(c).try_cast("decimal(32,18)") for c in ("price", "previous_price")]
    is_far = F.coalesce(far(*short), far(F.col("price"), F.col("previous_price")))
    change = (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double") * 100
    return moved.where(is_far).select(*MESSAGE_KEY, "id", "msg_time", "previous_price", "price", change.alias("change_pct"))


class PriceHistorySink:
    """foreachBatch target that keeps every priced record."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark, self.root, self.checkpoint = spark, root.rstrip("/"), checkpoint

    @cached_property
    def query(self) -> str:
        """Id of the query that writes, read once for all its batches."""
        return query_id(self.spark, self.checkpoint)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.keep(batch, f"query={self.query}/batch={batch_id:020d}")

    def keep(self, batch: DataFrame, name: str) -> DataFrame:
        folder = f"{self.root}/prices/{name}"
        (decode_messages(batch, dedupe=False).where("priceUsd IS NOT NULL")
         .select(*MESSAGE_KEY, "id", "msg_time", F.col("priceUsd").alias("price")).write.mode("overwrite").parquet(folder))
        return self.spark.read.schema(PRICE_SCHEMA).parquet(folder)

    def prices(self) -> DataFrame:
        """Every priced message once."""
        path = f"{self.root}/prices"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], PRICE_SCHEMA)
        return (self.spark.read.schema(PRICE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
                .dropDuplicates(MESSAGE_KEY))


class PriceAlertSink(PriceHistorySink):
    """Also keeps a table of alerts, corrected by every batch for the assets it holds."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str, percent: int = 5):
        super().__init__(spark, root, checkpoint)
        self.percent = percent
        self.table = VersionedTable(spark, f"{self.root}/alerts", ALERT_SCHEMA)
        self.table.create_if_absent()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(f"{self.query}-{batch_id}"):
            return
        touched = self.keep(batch, f"query={self.query}/batch={batch_id:020d}").select("id").distinct()
        latest = self.table.latest()
        kept = self.table.read(latest).join(touched, "id", "left_anti")
        found = price_moves(self.prices().join(touched, "id", "left_semi"), self.percent)
        self.table.commit(latest + 1, kept.unionByName(found), f"{self.query}-{batch_id}")

    def alerts(self) -> DataFrame:
        return self.table.read()


def run_price_stream(stream: DataFrame, sink: PriceHistorySink) -> None:
    """Feed the stream to ``sink`` until caught up; a stopped run resumes from its checkpoint."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", sink.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
