"""Funnels over user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import use_utc
from tessera.sources.schemas import table_path

STEPS = ("view", "click", "signup", "purchase")


def event_funnel(events: DataFrame, steps: tuple[str, ...] = STEPS, hours: int = 24) -> DataFrame:
    """Users per day of the first step who got to each step within ``hours``: ``day``, ``step``, ``event_type``, ``users``.

    The steps must follow each other in time, strictly, with any other events between. A user counts once
    per day and step. Events go to the span of time they lie in and to the one before, so that every first step
    finds its successors in its own span and a busy user is spread over as many tasks as there are spans.
    """
    used = events.where(F.col("event_type").isin(*steps)).select("user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "event_type").where(
        "user_id IS NOT NULL AND at IS NOT NULL").distinct()
    width = hours * 3_600_000_000
    span = F.floor(F.col("at") / width)
    spans = F.when(F.col("event_type") == steps[0], F.array(span)).otherwise(F.array(span, span - 1))
    rows = used.withColumn("span", F.explode(spans))
    # Going back in time, each event learns the soonest way through the steps after its own.
    later = Window.partitionBy("user_id", "span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    way = None
    for step in reversed(steps[1:]):
        times = F.array("at") if way is None else F.concat(F.array("at"), F.coalesce(way, F.array().cast("array<long>")))
        rows = rows.withColumn("times", F.when(F.col("event_type") == step, F.struct("at", times.alias("times"))))
        rows = rows.withColumn("way", F.min("times").over(later).getField("times"))
        way = F.col("way")
    reached = 1 + F.size(F.filter(F.coalesce("way", F.array().cast("array<long>")), lambda t: t <= F.col("at") + width))
    views = rows.where(F.col("event_type") == steps[0]).groupBy("user_id", F.to_date(F.timestamp_micros("at")).alias("day")).agg(
        F.max(reached).alias("reached"))
    counts = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(s).alias("event_type"), F.col(f"n{k}").alias("users")) for k, s in enumerate(steps, 1)])
    return views.groupBy("day").agg(*[F.count_if(F.col("reached") >= k).alias(f"n{k}") for k in range(1, len(steps) + 1)]).select(
        "day", F.inline(counts))


def event_funnels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users who go on from a view to a click, a signup and a purchase within 24 hours, per day."""
    use_utc(spark)
    return event_funnel(spark.read.parquet(table_path(sf_dir, "events")))


EVENT_FUNNELS_SQL = """
WITH e AS (SELECT DISTINCT ts, user_id, event_type FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
     v AS (SELECT user_id, ts AS t1 FROM e WHERE event_type = 'view'),
     c AS (SELECT v.*, min(e.ts) AS t2 FROM v LEFT JOIN e ON e.user_id = v.user_id AND e.event_type = 'click'
           AND e.ts > t1 AND e.ts <= t1 + INTERVAL 24 HOUR GROUP BY ALL),
     s AS (SELECT c.*, min(e.ts) AS t3 FROM c LEFT JOIN e ON e.user_id = c.user_id AND e.event_type = 'signup'
           AND e.ts > t2 AND e.ts <= t1 + INTERVAL 24 HOUR GROUP BY ALL),
     p AS (SELECT s.*, min(e.ts) AS t4 FROM s LEFT JOIN e ON e.user_id = s.user_id AND e.event_type = 'purchase'
           AND e.ts > t3 AND e.ts <= t1 + INTERVAL 24 HOUR GROUP BY ALL)
SELECT CAST(t1 AS DATE) AS day, step, event_type, count(DISTINCT CASE step WHEN 1 THEN user_id
       WHEN 2 THEN CASE WHEN t2 IS NOT NULL THEN user_id END WHEN 3 THEN CASE WHEN t3 IS NOT NULL THEN user_id END
       ELSE CASE WHEN t4 IS NOT NULL THEN user_id END END) AS users
FROM p, (VALUES (1, 'view'), (2, 'click'), (3, 'signup'), (4, 'purchase')) AS k(step, event_type) GROUP BY 1, 2, 3
"""
