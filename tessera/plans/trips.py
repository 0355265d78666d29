"""Trip ingest jobs: preview, publish as an external table, append to a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import preview, project, require_columns
from tessera.session import run_dir, stage, use_utc
from tessera.sources.files import read_any, write_parquet
from tessera.sources.jdbc import append_jdbc
from tessera.sources.schemas import TRIP_SCHEMA, table_path
from tessera.sources.tables import register_external

PREVIEW_ROWS = 100
ROUNDS_A_STAGE = 10


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip files chosen by extension (.parquet or headered .csv); others are an error."""
    return read_any(spark, path, schema=TRIP_SCHEMA if path.lower().endswith(".csv") else None)


def publish_trips(spark: SparkSession, source: str, folder: str, table: str) -> DataFrame:
    """Replace a Parquet folder with the trips and register ``table`` over it in place."""
    write_parquet(read_trips(spark, source), folder)
    register_external(spark, table, folder, fmt="parquet")
    return spark.table(table)


def ingest_trips(spark: SparkSession, source: str, url: str, table: str,
                 batch_size: int = 1000, num_partitions: int = 8,
                 properties: dict[str, str] | None = None) -> None:
    """Append trip files to a database table in batches, from the executors in parallel.

    The extension is checked before anything is written; the table is created
    from the data's schema when absent, and a rerun appends again.
    """
    trips = read_trips(spark, source)
    append_jdbc(trips, url, table, batch_size=batch_size, num_partitions=num_partitions,
                properties=properties)


def zone_daily_summary(trips: DataFrame) -> DataFrame:
    """Per pickup zone and UTC pickup day: trips, passengers, miles and money, plus odd rows.

    Refunds (negative fares) and trips whose dropoff precedes the pickup are
    counted separately and still included in the sums; a missing passenger
    count adds nothing. One partial/final aggregate, so a busy zone is
    combined in every partition before the shuffle.
    """
    return (trips.groupBy("pickup_zone", F.to_date("pickup_at").alias("pickup_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
                 F.sum("trip_distance").alias("miles"),
                 F.sum("fare_amount").alias("fares"),
                 F.sum("tip_amount").alias("tips"),
                 F.sum("total_amount").alias("totals"),
                 F.count_if(F.col("fare_amount") < 0).alias("refunds"),
                 F.count_if(F.col("dropoff_at") < F.col("pickup_at")).alias("reversed_times")))


def load_months(spark: SparkSession, files: dict[str, str], folder: str) -> DataFrame:
    """Load monthly trip files into a table with one folder per month; returns the table.

    ``files`` maps each month (yyyy-MM) to its Parquet file. Columns are found by name
    and cast to the declared types; others are dropped. A missing column is an
    error, found before anything is written, and so is a value that does not fit its
    type. Only the given months are replaced, and only after all of them could be read and cast.
    """
    types = dict(field.split(" ") for field in TRIP_SCHEMA.split(", "))
    months = {month: project(require_columns(spark.read.parquet(path), list(types)), list(types), casts=types, strict=True)
              for month, path in files.items()}
    staged = {month: stage(trips, "trip-month") for month, trips in months.items()}
    for month, trips in staged.items():
        write_parquet(trips, f"{folder}/month={month}")
    return (spark.read.schema(f"{TRIP_SCHEMA}, month STRING").option("basePath", folder).parquet(folder)
            .select("month", *types))


def most_under_way(trips: DataFrame, hours: int = 1) -> DataFrame:
    """Per pickup zone and UTC day, the most trips under way at once and when this was first so.

    A trip counts from ``pickup_at`` until just before ``dropoff_at``; one that doesn't end later than it
    starts never does. Every trip adds one at its start and takes one away at its end. The changes are
    summed up in two steps: over whole stretches of ``hours``, of which a zone has few, and then inside
    each stretch, so that a busy zone is spread over as many tasks as it has stretches.
    """
    trips = trips.where("dropoff_at > pickup_at")
    change = F.explode(F.array(F.struct(F.col("pickup_at").alias("at"), F.lit(1).alias("n")), F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("n"))))
    width = hours * 3600
    part = F.floor(F.unix_seconds("at") / width)
    changes = trips.select("pickup_zone", change.alias("c")).groupBy("pickup_zone", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n"))
    # Midnights are moments of their own, at which a day takes over what is still under way.
    first, last = F.date_add(F.to_date("pickup_at"), 1), F.to_date(F.col("dropoff_at") - F.expr("INTERVAL 1 MICROSECOND"))
    days = F.when(first <= last, F.sequence(first, last))
    midnights = trips.select("pickup_zone", F.explode(days).alias("day")).distinct().select(
        "pickup_zone", F.col("day").cast("timestamp").alias("at"), F.lit(0).cast("long").alias("n"))
    moments = changes.union(midnights).groupBy("pickup_zone", "at").agg(F.sum("n").alias("n")).withColumn("part", part)
    whole = Window.partitionBy("pickup_zone").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("pickup_zone", "part").agg(F.sum("n").alias("n")).select(
        "pickup_zone", "part", F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("before"))
    inside = Window.partitionBy("pickup_zone", "part").orderBy("at")
    running = moments.withColumn("inside", F.sum("n").over(inside)).join(before, ["pickup_zone", "part"])
    return running.select("pickup_zone", F.to_date("at").alias("day"), "at", (F.col("inside") + F.col("before")).alias("n")).where("n > 0").groupBy(
        "pickup_zone", "day").agg(F.max("n").alias("most_trips"), F.max_by("at", F.struct("n", -F.unix_micros("at"))).alias("peak_at"))


def zone_ranks(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, max_rounds: int = 500) -> DataFrame:
    """``departures``, ``arrivals`` and weighted PageRank of every zone, over the trips between zones.

    A zone passes its rank on in proportion to its trips; zones without departures pass theirs to all.
    What all zones get in equal parts only scales the ranks, so it is left to a final division by their sum.
    Trips are counted per pair of zones once, and each round touches that small table alone. Every tenth round
    is written to the shared folder, which keeps plans short, and there the ranks are tested for change.
    """
    flows = stage(trips.groupBy(F.col("pickup_zone").alias("source"), F.col("dropoff_zone").alias("zone")).agg(F.count("*").alias("trips")), "zone-flows")
    departures = flows.groupBy(F.col("source").alias("zone")).agg(F.sum("trips").alias("departures"))
    arrivals = flows.groupBy("zone").agg(F.sum("trips").alias("arrivals"))
    zones = stage(departures.join(arrivals, "zone", "full").select("zone", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("departures", "arrivals")]), "zones")
    shares = stage(flows.join(departures.withColumnRenamed("zone", "source"), "source").select(
        "source", "zone", (F.col("trips") / F.col("departures")).alias("share")), "zone-shares")
    ranks = zones.select("zone", F.lit(1.0).alias("rank"))
    for _ in range(max_rounds // ROUNDS_A_STAGE):
        before = ranks
        for _ in range(ROUNDS_A_STAGE):
            flow = shares.join(ranks.withColumnRenamed("zone", "source"), "source").groupBy("zone").agg(F.sum(F.col("rank") * F.col("share")).alias("flow"))
            ranks = zones.join(flow, "zone", "left").select("zone", (1 + damping * F.coalesce("flow", F.lit(0.0))).alias("rank"))
        ranks = stage(ranks, "zone-ranks")
        change = F.abs(F.col("rank") - F.col("old"))
        if ranks.join(before.withColumnRenamed("rank", "old"), "zone").where(change > tolerance * F.col("old")).isEmpty():
            break
    total = ranks.agg(F.sum("rank")).first()[0]
    return zones.join(ranks, "zone").withColumn("rank", F.col("rank") / total)


def load_fare_sketches(trips: DataFrame, folder: str, k: int = 400) -> None:
    """Store one quantile sketch of the fares per pickup day and zone, replacing the days given.

    NaN fares don't count. The sketch has an error of about 2.65 / k to the power 0.9 of all ranks, merged or not.
    """
    sketches = trips.where("NOT isnan(fare_amount) AND fare_amount IS NOT NULL").groupBy(F.to_date("pickup_at").alias("day"), "pickup_zone").agg(
        F.count("*").alias("n_fares"), F.kll_sketch_agg_double("fare_amount", F.lit(k)).alias("sketch"))
    (stage(sketches, "fare-sketches").repartition("day").write.mode("overwrite").partitionBy("day")
     .option("partitionOverwriteMode", "dynamic").parquet(folder))


def weekly_fares(spark: SparkSession, folder: str, shares: tuple[float, ...] = (0.1, 0.5, 0.9), k: int = 400) -> DataFrame:
    """Fare quantiles per week, from Monday, for every zone and for all together (NULL), from stored sketches."""
    days = spark.read.schema("pickup_zone INT, n_fares LONG, sketch BINARY, day DATE").parquet(folder)
    weeks = days.withColumn("week", F.to_date(F.date_trunc("week", "day")))
    merged = [F.sum("n_fares").alias("n_fares"), F.kll_merge_agg_double("sketch", F.lit(k)).alias("sketch")]
    zones = stage(weeks.groupBy("week", "pickup_zone").agg(*merged), "weekly-fares")
    everywhere = zones.groupBy("week").agg(*merged).select("week", F.lit(None).cast("int").alias("pickup_zone"), "n_fares", "sketch")
    return zones.union(everywhere).select("week", "pickup_zone", "n_fares", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in shares])


def trips_under_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most trips under way at once per pickup zone and day."""
    use_utc(spark)
    return most_under_way(read_trips(spark, table_path(sf_dir, "taxi_trips")))


def trip_zone_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zones ranked by the traffic that reaches them from busy zones."""
    return zone_ranks(read_trips(spark, table_path(sf_dir, "taxi_trips")))


def trip_fare_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly fare quantiles from stored daily sketches."""
    use_utc(spark)
    folder = run_dir(spark, "fare-sketches")
    load_fare_sketches(read_trips(spark, table_path(sf_dir, "taxi_trips")), folder)
    return weekly_fares(spark, folder)


def trip_zone_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips, passengers, miles and money per pickup zone and day."""
    use_utc(spark)
    return zone_daily_summary(read_trips(spark, table_path(sf_dir, "taxi_trips")))


def trip_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first hundred trip rows."""
    return preview(read_trips(spark, table_path(sf_dir, "taxi_trips")), PREVIEW_ROWS)


def trip_register_external(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips published as Parquet and scanned through an external table."""
    return publish_trips(spark, table_path(sf_dir, "taxi_trips"), run_dir(spark, "trips"), "trips_external")


TRIPS_SQL = """
SELECT vendor_id, timezone('UTC', pickup_at) AS pickup_at, timezone('UTC', dropoff_at) AS dropoff_at,
       passenger_count, trip_distance, pickup_zone, dropoff_zone, payment_type, fare_amount,
       tip_amount, total_amount
FROM taxi_trips
"""

ZONE_DAILY_SUMMARY_SQL = """
SELECT pickup_zone, CAST(timezone('UTC', pickup_at) AS DATE) AS pickup_day, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       sum(trip_distance) AS miles, sum(fare_amount) AS fares, sum(tip_amount) AS tips,
       sum(total_amount) AS totals,
       count(*) FILTER (WHERE fare_amount < 0) AS refunds,
       count(*) FILTER (WHERE dropoff_at < pickup_at) AS reversed_times
FROM taxi_trips GROUP BY 1, 2
"""

UNDER_WAY_SQL = """
WITH t AS (SELECT pickup_zone, timezone('UTC', pickup_at) AS a, timezone('UTC', dropoff_at) AS b
           FROM taxi_trips WHERE dropoff_at > pickup_at),
     moments AS (SELECT DISTINCT pickup_zone, a AS moment FROM t
                 UNION SELECT DISTINCT pickup_zone, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) FROM t),
     counted AS (SELECT m.pickup_zone, m.moment, count(*) AS n FROM moments m JOIN t
                 ON t.pickup_zone = m.pickup_zone AND t.a <= m.moment AND m.moment < t.b GROUP BY ALL)
SELECT pickup_zone, CAST(moment AS DATE) AS day, n AS most_trips, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY pickup_zone, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
