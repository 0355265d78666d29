"""Route jobs over stop lists: loading stop files, points, tour lengths, and the shortest tour found per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import routes as ops
from tessera.session import many_small_files, stage
from tessera.sources.files import write_parquet
from tessera.sources.schemas import ROUTE_STOP_SCHEMA, table_path


def read_stops(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROUTE_STOP_SCHEMA).parquet(path)


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.route_points(read_stops(spark, table_path(sf_dir, "route_stops")))


def route_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One point per stop name and route, the later line winning."""
    return _points(spark, sf_dir)


def route_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed tour length per route in line order."""
    return ops.route_lengths(_points(spark, sf_dir))


def route_optimize(spark: SparkSession, sf_dir: str, target: float | None = None) -> DataFrame:
    """Best tour found per route by the seeded genetic search."""
    best = ops.best_routes(ops.optimize_routes(_points(spark, sf_dir), target=target))
    return best.select("route_id", "tour", "length")


def load_stop_files(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Points of all whole stop files under ``source/route_id=<id>/``.

    Broken files are listed with their reason under ``out_dir/rejects``.
    """
    with many_small_files(spark):
        files = stage(ops.read_stop_files(spark, source), "stop-files")
    write_parquet(files.where("reason IS NOT NULL").select("route_id", "file", "reason"), f"{out_dir}/rejects")
    stops = ops.file_stops(files).withColumn("route_id", F.col("route_id").cast("bigint"))
    return ops.route_points(stops)


def shorter_tours(points: DataFrame, found: DataFrame) -> DataFrame:
    """Per route, the found tour if it beats the listed order, else the listed order.

    ``found`` holds (route_id, tour). Its lengths are measured anew from the
    points; a stop that the route lacks is an error. A tour must be shorter by more
    than a billionth of the listed length, so that rounding never counts as a saving.
    """
    stops = found.select("route_id", F.posexplode("tour").alias("line_no", "stop"))
    measured = ops.route_lengths(ops.locate_stops(stops, points)).select(
        "route_id", F.col("length").alias("_found_length"))
    listed = points.groupBy("route_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "stop")))["stop"].alias("_listed"))
    rows = (ops.route_lengths(points).withColumnRenamed("length", "listed_length")
            .join(listed, "route_id").join(found.select("route_id", "tour"), "route_id").join(measured, "route_id"))
    better = F.col("listed_length") - F.col("_found_length") > F.col("listed_length") * 1e-9
    return (rows.withColumn("tour_length", F.when(better, F.col("_found_length")).otherwise(F.col("listed_length")))
            .select("route_id", "n_stops", "listed_length", F.when(better, F.col("tour")).otherwise(F.col("_listed")).alias("tour"),
                    "tour_length", (F.col("listed_length") - F.col("tour_length")).alias("saving")))


def route_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommended tour per route and what it saves against the listed order."""
    points = stage(_points(spark, sf_dir), "route-points")
    return shorter_tours(points, stage(ops.best_routes(ops.optimize_routes(points)), "route-tours"))


# --- the same results as DuckDB SQL, over a view named ``route_stops`` -----------------------------

ROUTE_POINTS_SQL = """
SELECT route_id, stop, line_no, x, y FROM route_stops
QUALIFY row_number() OVER (PARTITION BY route_id, stop ORDER BY line_no DESC) = 1
"""

ROUTE_LENGTHS_SQL = f"""
WITH p AS ({ROUTE_POINTS_SQL}),
l AS (SELECT route_id, x, y,
             coalesce(lead(x) OVER w, first_value(x) OVER w) AS nx,
             coalesce(lead(y) OVER w, first_value(y) OVER w) AS ny
      FROM p WINDOW w AS (PARTITION BY route_id ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT route_id, count(*) AS n_stops, sum(sqrt((nx - x) * (nx - x) + (ny - y) * (ny - y))) AS length
FROM l GROUP BY route_id
"""
