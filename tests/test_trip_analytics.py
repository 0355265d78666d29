"""Trips under way, zone ranks and fare sketches against plain versions."""

import datetime as dt
from collections import Counter

import pytest
from helpers import assert_same_rows, duck_rows

from tessera.plans import trips
from tessera.sources.schemas import TRIP_SCHEMA

DAY = dt.datetime(2023, 5, 1)


def _trips(spark, rows):
    """Trips from (pickup hours, dropoff hours, pickup zone, dropoff zone, fare)."""
    return spark.createDataFrame([(1, DAY + dt.timedelta(hours=a), DAY + dt.timedelta(hours=b), 1, 1.0, z, y, 1, fare, 0.0, fare)
                                  for a, b, z, y, fare in rows], TRIP_SCHEMA)


def test_trips_under_way_match_sql(spark, sf):
    assert_same_rows(trips.trips_under_way(spark, sf), trips.UNDER_WAY_SQL, sf)


def test_trips_past_midnight_and_without_length(spark):
    found = trips.most_under_way(_trips(spark, [(22, 26, 1, 2, 1.0), (23, 24, 1, 2, 1.0), (24, 50, 1, 2, 1.0), (25, 25, 1, 2, 1.0), (30, 29, 3, 2, 1.0)]))
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    assert sorted((r.pickup_zone, r.day.day, r.most_trips, r.peak_at) for r in found.collect()) == [
        (1, 1, 2, at(23)), (1, 2, 2, at(24)), (1, 3, 1, at(48))]


def test_zone_ranks_match_power_iteration(spark, sf):
    rows = duck_rows("SELECT pickup_zone, dropoff_zone FROM taxi_trips", sf) + []
    flows, zones = Counter(rows), {z for row in rows for z in row}
    out = Counter(a for a, _ in rows)
    ranks = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(200):
        idle = sum(ranks[z] for z in zones if not out[z])
        new = dict.fromkeys(zones, (0.15 + 0.85 * idle) / len(zones))
        for (a, b), n in flows.items():
            new[b] += 0.85 * ranks[a] * n / out[a]
        ranks = new
    got = trips.trip_zone_rank(spark, sf).collect()
    assert {r.zone for r in got} == zones and sum(r.rank for r in got) == pytest.approx(1)
    assert all(r.rank == pytest.approx(ranks[r.zone], rel=1e-8) and r.departures == out[r.zone] for r in got)


def test_weekly_fares_come_from_sketches_within_the_error(spark, sf, tmp_path):
    days = spark.read.parquet(f"{sf}/taxi_trips.parquet")
    folder = str(tmp_path / "sketches")
    trips.load_fare_sketches(days, folder)
    trips.load_fare_sketches(days.where("pickup_at < '2023-03-01'"), folder)  # again, replacing those days
    got = trips.weekly_fares(spark, folder).collect()
    fares = {}
    for week, zone, fare in duck_rows("SELECT CAST(date_trunc('week', timezone('UTC', pickup_at)) AS DATE), pickup_zone, fare_amount "
                                      "FROM taxi_trips WHERE NOT isnan(fare_amount)", sf):
        fares.setdefault((week, zone), []).append(fare)
        fares.setdefault((week, None), []).append(fare)
    assert {(r.week, r.pickup_zone): r.n_fares for r in got} == {key: len(x) for key, x in fares.items()}
    for r in got:
        mine = fares[r.week, r.pickup_zone]
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert value in mine and sum(x <= value for x in mine) >= (share - 0.02) * len(mine)
            assert sum(x < value for x in mine) <= (share + 0.02) * len(mine)


def test_a_bad_file_leaves_the_stored_month(spark, tmp_path):
    good, bad = _trips(spark, [(1, 2, 3, 4, 5.0)]), _trips(spark, [(1, 2, 3, 4, 5.0)] * 2).withColumn("vendor_id", trips.F.lit("x"))
    good.write.parquet(str(tmp_path / "good"))
    bad.write.parquet(str(tmp_path / "bad"))
    table = str(tmp_path / "table")
    assert trips.load_months(spark, {"2023-05": str(tmp_path / "good")}, table).count() == 1
    with pytest.raises(Exception):
        trips.load_months(spark, {"2023-05": str(tmp_path / "bad")}, table)
    assert spark.read.parquet(table).count() == 1
