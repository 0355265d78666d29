"""Catalogue merging, stop files, tour plans, near repeats and monthly trip loads."""

import datetime as dt
import random

import pytest
from helpers import assert_same_rows, output_rows

from tessera.operators import incidents as incident_ops
from tessera.plans import incident_reports, product_feed, routes, trips
from tessera.sources.schemas import INCIDENT_SCHEMA, PRODUCT_PAGE_SCHEMA, TRIP_SCHEMA


def test_queries_equal_their_sql(spark, sf):
    assert_same_rows(incident_reports.incident_near_repeats(spark, sf), incident_reports.NEAR_REPEATS_SQL, sf)
    assert_same_rows(product_feed.product_catalog(spark, sf), product_feed.CATALOG_SQL, sf)


def test_near_repeats_by_hand(spark):
    def row(id, type, date, x, y):
        return {"id": id, "primary_type": type, "date": date, "x_coordinate": x, "y_coordinate": y}
    rows = [row(1, "THEFT", "01/01/2020 12:00:00 AM", 0, 0),
            row(2, "THEFT", "01/29/2020 12:00:00 AM", 1320, 0),      # both limits met exactly
            row(3, "THEFT", "01/29/2020 12:00:01 AM", -1, 0),        # a second too late for 1, too far from 2
            row(4, "theft", "01/02/2020 12:00:00 AM", 0, 0),         # another type
            row(5, "THEFT", "01/01/2020 12:00:00 AM", 0, 0),         # the same time as 1
            row(5, "THEFT", "01/01/2020 12:00:00 AM", 0, 0),
            row(6, "THEFT", "no date", 0, 0), row(7, "THEFT", "01/02/2020 12:00:00 AM", None, 0)]
    found = incident_ops.near_repeats(spark.createDataFrame(rows, INCIDENT_SCHEMA))
    assert {r.id: r.earlier_incidents for r in found.collect()} == {1: 0, 2: 2, 3: 0, 4: 0, 5: 0}


def test_near_repeats_equal_comparing_all_rows(spark):
    rng = random.Random(5)
    start, feet, days = dt.datetime(2020, 1, 1), 100, 2
    rows = [(rng.randrange(150), rng.choice(["THEFT", "ARSON", None]), rng.randrange(-250, 250), rng.randrange(-250, 250), start + dt.timedelta(hours=rng.randrange(200)))
            for _ in range(300)]
    table = spark.createDataFrame([{"id": id, "primary_type": type, "x_coordinate": x, "y_coordinate": y, "date": at.strftime("%m/%d/%Y %I:%M:%S %p")}
                                   for id, type, x, y, at in rows + rows[:20]], INCIDENT_SCHEMA)
    want = {row[0]: set() for row in rows}
    for a, type, x, y, at in rows:
        want[a] |= {b for b, other, ox, oy, before in rows if b != a and type and type == other and (x - ox) ** 2 + (y - oy) ** 2 <= feet ** 2
                    and dt.timedelta() < at - before <= dt.timedelta(days=days)}
    found = incident_ops.near_repeats(table, feet, days)
    assert {r.id: r.earlier_incidents for r in found.collect()} == {id: len(others) for id, others in want.items()}
    assert max(map(len, want.values())) > 3


def test_near_repeats_send_few_copies_of_an_incident(spark):
    rows = [{"id": i, "primary_type": "THEFT", "date": "01/01/2020 12:00:00 AM", "x_coordinate": 5000 * i, "y_coordinate": 0} for i in range(100)]
    found = incident_ops.near_repeats(spark.createDataFrame(rows, INCIDENT_SCHEMA))
    assert len(found.collect()) == 100
    assert 0 < output_rows(found, "Generate") <= 9 * 100


def _page(page_id, day, *products):
    items = [(name, barcode, price, True, None) for barcode, name, price in products]
    return page_id, dt.datetime(2024, 1, day), "url", [("bundle", None, None, items)]


def test_catalog_does_not_depend_on_the_order_of_merging(spark, tmp_path):
    pages = [_page(1, 1, ("a", "old", 1.0), ("b", "only", 2.0)), _page(2, 3, ("a", "first", 3.0), ("a", "new", None)),
             _page(3, 2, ("a", "middle", 4.0), (None, "no barcode", 5.0))]
    frames = [spark.createDataFrame([p], PRODUCT_PAGE_SCHEMA) for p in pages]
    for name, order in {"up": [0, 1, 2], "again": [1, 2, 0, 1]}.items():
        for k in order:
            catalog = product_feed.update_catalog(spark, frames[k], str(tmp_path / name))
        rows = {r.barcode: (r.name, r.price, r.page_id, r.first_seen.day, r.last_seen.day) for r in catalog.collect()}
        assert rows == {"a": ("new", None, 2, 1, 3), "b": ("only", 2.0, 1, 1, 1)}


def test_broken_stop_files_are_set_aside(spark, tmp_path):
    files = {1: "2\n a;0;0\n a;3;4\nignored\n", 2: "x\na;0;0\n", 3: "3\na;0;0", 4: "1\na;b;0;0\n", 5: "1\na;0;1.5\n", 6: "0\n"}
    for route, text in files.items():
        (tmp_path / "in" / f"route_id={route}").mkdir(parents=True)
        (tmp_path / "in" / f"route_id={route}" / "stops.txt").write_text(text)
    points = routes.load_stop_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r) for r in points.collect()] == [(1, " a", 2, 3, 4)]
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert {r.route_id: r.reason for r in rejects.collect()} == {2: "count", 3: "lines", 4: "fields", 5: "coordinates"}


def test_a_task_reads_many_stop_files(spark, tmp_path, monkeypatch):
    for route in range(400):
        (tmp_path / "in" / f"route_id={route}").mkdir(parents=True)
        (tmp_path / "in" / f"route_id={route}" / "stops.txt").write_text("1\na;0;0\n")
    stage, parts = routes.stage, []
    monkeypatch.setattr(routes, "stage", lambda df, name: parts.append(df.rdd.getNumPartitions()) or stage(df, name))
    usual = spark.conf.get("spark.sql.files.openCostInBytes")
    assert routes.load_stop_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 400
    assert parts[0] <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == usual


def test_shorter_tour_or_listed_order(spark):
    square = [("a", 0, 0), ("b", 3, 4), ("c", 3, 0), ("d", 0, 4)]
    points = spark.createDataFrame([(r, k + 1, s, x, y) for r in (1, 2) for k, (s, x, y) in enumerate(square)],
                                   "route_id BIGINT, line_no INT, stop STRING, x INT, y INT")
    found = spark.createDataFrame([(1, list("acbd")), (2, list("badc"))], "route_id BIGINT, tour ARRAY<STRING>")
    plans = {r.route_id: r for r in routes.shorter_tours(points, found).collect()}
    assert (plans[1].tour, plans[1].tour_length, plans[1].saving) == (list("acbd"), 14.0, 4.0)
    assert (plans[2].tour, plans[2].tour_length, plans[2].saving) == (list("abcd"), 18.0, 0.0)
    unknown = spark.createDataFrame([(1, list("acbz"))], found.schema)
    with pytest.raises(Exception, match="unknown stop"):
        routes.shorter_tours(points, unknown).collect()


def test_months_are_cast_and_replaced_alone(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    trip = (1, noon, noon, 2, 1.5, 10, 20, 1, 5.0, 1.0, 6.0)
    january = spark.createDataFrame([trip, trip], TRIP_SCHEMA)
    february = january.limit(1).withColumn("passenger_count", january.passenger_count.cast("double"))
    odd = february.withColumn("passenger_count", february.passenger_count + 0.5)
    files = {}
    for name, rows in {"jan": january, "feb": february.select(*reversed(february.columns)), "half": odd,
                       "short": january.drop("tip_amount")}.items():
        files[name] = str(tmp_path / name)
        rows.write.parquet(files[name])
    table = str(tmp_path / "table")
    trips.load_months(spark, {"2024-01": files["jan"], "2024-02": files["feb"]}, table)
    loaded = trips.load_months(spark, {"2024-02": files["feb"]}, table)
    assert sorted(tuple(r) for r in loaded.collect()) == [("2024-01", *trip)] * 2 + [("2024-02", *trip)]
    with pytest.raises(ValueError, match="tip_amount"):
        trips.load_months(spark, {"2024-03": files["jan"], "2024-04": files["short"]}, table)
    with pytest.raises(Exception, match="does not fit"):
        trips.load_months(spark, {"2024-05": files["half"]}, str(tmp_path / "other"))
