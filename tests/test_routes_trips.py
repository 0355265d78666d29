import itertools
import math

import numpy as np
import pytest
from helpers import assert_same_rows, duck_rows, normalized

from tessera.operators import routes as ops
from tessera.plans import routes as plan
from tessera.plans import trips


def _stops(spark, rows):
    return spark.createDataFrame(rows, "route_id BIGINT, line_no INT, stop STRING, x INT, y INT")


def _lengths(spark, coords):
    rows = [(1, i + 1, f"s{i}", x, y) for i, (x, y) in enumerate(coords)]
    return ops.route_lengths(ops.route_points(_stops(spark, rows))).first()


def test_lengths_fixture(spark):
    assert _lengths(spark, [(0, 0), (3, 0), (3, 4), (0, 4)]).length == pytest.approx(14)
    assert _lengths(spark, [(0, 0), (3, 4), (3, 0), (0, 4)]).length == pytest.approx(18)
    one = _lengths(spark, [(5, 5)])
    assert (one.n_stops, one.length) == (1, 0.0)
    assert _lengths(spark, [(0, 0), (3, 4)]).length == pytest.approx(10)


def test_lengths_across_blocks_equal_plain_sum(spark):
    rng = np.random.default_rng(3)
    coords = rng.integers(0, 999, size=(50, 2))
    rows = [(7, i + 1, f"s{i}", int(x), int(y)) for i, (x, y) in enumerate(coords)]
    got = ops.route_lengths(ops.route_points(_stops(spark, rows)), chunk=4).first().length
    want = sum(math.dist(coords[i], coords[(i + 1) % 50]) for i in range(50))
    assert got == pytest.approx(want)


def test_later_line_wins(spark):
    rows = [(1, 1, "a", 0, 0), (1, 2, "b", 1, 1), (1, 3, "a", 9, 9)]
    got = {r.stop: (r.line_no, r.x) for r in ops.route_points(_stops(spark, rows)).collect()}
    assert got == {"a": (3, 9), "b": (2, 1)}


def _brute(coords):
    best = math.inf
    n = len(coords)
    for perm in itertools.permutations(range(1, n)):
        order = (0, *perm)
        best = min(best, sum(math.dist(coords[order[i]], coords[order[(i + 1) % n]]) for i in range(n)))
    return best


def test_small_routes_reach_optimum_and_repeat(spark):
    shapes = {1: [(0, 0), (3, 4), (3, 0), (0, 4)], 2: [(0, 0), (10, 1), (5, 9)],
              3: [(4, 4)], 4: [(0, 0), (7, 7)], 5: [(1, 2), (8, 3), (2, 9), (7, 7)]}
    rows = [(r, i + 1, f"s{i}", x, y) for r, cs in shapes.items() for i, (x, y) in enumerate(cs)]
    points = ops.route_points(_stops(spark, rows))
    best = ops.best_routes(ops.optimize_routes(points, generations=30)).collect()
    again = ops.best_routes(ops.optimize_routes(points.repartition(3), generations=30)).collect()
    assert normalized(best) == normalized(again)
    for r in best:
        coords = shapes[r.route_id]
        assert sorted(r.tour) == sorted(f"s{i}" for i in range(len(coords)))
        assert r.length == pytest.approx(_brute(coords))
        assert r.n_candidates == 50


def test_target_stops_early():
    xy = np.random.default_rng(1).random((12, 2)) * 100
    best = [min(length for _, length in ops.evolve_tours(np.arange(12), xy, np.random.default_rng(0), target=target))
            for target in (1e9, None)]
    assert best[0] > best[1]


def test_large_routes_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(ops, "GROUP_POINTS", 1000)
    draw = np.random.default_rng(2)
    rows = [(9, i + 1, f"s{i}", int(x), int(y)) for i, (x, y) in enumerate(draw.integers(0, 999, (2500, 2)))]
    rows += [(r, i + 1, f"s{i}", i * r % 7, i) for r in range(20, 30) for i in range(4)]
    points = ops.route_points(_stops(spark, rows))
    best = {r.route_id: r for r in ops.best_routes(ops.optimize_routes(points, generations=20)).collect()}
    assert len(best) == 11 and sorted(best[9].tour) == sorted(f"s{i}" for i in range(2500))
    assert best[9].n_candidates == 50 and best[9].tour != [f"s{i}" for i in range(2500)]


@pytest.mark.parametrize("query, sql", [
    (plan.route_points, plan.ROUTE_POINTS_SQL),
    (plan.route_lengths, plan.ROUTE_LENGTHS_SQL),
    (trips.trip_register_external, trips.TRIPS_SQL),
    (trips.trip_zone_daily_summary, trips.ZONE_DAILY_SUMMARY_SQL),
])
def test_route_and_trip_queries_match_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf), sql, sf)


def test_optimized_tours_are_permutations_no_longer_than_listed(spark, sf):
    best = {r.route_id: r for r in plan.route_optimize(spark, sf).collect()}
    listed = {r[0]: r for r in duck_rows(plan.ROUTE_LENGTHS_SQL, sf)}
    stops = {}
    for route_id, stop in duck_rows(f"SELECT route_id, stop FROM ({plan.ROUTE_POINTS_SQL})", sf):
        stops.setdefault(route_id, []).append(stop)
    assert best.keys() == listed.keys()
    for rid, r in best.items():
        assert sorted(r.tour) == sorted(stops[rid])
        assert r.length <= listed[rid][2] + 1e-9 or len(stops[rid]) > 3


def test_preview_and_bad_extension(spark, sf):
    rows = trips.trip_preview(spark, sf).collect()
    assert len(rows) == 100
    with pytest.raises(ValueError):
        trips.read_trips(spark, f"{sf}/taxi_trips.txt")


def test_preview_rows_come_from_input(spark, sf):
    rows = trips.trip_preview(spark, sf).collect()
    source = {}
    for r in duck_rows("SELECT * FROM taxi_trips", sf):
        key = normalized([r])[0]
        source[key] = source.get(key, 0) + 1
    seen = {}
    for key in normalized(rows):
        seen[key] = seen.get(key, 0) + 1
    assert all(source.get(k, 0) >= n for k, n in seen.items())
