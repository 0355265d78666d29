"""Density clusters against a plain search over all pairs of places."""

import random
from collections import defaultdict

import pytest

from tessera.operators.graphs import components
from tessera.operators.hot_spots import hot_spots
from tessera.plans.incident_reports import incident_clusters

SCHEMA = "id LONG, primary_type STRING, x_coordinate INT, y_coordinate INT"


def plain_clusters(rows, feet, least):
    ids = defaultdict(set)
    for i, *place in rows:
        if None not in (i, *place):
            ids[tuple(place)].add(i)
    by_type = defaultdict(list)
    for place in ids:
        by_type[place[0]].append(place)
    apart = lambda a, b: (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2
    near = {a: [b for b in by_type[a[0]] if apart(a, b) <= feet ** 2] for a in ids}
    cores = {a for a in ids if len(set().union(*(ids[b] for b in near[a]))) >= least}
    cluster = {}
    for start in sorted(cores):
        todo = [start] if start not in cluster else []
        while todo:
            if (a := todo.pop()) not in cluster:
                cluster[a] = start
                todo += [b for b in near[a] if b in cores]
    for a in ids.keys() - cores:
        if around := [(apart(a, b), b) for b in near[a] if b in cores]:
            cluster[a] = cluster[min(around)[1]]
    return {(*a, len(ids[a]), a in cores, *cluster.get(a, (None,) * 3)[1:]) for a in ids}


@pytest.mark.parametrize("feet, least, width", [(660, 3, 9000), (10, 4, 90), (7, 2, 120), (1, 3, 12), (0, 2, 6)])
def test_clusters_match_comparing_all_places(spark, feet, least, width):
    draw = random.Random(feet)
    rows = [(draw.randrange(350), draw.choice("AAB"), draw.randint(-width, width), draw.randint(0, width)) for _ in range(500)]
    # A crowded spot, one id at many places, repeats and missing values.
    rows += [(1000 + k, "A", k % 5, k % 3) for k in range(60)] + [(7, "B", k, k) for k in range(0, width, feet + 1)][:40]
    rows += rows[:50] + [(1, None, 1, 1), (1, "A", None, 1), (1, "A", 1, None)]
    got = [tuple(r) for r in hot_spots(spark.createDataFrame(rows, SCHEMA), feet, least).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_clusters(rows, feet, least)


def test_clusters_of_the_incident_table(spark, sf):
    rows = spark.read.parquet(f"{sf}/incidents.parquet").select("id", "primary_type", "x_coordinate", "y_coordinate").collect()
    assert {tuple(r) for r in incident_clusters(spark, sf).collect()} == plain_clusters(rows, 660, 3)


def test_places_are_not_copied_to_every_executor(spark):
    # Small on disk, so Spark would take every table here for one to broadcast.
    rows = [(k, "A", 500 * k, 0) for k in range(40)]
    plan = hot_spots(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_no_incidents_and_no_edges(spark):
    assert hot_spots(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert components(spark.createDataFrame([("a", "a")], "a STRING, b STRING")).isEmpty()
