"""Route analytics over many independent groups of stops.

``route_points`` keeps one point per stop name; ``route_lengths`` measures
each route's closed tour in line order; ``optimize_routes`` runs a seeded
genetic search for a short tour in every route, evolving same-size routes of
a partition together, and ``best_routes`` reports the best candidate per route.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import compute_partitions, ship_package

CANDIDATE_SCHEMA = "route_id BIGINT, candidate INT, tour ARRAY<STRING>, length DOUBLE"
# Numbers held per search batch (distance matrices and populations), about 128 MB of float64.
BATCH_ELEMENTS = 1 << 24
# Points of whole routes that a task gathers before it searches them.
GROUP_POINTS = 50_000


def route_points(stops: DataFrame) -> DataFrame:
    """One point per (route_id, stop): the coordinates of the stop's last line.

    A ``max_by`` aggregate, combined map-side, so repeated names never meet in one task.
    """
    latest = F.max_by(F.struct("line_no", "x", "y"), "line_no")
    return (stops.groupBy("route_id", "stop").agg(latest.alias("_p"))
            .select("route_id", "stop", "_p.line_no", "_p.x", "_p.y"))


def read_stop_files(spark, path: str) -> DataFrame:
    """One row per stop file: its columns from partition folders, ``file``, ``stops`` and ``reason``.

    A file holds a count line, then that many ``name;x;y`` lines with integer
    coordinates; later lines are ignored. ``reason`` says why a broken file
    cannot be used (count, lines, fields or coordinates) and is NULL for whole
    files. Files are read whole, in parallel across files.
    """
    integer = r"^[+-]?[0-9]+\z"
    files = spark.read.text(path, wholetext=True)
    keys = [c for c in files.columns if c != "value"]
    lines = files.select(*keys, F.input_file_name().alias("file"), F.split("value", "\n").alias("_lines"))
    first = F.get("_lines", 0)
    counted = lines.withColumn("_n", F.when(first.rlike(integer), first.try_cast("int")))
    body = F.slice("_lines", 2, F.greatest(F.col("_n"), F.lit(0)))
    fields = counted.withColumn("_fields", F.transform(body, lambda line: F.split(line, ";")))

    def number(text: F.Column) -> F.Column:
        return F.when(text.rlike(integer), text.try_cast("int"))

    stops = F.transform("_fields", lambda p, i: F.struct(
        (i + 1).cast("int").alias("line_no"), F.get(p, 0).alias("stop"),
        number(F.get(p, 1)).alias("x"), number(F.get(p, 2)).alias("y")))
    reason = (F.when(F.col("_n").isNull() | (F.col("_n") < 0), "count")
              .when(F.size("_fields") < F.col("_n"), "lines")
              .when(F.exists("_fields", lambda p: F.size(p) != 3), "fields")
              .when(F.exists("stops", lambda s: s["x"].isNull() | s["y"].isNull()), "coordinates"))
    return fields.withColumn("stops", stops).withColumn("reason", reason).select(*keys, "file", "stops", "reason")


def file_stops(files: DataFrame) -> DataFrame:
    """One row per line of every whole stop file: line_no, stop, x and y beside the file's columns."""
    return files.where("reason IS NULL").select("*", F.inline("stops")).drop("stops", "reason")


def locate_stops(tours: DataFrame, points: DataFrame, group: str = "route_id") -> DataFrame:
    """Adds x and y to each (group, stop) of ``tours``; a stop without a point is an error."""
    located = tours.join(points.select(group, "stop", F.col("x").alias("_x"), F.col("y").alias("_y")),
                         [group, "stop"], "left")
    missing = F.raise_error(F.concat(F.lit("unknown stop: "), F.col("stop")))
    return (located.withColumn("x", F.when(F.col("_x").isNotNull(), F.col("_x")).otherwise(missing))
            .withColumn("y", F.col("_y")).drop("_x", "_y"))


def _leg(x1, y1, x2, y2):
    return F.sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)


def route_lengths(points: DataFrame, chunk: int = 4096) -> DataFrame:
    """(route_id, n_stops, length): the closed tour through the points in line order.

    Legs inside each block of ``chunk`` line numbers come from a window
    partitioned by (route, block), so even a route holding a large share of
    all stops is spread over many tasks; the legs between blocks and the leg
    back to the start come from one summary row per block.
    """
    pts = points.withColumn("_blk", F.floor(F.col("line_no") / chunk))
    w = Window.partitionBy("route_id", "_blk").orderBy("line_no")
    legs = pts.withColumn("_nx", F.lead("x").over(w)).withColumn("_ny", F.lead("y").over(w))
    blocks = legs.groupBy("route_id", "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_nx").isNotNull(),
                     _leg(F.col("x"), F.col("y"), F.col("_nx"), F.col("_ny")))).alias("_inner"),
        F.min_by(F.struct("x", "y"), "line_no").alias("_first"),
        F.max_by(F.struct("x", "y"), "line_no").alias("_last"))
    wb = Window.partitionBy("route_id").orderBy("_blk")
    linked = blocks.withColumn("_next", F.lead("_first").over(wb))
    cross = F.when(F.col("_next").isNotNull(),
                   _leg(F.col("_last.x"), F.col("_last.y"), F.col("_next.x"), F.col("_next.y")))
    per_route = linked.groupBy("route_id").agg(
        F.sum("_n").alias("n_stops"),
        F.sum(F.coalesce(F.col("_inner"), F.lit(0.0)) + F.coalesce(cross, F.lit(0.0))).alias("_open"),
        F.min_by("_first", "_blk").alias("_start"),
        F.max_by("_last", "_blk").alias("_end"))
    closing = _leg(F.col("_end.x"), F.col("_end.y"), F.col("_start.x"), F.col("_start.y"))
    return per_route.select("route_id", F.col("n_stops").cast("bigint"),
                            (F.col("_open") + closing).cast("double").alias("length"))


def tour_length(order: np.ndarray, dist: np.ndarray) -> float:
    """Closed length of a tour given as indexes into a distance matrix."""
    return float(dist[order, np.roll(order, -1)].sum())


def _first_occurrences(seq: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
    """Per row, the first occurrence of each of the n stops, in sequence order."""
    rows, width = seq.shape
    order = np.argsort(seq * width + offsets, axis=1, kind="stable")
    values = np.take_along_axis(seq, order, axis=1)
    first = np.empty_like(values, dtype=bool)
    first[:, 0] = True
    np.not_equal(values[:, 1:], values[:, :-1], out=first[:, 1:])
    kept = order[first].reshape(rows, n)
    kept.sort(axis=1)
    return np.take_along_axis(seq, kept, axis=1)


def evolve_batch(xy: np.ndarray, rngs: list[np.random.Generator], population: int = 50,
                 selection: float = 0.5, mutation: float = 0.1, generations: int = 500,
                 target: float | None = None, chunk: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Genetic tour search for R routes of n stops at once: (populations, lengths).

    ``xy`` is (R, n, 2); route r draws only from ``rngs[r]``, one block of
    uniforms per ``chunk`` generations, so its result does not depend on which
    routes share the batch. Each generation keeps the shorter ``selection``
    share and refills the population with children: the first half of one
    parent, then the other parent's unseen stops from its second half, then
    the remaining stops in random order. Only children mutate, by swapping two
    stops. A route stops evolving once its best length reaches ``target``.
    """
    routes, n, _ = xy.shape
    keep = max(1, min(population, int(population * selection)))
    n_children = population - keep
    half = n // 2
    successor = np.roll(np.arange(n), -1)
    r3 = np.arange(routes)[:, None, None]
    r2 = np.arange(routes)[:, None]
    offsets = np.arange(2 * n)

    def measure(pop: np.ndarray) -> np.ndarray:
        stops = xy[r3, pop]
        return np.sqrt(((stops - stops[:, :, successor]) ** 2).sum(axis=3)).sum(axis=2)

    pop = np.stack([rng.random((population, n)).argsort(axis=1) for rng in rngs])
    active = np.ones(routes, dtype=bool)
    done = 0
    while done < generations and n_children > 0:
        steps = min(chunk, generations - done)
        uniforms = np.stack([rng.random((steps, n_children, 5 + n)) for rng in rngs])
        for step in range(steps):
            lengths = measure(pop)
            if target is not None:
                active &= lengths.min(axis=1) > target
                if not active.any():
                    break
            order = np.argsort(lengths, axis=1, kind="stable")
            survivors = np.take_along_axis(pop, order[:, :keep, None], axis=1)
            u = uniforms[:, step]
            a = (u[..., 0] * keep).astype(np.int64)
            b = (a + 1 + (u[..., 1] * (keep - 1)).astype(np.int64)) % keep if keep > 1 else a
            first, second = survivors[r2, a], survivors[r2, b]
            rest = np.argsort(u[..., 5:], axis=2)
            seq = np.concatenate([first[..., :half], second[..., half:], rest], axis=2)
            children = _first_occurrences(seq.reshape(-1, 2 * n), n, offsets).reshape(routes, n_children, n)
            if n > 1:
                rr, cc = np.nonzero(u[..., 2] < mutation)
                i = (u[rr, cc, 3] * n).astype(np.int64)
                j = (i + 1 + (u[rr, cc, 4] * (n - 1)).astype(np.int64)) % n
                children[rr, cc, i], children[rr, cc, j] = children[rr, cc, j], children[rr, cc, i]
            grown = np.concatenate([survivors, children], axis=1)
            pop = np.where(active[:, None, None], grown, pop)
        else:
            done += steps
            continue
        break
    return pop, measure(pop)


def evolve_tours(names: np.ndarray, xy: np.ndarray, rng: np.random.Generator, population: int = 50,
                 selection: float = 0.5, mutation: float = 0.1, generations: int = 500,
                 target: float | None = None) -> list[tuple[np.ndarray, float]]:
    """Final population of one route's search, as (order, length) pairs; see ``evolve_batch``."""
    pop, lengths = evolve_batch(np.asarray(xy, dtype=float)[None], [rng], population, selection,
                                mutation, generations, target)
    return [(pop[0, k], float(lengths[0, k])) for k in range(pop.shape[1])]


def _route_rng(seed: int, route: int) -> np.random.Generator:
    return np.random.default_rng([seed, route & 0xFFFFFFFF, (route >> 32) & 0xFFFFFFFF])


def optimize_routes(points: DataFrame, population: int = 50, selection: float = 0.5,
                    mutation: float = 0.1, generations: int = 500, target: float | None = None,
                    seed: int = 0) -> DataFrame:
    """Candidate tours per route: (route_id, candidate, tour, length).

    Routes are range-partitioned by (number of stops, route), so a partition
    holds whole routes of few sizes; each size's routes evolve together as one
    array, each from its own generator seeded by (seed, route_id), so results
    do not depend on partitioning. A partition is read as a stream: routes are
    searched as soon as ``GROUP_POINTS`` points of whole routes have arrived, so
    memory follows the longest route and not the partition.
    """
    spark = points.sparkSession
    ship_package(spark)
    sizes = points.groupBy("route_id").agg(F.count(F.lit(1)).alias("_n"))

    def search(batches):
        held, points_held = [], 0
        for batch in batches:
            held.append(batch)
            points_held += len(batch)
            if points_held >= GROUP_POINTS:
                pdf = pd.concat(held, ignore_index=True)
                whole = pdf["route_id"] != pdf["route_id"].iloc[-1]  # the last may go on
                if whole.any():
                    yield from search_group(pdf[whole])
                held = [pdf[~whole]]
                points_held = len(held[0]) if whole.any() else 0
        if held:
            yield from search_group(pd.concat(held, ignore_index=True))

    def search_group(pdf):
        for n, same in pdf.groupby("_n", sort=True):
            n = int(n)
            ids = same["route_id"].to_numpy()
            routes = ids[np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])].astype(np.int64)
            all_xy = same[["x", "y"]].to_numpy(dtype=float).reshape(len(routes), n, 2)
            all_names = same["stop"].to_numpy().reshape(len(routes), n)
            per_batch = max(1, BATCH_ELEMENTS // (8 * population * n))
            for lo in range(0, len(routes), per_batch):
                ids_b = routes[lo:lo + per_batch]
                rngs = [_route_rng(seed, int(r)) for r in ids_b]
                pop, lengths = evolve_batch(all_xy[lo:lo + per_batch], rngs, population, selection,
                                            mutation, generations, target)
                k = pop.shape[1]
                tours = all_names[lo:lo + per_batch][np.arange(len(ids_b))[:, None, None], pop]
                yield pd.DataFrame({
                    "route_id": np.repeat(ids_b, k),
                    "candidate": np.tile(np.arange(k, dtype=np.int32), len(ids_b)),
                    "tour": [list(t) for t in tours.reshape(-1, n)],
                    "length": lengths.reshape(-1)})

    # The search is CPU-bound on little data: an explicit range repartition
    # keeps at least one task per core instead of letting adaptive execution
    # coalesce the few input bytes into one partition.
    parts = compute_partitions(spark)
    return (points.join(sizes, "route_id").select("route_id", "stop", "line_no", "x", "y", "_n")
            .repartitionByRange(parts, "_n", "route_id").sortWithinPartitions("_n", "route_id", "line_no")
            .mapInPandas(search, CANDIDATE_SCHEMA))

def best_routes(candidates: DataFrame) -> DataFrame:
    """(route_id, n_candidates, tour, length): the shortest candidate per route; ties by tour."""
    best = F.min_by(F.struct("tour", "length"), F.struct("length", "tour"))
    return (candidates.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("n_candidates"), best.alias("_b"))
            .select("route_id", "n_candidates", "_b.tour", "_b.length"))
