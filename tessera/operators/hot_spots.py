"""Density clusters of places on a plane, found cell by cell.

The plane is cut into square cells so small that any two places of a cell are near each
other. All places of a cell with enough incidents are therefore cores, and the cores of a cell
always share a cluster. What remains is to look around the places of sparse cells, and to
link neighbouring cells. For a link, only the outermost cores of a cell's rows and columns can
matter, so a crowded cell sends no more of them than its sides are long.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graphs import components
from tessera.session import large, stage

PLACE = ["primary_type", "x", "y"]
CELL = ["primary_type", "cx", "cy"]


class Grid:
    """Cells whose diagonal is at most ``feet``, for whole coordinates."""

    def __init__(self, feet: int):
        self.feet = feet
        self.side = math.isqrt(feet * feet // 2) + 1
        reach = range(-(feet // self.side) - 1, feet // self.side + 2)
        self.around = [(i, j) for i in reach for j in reach if self.gap(i) ** 2 + self.gap(j) ** 2 <= feet ** 2]

    def gap(self, cells: int) -> int:
        """The least distance along one axis between places so many cells apart."""
        return max((abs(cells) - 1) * self.side + 1, 0) if cells else 0

    def cell(self, c: str) -> Column:
        return F.floor(F.col(c) / self.side)

    def near(self, places: DataFrame, others: DataFrame, around: list[tuple[int, int]] | None = None) -> DataFrame:
        """Each place with every near one of ``others``, whose columns come as ``other`` and the squared distance as ``apart``."""
        offsets = F.array(*[F.struct((F.col("cx") + i).alias("nx"), (F.col("cy") + j).alias("ny")) for i, j in around or self.around])
        sent = places.select("*", F.inline(offsets))
        met = others.select(F.col("primary_type").alias("kind"), F.col("cx").alias("ox"), F.col("cy").alias("oy"), F.struct(*others.columns).alias("other"))
        dx, dy = F.col("x") - F.col("other.x"), F.col("y") - F.col("other.y")
        pairs = sent.join(large(met), (F.col("primary_type") == F.col("kind")) & (F.col("nx") == F.col("ox")) & (F.col("ny") == F.col("oy")))
        return pairs.withColumn("apart", dx * dx + dy * dy).where(F.col("apart") <= self.feet ** 2)


def outermost(cores: DataFrame) -> DataFrame:
    """First and last core in every row and column of each cell; no others can be closest to another cell."""
    rows = cores.groupBy(*CELL, "y").agg(F.array(F.min("x"), F.max("x")).alias("ends")).select(*CELL, F.explode("ends").alias("x"), "y")
    columns = cores.groupBy(*CELL, "x").agg(F.array(F.min("y"), F.max("y")).alias("ends")).select(*CELL, "x", F.explode("ends").alias("y"))
    return rows.union(columns).distinct()


def hot_spots(incidents: DataFrame, feet: int = 660, least: int = 3) -> DataFrame:
    """Places of incidents with the cluster that each belongs to.

    A place is a type with a pair of coordinates; ``incidents`` counts its distinct ids. Places of one
    type are near each other up to ``feet`` apart. Cores have at least ``least`` distinct ids near
    them, their own included, and share a cluster with all cores near them. Other places join the closest core
    near them (then the one with the least x, then y), or no cluster. A cluster is named by its core with the least x,
    then y, as ``cluster_x`` and ``cluster_y``. Rows without id, type or coordinates are left out; repeated rows count once.
    """
    grid = Grid(feet)
    ids = incidents.select("id", "primary_type", F.col("x_coordinate").cast("long").alias("x"), F.col("y_coordinate").cast("long").alias("y")).dropna().distinct()
    # So many ids of a place are enough to tell whether a place near it is a core.
    first = Window.partitionBy(*PLACE).orderBy("id")
    some = stage(ids.withColumn("place", F.row_number().over(first)).where(F.col("place") <= least).select(
        "id", *PLACE, grid.cell("x").alias("cx"), grid.cell("y").alias("cy")), "hot-spot-ids")
    crowded = some.groupBy(*CELL).agg((F.count_distinct("id") >= least).alias("crowded"))
    places = stage(some.select(*PLACE, "cx", "cy").distinct().join(large(crowded), CELL), "hot-spot-places")
    proven = grid.near(places.where("NOT crowded"), some).groupBy(*PLACE).agg((F.count_distinct("other.id") >= least).alias("proven"))
    known = stage(places.join(large(proven), PLACE, "left").select(*PLACE, "cx", "cy", (F.col("crowded") | F.col("proven")).alias("is_core")), "hot-spot-cores")

    cores = known.where("is_core").drop("is_core")
    # A cell goes by its least core, so that the least cell of a cluster names the cluster.
    hubs = stage(cores.groupBy(*CELL).agg(F.min(F.struct(*PLACE)).alias("hub")), "hot-spot-cells")
    edge = outermost(cores).join(large(hubs), CELL)
    links = grid.near(edge, edge, [step for step in grid.around if step > (0, 0)] or [(0, 0)])
    found = components(links.select(F.col("hub").alias("a"), F.col("other.hub").alias("b")))
    clusters = hubs.join(large(found), F.col("hub") == F.col("node"), "left").select(*CELL, F.coalesce("component", "hub").alias("cluster"))

    closest = grid.near(known.where("NOT is_core"), cores).groupBy(*PLACE).agg(
        F.min(F.struct("apart", "other.x", "other.y", "other.cx", "other.cy")).alias("core")).select(*PLACE, "core.cx", "core.cy")
    member = cores.select(*PLACE, "cx", "cy").union(closest).join(large(clusters), CELL).select(*PLACE, "cluster")
    counted = ids.groupBy(*PLACE).agg(F.count("*").alias("incidents"))
    number = lambda c, name: F.col(c).cast("int").alias(name)
    return known.join(large(counted), PLACE).join(large(member), PLACE, "left").select(
        "primary_type", number("x", "x_coordinate"), number("y", "y_coordinate"), "incidents", "is_core",
        number("cluster.x", "cluster_x"), number("cluster.y", "cluster_y"))
