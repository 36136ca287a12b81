"""Density clustering (DBSCAN, Ester et al. 1996) of restaurants by great-circle distance.

1. Points are bucketed on cells whose diagonal is at most ``eps``. A cell
   holding at least ``min_samples`` points is dense: all its points are core
   and mutually linked, so no pair inside it is formed. Points of sparse
   cells get exact neighbour lists from the cells within reach. A point is
   core when it has at least ``min_samples`` neighbours, itself included.
2. Dense cells are linked to each other by a semi-join that stops at the
   first pair within ``eps``.
3. Clusters are connected components of the core graph, each labelled by its
   smallest restaurant id; their number of rounds grows with the logarithm of a
   cluster's size, whatever its shape.
4. A non-core point with core neighbours joins the smallest of their clusters;
   the rest are noise (-1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.geo import EARTH_RADIUS_M, haversine_m
from venuelens.operators.components import connected_components
from venuelens.session import run_folder
from venuelens.sources.tables import read_written

NOISE = -1


DEG_M = EARTH_RADIUS_M * math.pi / 180.0


class Grid:
    """Cells no wider or higher than eps / sqrt(2), so all points of a cell are within eps of each other.

    Rows have equal height in latitude. Each row is cut into equal cells by its
    own widest circle, so cells keep their size up to the poles.
    """

    def __init__(self, eps_m: float):
        self.side_m = eps_m / math.sqrt(2.0) * 0.999
        self.height = self.side_m / DEG_M
        self.reach_m = eps_m * 1.001

    def row(self, lat: Column) -> Column:
        return F.floor((lat + F.lit(90.0)) / F.lit(self.height)).cast("long")

    def cells_in(self, row: Column) -> Column:
        """How many cells the row has all around."""
        low = row * F.lit(self.height) - F.lit(90.0)
        high = low + F.lit(self.height)
        nearest = F.when((low <= 0) & (high >= 0), F.lit(0.0)).otherwise(F.least(F.abs(low), F.abs(high)))
        return F.greatest(F.lit(7), F.ceil(F.cos(F.radians(nearest)) * F.lit(360.0 * DEG_M / self.side_m))).cast("long")

    def cell(self, lng: Column, row: Column) -> Column:
        n = self.cells_in(row)
        return F.pmod(F.floor((lng + F.lit(180.0)) / F.lit(360.0) * n).cast("long"), n)

    def around(self, df: DataFrame) -> DataFrame:
        """Each located row once per cell (ny, nx) that may hold a point within eps."""
        rows = math.ceil(self.reach_m / self.side_m)
        angle = math.sin(self.reach_m / EARTH_RADIUS_M)
        near_pole = F.cos(F.radians("lat")) <= F.lit(angle)
        span = F.when(near_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.lit(angle) / F.cos(F.radians("lat"))))))
        out = df.withColumn("ny", F.explode(F.sequence(F.col("cy") - rows, F.col("cy") + rows))).withColumn("_n", self.cells_in(F.col("ny")))
        first, last = (F.floor((F.col("lng") + F.lit(180.0) + sign * span) / F.lit(360.0) * F.col("_n")).cast("long") for sign in (-1, 1))
        wanted = F.when(last - first + 1 >= F.col("_n"), F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).otherwise(
            F.transform(F.sequence(first, last), lambda x: F.pmod(x, F.col("_n"))))
        return out.withColumn("nx", F.explode(wanted)).drop("_n")


def geo_dbscan(restaurants: DataFrame, eps_km: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Cluster labels per located restaurant: cluster_id (-1 for noise) and is_core.

    Points are bucketed on cells whose diagonal is at most eps, so every point
    of a cell holding at least ``min_samples`` points is core and the cell is
    one node of the core graph; pairs inside such a dense cell are never
    formed. Points of sparse cells get exact neighbour lists from the cells
    within reach. Two dense cells are linked when a semi-join finds any pair
    within eps, which stops at the first match instead of listing pairs.
    """
    spark = restaurants.sparkSession
    eps_m = eps_km * 1000.0
    points = restaurants.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "restaurant_id", "lat", "lng")
    grid = Grid(eps_m)
    base = run_folder(spark, "dbscan")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return read_written(spark, f"{base}/{name}", df.schema)

    pts = (points.withColumn("cy", grid.row(F.col("lat")))
           .withColumn("cx", grid.cell(F.col("lng"), F.col("cy"))))
    cells = pts.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("cnt"), F.min("restaurant_id").alias("cell_node"))
    cells = cells.withColumn("dense", F.col("cnt") >= min_samples)
    pts = pts.join(cells.select("cy", "cx", "dense", "cell_node"), ["cy", "cx"])

    other = pts.select(F.col("restaurant_id").alias("dst"), F.col("lat").alias("d_lat"), F.col("lng").alias("d_lng"),
                       F.col("cy").alias("ny"), F.col("cx").alias("nx"), F.col("dense").alias("d_dense"),
                       F.col("cell_node").alias("d_cell"))
    sparse = pts.where(~F.col("dense")).select(F.col("restaurant_id").alias("src"), "lat", "lng", "cy", "cx")
    pairs = (grid.around(sparse).join(other, ["ny", "nx"])
             .where(haversine_m("lat", "lng", "d_lat", "d_lng") <= F.lit(eps_m))
             .select("src", "dst", "d_dense", "d_cell"))
    pairs = materialise(pairs, "sparse-pairs")
    sparse_core = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_samples).select(
        F.col("src").alias("restaurant_id"))
    # Each core point's node: its dense cell, or itself.
    node_of = (pts.where("dense").select("restaurant_id", F.col("cell_node").alias("node"))
               .unionByName(sparse_core.select("restaurant_id", F.col("restaurant_id").alias("node"))))
    core_pairs = (pairs.join(sparse_core.withColumnRenamed("restaurant_id", "src"), "src")
                  .join(node_of.withColumnRenamed("restaurant_id", "dst"), "dst")
                  .where(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("node").alias("b")))
    dense_cells = cells.where("dense").select("cy", "cx", "cell_node")
    dense_pts = pts.where("dense").select("restaurant_id", "lat", "lng", "cy", "cx", "cell_node")
    probe = (grid.around(dense_pts).join(dense_cells.select(F.col("cy").alias("ny"), F.col("cx").alias("nx"),
                                                       F.col("cell_node").alias("other_node")), ["ny", "nx"])
             .where(F.col("other_node") != F.col("cell_node")))
    build = dense_pts.select(F.col("cy").alias("ny"), F.col("cx").alias("nx"), F.col("lat").alias("b_lat"),
                             F.col("lng").alias("b_lng"))
    linked = probe.join(build, (probe["ny"] == build["ny"]) & (probe["nx"] == build["nx"])
                        & (haversine_m(probe["lat"], probe["lng"], build["b_lat"], build["b_lng"]) <= F.lit(eps_m)),
                        "left_semi")
    dense_edges = linked.select(F.col("cell_node").alias("a"), F.col("other_node").alias("b")).distinct()
    one_way = core_pairs.unionByName(dense_edges)
    labels = connected_components(one_way)
    nodes = node_of.join(labels.withColumnRenamed("id", "node"), "node", "left")
    core_labels = nodes.select("restaurant_id", F.coalesce("component", "node").alias("cluster_id"), F.lit(True).alias("is_core"))
    border = (pairs.join(sparse_core.withColumnRenamed("restaurant_id", "src"), "src", "left_anti")
              .join(core_labels.select(F.col("restaurant_id").alias("dst"), "cluster_id"), "dst")
              .groupBy(F.col("src").alias("restaurant_id")).agg(F.min("cluster_id").alias("cluster_id"))
              .withColumn("is_core", F.lit(False)))
    assigned = core_labels.unionByName(border)
    return (points.select("restaurant_id").join(assigned, "restaurant_id", "left")
            .select("restaurant_id", F.coalesce("cluster_id", F.lit(NOISE)).cast("long").alias("cluster_id"),
                    F.coalesce("is_core", F.lit(False)).alias("is_core")))


def cluster_summary(labels: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per cluster: centre, size, mean rating and sorted members; one noise row when noise exists."""
    pts = labels.join(restaurants.select("restaurant_id", "lat", "lng", "rating"), "restaurant_id")
    rating = F.when(F.isnan("rating"), F.lit(None).cast("double")).otherwise(F.col("rating"))
    clusters = pts.where(F.col("cluster_id") >= 0).groupBy("cluster_id").agg(
        F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng"), F.count(F.lit(1)).alias("size"),
        F.avg(rating).alias("avg_rating"), F.sort_array(F.collect_list("restaurant_id")).alias("members"))
    noise = pts.where(F.col("cluster_id") == NOISE).groupBy("cluster_id").agg(
        F.lit(None).cast("double").alias("center_lat"), F.lit(None).cast("double").alias("center_lng"),
        F.count(F.lit(1)).alias("size"), F.lit(None).cast("double").alias("avg_rating"),
        F.lit(None).cast("array<bigint>").alias("members"))
    return clusters.unionByName(noise)
