"""Hexagonal-cell operators: cell index, price zones and ring competition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.hexgrid import (DEFAULT_EDGE_M, DEFAULT_PHI0, hex_boundary, hex_cell, hex_center,
                                         price_band, ring_offsets)

# Zone colour bounds for observed price levels, as strict upper bounds.
ZONE_BOUNDS = (10.0, 25.0, 50.0)
# Colour bounds for predicted prices, as strict upper bounds.
PREDICTED_BOUNDS = (10.0, 20.0, 30.0)


def with_cell(df: DataFrame, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0) -> DataFrame:
    located = df.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return located.withColumn("_cell", hex_cell("lat", "lng", edge_m, phi0)).withColumns(
        {"q": F.col("_cell.q"), "r": F.col("_cell.r")}).drop("_cell")


def geo_cell_index(restaurants: DataFrame, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0) -> DataFrame:
    cells = with_cell(restaurants.select("restaurant_id", "lat", "lng"), edge_m, phi0)
    centre = hex_center("q", "r", edge_m, phi0)
    return cells.select("restaurant_id", "q", "r", centre["lat"].alias("center_lat"),
                        centre["lng"].alias("center_lng"), hex_boundary("q", "r", edge_m, phi0).alias("boundary"))


def cell_price_zones(restaurants: DataFrame, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0,
                     bounds=ZONE_BOUNDS) -> DataFrame:
    cells = with_cell(restaurants.select("restaurant_id", "name", "lat", "lng", "price_level"), edge_m, phi0)
    agg = cells.groupBy("q", "r").agg(
        F.avg("price_level").alias("avg_price_level"), F.avg("lat").alias("mean_lat"),
        F.avg("lng").alias("mean_lng"), F.count("name").alias("named"))
    return agg.withColumn("band", price_band(F.col("avg_price_level"), bounds))


def site_rings(sites: DataFrame, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0) -> DataFrame:
    """Each site's cell, its ring radius ``k`` and one row per ring cell (cq, cr)."""
    radius_km = F.when(F.col("radius_m").isNull() | (F.col("radius_m") == 0), F.lit(1.0)).otherwise(
        F.col("radius_m") / F.lit(1000.0))
    s = with_cell(sites.select("site_id", "lat", "lng", "radius_m"), edge_m, phi0).withColumn(
        "k", radius_km.cast("int"))
    return s.select("site_id", "q", "r", "k", F.explode(ring_offsets(F.col("k"))).alias("o")).select(
        "site_id", "q", "r", "k", (F.col("q") + F.col("o.dq")).alias("cq"), (F.col("r") + F.col("o.dr")).alias("cr"))


def cell_ring_competition(sites: DataFrame, restaurants: DataFrame, edge_m: float = DEFAULT_EDGE_M,
                          phi0: float = DEFAULT_PHI0) -> DataFrame:
    """Per site: competitors and price statistics over the cells within ``k`` steps.

    Restaurants are reduced to one row per cell first, so the ring join moves
    per-cell partial aggregates, not restaurants.
    """
    per_cell = with_cell(restaurants.select("lat", "lng", "avg_price"), edge_m, phi0).groupBy(
        F.col("q").alias("cq"), F.col("r").alias("cr")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_price").alias("price_sum"),
        F.count("avg_price").alias("price_n"), F.min("avg_price").alias("price_min"),
        F.max("avg_price").alias("price_max"))
    ring = site_rings(sites, edge_m, phi0)
    joined = ring.join(per_cell, ["cq", "cr"], "left")
    return joined.groupBy("site_id", "q", "r", "k").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("competitor_count"),
        (F.sum("price_sum") / F.sum("price_n")).alias("avg_price"),
        F.min("price_min").alias("min_price"), F.max("price_max").alias("max_price"),
    ).select("site_id", "q", "r", F.col("k").cast("int"), "cell_count", "competitor_count", "avg_price",
             "min_price", "max_price")
