"""Distances and the latitude/longitude grid used for spatial equi-joins.

A bare distance predicate makes Spark plan a nested-loop join. Every spatial
join here instead buckets the build side on a fixed degree grid and expands
only the probe side to the cells its bounding box covers, so each candidate
pair meets in exactly one cell and the join is a hash equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# WGS-84 ellipsoid: semi-major axis in metres and first eccentricity squared.
WGS84_A = 6_378_137.0
WGS84_E2 = 0.00669437999014
METRES_PER_DEGREE = 111_320.0
DEFAULT_CELL_DEG = 0.05
# Cover boxes are padded by 1 % so that neither the sphere (111.19 km per
# degree) nor the ellipsoid (down to 110.57 km per degree of latitude) can
# reach past them.
_COVER_PAD = 1.01
_COVER_M_PER_DEG = 110_000.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lng1, lat2, lng2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance on a sphere, in metres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def ellipsoid_distance_m(lat1, lng1, lat2, lng2) -> Column:
    """Short-range geodesic distance on the WGS-84 ellipsoid, in metres.

    Uses the meridional (M) and prime-vertical (N) radii of curvature at the
    mid-latitude: ``hypot(M * dphi, N * cos(phi) * dlambda)``. For pairs a few
    kilometres apart this agrees with the exact inverse geodesic to well under
    a millimetre, which is all the geofence rules need.
    """
    phi = F.radians((_c(lat1) + _c(lat2)) / 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w)
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlam = F.radians(_c(lng2) - _c(lng1))
    dlam = F.when(dlam > F.lit(math.pi), dlam - F.lit(2 * math.pi)).when(
        dlam < F.lit(-math.pi), dlam + F.lit(2 * math.pi)
    ).otherwise(dlam)
    return F.hypot(m * dphi, n * F.cos(phi) * dlam)


def _lng_cells(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def grid_cell(lat, lng, cell_deg: float = DEFAULT_CELL_DEG) -> tuple[Column, Column]:
    """The (row, column) grid cell of a point; columns wrap at the antimeridian."""
    n = _lng_cells(cell_deg)
    gy = F.floor((_c(lat) + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    gx = F.pmod(F.floor((_c(lng) + F.lit(180.0)) / F.lit(cell_deg)).cast("long"), F.lit(n))
    return gy, gx


def with_grid_cell(df: DataFrame, lat: str = "lat", lng: str = "lng", cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Add ``gy``/``gx`` cell columns to the build side of a spatial join."""
    gy, gx = grid_cell(lat, lng, cell_deg)
    return df.withColumn("gy", gy).withColumn("gx", gx)


def explode_cover(df: DataFrame, radius_m: Column, lat: str = "lat", lng: str = "lng",
                  cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Expand each probe row to every grid cell its radius box touches.

    The longitude half-width is widened by ``1/cos`` at the poleward edge of
    the box; a box reaching a pole takes the whole latitude band.
    """
    n = _lng_cells(cell_deg)
    reach = radius_m * F.lit(_COVER_PAD)
    dlat = reach / F.lit(_COVER_M_PER_DEG)
    lat_lo = F.greatest(F.lit(-90.0), _c(lat) - dlat)
    lat_hi = F.least(F.lit(90.0), _c(lat) + dlat)
    edge = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    cos_edge = F.cos(F.radians(edge))
    dlng = F.when(cos_edge < F.lit(1e-9), F.lit(360.0)).otherwise(
        reach / (F.lit(_COVER_M_PER_DEG) * cos_edge))
    full_band = dlng >= F.lit(180.0)
    gy_lo = F.floor((lat_lo + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    gy_hi = F.floor((lat_hi + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    gx_lo = F.when(full_band, F.lit(0)).otherwise(
        F.floor((_c(lng) - dlng + F.lit(180.0)) / F.lit(cell_deg))).cast("long")
    gx_hi = F.when(full_band, F.lit(n - 1)).otherwise(
        F.floor((_c(lng) + dlng + F.lit(180.0)) / F.lit(cell_deg))).cast("long")
    # pmod folds columns past the antimeridian; array_distinct keeps a box wider
    # than the globe from visiting a column twice.
    gx_all = F.array_distinct(F.transform(F.sequence(gx_lo, gx_hi), lambda x: F.pmod(x, F.lit(n))))
    return df.withColumn("gy", F.explode(F.sequence(gy_lo, gy_hi))).withColumn("gx", F.explode(gx_all))


def explode_box(df: DataFrame, lat_lo: Column, lat_hi: Column, lng_lo: Column, lng_hi: Column,
                cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Expand each probe row to every grid cell a latitude/longitude box touches."""
    n = _lng_cells(cell_deg)
    gy_lo = F.floor((F.greatest(F.lit(-90.0), lat_lo) + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    gy_hi = F.floor((F.least(F.lit(90.0), lat_hi) + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    wide = (lng_hi - lng_lo) >= F.lit(360.0)
    gx_lo = F.when(wide, F.lit(0)).otherwise(F.floor((lng_lo + F.lit(180.0)) / F.lit(cell_deg))).cast("long")
    gx_hi = F.when(wide, F.lit(n - 1)).otherwise(F.floor((lng_hi + F.lit(180.0)) / F.lit(cell_deg))).cast("long")
    gx_all = F.array_distinct(F.transform(F.sequence(gx_lo, gx_hi), lambda x: F.pmod(x, F.lit(n))))
    return df.withColumn("gy", F.explode(F.sequence(gy_lo, gy_hi))).withColumn("gx", F.explode(gx_all))
