"""A pointy-top hexagonal grid on an equirectangular projection.

Points are projected about a reference latitude ``phi0``
(``x = R * rad(lng) * cos(rad(phi0))``, ``y = R * rad(lat)``), converted to
fractional axial coordinates for edge length ``s`` and cube-rounded. Cells
are neighbourhood-sized at the default 1,400 m edge (about 5.1 km^2). Cell ids
belong to this grid only and distort far from ``phi0``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
DEFAULT_EDGE_M = 1400.0
DEFAULT_PHI0 = 51.5
SQRT3 = math.sqrt(3.0)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hex_cell(lat, lng, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0) -> Column:
    """Struct ``(q, r)`` of the cell holding each point."""
    k = EARTH_RADIUS_M * math.cos(math.radians(phi0))
    x = F.radians(_c(lng)) * F.lit(k)
    y = F.radians(_c(lat)) * F.lit(EARTH_RADIUS_M)
    qf = (F.lit(SQRT3 / 3.0) * x - y / F.lit(3.0)) / F.lit(edge_m)
    rf = (F.lit(2.0 / 3.0) * y) / F.lit(edge_m)
    sf = -qf - rf
    rq, rr, rs = F.round(qf), F.round(rf), F.round(sf)
    dq, dr, ds = F.abs(rq - qf), F.abs(rr - rf), F.abs(rs - sf)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.struct(q.cast("long").alias("q"), r.cast("long").alias("r"))


def _unproject(x: Column, y: Column, phi0: float) -> Column:
    k = EARTH_RADIUS_M * math.cos(math.radians(phi0))
    return F.struct(F.degrees(y / F.lit(EARTH_RADIUS_M)).alias("lat"), F.degrees(x / F.lit(k)).alias("lng"))


def _centre_xy(q, r, edge_m: float):
    xc = F.lit(edge_m) * (F.lit(SQRT3) * _c(q) + F.lit(SQRT3 / 2.0) * _c(r))
    yc = F.lit(1.5 * edge_m) * _c(r)
    return xc, yc


def hex_center(q, r, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0) -> Column:
    xc, yc = _centre_xy(q, r, edge_m)
    return _unproject(xc, yc, phi0)


def hex_boundary(q, r, edge_m: float = DEFAULT_EDGE_M, phi0: float = DEFAULT_PHI0) -> Column:
    """The six corners at angles 60k - 30 degrees, k = 0..5, as (lat, lng) structs."""
    xc, yc = _centre_xy(q, r, edge_m)
    corners = []
    for k in range(6):
        t = math.radians(60 * k - 30)
        corners.append(_unproject(xc + F.lit(edge_m * math.cos(t)), yc + F.lit(edge_m * math.sin(t)), phi0))
    return F.array(*corners)


def ring_offsets(k: Column) -> Column:
    """Array of (dq, dr) offsets at hex distance <= k: 3k(k+1)+1 cells."""
    span = F.sequence(-k, k)
    pairs = F.flatten(F.transform(span, lambda dq: F.transform(
        span, lambda dr: F.struct(dq.alias("dq"), dr.alias("dr")))))
    return F.filter(pairs, lambda o: (F.abs(o["dq"]) + F.abs(o["dr"]) + F.abs(o["dq"] + o["dr"])) / 2 <= k)


def price_band(value: Column, bounds=(10.0, 25.0, 50.0)) -> Column:
    """Green, yellow, orange or red by strict upper bounds; null for a null value."""
    a, b, c = bounds
    return (F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string"))
            .when(value < a, F.lit("green")).when(value < b, F.lit("yellow"))
            .when(value < c, F.lit("orange")).otherwise(F.lit("red")))
