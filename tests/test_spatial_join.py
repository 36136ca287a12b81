"""The grid-cell distance join against a brute-force comparison of every pair, near poles and the antimeridian."""

import math
import random

import pytest
from pyspark.sql import functions as F

from venuelens.functions.geo import ellipsoid_distance_m
from venuelens.operators.market import within_radius


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def _points(rnd, centre, spread, n):
    lat0, lng0 = centre
    out = []
    for _ in range(n):
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-spread, spread)))
        lng = lng0 + rnd.uniform(-spread * 3, spread * 3)
        lng = (lng + 180.0) % 360.0 - 180.0
        out.append((lat, lng))
    return out


@pytest.mark.parametrize("centre", [(51.5, -0.1), (0.0, 179.99), (89.97, 10.0), (-89.99, -170.0), (70.0, -180.0)])
def test_cell_join_equals_all_pairs(spark, centre):
    rnd = random.Random(hash(centre) & 0xFFFF)
    probes = _points(rnd, centre, 0.05, 40)
    venues = _points(rnd, centre, 0.05, 120)
    radii = [rnd.choice([200.0, 800.0, 3000.0, 5000.0]) for _ in probes]
    p = spark.createDataFrame([(i, a, b, r) for i, ((a, b), r) in enumerate(zip(probes, radii))],
                              "pid long, lat double, lng double, radius double")
    v = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(venues)], "restaurant_id long, lat double, lng double")
    got = {(r.pid, r.restaurant_id) for r in within_radius(p, v, F.col("radius")).collect()}
    want = {(i, j) for i, a in enumerate(probes) for j, b in enumerate(venues) if _hav(a, b) <= radii[i]}
    assert got == want


def test_geofence_join_equals_all_pairs(spark):
    rnd = random.Random(11)
    probes = _points(rnd, (51.5, -0.12), 0.01, 60)
    venues = _points(rnd, (51.5, -0.12), 0.01, 150)
    p = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(probes)], "pid long, lat double, lng double")
    v = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(venues)], "restaurant_id long, lat double, lng double")
    got = {(r.pid, r.restaurant_id) for r in
           within_radius(p, v, F.lit(500.0), distance=ellipsoid_distance_m, strict=True).collect()}
    every = p.withColumnRenamed("lat", "a").withColumnRenamed("lng", "b").join(v).where(
        ellipsoid_distance_m("a", "b", "lat", "lng") < 500.0)
    want = {(r.pid, r.restaurant_id) for r in every.collect()}
    assert got == want
