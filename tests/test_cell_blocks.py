"""Summaries of near points against the pairs themselves. All places and customers are made up for the tests."""

import random

from pyspark.sql import functions as F

from venuelens.operators import market

RESTAURANTS = "restaurant_id long, name string, lat double, lng double, rating double, specialty string"


def _spots(rng, centre, spread, n):
    return [(centre[0] + rng.uniform(-spread, spread), (centre[1] + rng.uniform(-spread, spread) + 180) % 360 - 180) for _ in range(n)]


def test_best_nearby_sends_only_the_best_of_each_block(spark):
    rng = random.Random(5)
    rows = [(i, f"r{i}", *s, rng.choice([None, float("nan"), 3.0, 4.0, 4.5]), None) for i, s in enumerate(_spots(rng, (51.52, 0.02), 0.01, 500))]
    restaurants = spark.createDataFrame(rows, RESTAURANTS)
    sites = spark.createDataFrame([(1, 51.52, 0.02), (2, 51.56, 0.02), (3, 10.0, 0.0)], "site_id long, lat double, lng double")
    near = market.within_radius(sites, restaurants, F.lit(5000.0))
    found = market.best_nearby(sites, restaurants, 7)
    assert found.count() < near.count() / 10
    key = lambda r: (r.site_id, r["rank"])
    want, got = (sorted(market.top_restaurants(df, 7).collect(), key=key) for df in (near, found))
    assert [tuple(r) for r in got] == [tuple(r) for r in want] and {r.site_id for r in got} == {1, 2}
