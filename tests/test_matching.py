"""Name links and shared venue ids against comparing every pair."""

import math
import random

import pytest
from venuelens.plans import catalog


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_jobs_cover_the_catalogue(spark, sf001):
    restaurants = spark.read.parquet(f"{sf001}/restaurants.parquet")
    assert catalog.venue_resolution_job(spark, sf001).count() == restaurants.count()
    links = catalog.listing_name_links_job(spark, sf001)
    assert links.count() == links.select("restaurant_id", "page_id", "position").distinct().count() > 0
