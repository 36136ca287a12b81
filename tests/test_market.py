"""Site market queries against reference SQL at sf0.01 and on the odd tables."""

import pytest


def test_ellipsoid_distance_golden(spark):
    from pyspark.sql import functions as F
    from venuelens.functions.geo import ellipsoid_distance_m
    d = spark.range(1).select(ellipsoid_distance_m(F.lit(51.5074), F.lit(-0.1278), F.lit(51.5084), F.lit(-0.1268))
                              .alias("d")).first().d
    assert round(d, 2) == 131.14
