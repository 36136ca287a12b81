"""Hexagonal cells, density clusters and pricing: golden cases, brute force and model laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, sql_text
from venuelens.functions.hexgrid import ring_offsets
from venuelens.operators import dbscan, pricing
from venuelens.plans import geo


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dynamic_price_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(geo.dynamic_price_job(spark, root), root, sql_text("dynamic_price"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cell_ring_competition_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(geo.cell_ring_competition_job(spark, root), root, sql_text("cell_ring_competition"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cell_price_zones_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(geo.cell_price_zones_job(spark, root), root, sql_text("cell_price_zones"))


def test_dynamic_price_golden(spark):
    rows = [(1, "/engagement/pricing/dynamic", (15.99, 75, 18, 5, ["a", "b"])),
            (2, "/engagement/pricing/dynamic", (10.25, 50, 12, 0, None)),
            (3, "/engagement/pricing/dynamic", (10.0, 500, 21, 4, [])),
            (4, "/engagement/pricing/dynamic", (12.0, 0, 9, 1, None)),
            (5, "/engagement/pricing/dynamic", (12.0, None, 9, 1, None))]
    df = spark.createDataFrame(rows, "request_id long, route string, pricing struct<base_price:double,"
                                     "current_demand:int,time_of_day:int,day_of_week:int,special_events:array<string>>")
    got = {r.request_id: r for r in pricing.dynamic_price(df).collect()}
    assert got[1].price == pytest.approx(37.99) and (got[1].demand_factor, got[1].time_factor,
                                                     got[1].weekend_factor, got[1].event_factor) == (1.5, 1.2, 1.1, 1.2)
    assert got[2].price == pytest.approx(9.99)
    assert got[3].price == pytest.approx(23.99) and got[3].demand_factor == 2.0
    assert got[4].price == pytest.approx(-0.01)
    assert got[5].price is None and got[5].demand_factor is None


def test_ring_sizes(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "k int").select("k", F.size(ring_offsets(F.col("k"))).alias("n"))
    assert {r.k: r.n for r in df.collect()} == {0: 1, 1: 7, 2: 19}


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))


def brute_dbscan(points, eps_m, min_samples):
    ids = sorted(points)
    nbrs = {i: [j for j in ids if _haversine(points[i], points[j]) <= eps_m] for i in ids}
    core = {i for i in ids if len(nbrs[i]) >= min_samples}
    label = {}
    for i in ids:
        if i in core and i not in label:
            comp, stack = [], [i]
            seen = {i}
            while stack:
                u = stack.pop(); comp.append(u)
                for v in nbrs[u]:
                    if v in core and v not in seen:
                        seen.add(v); stack.append(v)
            for u in comp:
                label[u] = min(comp)
    out = {}
    for i in ids:
        if i in core:
            out[i] = label[i]
        else:
            cands = [label[j] for j in nbrs[i] if j in core]
            out[i] = min(cands) if cands else -1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dbscan_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rest = spark.read.parquet(f"{root}/restaurants.parquet")
    pts = {r.restaurant_id: (r.lat, r.lng) for r in rest.where("lat is not null and lng is not null").collect()}
    want = brute_dbscan(pts, 500.0, 5)
    got = {r.restaurant_id: r.cluster_id for r in geo.geo_dbscan_job(spark, root).collect()}
    assert got == want


def test_dbscan_golden(spark):
    # Five points within 100 m of each other and one 5 km away.
    rows = [(i, 51.5 + i * 0.0001, -0.12) for i in range(1, 6)] + [(6, 51.545, -0.12)]
    df = spark.createDataFrame(rows, "restaurant_id long, lat double, lng double")
    got = {r.restaurant_id: r.cluster_id for r in dbscan.geo_dbscan(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: -1}


def test_dbscan_long_chain_converges(spark):
    # A chain of 60 points 400 m apart: the two ends are border points, and the
    # cluster id is the smallest core id.
    rows = [(100 - i, 51.0 + i * 400.0 / 111195.0, 0.0) for i in range(60)]
    df = spark.createDataFrame(rows, "restaurant_id long, lat double, lng double")
    got = {r.restaurant_id: r.cluster_id for r in dbscan.geo_dbscan(df, 0.5, 3).collect()}
    core = set(range(42, 100))
    assert all(got[i] == 42 for i in core) and got[41] == 42 and got[100] == 42


def test_forest_laws(spark, sf001):
    train = spark.read.parquet(f"{sf001}/pricing_training.parquet").where("price is not null")
    fit_rows, held = train.randomSplit([0.8, 0.2], seed=7)
    model = pricing.train_price_model(fit_rows, num_trees=20)
    scored = pricing.score_with_trees(spark, held, model, ["sample_id", "price"]).toPandas()
    assert (scored.price_p5 <= scored.price_p95 + 1e-9).all() and (scored.price_stddev >= 0).all()
    mae_model = np.mean(np.abs(scored.predicted_price - scored.price))
    mean_label = fit_rows.agg(F.avg("price")).first()[0]
    assert mae_model < np.mean(np.abs(mean_label - scored.price))
    feats = held.select("sample_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                       for c in pricing.PRICE_FEATURES])
    mllib = {r.sample_id: r.prediction for r in model.transform(feats).select("sample_id", "prediction").collect()}
    for r in scored.itertuples():
        assert r.predicted_price == pytest.approx(mllib[r.sample_id], rel=1e-9)


def _hex(lat, lng, s=1400.0, phi0=51.5):
    x = 6371000.0 * math.radians(lng) * math.cos(math.radians(phi0))
    y = 6371000.0 * math.radians(lat)
    qf = (math.sqrt(3) / 3 * x - y / 3) / s
    rf = (2 / 3 * y) / s
    sf = -qf - rf
    q, r, z = math.floor(qf + 0.5), math.floor(rf + 0.5), math.floor(sf + 0.5)
    dq, dr, dz = abs(q - qf), abs(r - rf), abs(z - sf)
    if dq > dr and dq > dz:
        q = -r - z
    elif dr > dz:
        r = -q - z
    return q, r


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cells_and_rings_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    rest = spark.read.parquet(f"{root}/restaurants.parquet").toPandas()
    rest = rest[rest.lat.notna() & rest.lng.notna()]
    cells = {r.restaurant_id: (r.q, r.r) for r in geo.geo_cell_index_job(spark, root).collect()}
    want = {r.restaurant_id: _hex(r.lat, r.lng) for r in rest.itertuples()}
    assert cells == want
    sites = spark.read.parquet(f"{root}/sites.parquet").toPandas()
    got = {r.site_id: r for r in geo.cell_ring_competition_job(spark, root).collect()}
    for s in sites.itertuples():
        radius_km = 1.0 if pd.isna(s.radius_m) or s.radius_m == 0 else s.radius_m / 1000
        k = int(radius_km)
        sq, sr = _hex(s.lat, s.lng)
        inside = [r for r in rest.itertuples()
                  if (abs(want[r.restaurant_id][0] - sq) + abs(want[r.restaurant_id][1] - sr)
                      + abs(want[r.restaurant_id][0] - sq + want[r.restaurant_id][1] - sr)) / 2 <= k]
        prices = [r.avg_price for r in inside if r.avg_price == r.avg_price and r.avg_price is not None]
        g = got[s.site_id]
        assert (g.q, g.r, g.k, g.cell_count, g.competitor_count) == (sq, sr, k, 3 * k * (k + 1) + 1, len(inside))
        if prices:
            assert g.avg_price == pytest.approx(sum(prices) / len(prices)) and g.min_price == min(prices)
        else:
            assert g.avg_price is None


def test_dbscan_dense_cell_and_bridges(spark):
    import random
    rnd = random.Random(3)
    # Made-up points: a packed block of 60, a sparse chain leaving it, and two dense blocks 450 m apart.
    rows, pid = [], 1
    for _ in range(60):
        rows.append((pid, 51.5 + rnd.uniform(0, 0.0008), -0.1 + rnd.uniform(0, 0.0012))); pid += 1
    for i in range(8):
        rows.append((pid, 51.5 + 0.004 * (i + 1), -0.1)); pid += 1
    for _ in range(30):
        rows.append((pid, 51.6 + rnd.uniform(0, 0.0005), 0.0 + rnd.uniform(0, 0.0005))); pid += 1
    for _ in range(30):
        rows.append((pid, 51.6 + 0.0045 + rnd.uniform(0, 0.0005), 0.0 + rnd.uniform(0, 0.0005))); pid += 1
    rows.append((pid, 10.0, 10.0))
    df = spark.createDataFrame(rows, "restaurant_id long, lat double, lng double")
    pts = {r[0]: (r[1], r[2]) for r in rows}
    for eps_km, ms in [(0.5, 5), (0.3, 3), (0.5, 20)]:
        want = brute_dbscan(pts, eps_km * 1000, ms)
        got = {r.restaurant_id: r.cluster_id for r in dbscan.geo_dbscan(df, eps_km, ms).collect()}
        assert got == want, (eps_km, ms)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cluster_summary_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rest = spark.read.parquet(f"{root}/restaurants.parquet").toPandas()
    rest = rest[rest.lat.notna() & rest.lng.notna()]
    labels = brute_dbscan({r.restaurant_id: (r.lat, r.lng) for r in rest.itertuples()}, 500.0, 5)
    rest = rest.assign(cluster_id=rest.restaurant_id.map(labels))
    got = {r.cluster_id: r for r in geo.cluster_summary_job(spark, root).collect()}
    want_ids = set(rest.cluster_id[rest.cluster_id >= 0]) | ({-1} if (rest.cluster_id == -1).any() else set())
    assert set(got) == want_ids
    for cid, g in got.items():
        members = rest[rest.cluster_id == cid]
        assert g.size == len(members)
        if cid == -1:
            assert g.members is None and g.center_lat is None
            continue
        assert g.members == sorted(members.restaurant_id.tolist())
        assert g.center_lat == pytest.approx(members.lat.mean()) and g.center_lng == pytest.approx(members.lng.mean())
        ratings = members.rating.dropna()
        assert (g.avg_rating is None) if ratings.empty else g.avg_rating == pytest.approx(ratings.mean())
