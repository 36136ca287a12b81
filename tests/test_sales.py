"""Sales and customer queries against reference SQL at sf0.01 and on the odd tables."""

import pytest

from tests.conftest import assert_same, sql_text
from venuelens.plans import jobs, sales

CASES = [
    ("pos_scan", sales.pos_scan_job),
    ("pos_top_items", sales.pos_top_items_job),
    ("pos_peak_hours", sales.pos_peak_hours_job),
    ("daily_demand", sales.daily_demand_job),
    ("customer_favorites", sales.customer_favorites_job),
    ("customer_preferred_day", sales.customer_preferred_day_job),
    ("customer_migration", sales.customer_migration_job),
    ("monitored_pos_daily", jobs.monitored_pos_daily_job),
    ("monitored_hourly_load", jobs.monitored_hourly_load_job),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql_text(name))


def test_migration_golden(spark):
    from venuelens.operators import migration
    # A on days 1 and 3, B on day 6 for one customer; A on day 2, B on day 5 for another.
    rows = [(1, 10, "2025-12-01 10:00:00"), (1, 10, "2025-12-03 10:00:00"), (1, 20, "2025-12-06 10:00:00"),
            (2, 10, "2025-12-02 10:00:00"), (2, 20, "2025-12-05 10:00:00"), (2, 20, "2025-12-05 10:00:00"),
            (3, 10, None)]
    df = spark.createDataFrame(rows, "customer_id long, restaurant_id long, ts string").selectExpr(
        "customer_id", "restaurant_id", "CAST(ts AS TIMESTAMP) AS visit_ts", "'pos' AS source")
    got = [tuple(r) for r in migration.customer_migration(df).collect()]
    assert got == [(10, 1, 20, 2, 3)]


def test_migration_origin_filter_equals_filtered_result(spark, sf001):
    from pyspark.sql import functions as F

    from venuelens.operators import migration
    visits = spark.read.parquet(f"{sf001}/visits.parquet")
    origins = spark.read.parquet(f"{sf001}/restaurants.parquet").where("monitored").select("restaurant_id")
    full = migration.customer_migration(visits).join(
        origins.select(F.col("restaurant_id").alias("origin_id")), "origin_id", "left_semi")
    part = migration.customer_migration(visits, origin_ids=origins)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, part.collect()))


def test_migration_of_busy_customers_and_origins_in_blocks(spark, monkeypatch):
    import random
    from collections import defaultdict

    from venuelens.operators import migration
    # Small blocks: busy origins are shared by several, and a busy customer's visits are taken a few at a time.
    monkeypatch.setattr(migration, "BLOCK_VISITS", 50)
    monkeypatch.setattr(migration, "PAIRS_AT_ONCE", 200)
    rng = random.Random(5)
    rows = [(1 if rng.random() < 0.4 else rng.randrange(2, 40), min(rng.randrange(30), rng.randrange(30)), rng.randrange(400)) for _ in range(600)]
    visits = spark.createDataFrame(rows, "customer_id long, restaurant_id long, day int").selectExpr(
        "customer_id", "restaurant_id", "timestamp_micros(unix_micros(timestamp'2025-06-14 00:00:00') + day * 43200000000) AS visit_ts")
    gaps, customers, own = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, r, d in set(rows):
        own[c].append((r, d))
    for c, made in own.items():
        for a, t1 in made:
            for b, t2 in made:
                if a != b and t1 < t2 and t2 >= 2 * (201 - 90):  # times are half days from 14 June, 201 days before the end
                    gaps[a, b].append(t2 - t1)
                    customers[a, b].add(c)
    want = []
    for a in {a for a, _ in gaps}:
        best = sorted((-len(customers[a, b]), b) for x, b in gaps if x == a)[:10]
        want += [(a, i, b, -n, sum(gaps[a, b]) // (2 * len(gaps[a, b]))) for i, (n, b) in enumerate(best, 1)]
    assert sorted(map(tuple, migration.customer_migration(visits, as_of="2026-01-01 00:00:00").collect())) == sorted(want)
