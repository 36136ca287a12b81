"""Stored tables that are brought up to date: the catalogue, the market figures, and what offers led to."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from venuelens.functions.text import is_json_object
from venuelens.operators import redemption, refresh
from venuelens.plans import catalog
from venuelens.sources import versions
from venuelens.streaming import records

T0 = dt.datetime(2025, 1, 1, 12)


def test_only_whole_objects_are_json(spark):
    texts = ['{"a":1}', ' {"a": [1, {"b": "]}"}]} ', "{}", '{"a":1}]', '{"a":1}] junk', '{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}',
             '{"a":1},"k":{"b":2}', '{"a":', "[1]", "1", "", "null", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.ok for r in sorted(rows)] == [True] * 3 + [False] * 11 + [None]


def response(i, endpoint, hours, body, site=None, place=None, status=200):
    return (i, endpoint, site, place, T0 + dt.timedelta(hours=hours), status, body if isinstance(body, str) or body is None else json.dumps(body))


def test_catalog_refresh_merges_adds_and_keeps(spark):
    """Invented places: one with newer details, one with older ones, a shared place id, and unknown places."""
    cat = spark.createDataFrame([
        (1, "a", "Old", 1.0, 2.0, 3.0, 5, 1, T0), (2, "b", "B", 1.0, 2.0, float("nan"), None, None, T0 + dt.timedelta(hours=9)),
        (3, "a", "Twin", None, None, None, None, None, T0), (4, "A", "Case", 1.0, 1.0, 1.0, 1, 1, T0)],
        "restaurant_id long, place_id string, name string, lat double, lng double, rating double, user_ratings_total long, price_level int, updated_at timestamp")
    found = {"status": "OK", "results": [{"place_id": p, "name": n, "geometry": {"location": {"lat": 5.0, "lng": 6.0}}} for p, n in (("a", "x"), ("new", "New"), ("bare", "Bare"))]}
    details = lambda **x: {"status": "OK", "result": x}
    rows = [response(1, "nearbysearch", 1, found, site=7), response(2, "details", 2, details(name="Fresh", rating=4.5), place="a"),
            response(3, "details", 2, details(name="Late", rating=1.0), place="b"), response(4, "details", 3, details(rating=4.0), place="new"),
            response(5, "details", 9, '{"status":"OK","result":{"name":"Broken"}}]', place="a"), response(6, "details", 9, None, place="a", status=500)]
    resp = spark.createDataFrame(rows, "response_id long, endpoint string, site_id long, place_id string, fetched_at timestamp, http_status int, body string")
    got = refresh.catalog_refresh(cat, resp)
    by = {(r.restaurant_id, r.place_id): r for r in got.collect()}
    assert len(by) == 6
    a = by[1, "a"]
    assert (a.name, a.rating, a.user_ratings_total, a.lat, a.status) == ("Fresh", 4.5, 5, 1.0, "refreshed") and a.updated_at == T0 + dt.timedelta(hours=2)
    assert by[3, "a"].name == "Fresh" and by[3, "a"].lat is None
    assert (by[2, "b"].name, by[2, "b"].rating, by[2, "b"].status) == ("B", None, "kept") and by[4, "A"].status == "kept"
    new = by[None, "new"]
    assert (new.name, new.rating, new.lat, new.status) == ("New", 4.0, 5.0, "new") and new.updated_at == T0 + dt.timedelta(hours=3)
    assert by[None, "bare"].updated_at == T0 + dt.timedelta(hours=1)
    again = refresh.catalog_refresh(got, resp)
    assert spark_rows(again.drop("status")) == spark_rows(got.drop("status"))
    assert {r.status for r in again.select("status").collect()} == {"kept"}


def test_catalog_refresh_job_keeps_versions(spark, sf001, tmp_path):
    path = str(tmp_path / "catalog")
    first = catalog.catalog_refresh_job(spark, sf001, path)
    second = catalog.catalog_refresh_job(spark, sf001, path)
    assert versions.newest_version(spark, path) == 2
    assert spark_rows(first.drop("status")) == spark_rows(second.drop("status"))
    assert first.where("status != 'kept'").count() and not second.where("status != 'kept'").count()


def plain_market_state(rows):
    """The winning record and the number of records of each location, one record after the other."""
    state = {}
    for key, (ts, value) in {(r[1], r[2]): (r[3], r[4]) for r in rows}.items():
        try:
            v = json.loads(value)
        except ValueError:
            continue
        if v.get("location") is None:
            continue
        at = dt.datetime.fromisoformat(v["timestamp"]) if v.get("timestamp") else dt.datetime.min
        order, kept = (at, ts, *key), state.get(v["location"])
        n = kept[2] + 1 if kept else 1
        state[v["location"]] = (order, v.get("total_restaurants"), n) if kept is None or order > kept[0] else (*kept[:2], n)
    return {k: (total, n) for k, (_, total, n) in state.items()}


def test_redemption_equals_brute_force(spark):
    rng = random.Random(9)
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    offers = [(i, rng.choice([1, 2, 3, None]), rng.randrange(3), minutes(rng.randrange(0, 200, 5))) for i in range(80)]
    lines = [(i, 1, rng.randrange(4), rng.choice([1, 2, 4, None]), rng.choice([1, 2, -1, None]), minutes(rng.randrange(-40, 210, 5)),
              rng.choice([None, Decimal("2.50"), Decimal("-1.00")])) for i in range(200)]
    used = defaultdict(dict)
    for receipt, _, restaurant, customer, quantity, at, amount in lines:
        fits = [(until, event) for event, c, r, until in offers if c is not None and (c, r) == (customer, restaurant)
                and until - dt.timedelta(minutes=30) <= at <= until]
        if fits and not (quantity or 0) < 0:
            used[restaurant].setdefault(max(fits)[1], []).append(amount or Decimal(0))
    want = []
    for r in sorted({o[2] for o in offers}):
        own = [o for o in offers if o[2] == r]
        want.append((r, len(own), len({o[1] for o in own if o[1] is not None}), len(used[r]), sum((sum(x) for x in used[r].values()), Decimal("0.00"))))
    got = redemption.offer_redemption(
        spark.createDataFrame(offers, "event_id long, customer_id long, restaurant_id long, valid_until timestamp"),
        spark.createDataFrame(lines, "receipt_id long, line_no int, restaurant_id long, customer_id long, quantity int, transaction_date timestamp, total_amount decimal(18,2)"))
    assert sorted(map(tuple, got.collect())) == want and any(w[3] for w in want)


@pytest.mark.parametrize("texts", [["a"], ["a", "b", "c"]])
def test_a_version_is_read_whole(spark, tmp_path, texts):
    path = str(tmp_path / "table")
    for n, text in enumerate(texts, 1):
        versions.write_version(spark.createDataFrame([(text,)], "t string"), path)
        assert versions.newest_version(spark, path) == n
        spark.createDataFrame([("half",)], "t string").write.parquet(f"{path}/version-{n + 1}-unfinished")  # a run that stopped before its switch
        assert [r.t for r in versions.read_newest(spark, path, "t string").collect()] == [text]
