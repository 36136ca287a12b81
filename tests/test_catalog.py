"""Catalogue, ingestion and search: reference SQL, brute-force checks and golden cases."""

import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, spark_rows, sql_text
from venuelens.functions.text import embed_texts
from venuelens.operators import catalog
from venuelens.plans import catalog as jobs
from venuelens.plans import sales
from venuelens.plans import social as social_jobs

CASES = [
    ("posts_ingest", jobs.posts_ingest_job),
    ("mention_search", social_jobs.mention_search_job),
    ("social_engagement", social_jobs.social_engagement_job),
    ("customer_recommendations", sales.customer_recommendations_job),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_document_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    got = jobs.search_document_job(spark, root).withColumn(
        "categories_json", F.to_json(F.from_json("categories_json", "array<string>")))
    want = duck_rows(root, sql_text("search_document"))
    got_rows = spark_rows(got)
    assert len(got_rows) == len(want)
    norm = lambda rows: sorted((r[:6] + (tuple(json.loads(r[6])), r[7])) for r in rows)
    assert norm(got_rows) == norm(want)


def _latest(df, key):
    return df.sort_values(["fetched_at", "response_id"]).groupby(key).tail(1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_places_ingest_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    pr = pd.read_parquet(f"{root}/place_responses.parquet")

    def parse(b):
        try:
            j = json.loads(b)
            return j if isinstance(j, dict) else None
        except (TypeError, ValueError):
            return None

    pr["j"] = pr.body.map(parse)
    ok = pr[(pr.http_status == 200) & pr.j.map(lambda j: j is not None and j.get("status") == "OK")]
    near = _latest(ok[ok.endpoint == "nearbysearch"], "site_id")
    det = ok[(ok.endpoint == "details") & ok.j.map(lambda j: j.get("result") is not None)]
    det = {r.place_id: r.j["result"] for r in _latest(det, "place_id").itertuples()}
    want = set()
    for r in near.itertuples():
        for p in r.j.get("results", []):
            d = det.get(p["place_id"], {})
            want.add((r.site_id, p["place_id"], d.get("name") or p["name"], d.get("rating"),
                      d.get("user_ratings_total"), d.get("price_level"), (d.get("opening_hours") or {}).get("open_now")))
    got = {(r.site_id, r.place_id, r.name, r.rating, r.user_ratings_total, r.price_level, r.open_now)
           for r in jobs.places_ingest_job(spark, root).collect()}
    assert got == want


def test_listing_clean_golden(spark):
    rows = [(1, 1, "A", "/a", "4.5 star rating", "120 reviews", "$$", ["x"]),
            (1, 2, "B", None, "Rating: high", "1 review", None, None),
            (1, 3, "", "/c", "4.0", None, "£", None),
            (1, 4, None, "/d", None, None, None, None),
            (1, 5, " ", None, "3.5", "1,204 reviews", "€€€", [])]
    df = spark.createDataFrame(rows, "page_id long, position int, name string, url string, rating_label string, "
                                     "reviews string, price_range string, categories array<string>").withColumn(
        "scraped_at", F.current_timestamp())
    got = {r.position: r for r in catalog.listing_clean(df).collect()}
    assert set(got) == {1, 2, 5}
    assert (got[1].rating, got[1].review_count, got[1].price_level, got[1].source) == (4.5, 120, 2, "listing")
    assert (got[2].rating, got[2].review_count, got[2].price_level, got[2].url, got[2].categories) == (None, 0, None, "", [])
    assert (got[5].rating, got[5].review_count, got[5].price_level) == (3.5, 0, 3)


def test_vector_index_upsert_is_idempotent(spark, sf001, tmp_path):
    path = str(tmp_path / "index")
    first = jobs.vector_index_upsert_job(spark, sf001, index_path=path)
    n_docs = jobs.search_document_job(spark, sf001).select("id").distinct().count()
    assert first.count() == n_docs
    dims = {r.n for r in first.select(F.size("embedding").alias("n")).distinct().collect()}
    assert len(dims) == 1
    assert jobs.vector_index_upsert_job(spark, sf001, index_path=path).count() == 0
    assert spark.read.parquet(path).count() == n_docs


def test_semantic_search_respects_filters_and_k(spark, sf001):
    res = jobs.semantic_search_job(spark, sf001)
    reqs = spark.read.parquet(f"{sf001}/api_requests.parquet").where("route = '/search/semantic'")
    joined = res.join(reqs.select("request_id", "search"), "request_id")
    bad = joined.where("(search.min_rating IS NOT NULL AND NOT rating >= search.min_rating) OR "
                       "(search.price_level IS NOT NULL AND NOT price_level = search.price_level) OR "
                       "rank > coalesce(search.n_results, 10)")
    assert bad.count() == 0
    ordered = res.groupBy("request_id").agg(F.collect_list(F.struct("rank", "distance")).alias("l")).collect()
    for r in ordered:
        d = [x.distance for x in sorted(r.l)]
        assert d == sorted(d)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_locality_label_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    sites = pd.read_parquet(f"{root}/sites.parquet")
    pr = pd.read_parquet(f"{root}/place_responses.parquet")
    geo = _latest(pr[pr.endpoint == "geocode"], "site_id").set_index("site_id")
    want = {}
    for s in sites.itertuples():
        label = f"{s.lat!r}, {s.lng!r}"
        if s.site_id in geo.index:
            g = geo.loc[s.site_id]
            try:
                j = json.loads(g.body) if g.http_status == 200 and g.body is not None else None
            except ValueError:
                j = None
            if isinstance(j, dict):
                results = j.get("results") or []
                if not results:
                    label = None
                else:
                    comps = results[0].get("address_components") or []
                    city = next((c.get("long_name") for c in comps if "locality" in (c.get("types") or [])), None)
                    state = next((c.get("short_name") for c in comps
                                  if "administrative_area_level_1" in (c.get("types") or [])), None)
                    label = f"{city or ''}, {state or ''}"
        want[s.site_id] = label
    got = {r.site_id: r.locality_label for r in jobs.locality_label_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_place_rejects_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    pr = pd.read_parquet(f"{root}/place_responses.parquet")

    def valid(r):
        if r.http_status != 200 or r.body is None:
            return False
        try:
            j = json.loads(r.body)
        except ValueError:
            return False
        return isinstance(j, dict) and j.get("status") in ("OK", "ZERO_RESULTS")

    want = {r.response_id for r in pr.itertuples() if not valid(r)}
    got = {r.response_id for r in jobs.place_rejects_job(spark, root).collect()}
    assert got == want


def test_similar_restaurants_exclude_anchor_and_order(spark, sf001):
    res = jobs.similar_restaurants_job(spark, sf001)
    assert res.where(F.col("id") == F.col("anchor_id")).count() == 0
    reqs = spark.read.parquet(f"{sf001}/api_requests.parquet").where("route = '/restaurants/similar'")
    over = res.join(reqs.select("request_id", "similar"), "request_id").where(
        F.col("rank") > F.coalesce(F.col("similar.n_results"), F.lit(5)))
    assert over.count() == 0
    for r in res.groupBy("request_id").agg(F.collect_list(F.struct("rank", "distance")).alias("l")).collect():
        d = [x.distance for x in sorted(r.l)]
        assert d == sorted(d)


def test_listing_match_merge_golden(spark):
    places = spark.createDataFrame(
        [(1, "p1", "Blue Kitchen Cafe", None, None, None), (1, "p2", "Salt Crate", 4.1, 12, 2),
         (2, "p3", "Harbour Table", None, None, None)],
        "site_id long, place_id string, name string, rating double, user_ratings_total long, price_level int"
    ).selectExpr("*", "0.0 AS lat", "0.0 AS lng", "'x' AS formatted_address", "true AS open_now")
    listings = spark.createDataFrame(
        [(10, 1, "Blue Kitchen Café", 4.5, 120, 2, "Kingsmere"), (10, 2, "Salt Crate", 3.0, 5, 1, "Kingsmere"),
         (11, 1, "Harbour Table", 3.9, 40, 3, "Lowther")],
        "page_id long, position int, name string, rating double, review_count long, price_level int, locality string")
    loc = spark.createDataFrame([(1, "Kingsmere"), (2, " kingsmere")], "site_id long, locality string")
    got = {r.place_id: r for r in catalog.listing_match_merge(places, listings, loc).collect()}
    assert (got["p1"].rating, got["p1"].review_count, got["p1"].price_level) == (4.5, 120, 2)
    assert (got["p2"].rating, got["p2"].review_count, got["p2"].price_level) == (4.1, 12, 2)
    assert got["p3"].rating is None and got["p3"].matched_page_id is None


def test_names_are_scored_without_unfolding_their_vectors(spark):
    places = spark.createDataFrame(
        [(1, "a", "Old Copper Kettle", 1.0, 1.0, None, None, None, None, None)],
        "site_id long, place_id string, name string, lat double, lng double, rating double, user_ratings_total long, price_level int, "
        "formatted_address string, open_now boolean")
    listings = spark.createDataFrame([(7, 2, "Old Copper Kettle", 3.5, 9, 2, "York"), (7, 1, "Copper Kettle Old", 4.0, 8, 1, "york "), (6, 1, "Copper Mill", 1.0, 1, 1, "York")],
                                     "page_id long, position int, name string, rating double, review_count long, price_level int, locality string")
    got = catalog.listing_match_merge(places, listings, spark.createDataFrame([(1, "York")], "site_id long, locality string"))
    assert "posexplode" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.matched_page_id, r.matched_position, r.rating, r.match_cosine) for r in got.collect()] == [(7, 1, 4.0, pytest.approx(1.0, abs=1e-6))]


def test_best_listing_is_found_over_several_blocks_of_names(spark, monkeypatch):
    monkeypatch.setattr(catalog, "NAME_BLOCK", 4)
    rng = random.Random(3)
    name = lambda: " ".join(rng.sample(["Blue", "Old", "Kitchen", "Copper", "Café", "bar", "BAR", "Mill", "No 7"], rng.randint(1, 4)))  # made up for the test
    places = [(1 + n % 2, f"p{n}", name()) for n in range(60)]
    listings = [(100 - n, n % 3, name(), "York" if n % 2 else "Hull") for n in range(60)]
    got = catalog.listing_match_merge(
        spark.createDataFrame(places, "site_id long, place_id string, name string").selectExpr(
            "*", "0d AS lat", "0d AS lng", "0d AS rating", "0L AS user_ratings_total", "0 AS price_level", "'' AS formatted_address", "true AS open_now"),
        spark.createDataFrame(listings, "page_id long, position int, name string, locality string").selectExpr("*", "0d AS rating", "0L AS review_count", "0 AS price_level"),
        spark.createDataFrame([(1, "Hull"), (2, " york")], "site_id long, locality string"))
    assert "ArrowEvalPython" not in got._jdf.queryExecution().executedPlan().toString()  # it would get every pair of names as a row
    words, vector = lambda text: set(text.lower().split()), dict(zip(names := sorted({r[2] for r in places + listings}), embed_texts(names)))
    want = {}
    for site, place, own in places:
        found = [(-round(float((vector[own] * vector[other]).sum(dtype=float)), 12), page, position) for page, position, other, town in listings
                 if town == ("Hull", "York")[site - 1] and words(own) & words(other)]
        want[place] = min((f for f in found if -f[0] >= 0.7), default=(None, None, None))
    assert {r.place_id: (r.match_cosine and -r.match_cosine, r.matched_page_id, r.matched_position) for r in got.collect()} == want
    assert {page is None for _, page, _ in want.values()} == {True, False}
