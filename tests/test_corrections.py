"""Search against brute force, streams over both table layouts, reruns, and texts at the edge of a rule."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens.functions.text import embed, is_json_object
from venuelens.operators import dbscan, publish, social
from venuelens.plans import catalog as catalog_jobs
from venuelens.plans import jobs


def nearest(vectors, ids, query, k, fits):
    away = {i: round(float(((np.array(v, float) - query) ** 2).sum()), 6) for i, v, ok in zip(ids, vectors, fits) if ok}
    return sorted(away.values())[:k]


def test_an_empty_rerun_clears_its_date_only(spark, tmp_path):
    path, days = str(tmp_path / "out"), [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    df = spark.createDataFrame([(1,), (2,)], "restaurant_id long")
    for day in days:
        schema = publish.publish(df, path, day)
    publish.publish(df.where("false"), path, days[0])
    assert [publish.read_published(spark, path, schema, d).count() for d in days] == [0, 2]


def test_catalogue_refresh_adds_nothing_the_second_time(spark, sf001, tmp_path):
    index = str(tmp_path / "index")
    sizes = []
    for n in range(2):
        catalog_jobs.catalog_etl_job(spark, sf001, out_path=str(tmp_path / str(n)), index_path=index)
        sizes.append(spark.read.parquet(index).count())
    assert sizes[0] == sizes[1] > 0


def test_social_batch_has_topics_and_a_graph(spark, sf001, tmp_path):
    out = str(tmp_path / "batch")
    got = jobs.social_batch_job(spark, sf001, out_path=out)
    assert "topics" in got.columns and spark.read.parquet(f"{out}/graph").count() > 0


@pytest.fixture
def busy(spark):
    """Made-up posts: 150 about one restaurant, and one about a name without letters."""
    at = dt.datetime(2025, 12, 30)
    rows = [(i, at, f"Lunch at Blue Door was great {i}", "u", 1, 1) for i in range(150)] + [(900, at, "we love *** so much", "u", 1, 1)]
    posts = spark.createDataFrame(rows, "post_id long, date timestamp, text string, username string, likes long, retweets long")
    return posts, spark.createDataFrame([(1, "Blue Door"), (2, "***")], "restaurant_id long, name string")


def test_all_posts_count_without_a_limit(spark, busy):
    every = social.mention_search(*busy, limit=None)
    sentiments = social.sentiment_classify(spark, every.select("post_id", "text"))
    counts = {r.restaurant_id: r.positive for r in social.sentiment_distribution(every, sentiments).collect()}
    assert counts == {1: 150, 2: 1}
    assert social.mention_search(*busy).groupBy("restaurant_id").count().where("restaurant_id = 1").first()["count"] == 100


def test_confidence_of_long_and_plain_texts(spark):
    texts = spark.createDataFrame([(1, "great " * 2000), (2, "a table by the window")], "post_id long, text string")
    assert {r.post_id: r.confidence for r in social.sentiment_classify(spark, texts).collect()}[1] == pytest.approx(1.0)
    assert {r.post_id: r.emotion for r in social.emotion_classify(spark, texts, ["post_id"]).collect()} == {1: "joy", 2: "joy"}


def test_json_objects_by_the_letter(spark):
    values = {'{"a":1}': True, ' {"a":[1,{"b":null}]} ': True, "{}": True, '{"a":1} junk': False, "{'a':1}": False, "[1]": False,
              '{"a":': False, '{"a":1},{"b":2}': False, "": False, "null": False}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", is_json_object(F.col("v")).alias("ok")).collect()
    assert {r.v: r.ok for r in rows} == values


def test_clusters_at_the_pole_and_across_the_date_line(spark):
    step = 300 / 111195
    rows = [(i, 89.9999, 51.0 * i) for i in range(7)] + [(100 + i, 0.0, 180 - step * i) for i in range(5)]
    rows += [(200 + i, 0.0, -180 + step * (i + 1)) for i in range(5)] + [(300, 45.0, 0.0)]
    got = {r.restaurant_id: r.cluster_id for r in dbscan.geo_dbscan(
        spark.createDataFrame(rows, "restaurant_id long, lat double, lng double"), 0.5, 3).collect()}
    assert got == {i: 0 if i < 100 else 100 if i < 300 else -1 for i, _, _ in rows}
    assert math.isclose(step * 111195, 300)
