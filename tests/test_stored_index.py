"""The stored index against a comparison of every query with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from venuelens.functions.text import embed, embed_texts
from venuelens.plans import catalog

QUERIES = "request_id long, query string, n_results int, min_rating double, price_level int"


def test_feed_index_is_added_to_once(spark, sf001, tmp_path):
    path = str(tmp_path / "index")
    first = catalog.catalog_feed_index_job(spark, sf001, path)
    feed = catalog.source_union_job(spark, sf001).where("name IS NOT NULL")
    ids = feed.select(F.concat("name", F.lit(" - "), F.array_join(F.coalesce("categories", F.array()), " ")).alias("d"), "name").distinct()
    assert first.count() == first.select("id").distinct().count() == ids.count() > 0
    assert catalog.catalog_feed_index_job(spark, sf001, path).count() == 0
    assert spark.read.parquet(f"{path}/rows").count() == first.count()


@pytest.fixture(scope="module")
def index(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "restaurants")
    catalog.semantic_search_approx_job(spark, sf001, index_path=path)
    return path


def brute(rows, queries):
    """request_id, rank, id of the nearest eligible rows."""
    vectors = np.array([r.embedding for r in rows], float)
    out = []
    for q, v in zip(queries, embed_texts([q[1] for q in queries])):
        away = ((vectors - v.astype(float)) ** 2).sum(1).round(9)
        fits = [(d, r.id) for d, r in zip(away.tolist(), rows) if (q[3] is None or (r.rating is not None and r.rating >= q[3]))
                and (q[4] is None or r.price_level == q[4])]
        out += [(q[0], n, i) for n, (_, i) in enumerate(sorted(fits)[:max(0, 10 if q[2] is None else q[2])], 1)]
    return out


def made_up_queries(rows):
    texts = ["italian pizza", "", "sushi", "Café Roma", rows[0].document, rows[1].document, "zzz qqq", "coffee and cake", "42"]
    options = [(None, None, None), (3, None, None), (0, None, None), (40, 4.5, None), (None, 4.9, 3), (5, None, 9), (2000, None, 1)]
    return [(i, t, *o) for i, (t, o) in enumerate((t, o) for t in texts for o in options)]


def test_reading_the_nearest_cells_finds_most(spark, sf001, index):
    near = {(r.request_id, r.id) for r in catalog._searched(spark, sf001, index, exact=False).collect()}
    all_ = {(r.request_id, r.id) for r in catalog._searched(spark, sf001, index).collect()}
    assert len(near & all_) >= 0.9 * len(all_) > 0


def test_job_answers_from_the_given_index(spark, sf001, tmp_path):
    path = str(tmp_path / "index")
    first = catalog.stored_index_search_job(spark, sf001, path)
    stored = spark.read.parquet(f"{path}/rows").count()
    assert spark_rows(first) == spark_rows(catalog.stored_index_search_job(spark, sf001, path))
    assert spark.read.parquet(f"{path}/rows").count() == stored
