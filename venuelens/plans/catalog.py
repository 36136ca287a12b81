"""Catalogue and similarity-search jobs over landed responses, listing pages and restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import catalog, history, market, matching, refresh, search, stored_index
from venuelens.session import run_folder
from venuelens.sources import landed, listings, posts, versions
from venuelens.sources.tables import DEFAULT_AS_OF, path_exists, read_table, read_written


def places_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.places_ingest(read_table(spark, root, "place_responses"))


def place_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.rejects(read_table(spark, root, "place_responses"))


def locality_label_job(spark: SparkSession, root: str) -> DataFrame:
    return landed.locality_label(read_table(spark, root, "sites"), read_table(spark, root, "place_responses"))


def posts_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return posts.posts_ingest(read_table(spark, root, "raw_posts"))


def listing_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_extract(read_table(spark, root, "listing_pages"))


def listing_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.listing_clean(listing_extract_job(spark, root))


def source_union_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.source_union(places_ingest_job(spark, root), listing_clean_job(spark, root))


def search_document_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_document(read_table(spark, root, "restaurants"))


def vector_index_upsert_job(spark: SparkSession, root: str, index_path: str | None = None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append new catalogue documents to the stored index and return the rows added.

    Without ``index_path`` the index is a new folder under the shared folder,
    so the first run adds every distinct id.
    """
    path = index_path or run_folder(spark, "vector-index")
    docs = catalog.search_document(read_table(spark, root, "restaurants"))
    stored = spark.read.parquet(path) if path_exists(spark, path) else None
    # The new rows are written to their own batch folder first, so the result
    # is read back from storage and does not re-run the anti-join against an
    # index that now holds them.
    batch = run_folder(spark, "vector-index-batch")
    rows = catalog.new_index_rows(docs, stored, as_of)
    rows.write.parquet(batch)
    added = read_written(spark, batch, rows.schema)
    added.write.mode("append").parquet(path)
    return added


def catalog_refresh_job(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """Merge landed place responses into the stored catalogue and return its new version.

    Without a stored version at ``catalog_path`` the run starts from the restaurants table. Rejected
    responses are stored beside it.
    """
    path = catalog_path or run_folder(spark, "restaurant-catalog")
    responses, restaurants = read_table(spark, root, "place_responses"), read_table(spark, root, "restaurants")
    start = refresh.catalog_refresh(restaurants, responses)
    stored = versions.read_newest(spark, path, start.schema)
    versions.write_version(landed.rejects(responses), f"{path}/rejects")
    return versions.write_version(start if stored is None else refresh.catalog_refresh(stored, responses), path)


def _place_locality(spark: SparkSession, root: str) -> DataFrame:
    labels = landed.locality_label(read_table(spark, root, "sites"), read_table(spark, root, "place_responses"))
    return labels.select("site_id", F.get(F.split("locality_label", ", "), 0).alias("locality"))


def _listings_with_locality(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "listing_pages").select("page_id", "locality")
    return listing_clean_job(spark, root).join(pages, "page_id")


def listing_match_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.listing_match_merge(places_ingest_job(spark, root), _listings_with_locality(spark, root),
                                       _place_locality(spark, root))


def listing_name_links_job(spark: SparkSession, root: str, min_similarity: float = matching.MIN_SIMILARITY) -> DataFrame:
    """Link restaurants to listings of their locality with similar names."""
    return matching.listing_name_links(read_table(spark, root, "restaurants"), _listings_with_locality(spark, root), min_similarity)


def venue_resolution_job(spark: SparkSession, root: str, max_distance_m: float = matching.SAME_VENUE_M) -> DataFrame:
    """Give the catalogue's entries of one venue a shared id."""
    return matching.venue_resolution(read_table(spark, root, "restaurants"), max_distance_m)


def catalog_etl_job(spark: SparkSession, root: str, out_path: str | None = None, index_path: str | None = None,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily refresh: ingest, clean, merge listings into places, union, coerce and index once.

    Rejected responses are written beside the catalogue. Returns the refreshed catalogue feed.
    """
    out = out_path or run_folder(spark, "catalog")
    places = places_ingest_job(spark, root)
    lst = _listings_with_locality(spark, root)
    merged = catalog.listing_match_merge(places, lst, _place_locality(spark, root))
    merged_places = merged.select("site_id", "place_id", "name", "lat", "lng", "rating",
                                  F.col("review_count").alias("user_ratings_total"), "price_level",
                                  "formatted_address", "open_now")
    feed = catalog.source_union(merged_places, lst.drop("locality"))
    feed.write.mode("overwrite").parquet(f"{out}/feed")
    landed.rejects(read_table(spark, root, "place_responses")).write.mode("overwrite").parquet(f"{out}/rejects")
    stored = read_written(spark, f"{out}/feed", feed.schema)
    docs = catalog.search_document(stored.where(F.col("name").isNotNull()).select(
        F.xxhash64("source", "site_id", "place_id", "page_id", "position").alias("restaurant_id"), "name",
        "rating", "price_level", "categories", "source"))
    index = index_path or f"{out}/index"
    known = spark.read.parquet(index) if path_exists(spark, index) else None
    new = catalog.new_index_rows(docs, known, as_of)
    path = run_folder(spark, "new-index-rows")  # written apart, as the index is read while they are found
    new.write.parquet(path)
    read_written(spark, path, new.schema).write.mode("append").parquet(index)
    return stored


def _index(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """The similarity index: a stored one when given, else embedded once from the catalogue.

    A freshly embedded index is written as a table in the shared folder and
    read back, so the encoder runs once per job however often the plan reads
    the index.
    """
    if index_path:
        return spark.read.parquet(index_path)
    docs = catalog.index_docs(read_table(spark, root, "restaurants"))
    path = run_folder(spark, "search-index")
    docs.write.parquet(path)
    return read_written(spark, path, docs.schema)


def text_embed_job(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of every catalogue document and every search query, in one vector space."""
    docs = _index(spark, root).select(F.lit("document").alias("kind"), F.col("id").alias("key"),
                                      F.col("document").alias("text"), "embedding")
    reqs = search.search_requests(read_table(spark, root, "api_requests"))
    q = reqs.select(F.lit("query").alias("kind"), F.col("request_id").cast("string").alias("key"),
                    F.col("query").alias("text"), search.embed(F.col("query")).alias("embedding"))
    return docs.unionByName(q)


def semantic_search_job(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    return search.semantic_search(search.search_requests(read_table(spark, root, "api_requests")),
                                  _index(spark, root, index_path))


def semantic_search_approx_job(spark: SparkSession, root: str, k: int = search.DEFAULT_K,
                               index_path: str | None = None) -> DataFrame:
    """Most of each request's nearest restaurants, read from the parts of a stored index nearest to it."""
    path = index_path or run_folder(spark, "restaurant-index")
    if not path_exists(spark, f"{path}/rows"):
        docs = catalog.search_document(read_table(spark, root, "restaurants"))
        columns = ["document", "name", "rating", "price_level", F.from_json("categories_json", "array<string>").alias("categories"), "source"]
        stored_index.add_documents(docs.groupBy("id").agg(F.min_by(F.struct(*columns), "restaurant_id").alias("d")).select("id", "d.*"), path)
    return _searched(spark, root, path, default_k=k, exact=False)


def _searched(spark: SparkSession, root: str, path: str, **options) -> DataFrame:
    """Every search request with a query, answered from the stored index at ``path``; only the queries are embedded."""
    reqs = search.search_requests(read_table(spark, root, "api_requests")).where(F.col("query").isNotNull())
    found = stored_index.search_index(spark, reqs.withColumn("embedding", search.embed(F.col("query"))), path, **options)
    return found.select("request_id", F.col("rank").cast("int"), "id", "name", "rating", "price_level", "categories", "source",
                        F.col("document").alias("matched_text"), "distance")


def catalog_feed_index_job(spark: SparkSession, root: str, index_path: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add the catalogue feed's new documents to the stored index and return them; nothing stored is embedded again."""
    path = index_path or run_folder(spark, "feed-index")
    return stored_index.add_documents(stored_index.feed_documents(source_union_job(spark, root)), path, as_of)


def stored_index_search_job(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """Answer every logged search request from the stored index of the catalogue feed, building it only if there is none."""
    path = index_path or run_folder(spark, "feed-index")
    if not path_exists(spark, f"{path}/rows"):
        catalog_feed_index_job(spark, root, path)
    return _searched(spark, root, path)


def similar_restaurants_job(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    return search.similar_restaurants(search.similar_requests(read_table(spark, root, "api_requests")),
                                      _index(spark, root, index_path))


def _members(spark: SparkSession, root: str) -> DataFrame:
    return market.site_members(read_table(spark, root, "sites"), read_table(spark, root, "restaurants"))


def successful_venues_job(spark: SparkSession, root: str) -> DataFrame:
    return search.successful_venues(spark, _members(spark, root), _index(spark, root))


def cuisine_insights_job(spark: SparkSession, root: str) -> DataFrame:
    return search.cuisine_insights(read_table(spark, root, "sites"), read_table(spark, root, "restaurants"), _index(spark, root))


def market_insights_job(spark: SparkSession, root: str) -> DataFrame:
    """The full site report: one member join feeding every per-site section.

    The members are written once as a table, so the four sections that read
    them do not each repeat the distance join.
    """
    sites = read_table(spark, root, "sites")
    found = _members(spark, root)
    path = run_folder(spark, "site-members")
    found.write.parquet(path)
    members = read_written(spark, path, found.schema)
    docs = _index(spark, root)
    summary = market.competition_summary(members)
    recs = market.recommendation_codes(F.col("total_restaurants"), F.col("avg_rating"), F.col("high_rated"))
    succ = search.successful_venues(spark, members, docs).groupBy("site_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "restaurant_id"))),
                    lambda x: x["restaurant_id"]).alias("successful_venue_ids"))
    report = (summary.join(market.cuisine_count(members), "site_id")
              .join(search.cuisine_insights(sites, read_table(spark, root, "restaurants"), docs), "site_id", "left")
              .join(succ, "site_id", "left"))
    return report.select(
        "site_id", "total_restaurants", "avg_rating", "high_rated",
        market.saturation_score(F.col("total_restaurants")).alias("saturation_score"),
        market.quality_score(F.col("avg_rating")).alias("quality_score"), "cuisine_count",
        recs.alias("recommendations"), "cuisine_matches", "cuisine_avg_rating",
        F.coalesce("successful_venue_ids", F.array().cast("array<bigint>")).alias("successful_venue_ids"))


def place_history_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Periods of every place's details, as the newest version of a stored table; ``rejects`` beside it holds unusable responses.

    The history follows from all landed responses, so one that arrives late finds its place.
    """
    out = out_path or run_folder(spark, "place-history")
    responses = read_table(spark, root, "place_responses")
    versions.write_version(landed.rejects(responses.where("endpoint = 'details'")), f"{out}/rejects")
    return versions.write_version(history.place_history(responses), out)
