"""Bringing stored tables up to date: the curated restaurant catalogue and the market figures of each location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.sources import landed
from venuelens.sources.tables import nan_to_null

CATALOG_COLUMNS = ["restaurant_id", "place_id", "name", "lat", "lng", "rating", "user_ratings_total", "price_level", "updated_at"]
FRESH_FIELDS = ("name", "rating", "user_ratings_total", "price_level")
# The first fields order a location's records: the largest is the current one, and a null counts as the smallest.
MARKET_STATE_SCHEMA = ("location string, latest struct<event_ts: timestamp, bus_timestamp: timestamp, bus_partition: int, "
                       "bus_offset: bigint, total_restaurants: bigint, avg_rating: double, high_rated_competitors: bigint>, "
                       "updates bigint")


def catalog_refresh(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """The whole catalogue with newer place details merged in and unknown places added.

    ``status`` is ``refreshed`` where the latest details are newer than the row, ``new`` for places
    that no row has, and else ``kept``. Details never blank a field or move a restaurant. Running it
    again on its own result changes only the status.
    """
    details = landed.latest_details(responses).where(F.col("place_id").isNotNull()).select(
        "place_id", F.col("fetched_at").alias("detailed_at"),
        *[F.col("detail_name" if c == "name" else c).alias(f"new_{c}") for c in FRESH_FIELDS])
    details = details.withColumn("new_rating", nan_to_null(F.col("new_rating")))
    newer = F.coalesce(F.col("detailed_at") > F.col("updated_at"), F.lit(False))
    fields = {c: F.when(newer, F.coalesce(f"new_{c}", c)).otherwise(F.col(c)).alias(c) for c in FRESH_FIELDS}
    known = (catalog.select(*CATALOG_COLUMNS).withColumn("rating", nan_to_null(F.col("rating")))
             .join(details, "place_id", "left")
             .select(*[fields.get(c, F.col(c)) for c in CATALOG_COLUMNS[:-1]],
                     F.when(newer, F.col("detailed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
                     F.when(newer, F.lit("refreshed")).otherwise(F.lit("kept")).alias("status")))
    places = landed.found_places(responses).where(F.col("place_id").isNotNull())
    first = places.groupBy("place_id").agg(F.min_by(F.struct("search_name", "lat", "lng", "searched_at"), "site_id").alias("p"))
    new = (first.join(catalog.select("place_id"), "place_id", "left_anti").join(details, "place_id", "left")
           .select(F.lit(None).cast("bigint").alias("restaurant_id"), "place_id",
                   F.coalesce("new_name", "p.search_name").alias("name"), "p.lat", "p.lng",
                   *[F.col(f"new_{c}").alias(c) for c in FRESH_FIELDS[1:]],
                   F.coalesce("detailed_at", "p.searched_at").alias("updated_at"), F.lit("new").alias("status")))
    return known.unionByName(new)


def merge_market_state(state: DataFrame | None, records: DataFrame) -> DataFrame:
    """The current figures of each location from the state so far and newly seen, distinct records.

    The record with the latest event time wins whole, its nulls included, so the result does not
    depend on the order or the batches in which records arrive.
    """
    fields = ["event_ts", "bus_timestamp", "bus_partition", "bus_offset", "total_restaurants", "avg_rating", "high_rated_competitors"]
    new = records.where(F.col("location").isNotNull()).select("location", F.struct(*fields).alias("latest"), F.lit(1).cast("long").alias("updates"))
    rows = new if state is None else state.unionByName(new)
    return rows.groupBy("location").agg(F.max("latest").alias("latest"), F.sum("updates").alias("updates"))
