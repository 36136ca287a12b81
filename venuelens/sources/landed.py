"""Landed map-service responses: nearby search, place details and reverse geocodes.

Bodies are parsed with declared schemas. A response is usable when its HTTP
status is 200 and its body is a JSON object with status ``OK``; a
``ZERO_RESULTS`` body is valid but yields nothing; everything else (other
statuses, HTTP errors, truncated or unparseable bodies) goes to a reject
output.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.text import is_json_object

NEARBY_SCHEMA = ("status string, results array<struct<place_id: string, name: string, "
                 "geometry: struct<location: struct<lat: double, lng: double>>, vicinity: string, types: array<string>>>")
DETAILS_SCHEMA = ("status string, result struct<name: string, rating: double, user_ratings_total: double, "
                  "price_level: double, formatted_address: string, opening_hours: struct<open_now: boolean>, "
                  "reviews: array<struct<author_name: string, rating: double, text: string, time: bigint>>>")
GEOCODE_SCHEMA = ("status string, results array<struct<address_components: array<struct<long_name: string, "
                  "short_name: string, types: array<string>>>, formatted_address: string>>")
VALID_STATUSES = ("OK", "ZERO_RESULTS")


def classify(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Responses of one endpoint with parsed body ``j`` and a ``usable``/``valid`` verdict."""
    r = responses.where(F.col("endpoint") == endpoint)
    parsed = F.when(is_json_object(F.col("body")), F.from_json("body", schema))
    r = r.withColumn("j", parsed)
    ok_http = (F.col("http_status") == 200) & F.col("j").isNotNull()
    return r.withColumns({
        "valid": ok_http & F.col("j.status").isin(*VALID_STATUSES),
        "usable": ok_http & (F.col("j.status") == "OK"),
    })


def rejects(responses: DataFrame) -> DataFrame:
    """Responses that are not valid for their endpoint, with a reason."""
    body_ok = is_json_object(F.col("body"))
    status = F.get_json_object("body", "$.status")
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(~F.coalesce(body_ok, F.lit(False)), F.lit("unparseable_body"))
              .when(~F.coalesce(status.isin(*VALID_STATUSES), F.lit(False)), F.lit("status"))
              .otherwise(F.lit(None)))
    return (responses.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "endpoint", "site_id", "place_id", "fetched_at", "http_status", "reason", "body"))


def _latest(df: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def found_places(responses: DataFrame) -> DataFrame:
    """One row per site and place of its latest usable nearby search, with the time of the search."""
    nearby = _latest(classify(responses, "nearbysearch", NEARBY_SCHEMA).where("usable"), "site_id")
    return nearby.select("site_id", "fetched_at", F.explode("j.results").alias("p")).select(
        "site_id", F.col("p.place_id").alias("place_id"), F.col("p.name").alias("search_name"),
        F.col("p.geometry.location.lat").alias("lat"), F.col("p.geometry.location.lng").alias("lng"),
        F.col("fetched_at").alias("searched_at"))


def usable_details(responses: DataFrame) -> DataFrame:
    """Every usable details response that has a result, as columns."""
    return (classify(responses, "details", DETAILS_SCHEMA).where(F.col("usable") & F.col("j.result").isNotNull())
            .select("response_id", "place_id", "fetched_at", F.col("j.result.name").alias("detail_name"),
                    F.col("j.result.rating").alias("rating"),
                    F.col("j.result.user_ratings_total").try_cast("bigint").alias("user_ratings_total"),
                    F.col("j.result.price_level").try_cast("int").alias("price_level"),
                    F.col("j.result.formatted_address").alias("formatted_address"),
                    F.col("j.result.opening_hours.open_now").alias("open_now"), F.col("j.result.reviews").alias("reviews")))


def latest_details(responses: DataFrame) -> DataFrame:
    """The latest usable details response of each place."""
    return _latest(usable_details(responses), "place_id")


def places_ingest(responses: DataFrame) -> DataFrame:
    """One place row per site and search result, with fields of its latest usable details."""
    details = latest_details(responses).drop("response_id", "fetched_at").withColumn(
        "reviews", F.transform("reviews", lambda v: F.struct(v["text"].alias("text"), v["rating"].alias("rating"))))
    return found_places(responses).join(details, "place_id", "left").select(
        "site_id", "place_id", F.coalesce("detail_name", "search_name").alias("name"), "lat", "lng", "rating",
        "user_ratings_total", "price_level", "formatted_address", "open_now", "reviews")


@F.pandas_udf(T.StringType())
def coordinate_text(lat: pd.Series, lng: pd.Series) -> pd.Series:
    """'lat, lng' with each number in shortest round-trip decimal form."""
    return pd.Series([None if a is None or b is None or a != a or b != b else f"{a!r}, {b!r}"
                      for a, b in zip(lat.tolist(), lng.tolist())], dtype=object)


def locality_label(sites: DataFrame, responses: DataFrame) -> DataFrame:
    """'city, state' from each site's latest reverse geocode, or its coordinates when the lookup failed."""
    geo = _latest(classify(responses, "geocode", GEOCODE_SCHEMA), "site_id").select(
        "site_id", "http_status", "j")
    s = sites.select("site_id", "lat", "lng").join(geo, "site_id", "left")
    first = F.get(F.col("j.results"), 0)
    comps = first["address_components"]

    def pick(type_name: str, field: str) -> Column:
        hit = F.get(F.filter(comps, lambda c: F.array_contains(c["types"], type_name)), 0)
        return F.coalesce(hit[field], F.lit(""))

    failed = F.col("http_status").isNull() | (F.col("http_status") != 200) | F.col("j").isNull()
    label = (F.when(failed, coordinate_text(F.col("lat"), F.col("lng")))
             .when(F.coalesce(F.size(F.col("j.results")), F.lit(0)) == 0, F.lit(None).cast("string"))
             .otherwise(F.concat(pick("locality", "long_name"), F.lit(", "),
                                 pick("administrative_area_level_1", "short_name"))))
    return s.select("site_id", label.alias("locality_label"))
