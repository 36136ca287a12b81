"""Market analysis around candidate sites.

Everything starts from one distance join of sites to restaurants
(``site_members``); the per-site summaries are aggregates over it, so a full
report shares one join and one shuffle on ``site_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.geo import DEFAULT_CELL_DEG, explode_cover, haversine_m, with_grid_cell
from venuelens.functions.ranking import top_k
from venuelens.operators.cell_blocks import chord, meet_in_cells, squared_chords
from venuelens.sources.tables import nan_to_null

DEFAULT_RADIUS_M = 5000
# Keyword that admits every venue, compared trimmed and lower-cased.
ANY_VENUE_KEYWORD = "restaurant"
HIGH_RATING = 4.0


def located_restaurants(restaurants: DataFrame) -> DataFrame:
    """Restaurants with coordinates, NaN ratings normalised to null."""
    located = restaurants.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    if "rating" in located.columns:
        located = located.withColumn("rating", nan_to_null(F.col("rating")))
    return located


def effective_radius(radius: Column, default_m: float = DEFAULT_RADIUS_M) -> Column:
    return F.when(radius.isNull() | (radius == 0), F.lit(float(default_m))).otherwise(radius.cast("double"))


def narrowing_word(keyword: Column) -> Column:
    """What a venue's name or one of its categories must hold, in lower case; null where any venue will do."""
    return F.when(F.lower(F.trim(keyword)) != F.lit(ANY_VENUE_KEYWORD), F.lower(keyword))


def keyword_match(keyword: Column, name: Column, categories: Column) -> Column:
    kw = narrowing_word(keyword)
    in_name = F.coalesce(F.lower(name).contains(kw), F.lit(False))
    in_cats = F.coalesce(F.exists(categories, lambda c: F.lower(c).contains(kw)), F.lit(False))
    return kw.isNull() | in_name | in_cats


def within_radius(probe: DataFrame, restaurants: DataFrame, radius: Column, probe_lat: str = "lat",
                  probe_lng: str = "lng", distance=haversine_m, strict: bool = False) -> DataFrame:
    """Distance join: probe rows to restaurants within ``radius`` metres.

    ``distance`` is a column function (haversine by default); ``strict`` keeps
    only pairs strictly closer than the radius.

    Restaurants are bucketed on the degree grid; each probe row is expanded to
    the cells its radius box covers, and the equi-join on the cell is followed
    by the exact distance test. Each (probe, restaurant) pair meets in one cell
    only, the restaurant's own, so no de-duplication is needed.
    """
    rest = with_grid_cell(located_restaurants(restaurants).withColumnRenamed("lat", "r_lat")
                          .withColumnRenamed("lng", "r_lng"), "r_lat", "r_lng")
    p = (probe.withColumn("_radius", radius)
         .withColumnRenamed(probe_lat, "p_lat").withColumnRenamed(probe_lng, "p_lng"))
    p = explode_cover(p, F.col("_radius"), "p_lat", "p_lng")
    joined = p.join(rest, ["gy", "gx"]).withColumn(
        "distance_m", distance("p_lat", "p_lng", "r_lat", "r_lng"))
    keep = F.col("distance_m") < F.col("_radius") if strict else F.col("distance_m") <= F.col("_radius")
    return joined.where(keep).drop("gy", "gx", "_radius")


def site_members(sites: DataFrame, restaurants: DataFrame, default_radius_m: float = DEFAULT_RADIUS_M,
                 use_keyword: bool = True, fixed_radius_m: float | None = None) -> DataFrame:
    """Every restaurant within each site's radius that matches its keyword.

    Output columns: site_id, restaurant_id, distance_m and the restaurant's
    attributes (name, lat, lng, rating, price_level, avg_price, categories,
    specialty). Catalyst prunes the ones a consumer does not read.
    """
    s = sites.select("site_id", "lat", "lng", "radius_m", "keyword")
    radius = F.lit(float(fixed_radius_m)) if fixed_radius_m is not None else effective_radius(
        F.col("radius_m"), default_radius_m)
    r = restaurants.select("restaurant_id", "name", "lat", "lng", "rating", "price_level", "avg_price",
                           "categories", "specialty")
    m = within_radius(s, r, radius)
    if use_keyword:
        m = m.where(keyword_match(F.col("keyword"), F.col("name"), F.col("categories")))
    return m.select("site_id", "restaurant_id", "distance_m", "name", F.col("r_lat").alias("lat"),
                    F.col("r_lng").alias("lng"), "rating", "price_level", "avg_price", "categories", "specialty")


def radius_search(members: DataFrame) -> DataFrame:
    return members.select("site_id", "restaurant_id", "distance_m")


def competition_summary(members: DataFrame) -> DataFrame:
    return members.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("total_restaurants"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") >= F.lit(HIGH_RATING)).alias("high_rated"),
    )


def price_level_distribution(members: DataFrame) -> DataFrame:
    return (members.where(F.col("price_level").isNotNull())
            .groupBy("site_id", "price_level").agg(F.count(F.lit(1)).alias("restaurants")))


def _member_categories(members: DataFrame) -> DataFrame:
    return members.select("site_id", F.explode("categories").alias("category")).where(F.col("category").isNotNull())


def cuisine_count(members: DataFrame) -> DataFrame:
    """Distinct category strings per site, 0 for a site whose members have none."""
    per_site = members.select("site_id").distinct()
    counts = _member_categories(members).groupBy("site_id").agg(F.count_distinct("category").alias("cuisine_count"))
    return per_site.join(counts, "site_id", "left").select(
        "site_id", F.coalesce(F.col("cuisine_count"), F.lit(0)).cast("long").alias("cuisine_count"))


def top_cuisines(members: DataFrame, k: int = 5) -> DataFrame:
    counts = _member_categories(members).groupBy("site_id", "category").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(counts, ["site_id"], [F.col("occurrences").desc(), F.col("category").asc()], k)
    return ranked.select("site_id", F.col("rank").cast("int"), "category", "occurrences")


def best_nearby(sites: DataFrame, restaurants: DataFrame, k: int = 10, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """The restaurants within ``radius_m`` of each site that can be among its ``k`` best-rated ones.

    These are the ``k`` best of each block of restaurants, so a site in a dense city does not bring
    along all restaurants around it.
    """
    reach = chord(radius_m) ** 2

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row in batch.itertuples(index=False):
                order = np.lexsort((row.o_restaurant_id, -np.nan_to_num(row.o_rating.astype(float))))
                for i, away in squared_chords(row.lat, row.lng, row.o_lat[order], row.o_lng[order]):
                    near = away <= reach
                    nth, at = np.nonzero(near & (near.cumsum(1, dtype=np.int32) <= k))
                    found = order[at]
                    parts.append((row.site_id[i + nth], row.o_restaurant_id[found], row.o_name[found], row.o_rating[found].astype(float)))
            if parts:
                yield pd.DataFrame(dict(zip(("site_id", "restaurant_id", "name", "rating"), map(np.concatenate, zip(*parts)))))

    rated = located_restaurants(restaurants).select("restaurant_id", "name", "lat", "lng", "rating")
    return meet_in_cells(sites.select("site_id", "lat", "lng"), rated, F.lit(float(radius_m)), DEFAULT_CELL_DEG, ("site_id", "restaurant_id"),
                         best, "site_id long, restaurant_id long, name string, rating double")


def top_restaurants(nearby: DataFrame, k: int = 10) -> DataFrame:
    """Best-rated candidates per site, a missing rating ranked as 0."""
    ranked = top_k(nearby, ["site_id"], [F.coalesce(F.col("rating"), F.lit(0.0)).desc(),
                                         F.col("restaurant_id").asc()], k)
    return ranked.select("site_id", F.col("rank").cast("int"), "restaurant_id", "name", "rating")


def saturation_score(total: Column) -> Column:
    return F.least(F.lit(100.0), total.cast("double") / F.lit(20.0) * F.lit(100.0))


def quality_score(avg: Column) -> Column:
    return F.when(avg.isNull() | (avg == 0), F.lit(None).cast("double")).otherwise(avg * F.lit(20.0))


def market_scores(summary: DataFrame) -> DataFrame:
    return summary.select("site_id", saturation_score(F.col("total_restaurants")).alias("saturation_score"),
                          quality_score(F.col("avg_rating")).alias("quality_score"))


def recommendation_codes(total: Column, avg: Column, high: Column) -> Column:
    """Findings that hold, in order: saturation, quality, strong rivals."""
    sat = F.when(total < 10, F.lit("low_saturation")).when(total > 30, F.lit("high_saturation"))
    has_avg = avg.isNotNull() & (avg != 0)
    qual = F.when(has_avg & (avg < 3.5), F.lit("quality_gap")).when(has_avg & (avg > 4.2), F.lit("high_expectations"))
    rivals = F.when(high.cast("double") > total.cast("double") / 2, F.lit("strong_competition"))
    return F.filter(F.array(sat, qual, rivals), lambda c: c.isNotNull())


def market_recommendations(summary: DataFrame) -> DataFrame:
    codes = recommendation_codes(F.col("total_restaurants"), F.col("avg_rating"), F.col("high_rated"))
    return summary.select("site_id", F.posexplode(codes).alias("pos", "code")).select(
        "site_id", (F.col("pos") + 1).cast("int").alias("position"), "code")


def map_markers(members: DataFrame) -> DataFrame:
    name = F.coalesce(F.col("name"), F.lit("Unknown"))
    rating = F.coalesce(F.col("rating").cast("string"), F.lit("N/A"))
    return members.select("site_id", "restaurant_id", "lat", "lng", name.alias("name"),
                          F.concat(name, F.lit(" - Rating: "), rating).alias("label"))
