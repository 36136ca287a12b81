"""Catalogue clean-up: listing parsing rules, the source union, search
documents, the similarity index and the listing-to-place merge."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import embed, embed_texts, tokens
from venuelens.sources.tables import DEFAULT_AS_OF, nan_to_null, ts_lit

# Currency symbols counted to give a listing's price level.
CURRENCY_SYMBOLS = "$£€"
LISTING_SOURCE = "listing"
PLACES_SOURCE = "places"
MATCH_MIN_COSINE = 0.7
NAME_BLOCK = 4096
PAIRS_AT_ONCE = 1 << 20
ROUGH = 5e-5  # more than what single precision can take from or add to a cosine


def listing_clean(raw: DataFrame) -> DataFrame:
    """Parse rating, review count and price level; drop nameless rows; tag the source."""
    label = F.col("rating_label")
    first_token = F.get(F.split(F.trim(label), r"\s+"), 0)
    rating = F.when(F.lower(label).contains("rating"), first_token.try_cast("double")).otherwise(
        label.try_cast("double"))
    count = F.replace(F.col("reviews"), F.lit(" reviews"), F.lit("")).try_cast("long")
    symbols = F.length(F.regexp_replace(F.coalesce(F.col("price_range"), F.lit("")), f"[^{CURRENCY_SYMBOLS}]", ""))
    return (raw.where(F.col("name").isNotNull() & (F.col("name") != ""))
            .select("page_id", "position", "name", F.coalesce("url", F.lit("")).alias("url"),
                    nan_to_null(rating).alias("rating"), F.coalesce(count, F.lit(0)).alias("review_count"),
                    F.when(symbols > 0, symbols).cast("int").alias("price_level"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.lit(LISTING_SOURCE).alias("source"), "scraped_at"))


UNION_COLUMNS = ["source", "site_id", "place_id", "page_id", "position", "name", "lat", "lng", "rating",
                 "review_count", "price_level", "url", "categories", "formatted_address", "open_now", "scraped_at"]


def coerce_number(c: Column, to: str) -> Column:
    """A rating or level as a number; NaN and unparseable text become null."""
    d = c.cast("string").try_cast("double")
    d = F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
    return d if to == "double" else d.try_cast(to)


def source_union(places: DataFrame, listings: DataFrame) -> DataFrame:
    """Stack places and cleaned listings by column name, keeping duplicates."""
    p = places.select("site_id", "place_id", "name", "lat", "lng", "rating",
                      F.col("user_ratings_total").alias("review_count"), "price_level", "formatted_address",
                      "open_now", F.lit(PLACES_SOURCE).alias("source"))
    lst = listings.select("page_id", "position", "name", "rating", "review_count", "price_level", "url",
                          "categories", "scraped_at", "source")
    u = p.unionByName(lst, allowMissingColumns=True)
    return u.select(*[coerce_number(F.col(c), "double").alias(c) if c == "rating" else
                      coerce_number(F.col(c), "int").alias(c) if c == "price_level" else F.col(c)
                      for c in UNION_COLUMNS])


def search_document(restaurants: DataFrame) -> DataFrame:
    """Search document, stable id and metadata per named restaurant."""
    cats = F.coalesce(F.col("categories"), F.array().cast("array<string>"))
    doc = F.concat(F.col("name"), F.lit(" - "), F.array_join(cats, " "))
    return restaurants.where(F.col("name").isNotNull()).select(
        "restaurant_id", F.sha2(F.concat(F.col("name"), doc), 256).alias("id"), doc.alias("document"), "name",
        nan_to_null(F.col("rating")).alias("rating"), F.col("price_level").cast("int"),
        F.to_json(cats).alias("categories_json"), F.coalesce(F.col("source"), F.lit("unknown")).alias("source"))


def new_index_rows(documents: DataFrame, stored: DataFrame | None, as_of=DEFAULT_AS_OF, encoder=embed) -> DataFrame:
    """Rows to append to the index: ids not stored yet, one per id, embedded only when new."""
    first = documents.groupBy("id").agg(F.min_by(F.struct(*[c for c in documents.columns if c != "id"]),
                                                 F.col("restaurant_id")).alias("d")).select("id", "d.*")
    if stored is not None:
        first = first.join(stored.select("id"), "id", "left_anti")
    return first.select("id", "restaurant_id", "document", "name", "rating", "price_level", "categories_json",
                        "source", ts_lit(as_of).alias("added_at"), encoder(F.col("document")).alias("embedding"))


def index_docs(restaurants: DataFrame, encoder=embed) -> DataFrame:
    """The similarity index built straight from the catalogue: documents with embeddings."""
    return search_document(restaurants).withColumn("embedding", encoder(F.col("document")))


def best_names(min_cosine: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For pairs of blocks of names: each name's most alike listing name of the other block, from ``min_cosine`` on.

    One matrix product finds the names that can be the best; only those are scored to the last digit.
    """
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row in batch.itertuples(index=False):
                a, b = np.stack(embed_texts(row.names)), np.stack(embed_texts(row.l_names))
                step = max(1, PAIRS_AT_ONCE // len(b))
                for i in range(0, len(a), step):
                    rough = a[i:i + step] @ b.T
                    nth, at = np.nonzero(rough >= np.maximum(rough.max(1), min_cosine)[:, None] - ROUGH)
                    cos = (a[i + nth] * b[at]).sum(1, dtype=float).round(12)
                    order = np.lexsort((row.positions[at], row.pages[at], -cos, nth))
                    order = order[cos[order] >= min_cosine]
                    first = order[np.unique(nth[order], return_index=True)[1]]
                    parts.append((np.full(len(first), row.loc, object), row.names[i + nth[first]], row.pages[at[first]], row.positions[at[first]], cos[first]))
            if parts:
                yield pd.DataFrame(dict(zip(("loc", "name", "page_id", "position", "cos"), map(np.concatenate, zip(*parts)))))

    return best


def _name_blocks(names: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per locality, name word and block of at most about NAME_BLOCK names; ``columns`` become arrays."""
    words = names.withColumn("word", F.explode(F.array_distinct(tokens("name"))))
    blocks = words.groupBy("loc", "word").agg((F.floor(F.count("*") / NAME_BLOCK) + 1).alias("blocks"))
    packed = words.join(blocks, ["loc", "word"]).groupBy("loc", "word", F.pmod(F.xxhash64("name"), "blocks").alias("block")).agg(
        F.collect_list(F.struct(*columns)).alias("n"))
    return packed.select("loc", "word", *[F.col("n")[c].alias(many) for c, many in columns.items()])


def listing_match_merge(places: DataFrame, listings: DataFrame, place_locality: DataFrame,
                        min_cosine: float = MATCH_MIN_COSINE) -> DataFrame:
    """Fill a place's missing rating, review count and price level from its best listing.

    Candidates are blocked on locality and on a shared name word, so no place
    is compared with every listing of its locality. The names that share a
    word grow with the square of the catalogue, so they meet as blocks of
    names, and only the best match of each name leaves a pair of blocks.
    The best match is the highest cosine of the names' embeddings at or above
    ``min_cosine``, ties to the smaller (page_id, position). Unmatched places
    pass through.
    """
    p = places.join(place_locality, "site_id", "left").withColumn("loc", F.lower(F.trim("locality")))
    lst_loc = listings.withColumn("loc", F.lower(F.trim("locality")))
    own = _name_blocks(p.select("loc", "name").distinct(), {"name": "names"})
    others = _name_blocks(lst_loc.groupBy("loc", "name").agg(F.min(F.struct("page_id", "position")).alias("first"))
                          .select("loc", "name", "first.page_id", "first.position"),
                          {"name": "l_names", "page_id": "pages", "position": "positions"})
    # The blocks are small but costly to compare, so they are dealt out again and not gathered by their size.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = own.join(others, ["loc", "word"]).drop("word").repartition(tasks).mapInPandas(
        best_names(min_cosine), "loc string, name string, page_id long, position int, cos double")
    best = (scored.groupBy("loc", "name").agg(F.min(F.struct((-F.col("cos")).alias("away"), "page_id", "position")).alias("b"))
            .select("loc", "name", "b.page_id", "b.position", (-F.col("b.away")).alias("cos")))
    lst = listings.select("page_id", "position", F.col("rating").alias("l_rating"),
                          F.col("review_count").alias("l_reviews"), F.col("price_level").alias("l_price"))
    merged = p.join(best, ["loc", "name"], "left").join(lst, ["page_id", "position"], "left")
    return merged.select(
        "site_id", "place_id", "name", "lat", "lng",
        F.coalesce("rating", "l_rating").alias("rating"),
        F.coalesce("user_ratings_total", "l_reviews").alias("review_count"),
        F.coalesce("price_level", "l_price").cast("int").alias("price_level"),
        "formatted_address", "open_now", "locality",
        F.col("page_id").alias("matched_page_id"), F.col("position").alias("matched_position"),
        F.col("cos").alias("match_cosine"))
