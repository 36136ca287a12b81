"""Star-rated customer reviews, from place details and from the reviews topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.sources.landed import usable_details
from venuelens.streaming import records

# Unix seconds of the years 1 to 9999; other times are no dates.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def place_reviews(responses: DataFrame) -> DataFrame:
    """Every review in any usable details response, once however often it was fetched."""
    return (usable_details(responses).select("place_id", F.explode("reviews").alias("v"))
            .select("place_id", "v.author_name", F.col("v.time").alias("seconds"), "v.text", "v.rating").distinct())


def topic_reviews(stream_records: DataFrame) -> DataFrame:
    """Every review on the reviews topic that names a restaurant and has a text."""
    sent = records.decode_reviews(records.distinct_records(stream_records, records.REVIEWS_TOPIC))
    return (sent.where(F.col("valid") & F.col("restaurant_name").isNotNull() & F.col("review_text").isNotNull())
            .select("restaurant_name", F.unix_seconds("event_ts").alias("seconds"), F.col("review_text").alias("text"), "rating"))


def rated(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


def _month(seconds: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    days = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.floor(seconds / 86_400))
    return F.trunc(F.date_from_unix_date(days.cast("int")), "month")


def _monthly(reviews: DataFrame, key: str) -> DataFrame:
    return (rated(reviews).select(key, _month(F.col("seconds")).alias("month"), "rating").where(F.col("month").isNotNull())
            .groupBy(key, "month").agg(F.count("*").alias("n"), F.sum("rating").alias("stars")))


def restaurant_reputation(restaurants: DataFrame, places: DataFrame, topic: DataFrame) -> DataFrame:
    """Reviews of both kinds and their mean rating per restaurant and UTC month.

    Reviews are summed by place and by name before they meet restaurants, so a
    name that many restaurants share copies a few sums and not its reviews.
    """
    by_place = restaurants.select("restaurant_id", "place_id").join(_monthly(places, "place_id"), "place_id")
    by_name = (restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"))
               .join(_monthly(topic, "restaurant_name"), "restaurant_name"))
    columns = ["restaurant_id", "month", "n", "stars"]
    both = by_place.select(*columns, F.col("n").alias("p")).unionByName(by_name.select(*columns, F.lit(0).cast("long").alias("p")))
    return (both.groupBy("restaurant_id", "month").agg(F.sum("p").alias("place_reviews"), F.sum(F.col("n") - F.col("p")).alias("topic_reviews"),
                                                       (F.sum("stars") / F.sum("n")).alias("avg_rating")))
