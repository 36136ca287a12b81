"""Decoding of message-bus records (topic, bus_partition, bus_offset, bus_timestamp, value)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import is_json_object

REVIEWS_TOPIC = "restaurant_reviews"
MARKET_TOPIC = "market_updates"
RECORD_KEY = ["topic", "bus_partition", "bus_offset"]
RECORD_SCHEMA = "topic string, bus_partition int, bus_offset bigint, bus_timestamp timestamp, value string"
# Review and market bodies; numeric fields that may arrive as strings are read as text and converted.
REVIEW_SCHEMA = ("restaurant_name string, review_text string, rating string, source string, timestamp string, "
                 "ai_insights string")
MARKET_SCHEMA = ("location string, total_restaurants bigint, avg_rating string, high_rated_competitors bigint, "
                 "timestamp string, ai_insights string")
# Accepted event-time layouts, each read as UTC.
TIMESTAMP_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd HH:mm:ss"]


def distinct_records(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of a topic with redelivered copies removed (batch input)."""
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.dropDuplicates(RECORD_KEY)


def object_keys(value: Column) -> Column:
    return F.array_sort(F.array_distinct(F.json_object_keys(value)))


def has_key(value: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(value), key), F.lit(False))


def event_time(text: Column) -> Column:
    """The record's timestamp field read as UTC from one of the accepted layouts, else null."""
    exact = [F.when(F.length(text) == F.lit(len(f.replace("'", ""))), F.try_to_timestamp(
        F.concat(text, F.lit("+0000")), F.lit(f + "Z"))) for f in TIMESTAMP_FORMATS]
    return F.coalesce(*exact)


def number(text: Column) -> Column:
    """A JSON number or numeric string as a double; anything else is null."""
    d = text.try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def decode_reviews(records: DataFrame) -> DataFrame:
    """Valid review objects with typed fields; ``valid`` marks records whose value is a JSON object."""
    j = F.from_json("value", REVIEW_SCHEMA)
    return records.select(
        "topic", "bus_partition", "bus_offset", "bus_timestamp", "value", is_json_object(F.col("value")).alias("valid"),
        (has_key(F.col("value"), "restaurant_name") & has_key(F.col("value"), "review_text")).alias("has_keys"),
        j.alias("j")).select(
        "topic", "bus_partition", "bus_offset", "bus_timestamp", "value", "valid", "has_keys",
        F.col("j.restaurant_name").alias("restaurant_name"), F.col("j.review_text").alias("review_text"),
        number(F.col("j.rating")).alias("rating"), F.col("j.source").alias("source"),
        event_time(F.col("j.timestamp")).alias("event_ts"), F.col("j.ai_insights").alias("sent_insights"))


def decode_market(records: DataFrame) -> DataFrame:
    j = F.from_json("value", MARKET_SCHEMA)
    return records.select(
        "topic", "bus_partition", "bus_offset", "bus_timestamp", "value", is_json_object(F.col("value")).alias("valid"),
        j.alias("j")).select(
        "topic", "bus_partition", "bus_offset", "bus_timestamp", "value", "valid",
        F.col("j.location").alias("location"), F.col("j.total_restaurants").alias("total_restaurants"),
        number(F.col("j.avg_rating")).alias("avg_rating"),
        F.col("j.high_rated_competitors").alias("high_rated_competitors"),
        event_time(F.col("j.timestamp")).alias("event_ts"))


def json_scalar_equals(value: Column, key: str, expected) -> Column:
    """Top-level ``key`` present and equal to a JSON scalar.

    Numbers compare by value (5 equals 5.0), strings exactly, a string never
    equals a number, and an explicit JSON null equals only ``None``.
    """
    v = F.try_parse_json(value)
    path = "$['" + key.replace("'", "\\'") + "']"
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    present = has_key(value, key)
    if expected is None:
        test = kind == F.lit("VOID")
    elif isinstance(expected, bool):
        test = (kind == F.lit("BOOLEAN")) & (F.try_variant_get(v, path, "boolean") == F.lit(expected))
    elif isinstance(expected, (int, float)):
        numeric = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
        test = numeric & (F.try_variant_get(v, path, "double") == F.lit(float(expected)))
    else:
        test = (kind == F.lit("STRING")) & (F.try_variant_get(v, path, "string") == F.lit(str(expected)))
    return present & F.coalesce(test, F.lit(False))


def stream_filter(records: DataFrame, filters: dict | None = None) -> DataFrame:
    """Decoded records whose top-level fields equal every filter value; no filters pass all."""
    ok = records.where(is_json_object(F.col("value")))
    for key, expected in (filters or {}).items():
        ok = ok.where(json_scalar_equals(F.col("value"), key, expected))
    return ok.select("topic", "bus_partition", "bus_offset", "value")
