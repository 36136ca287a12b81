"""Whether location offers lead to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.spatial import OFFER_MINUTES


def _stretch(time: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(time) / (OFFER_MINUTES * 60))


def _buying(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull() & ~F.coalesce(F.col("quantity") < 0, F.lit(False)))


def followed_by_sales(events: DataFrame, lines: DataFrame) -> DataFrame:
    """The events whose customer bought anything while an offer made at that moment could run."""
    bought = _buying(lines).select("customer_id", F.explode(F.array(*[_stretch(F.col("transaction_date")) - n for n in (0, 1)])).alias("stretch"))
    made = events.withColumn("stretch", _stretch(F.coalesce("timestamp", "received_at")))
    return made.join(bought, ["customer_id", "stretch"], "left_semi").select(*events.columns)


def offer_redemption(offers: DataFrame, lines: DataFrame, made: DataFrame | None = None) -> DataFrame:
    """Per restaurant: its offers, the customers who got them, the offers redeemed and the sales they led to.

    ``made`` holds the numbers of all offers and customers per restaurant where they are known; then
    ``offers`` need only have those that a line can redeem.

    An offer runs for the OFFER_MINUTES up to ``valid_until``, both ends included. A line is joined
    to the offers of its customer and restaurant in its own stretch of time, so neither a busy
    restaurant nor a shared customer account gathers in one task, and counts for the one that ends
    last (ties: the larger event_id). Refunds and lines without a customer redeem nothing.
    """
    until = F.col("valid_until")
    since = until - F.make_dt_interval(mins=F.lit(OFFER_MINUTES))
    open_offers = offers.select("customer_id", "restaurant_id", "event_id", "valid_until", since.alias("valid_from"),
                                F.explode(F.sequence(_stretch(since), _stretch(until))).alias("stretch"))
    bought = _buying(lines).select(
        "receipt_id", "line_no", "customer_id", "restaurant_id", "transaction_date", "total_amount",
        _stretch(F.col("transaction_date")).alias("stretch"))
    fits = bought.join(open_offers, ["customer_id", "restaurant_id", "stretch"]).where(
        F.col("transaction_date").between(F.col("valid_from"), F.col("valid_until")))
    redeemed = (fits.groupBy("receipt_id", "line_no", "restaurant_id", "total_amount")
                .agg(F.max(F.struct("valid_until", "event_id")).alias("offer"))
                .groupBy("restaurant_id", "offer.event_id").agg(F.sum("total_amount").alias("sales"))
                .groupBy("restaurant_id").agg(F.count("*").alias("redeemed"), F.sum("sales").alias("sales")))
    if made is None:
        made = (offers.groupBy("restaurant_id", "customer_id").agg(F.count("*").alias("n"))
                .groupBy("restaurant_id").agg(F.sum("n").alias("offers"), F.count("customer_id").alias("customers")))
    return made.join(redeemed, "restaurant_id", "left").select(
        "restaurant_id", "offers", "customers", F.coalesce("redeemed", F.lit(0)).cast("long").alias("redeemed"),
        F.coalesce("sales", F.lit(0)).cast("decimal(28,2)").alias("sales"))
