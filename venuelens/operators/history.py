"""How stored facts changed over time: the periods of a place's details, and restated daily sales."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.sources.landed import usable_details
from venuelens.sources.tables import nan_to_null, pos_lines

PLACE_FIELDS = ("name", "rating", "user_ratings_total", "price_level")
BOOKED_SCHEMA = "restaurant_id bigint, ds date, run_date date, new_lines bigint, new_sales decimal(28,2)"


def place_history(responses: DataFrame) -> DataFrame:
    """One row per place and period in which its name, rating, review count and price level stayed the same.

    A value that a response lacks keeps the one before it. Of responses fetched
    at the same moment the one with the highest id counts. A place that returns
    to earlier values starts a new period.
    """
    found = usable_details(responses).where(F.col("place_id").isNotNull()).withColumn("rating", nan_to_null(F.col("rating")))
    fields = F.struct(F.col("detail_name").alias("name"), *PLACE_FIELDS[1:])
    moments = found.groupBy("place_id", "fetched_at").agg(F.max_by(fields, "response_id").alias("f"))
    by_time = Window.partitionBy("place_id").orderBy("fetched_at")
    states = moments.select("place_id", "fetched_at", *[F.last(f"f.{c}", ignorenulls=True).over(by_time).alias(c) for c in PLACE_FIELDS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(by_time)) for c in PLACE_FIELDS])
    first = F.row_number().over(by_time) == 1
    periods = (states.withColumn("starts", (first | ~same).cast("long")).withColumn("period", F.sum("starts").over(by_time))
               .groupBy("place_id", "period").agg(F.min("fetched_at").alias("valid_from"), *[F.first(c).alias(c) for c in PLACE_FIELDS],
                                                  F.count("*").alias("responses")))
    following = Window.partitionBy("place_id").orderBy("period")
    return periods.select("place_id", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), *PLACE_FIELDS, "responses")


def _utc_date(moment: str) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def booked_sales(transactions: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Lines and sales by restaurant, day of sale and day of receipt; of all days of receipt, or of ``run_date`` alone."""
    if run_date is not None:
        start = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc)
        transactions = transactions.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
    lines = pos_lines(transactions.select("receipt_id", "line_no", "restaurant_id", "total_amount", "transaction_date", "received_at"))
    return (lines.groupBy("restaurant_id", _utc_date("transaction_date").alias("ds"), _utc_date("received_at").alias("run_date"))
            .agg(F.count("*").alias("new_lines"), F.sum("total_amount").cast("decimal(28,2)").alias("new_sales")))


def restated_sales(booked: DataFrame) -> DataFrame:
    """Every version of each restaurant's daily sales: all lines booked up to each day that brought new ones."""
    by_run = Window.partitionBy("restaurant_id", "ds").orderBy("run_date")
    return booked.select("restaurant_id", "ds", "run_date", "new_lines", F.sum("new_lines").over(by_run).alias("orders"),
                         F.sum("new_sales").over(by_run).cast("decimal(28,2)").alias("sales"),
                         F.lead("run_date").over(by_run).isNull().alias("is_latest"))
