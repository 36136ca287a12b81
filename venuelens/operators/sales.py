"""Point-of-sale analysis: period scans, top items, hourly load, daily demand,
customer favourites, preferred weekdays and the two-offer recommendation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.ranking import top_k
from venuelens.sources.tables import DEFAULT_AS_OF, pos_lines, ts_lit

POS_COLUMNS = ["receipt_id", "line_no", "restaurant_id", "customer_id", "menu_item", "quantity",
               "price", "total_amount", "transaction_date"]


def period_bounds(start=None, end=None, as_of: dt.datetime | str = DEFAULT_AS_OF, days: int = 30):
    """Inclusive period; a missing end of either side means the ``days`` before ``as_of``."""
    if start is None or end is None:
        hi = ts_lit(as_of)
        return hi - F.make_dt_interval(F.lit(days)), hi
    return ts_lit(start), ts_lit(end)


def pos_scan(transactions: DataFrame, restaurant_ids: Iterable[int] | None = None, start=None, end=None,
             as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Distinct POS lines of the chosen restaurants inside an inclusive period.

    The period and id filters are applied before de-duplication so they reach
    the Parquet scan as pushed filters.
    """
    lo, hi = period_bounds(start, end, as_of, days)
    df = transactions.where(F.col("transaction_date").between(lo, hi))
    if restaurant_ids is not None:
        df = df.where(F.col("restaurant_id").isin(list(restaurant_ids)))
    return pos_lines(df.select(*POS_COLUMNS))


def top_items(lines: DataFrame, k: int = 10, keys: tuple[str, ...] = ("restaurant_id",)) -> DataFrame:
    """Items with the most lines per key; revenue is the sum of unit prices."""
    agg = lines.groupBy(*keys, "menu_item").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
    )
    ranked = top_k(agg, list(keys), [F.col("orders").desc(), F.col("menu_item").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int"), "menu_item", "orders", "revenue")


def peak_hours(lines: DataFrame) -> DataFrame:
    """Lines per UTC hour of day, busiest first, with every non-empty hour kept."""
    agg = lines.groupBy("restaurant_id", F.hour("transaction_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"))
    ranked = top_k(agg, ["restaurant_id"], [F.col("transactions").desc(), F.col("hour").asc()], None)
    return ranked.select("restaurant_id", F.col("hour").cast("int"), "transactions", F.col("rank").cast("int"))


def daily_demand(lines: DataFrame) -> DataFrame:
    """Line count and sales total per restaurant and UTC calendar day."""
    return lines.groupBy("restaurant_id", F.to_date("transaction_date").alias("ds")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("sales"),
    )


def _customer_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def customer_item_counts(lines: DataFrame) -> DataFrame:
    return _customer_lines(lines).groupBy("customer_id", "menu_item").agg(F.count(F.lit(1)).alias("order_count"))


def customer_favorites(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's ``k`` most bought items over all restaurants and time."""
    ranked = top_k(customer_item_counts(lines), ["customer_id"],
                   [F.col("order_count").desc(), F.col("menu_item").asc()], k)
    return ranked.select("customer_id", F.col("rank").cast("int"), "menu_item", "order_count")


def sunday_zero_weekday(ts) -> "F.Column":
    """Weekday with Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(ts) - F.lit(1)).cast("int")


def customer_preferred_day(lines: DataFrame) -> DataFrame:
    """The weekday (Sunday = 0) with the most lines per customer; ties to the smaller day.

    ``max_by`` over a (count, -day) struct picks the winner inside the
    aggregate, so no window sort is needed.
    """
    per_day = _customer_lines(lines).groupBy(
        "customer_id", sunday_zero_weekday("transaction_date").alias("day_of_week")
    ).agg(F.count(F.lit(1)).alias("visits"))
    best = per_day.groupBy("customer_id").agg(
        F.max_by(F.struct("day_of_week", "visits"), F.struct(F.col("visits"), -F.col("day_of_week"))).alias("b"))
    return best.select("customer_id", F.col("b.day_of_week").alias("day_of_week"), F.col("b.visits").alias("visits"))


def customer_recommendations(lines: DataFrame, discount_pct: int = 20) -> DataFrame:
    """Two offers per customer: a discount on the favourite item and a timing offer."""
    # The favourite is the item with the most lines, ties to the smallest item.
    fav = customer_item_counts(lines).groupBy("customer_id").agg(
        F.min_by(F.col("menu_item"), F.struct(-F.col("order_count"), F.col("menu_item"))).alias("item"))
    day = customer_preferred_day(lines).select("customer_id", "day_of_week")
    days = F.array(*[F.lit(x) for x in ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]])
    both = fav.join(day, "customer_id")
    offers = F.array(
        F.struct(F.lit("discount").alias("rec_type"), F.col("item").alias("item"),
                 F.lit(None).cast("int").alias("day_of_week"), F.lit(discount_pct).alias("discount_pct"),
                 F.format_string("%d%% off your favourite: %s", F.lit(discount_pct), F.col("item")).alias("offer")),
        F.struct(F.lit("timing").alias("rec_type"), F.lit(None).cast("string").alias("item"),
                 F.col("day_of_week").alias("day_of_week"), F.lit(None).cast("int").alias("discount_pct"),
                 F.concat(F.lit("Special offer for your next "), F.element_at(days, F.col("day_of_week") + 1),
                          F.lit(" visit")).alias("offer")),
    )
    return both.select("customer_id", F.inline(offers)).select(
        "customer_id", "rec_type", "item", F.col("day_of_week").cast("int"), F.col("discount_pct").cast("int"), "offer")
