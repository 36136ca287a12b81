"""Sales and customer jobs over the ``transactions`` and ``visits`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import baskets, history, migration, sales
from venuelens.session import run_folder
from venuelens.sources import versions
from venuelens.sources.tables import DEFAULT_AS_OF, pos_lines, read_table


def pos_scan_job(spark: SparkSession, root: str, restaurant_ids=None, start=None, end=None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    return sales.pos_scan(read_table(spark, root, "transactions"), restaurant_ids, start, end, as_of)


def pos_top_items_job(spark: SparkSession, root: str, start=None, end=None, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    lines = sales.pos_scan(read_table(spark, root, "transactions"), None, start, end, as_of)
    return sales.top_items(lines, k)


def pos_peak_hours_job(spark: SparkSession, root: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    lines = sales.pos_scan(read_table(spark, root, "transactions"), None, start, end, as_of)
    return sales.peak_hours(lines)


def _all_lines(spark: SparkSession, root: str) -> DataFrame:
    return pos_lines(read_table(spark, root, "transactions").select(*sales.POS_COLUMNS))


def daily_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_demand(_all_lines(spark, root))


def customer_favorites_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return sales.customer_favorites(_all_lines(spark, root), k)


def customer_preferred_day_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_preferred_day(_all_lines(spark, root))


def customer_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_recommendations(_all_lines(spark, root))


def customer_migration_job(spark: SparkSession, root: str, timeframe_days: int = 90, as_of=DEFAULT_AS_OF) -> DataFrame:
    return migration.customer_migration(read_table(spark, root, "visits"), timeframe_days, as_of)


def menu_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Menu items ordered on the same receipt, per restaurant, over all time."""
    return baskets.menu_pairs(pos_lines(read_table(spark, root, "transactions").select("receipt_id", "line_no", "restaurant_id", "menu_item")))


def sales_restatement_job(spark: SparkSession, root: str, out_path: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Book the lines received on ``run_date``, or on all days not booked yet, and return every version of the daily sales.

    ``out_path`` keeps what was booked, one stored version a run. A day that was booked is left as it is.
    """
    out = out_path or run_folder(spark, "restated-sales")
    stored = versions.read_all(spark, out, history.BOOKED_SCHEMA).select("run_date").distinct()
    versions.write_version(history.booked_sales(read_table(spark, root, "transactions"), run_date).join(stored, "run_date", "left_anti"), out)
    return history.restated_sales(versions.read_all(spark, out, history.BOOKED_SCHEMA))
