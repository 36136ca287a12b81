"""Publishing result sets per run date, replacing only that date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.sources.tables import read_written


def run_time_of(as_of) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def run_date_of(as_of) -> dt.date:
    return run_time_of(as_of).date()


def publish(df: DataFrame, path: str, run_date: dt.date):
    """Write ``df`` as the run date's partition of ``path``; other dates stay untouched.

    A run without rows leaves an empty partition, so a rerun never keeps old rows.

    Returns the schema of the published table, run_date included.
    """
    out = df.withColumn("run_date", F.lit(run_date))
    df.drop("run_date").write.mode("overwrite").parquet(f"{path}/run_date={run_date}")
    return out.schema


def read_published(spark: SparkSession, path: str, schema, run_date: dt.date) -> DataFrame:
    """The rows published for one run date (empty when that run wrote none)."""
    return read_written(spark, path, schema).where(F.col("run_date") == F.lit(run_date))


def manifest(spark: SparkSession, published: dict[str, tuple[str, object]], run_date: dt.date,
             key: str = "restaurant_id") -> DataFrame:
    """One row per result set: rows and distinct restaurants written for the run date."""
    parts = []
    for name, (path, schema) in published.items():
        df = read_published(spark, path, schema, run_date)
        cnt = F.count_distinct(key) if key in df.columns else F.lit(None).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), cnt.alias("restaurants")).select(
            F.lit(name).alias("result_set"), F.lit(run_date).alias("run_date"), "rows", "restaurants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
