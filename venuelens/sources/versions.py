"""Stored tables that change as a whole: readers see the old version or the new one, never a part.

Each version is a folder of its own. A small log beside the folders names those that are
complete, and adding a line to it is the switch. Earlier versions stay for readers that
still use them; nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.sources.tables import read_written

LOG_SCHEMA = "version long, folder string"


def _complete(spark: SparkSession, path: str, before: int | None) -> DataFrame:
    log = read_written(spark, f"{path}/log", LOG_SCHEMA)
    return log if before is None else log.where(F.col("version") < before)


def newest_version(spark: SparkSession, path: str) -> int | None:
    return _complete(spark, path, None).agg(F.max("version")).first()[0]


def read_newest(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame | None:
    """The newest complete version (of those numbered under ``before``); None if there is none."""
    folder = _complete(spark, path, before).agg(F.max_by("folder", F.struct("version", "folder"))).first()[0]
    return None if folder is None else read_written(spark, f"{path}/{folder}", schema)


def read_all(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """The rows of all complete versions together, for tables that keep each run's additions as a version."""
    folders = _complete(spark, path, before).groupBy("version").agg(F.max("folder").alias("folder")).collect()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{r.folder}" for r in folders])


def write_version(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as the next version, or as the one numbered ``version``, switch to it and return it as stored."""
    spark = df.sparkSession
    if version is None:
        version = (newest_version(spark, path) or 0) + 1
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(version, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return read_written(spark, f"{path}/{folder}", df.schema)
