"""Table access by name under a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading goes
through ``spark.read.parquet`` so column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default run time of every as-of query: 2026-01-01 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ts_lit(value: dt.datetime | str) -> "F.Column":
    """A timestamp literal from a naive UTC datetime or an ISO string.

    Naive values get an explicit +00:00 offset, so the instant does not
    depend on the session time zone.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    return F.lit(value).cast("timestamp")


def pos_lines(transactions: DataFrame) -> DataFrame:
    """Point-of-sale lines with re-sent copies removed.

    A line is identified by (receipt_id, line_no) and copies are equal rows,
    so keeping any one of them is exact. Spark plans this as a partial
    aggregate before the shuffle, which drops copies within a partition early.
    """
    return transactions.dropDuplicates(["receipt_id", "line_no"])


def nan_to_null(c: "F.Column") -> "F.Column":
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """A table from a relational database; filters and projections are pushed into its queries.

    Give ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel ranges instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return found.exists(p) and found.getFileStatus(p).isDirectory()


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table this library wrote, with its known schema; empty when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
