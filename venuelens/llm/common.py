"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.session import run_folder

BATCH_BYTES = 4 << 20
BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES, "spark.sql.parquet.columnarReaderBatchSize": 512}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: Iterable[str | None], chars: int) -> Iterator[list[str]]:
    """Consecutive whole texts with about ``chars`` characters in all, which bounds working memory; nulls become empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def holds(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values are among the sorted ones."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def bound_batches(spark: SparkSession) -> None:
    """Let Spark read few whole texts at a time, and hand them to Python in batches of about BATCH_BYTES.

    Spark's own bounds are 4,096 rows and 64 MB, which an executor holds several
    times over for each task. The settings stay for the session; those made by the
    caller are kept.
    """
    for name, value in BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))


def release_memory() -> None:
    """Give back what this Python worker has freed: it lives on, and its executor needs the memory for other steps."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table in the shared folder: computed once, and safe when executors are lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rank_within(df: DataFrame, keys: list[str], order: list[str], name: str, salts: int = 64) -> DataFrame:
    """Add the 0-based, gapless rank of each row in its group of ``keys`` (never null).

    A group is ranked in up to ``salts`` parts, chosen by a hash of the
    ``order`` columns, so a group with a third of all rows spreads over many
    tasks. The ranks are therefore repeatable but do not follow ``order``
    across parts. ``df`` is read twice; pass a table or a cheap plan.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (salted.groupBy(*keys, "_salt").agg(F.count("*").alias("_n"))
              .select(*keys, "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    part = Window.partitionBy(*keys, "_salt").orderBy(*order)
    return (salted.withColumn("_in_part", F.row_number().over(part) - 1)
            .join(starts, [*keys, "_salt"])
            .withColumn(name, F.col("_start") + F.col("_in_part"))
            .drop("_salt", "_start", "_in_part"))
