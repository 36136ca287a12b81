"""Per-key top-k: ``ORDER BY ... LIMIT k`` generalised to every key at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number the rows of each key by ``order`` and keep the first ``k``.

    ``order`` must end in a unique tie-break so the ranking is deterministic.
    With a literal ``k`` Spark plans a ``WindowGroupLimit`` below the window,
    so each partition keeps only its local top ``k`` per key before sorting.
    ``k=None`` ranks without a limit.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(int(k)))
    return ranked
