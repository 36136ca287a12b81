"""Connected components of an undirected graph given as an edge table.

Alternating star contraction: each round points every node at the smallest
neighbour it knows, first from the side of the larger neighbours, then from
the side of the smaller ones, until every node hangs directly on the smallest
id of its component. The number of rounds grows with the logarithm of a
component's size, not with its diameter, so long chains finish too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.session import run_folder


def _stars(arcs: DataFrame) -> DataFrame:
    """Point each arc's far end at the smallest node among its near end and that end's partners."""
    least = arcs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return arcs.join(least, "a")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node of ``edges``; the component is its smallest id.

    Edges with a null end and loops are ignored, so a node that has only such
    edges gets no row. Repeated edges, in either direction, count once. Each
    round is written under the shared folder, so a lost executor costs at most
    one round.
    """
    spark = edges.sparkSession
    pairs = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))))
    folder, seen, n = run_folder(spark, "components"), None, 0
    while True:
        path = f"{folder}/{n}"
        pairs.distinct().write.parquet(path)
        stars = spark.read.schema(pairs.schema).parquet(path)
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen, n = state, n + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_stars(both).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _stars(large)
        pairs = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")))
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
