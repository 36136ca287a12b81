"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hashes; a row belongs to the shard of
the first point clockwise from its key's hash. Once a shard has reached its
capacity, further rows go on clockwise to the next shard with room. The ring has
a fixed number of arcs, so only one count per arc decides where rows go; the rows
themselves are placed by their rank in their arc, in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import rank_within

POINTS = 128


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all virtual nodes, and the shard of each. Adding a shard only adds points."""
    nodes = sorted((xxhash.xxh64_intdigest(f"{s}/{p}") - (1 << 63), s) for s in range(shards) for p in range(points))
    return np.array([h for h, _ in nodes], "int64"), np.array([s for _, s in nodes], int)


def place_arcs(counts: np.ndarray, owners: np.ndarray, shards: int, slack: float = 0.0) -> pd.DataFrame:
    """Which ranks of each arc go to which shard, as rows (arc, first, shard, slot), first ascending in an arc.

    Without slack the capacities are even shares, at most one row apart, so all
    shards end up full; with slack each may take that much more than the mean,
    and fewer rows leave their own shard.
    """
    total = int(counts.sum())
    if slack:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    used, waiting, rows = [0] * shards, [], []

    def put(arc: int, first: int, shard: int, n: int) -> int:
        taken = min(n, room[shard] - used[shard])
        if taken:
            rows.append((arc, first, shard, used[shard]))
            used[shard] += taken
        return taken

    for arc, n in enumerate(counts.tolist()):
        taken = put(arc, 0, owners[arc], n)
        if taken < n:
            waiting.append((arc, taken, n - taken))
    for arc, first, n in waiting:
        at = arc
        while n:
            at = (at + 1) % len(owners)
            taken = put(arc, first, owners[at], n)
            first, n = first + taken, n - taken
    return pd.DataFrame(rows, columns=["arc", "first", "shard", "slot"]).sort_values(["arc", "first"])


def assign_shards(rows: DataFrame, key: str, shards: int, ties: list[str] | None = None, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows with the same key start at the same place on the ring; ``ties`` names
    further columns that tell such rows apart, which makes the result
    repeatable. A null key is a key like any other. Existing columns named
    ``shard`` or ``slot`` are replaced. ``rows`` is read more than once; pass a
    table or a cheap plan.
    """
    hashes, owners = ring(shards)

    @F.pandas_udf("int")
    def arc(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(hashes, keys.to_numpy()) % len(hashes), dtype="int32")

    on_ring = rows.drop("shard", "slot").withColumn("_arc", arc(F.xxhash64(F.col(key))))
    found = on_ring.groupBy("_arc").count().toPandas()  # a row per arc at most
    counts = np.zeros(len(owners), np.int64)
    counts[found["_arc"]] = found["count"]
    plan = place_arcs(counts, owners, shards, slack)
    arcs, firsts, to, slots = (plan[c].to_numpy("int64") for c in ("arc", "first", "shard", "slot"))
    begin = np.searchsorted(arcs, np.arange(len(owners) + 1))

    @F.pandas_udf("shard int, slot long")
    def target(arc: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy("int64")
        at = np.zeros(len(rank), int)
        for a in np.unique(arc):
            own = np.flatnonzero(arc.to_numpy() == a)
            lo, hi = begin[a], begin[a + 1]
            at[own] = lo + np.searchsorted(firsts[lo:hi], rank[own], side="right") - 1
        return pd.DataFrame({"shard": to[at].astype("int32"), "slot": slots[at] + rank - firsts[at]})

    ranked = rank_within(on_ring, ["_arc"], [key, *(ties or [])], "_rank")
    placed = ranked.withColumn("_to", target("_arc", "_rank"))
    return placed.withColumns({"shard": F.col("_to.shard"), "slot": F.col("_to.slot")}).drop("_arc", "_rank", "_to")
