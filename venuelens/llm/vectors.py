"""Embedding near-duplicates: exact threshold pairs by dual traversal of cover trees.

On unit vectors a cosine of at least ``c`` means a distance of at most
sqrt(2 - 2c). Vectors are cut into blocks; each block gets a cover tree whose
levels halve the radius that a node covers. Two trees are walked together, and a
pair of nodes is dropped when its centres are further apart than both radii and
the distance allow. What remains is compared in single precision with room for its
rounding, and what passes again in double precision. A level that gathers few vectors
is given up early, so a tree costs little where vectors spread evenly. Blocks meet in
pairs, spread over tasks, and are read from storage for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import written
from venuelens.operators.components import connected_components

BLOCK = 8192
LEAF = 256
SPREAD_LEAF = 1024  # vectors with few others around them are compared in larger groups
MISSES = 32  # centres tried in a row without gathering enough vectors


class Node:
    """A centre, the radius that covers all its members, and either child nodes or the members of a leaf."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, radius: float):
        self.centre = vectors[members[0]]
        self.members, self.children = members, []
        self.radius = float(np.linalg.norm(vectors[members] - self.centre, axis=1).max()) + 1e-9
        while len(members) > LEAF and radius >= self.radius:
            radius /= 2
        if len(members) <= LEAF or radius < 1e-6:
            return
        rest, lone, misses = members, [], 0
        while len(rest) and misses < MISSES:
            near = np.linalg.norm(vectors[rest] - vectors[rest[0]], axis=1) <= radius
            if near.sum() > LEAF // 8:
                self.children.append(Node(vectors, rest[near], radius / 2))
                rest, misses = rest[~near], 0
            else:  # too few to prune anything: they stay together in leaves of this node
                lone.append(rest[0])
                rest, misses = rest[1:], misses + 1
        lone += rest.tolist()
        for i in range(0, len(lone), SPREAD_LEAF):
            self.children.append(Node(vectors, np.array(lone[i:i + SPREAD_LEAF]), 0.0))


def near_pairs(a: np.ndarray, b: np.ndarray, trees: tuple[Node, Node], cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b``, unit vectors, with at least that cosine."""
    reach = sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
    rough = a.astype("f4"), b.astype("f4")
    least = np.float32(cosine - 1e-6 - 1e-7 * a.shape[1])
    waiting = [trees]
    while waiting:
        x, y = waiting.pop()
        if np.linalg.norm(x.centre - y.centre) > x.radius + y.radius + reach:
            continue
        if x.children and (not y.children or x.radius >= y.radius):
            waiting += [(child, y) for child in x.children]
        elif y.children:
            waiting += [(x, child) for child in y.children]
        else:
            close = rough[0][x.members] @ rough[1][y.members].T >= least
            p, q = x.members[close.any(1)], y.members[close.any(0)]
            if len(p):
                i, j = np.nonzero(a[p] @ b[q].T >= cosine)
                yield p[i], q[j]


def _unit(vector: np.ndarray | None) -> bytes | None:
    """The vector as packed doubles of length 1; None if it is null, zero, empty or not finite throughout."""
    if vector is None or not len(vector):
        return None
    v = np.array(vector, dtype=float)
    if not np.isfinite(v).all() or not v.any():
        return None
    v /= np.abs(v).max()
    return (v / np.linalg.norm(v)).tobytes()


def linked_vectors(rows: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    n_links counts the other rows with at least that cosine, component_id is
    the smallest key reachable over links, and kept marks the rows that name
    their component. Rows whose vector is null, zero or not finite link with
    nothing, nor do vectors of different lengths. Equal directions are reduced to
    one vector first, so copies are counted but not compared. A null key is not
    used to name others.
    """

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        return pd.Series([_unit(v) for v in vectors], dtype=object)

    own = written(rows.select(F.col(key).alias("id"), unit(F.col(vector)).alias("unit")), "unit-vectors")
    distinct = own.where("unit is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    blocks = distinct.count() // BLOCK + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"].iloc[:1], "width": [len(rows["unit"].iloc[0])],
                             "nodes": [rows["node"].to_numpy()], "counts": [rows["n"].to_numpy()],
                             "units": [b"".join(rows["unit"])]})

    placed = distinct.withColumn("block", F.pmod(F.xxhash64("unit"), F.lit(blocks)))
    packed = written(placed.groupBy("block", F.length("unit")).applyInPandas(
        pack, "block long, width int, nodes array<long>, counts array<long>, units binary"), "vector-blocks")
    # Each two blocks meet once. Which of them comes first alternates, so tasks get like numbers of pairs.
    first = F.when((F.col("a.block") + F.col("b.block")) % 2 == 0, F.col("a.block") <= F.col("b.block")).otherwise(F.col("a.block") > F.col("b.block"))
    left, right = packed.alias("a"), packed.alias("b").hint("shuffle_replicate_nl")
    pairs = (left.join(right, (F.col("a.width") == F.col("b.width")) & first)
             .select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("block", "width", "nodes", "counts", "units")]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = (np.frombuffer(u).reshape(-1, row.a_width // 8) for u in (row.a_units, row.b_units))
                yield links(row, a, b)

    def links(row, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        same = row.a_block == row.b_block
        tree = Node(a, np.arange(len(a)), 1.0)
        sums = [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
        label = np.arange(len(a) + len(b))
        edges = []
        for i, j in near_pairs(a, b, (tree, tree if same else Node(b, np.arange(len(b)), 1.0)), cosine):
            if same:
                i, j = i[i != j], j[i != j]
            np.add.at(sums[0], i, row.b_counts[j])
            if not same:
                np.add.at(sums[1], j, row.a_counts[i])
                j = j + len(a)
            for x, y in zip(*(k[label[i] != label[j]].tolist() for k in (i, j))):
                p, q = x, y
                while label[p] != p:
                    label[p] = p = label[label[p]]
                while label[q] != q:
                    label[q] = q = label[label[q]]
                if p != q:  # a spanning forest is enough to connect what is linked
                    label[max(p, q)] = min(p, q)
                    edges.append((x, y))
        nodes = np.concatenate((row.a_nodes, row.b_nodes))
        counts = np.concatenate(sums)
        at = np.flatnonzero(counts)
        ends = np.array(edges, int).reshape(-1, 2)
        return pd.DataFrame({"node": np.concatenate((nodes[at], nodes[ends[:, 0]])),
                             "links": np.concatenate((counts[at], np.zeros(len(ends), int))),
                             "other": np.concatenate((nodes[at], nodes[ends[:, 1]]))})

    found = written(pairs.mapInPandas(compare, "node long, links long, other long"), "vector-links")
    named = connected_components(found.where("node != other"), "node", "other")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (distinct.join(counted, "node", "left").join(named, distinct["node"] == named["id"], "left")
               .select("unit", distinct["id"].alias("least"), "n", "links", F.coalesce("component", "node").alias("group")))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    result = grouped.join(least, "group").select("unit", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    return (own.join(result, "unit", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("unit").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))
