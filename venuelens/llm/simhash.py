"""SimHash near-duplicates with the generalised pigeonhole principle.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles. To find all fingerprints within a distance of ``d`` bits, the 64 bits
are split into parts, correlated bits together, and part i gets a threshold t_i
with sum(t_i + 1) = d + 1: two fingerprints within d bits then differ by at most
t_i bits in some part i. The split and the thresholds are those with the fewest
expected probes and candidates, found by dynamic programming on a sample of
fingerprints; they change the cost only, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import bound_batches, written
from venuelens.operators.components import connected_components

BITS = 64
BLOCK = 1000


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The SimHash of a whole text, as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time. A text with fewer words than a shingle is
    one shingle; a null text or one without words has fingerprint 0. A bit is
    set if it is set in more than half of the XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), (starts[width:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in spans), "<u8", len(words) - width + 1)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8)
        votes += np.unpackbits(octets, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = 4) -> DataFrame:
    """``docs`` with the 64-bit fingerprint of each text (see ``fingerprint``)."""

    bound_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text)))


def _group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal size, each grown by the bits most correlated with it."""
    bits = np.unpackbits(sample.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(float)
    bits -= bits.mean(0)
    spread = np.sqrt((bits ** 2).sum(0)) + 1e-9
    tied = np.abs(bits.T @ bits / spread / spread[:, None])
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS - part + parts - 1) // parts:
            best = max(free, key=lambda b: tied[b, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def plan_parts(sample: np.ndarray, total: int, max_distance: int,
               probe_cost: float = 50.0) -> list[tuple[int, int]]:
    """(bit mask, threshold) per part, with the least expected work over ``total`` fingerprints.

    The work is one unit per candidate pair and ``probe_cost`` per probe. Parts
    whose threshold comes out as -1 are never probed and are left out.
    """
    first, second = np.triu_indices(len(sample), 1)
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for parts in range(1, max_distance + 2):
        masks = [sum(1 << b for b in g) for g in _group_bits(sample, parts)]
        work = []
        for mask in masks:
            width = mask.bit_count()
            apart = np.bitwise_count((sample[first] ^ sample[second]) & np.uint64(mask))
            row = [0.0]
            for t in range(max_distance + 1):
                probes = sum(comb(width, i) for i in range(t + 1))
                near = max(np.mean(apart <= t) if len(apart) else 0.0, probes / 2.0 ** width)
                row.append(probe_cost * total * probes + near * total * total / 2)
            work.append(row)
        # reach[u]: least work when the parts so far share u of the max_distance + 1 units, and their thresholds
        reach = {0: (0.0, [])}
        for row in work:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in reach.items():
                for units in range(max_distance + 2 - used):
                    option = (cost + row[units], chosen + [units - 1])
                    if used + units not in step or option < step[used + units]:
                        step[used + units] = option
            reach = step
        cost, thresholds = reach[max_distance + 1]
        best = min(best, (cost, [(m, t) for m, t in zip(masks, thresholds) if t >= 0]))
    return best[1]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _forest(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_distance: int) -> np.ndarray:
    """Edges that connect what is within reach inside each run of equal keys, at most one per row."""
    label = np.arange(len(keys))
    here, step = np.arange(len(keys) - 1), 1
    links = []
    while len(here):
        here = here[(here + step < len(keys))]
        here = here[keys[here] == keys[here + step]]
        near = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= max_distance]
        for i in near[label[near] != label[near + step]].tolist():
            a, b = i, i + step
            while label[a] != a:
                label[a] = a = label[label[a]]
            while label[b] != b:
                label[b] = b = label[label[b]]
            if a != b:
                label[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while not np.array_equal(label, up := label[label]):
            label = up
        step += 1
    at = np.array(links, int).reshape(-1, 2)
    return ids[at]


def linked_groups(prints: DataFrame, max_distance: int, key: str = "doc_id", name: str = "fingerprint",
                  component: str = "component_id") -> DataFrame:
    """``prints`` with the smallest key reachable over fingerprints at most ``max_distance`` bits apart.

    Equal fingerprints are reduced to one row first. A bucket of candidates
    with more than BLOCK fingerprints is compared in pairs of blocks spread over
    tasks, and each comparison returns a spanning forest rather than all pairs.
    Rows with a null key link like others but never name a group; a group of
    such rows alone gets null. ``prints`` is read more than once; pass a table.
    """
    spark = prints.sparkSession
    own = prints.where(F.col(key).isNotNull()).groupBy(F.col(name).alias("_print")).agg(F.min(key).alias("_id"))
    distinct = written(own, "fingerprints")
    total = distinct.count()
    if not total:
        return prints.withColumn(component, F.lit(None).cast(prints.schema[key].dataType))
    sample = distinct.orderBy(F.xxhash64(F.lit("sample"), "_print")).limit(2048).select("_print").toPandas()
    parts = plan_parts(sample["_print"].to_numpy("int64").view("uint64"), total, max_distance)
    probes = [(n, _signed(mask), _signed(sum(1 << b for b in flips)))
              for n, (mask, threshold) in enumerate(parts)
              for size in range(threshold + 1)
              for flips in combinations([b for b in range(BITS) if mask >> b & 1], size)]
    probe = F.explode(F.array(*[F.struct(F.lit(n).alias("part"), F.lit(mask).cast("long").alias("mask"),
                                         F.lit(flip).cast("long").alias("flip")) for n, mask, flip in probes]))
    keyed = (distinct.withColumn("_probe", probe)
             .select("_id", "_print", F.xxhash64("_probe.part", F.col("_print").bitwiseAND(F.col("_probe.mask"))
                                                 .bitwiseXOR(F.col("_probe.flip"))).alias("_key")))
    crowded = (keyed.groupBy("_key").agg(F.count("*").alias("_n")).where(F.col("_n") > BLOCK)
               .select("_key", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks")))
    block = F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    placed = (keyed.join(crowded, "_key", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
              .withColumn("_block", block).withColumn("_other", other)
              .select("_id", "_print", F.xxhash64("_key", F.least("_block", "_other"),
                                                  F.greatest("_block", "_other")).alias("_key")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:  # sorted by key; the last key may go on in the next batch
            held = batch if held is None else pd.concat([held, batch])
            last = int(np.searchsorted(held["_key"].to_numpy(), held["_key"].iloc[-1]))
            yield edges(held[:last])
            held = held[last:]
        if held is not None:
            yield edges(held)

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        found = _forest(rows["_key"].to_numpy(), rows["_print"].to_numpy("int64").view("uint64"),
                        rows["_id"].to_numpy(), max_distance)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    links = placed.repartition("_key").sortWithinPartitions("_key").mapInPandas(link, "a long, b long")
    groups = connected_components(links)
    named = (distinct.join(groups, F.col("_id") == F.col("id"), "left")
             .select("_print", F.coalesce("component", "_id").alias(component)))
    return prints.drop(component).join(named, F.col(name) == F.col("_print"), "left").drop("_print")
