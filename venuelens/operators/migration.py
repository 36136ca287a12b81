"""Customer migration: where a restaurant's customers go next.

Every ordered pair of one customer's visits counts (origin A at t1, destination
B at t2, A != B, t1 < t2, t2 inside the look-back window), not only consecutive
visits. The pairs are quadratic in a customer's visits, and some customers have
thousands, so they are never rows: origins are dealt into blocks, each customer's
visits inside the window travel once to every block with an origin of theirs, and
a block returns only the best destinations of its origins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.ranking import top_k
from venuelens.sources.tables import DEFAULT_AS_OF, ts_lit

MICROS_PER_DAY = 86_400_000_000
BLOCK_VISITS = 1 << 17
PAIRS_AT_ONCE = 1 << 19
COUNTED = "origin_id long, destination_id long, customers long, pairs long, days long, micros long"


def _starts(new: np.ndarray) -> np.ndarray:
    """Where runs begin, given which rows after the first differ from the one before them."""
    return np.flatnonzero(np.concatenate(([True], new)))


def _destinations(k: int):
    """For a block of origins: the ``k`` best destinations of each, or all where an origin is ``shared`` by several blocks."""

    def slices(sizes: np.ndarray, origin: np.ndarray) -> Iterator[tuple[int, int]]:
        begin, total = 0, np.cumsum(sizes)
        ends = np.append(_starts(origin[1:] != origin[:-1])[1:], len(origin))
        while begin < len(origin):
            done = total[begin - 1] if begin else 0
            fits = ends[(ends > begin) & (total[ends - 1] <= done + PAIRS_AT_ONCE)]
            end = int(fits[-1] if len(fits) else ends[ends > begin][0])
            yield begin, end
            begin = end

    def count(visits: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c.split()[0]: np.zeros(0, int) for c in COUNTED.split(", ")})]
        visits = visits[visits["customer_id"].isin(later["customer"])].sort_values(["origin_id", "customer_id", "t"])
        if not len(visits):
            return found[0]
        customer, place, t = (visits[c].to_numpy() for c in ("customer_id", "origin_id", "t"))
        first = _starts((customer[1:] != customer[:-1]) | (place[1:] != place[:-1]))  # of each customer's visits to an origin
        nth = np.repeat(np.arange(len(first)), np.diff(first, append=len(t)))
        to, at = np.concatenate(later["to"].to_numpy()), np.concatenate(later["at"].to_numpy())
        lengths = later["to"].map(len).to_numpy()
        own = pd.Index(later["customer"]).get_indexer(customer[first])
        sizes, begins = lengths[own], (np.cumsum(lengths) - lengths)[own]
        # Times by their place in the order of all: with the number of the group they make one sorted key.
        times = np.unique(t)
        key = nth * (len(times) + 1) + np.searchsorted(times, t)
        days, micros = (np.concatenate(([0], np.cumsum(x))) for x in np.divmod(t, MICROS_PER_DAY))
        origin, shared = place[first], visits["shared"].to_numpy()[first]
        for a, b in slices(sizes, origin):
            group = np.repeat(np.arange(a, b), sizes[a:b])
            row = np.arange(len(group)) + np.repeat(begins[a:b] - np.cumsum(sizes[a:b]) + sizes[a:b], sizes[a:b])
            earlier = np.searchsorted(key, group * (len(times) + 1) + np.searchsorted(times, at[row]))
            keep = (earlier > first[group]) & (to[row] != origin[group])
            group, row, earlier = group[keep], row[keep], earlier[keep]
            order = np.lexsort((group, to[row], origin[group]))
            group, row, earlier = group[order], row[order], earlier[order]
            if not len(row):
                continue
            begin, source, target = first[group], origin[group], to[row]
            pair = _starts((source[1:] != source[:-1]) | (target[1:] != target[:-1]))
            other = np.ones(len(row), int)
            other[1:] = group[1:] != group[:-1]
            other[pair] = 1
            n, (day, rest) = earlier - begin, np.divmod(at[row], MICROS_PER_DAY)
            sums = [np.add.reduceat(x, pair) for x in (other, n, n * day - days[earlier] + days[begin], n * rest - micros[earlier] + micros[begin])]
            best = np.lexsort((target[pair], -sums[0], source[pair]))
            source = source[pair][best]
            some = (np.arange(len(best)) - np.searchsorted(source, source) < k) | shared[group[pair]][best]
            best = best[some]
            found.append(pd.DataFrame(dict(zip(found[0].columns, (source[some], target[pair][best], *(x[best] for x in sums))))))
        return pd.concat(found)

    return count


def customer_migration(visits: DataFrame, timeframe_days: int = 90, as_of=DEFAULT_AS_OF, k: int = 10,
                       origin_ids: DataFrame | None = None) -> DataFrame:
    """Top ``k`` destinations per origin by distinct customers, with the floored mean gap in days.

    ``origin_ids`` (a one-column frame of restaurant ids) restricts the origins, for jobs that follow a watch list.
    """
    v = (visits.where(F.col("visit_ts").isNotNull() & F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull()).dropDuplicates()
         .select("customer_id", F.col("restaurant_id").alias("origin_id"), F.unix_micros("visit_ts").alias("t")))
    hi = ts_lit(as_of)
    lo = hi - F.make_dt_interval(F.lit(timeframe_days))
    later = (v.where(F.col("t").between(F.unix_micros(lo), F.unix_micros(hi))).groupBy("customer_id")
             .agg(F.collect_list(F.struct("origin_id", "t")).alias("v")).select("customer_id", F.col("v.origin_id").alias("to"), F.col("v.t").alias("at")))
    origins = v
    if origin_ids is not None:
        origins = v.join(origin_ids.select(F.col(origin_ids.columns[0]).alias("origin_id")), "origin_id", "left_semi")
    # A very busy origin is shared out by customer; its blocks return all they counted, which is then added up.
    parts = origins.groupBy("origin_id").agg((F.floor(F.count("*") / BLOCK_VISITS) + 1).alias("parts"))
    blocks = max(int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")), visits.count() // BLOCK_VISITS + 1)
    part = F.pmod(F.xxhash64("customer_id"), "parts")
    dealt = origins.join(parts, "origin_id").select(
        "customer_id", "origin_id", "t", (F.col("parts") > 1).alias("shared"), F.pmod(F.xxhash64("origin_id", part), F.lit(blocks)).alias("block"))
    sent = dealt.select("customer_id", "block").distinct().join(later, "customer_id").select(
        F.col("customer_id").alias("customer"), F.col("block").alias("for_block"), "to", "at")
    counted = dealt.groupBy("block").cogroup(sent.groupBy("for_block")).applyInPandas(_destinations(k), COUNTED)
    total = counted.groupBy("origin_id", "destination_id").agg(*[F.sum(c).alias(c) for c in ("customers", "pairs", "days", "micros")])
    day = F.lit(MICROS_PER_DAY).cast("decimal(12,0)")
    gap = F.col("days").cast("decimal(20,0)") * day + F.col("micros")
    ranked = top_k(total.withColumn("gap", gap), ["origin_id"], [F.col("customers").desc(), F.col("destination_id").asc()], k)
    avg_days = F.expr(f"gap div (cast(pairs as decimal(20,0)) * {MICROS_PER_DAY})")  # never rounded up to a full day
    return ranked.select("origin_id", F.col("rank").cast("int"), "destination_id", "customers", avg_days.cast("long").alias("avg_gap_days"))
