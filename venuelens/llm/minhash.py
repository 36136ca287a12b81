"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once; the hash names a bin and a value in
it, and a bin keeps its smallest value. An empty bin takes the value of a
non-empty one, found by drawing bins from a hash of its own number (optimal
densification), so equal draws meet in equal donors. Of each value only the low
bits are stored; the likeness of two fingerprints corrects for bits that agree by
chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from venuelens.llm.common import bound_batches

BINS = 512
STORED_BITS = 4
SHINGLE_WORDS = 5
_EMPTY = np.uint64(2 ** 64 - 1)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins from others; at least one must hold a value."""
    full = bins != _EMPTY
    empty = np.flatnonzero(~full)
    first, draws = 0, 16
    while len(empty):
        tries = np.arange(first, first + draws, dtype=np.uint64)
        donors = (_mix(empty.astype(np.uint64)[:, None] << np.uint64(32) | tries) % np.uint64(len(bins))).astype(int)
        good = full[donors]
        found = good.any(1)
        bins[empty[found]] = bins[donors[found, good[found].argmax(1)]]
        empty, first, draws = empty[~found], first + draws, min(2 * draws, 4096)
    return bins


def fingerprint(text: str | None, hashes: WordHashes) -> bytes:
    """The packed fingerprint of a whole text: BINS values of STORED_BITS bits.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; null and wordless texts are the shingle
    of no words, so they are alike and like nothing else.
    """
    words = (text or "").encode().lower().split() or [b""]
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(own))
    shingles = np.zeros(len(own) - width + 1, np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(shingles)]
    shingles = _mix(shingles)
    bins = np.full(BINS, _EMPTY)
    np.minimum.at(bins, (shingles % np.uint64(BINS)).astype(int), shingles // np.uint64(BINS))
    low = (densify(bins) & np.uint64(2 ** STORED_BITS - 1)).astype(np.uint8)
    return np.packbits(np.unpackbits(low[:, None], axis=1)[:, -STORED_BITS:]).tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles, for rows of packed fingerprints."""
    same = (np.unpackbits(a ^ b, axis=1).reshape(len(a), BINS, STORED_BITS) == 0).all(2).mean(1)
    chance = 2.0 ** -STORED_BITS
    return np.clip((same - chance) / (1 - chance), 0, 1)


# Shared by all columns and tasks of a Python worker.
_HASHES = WordHashes()


@F.pandas_udf(BinaryType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """The packed fingerprint of a text column; see ``fingerprint``."""
    return pd.Series([fingerprint(t, _HASHES) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness_column(a: pd.Series, b: pd.Series) -> pd.Series:
    """The likeness, 0 to 1, of two columns of fingerprints that are not null."""
    rows = [np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b)]
    return pd.Series(likeness(*rows) if len(a) else [], dtype=float)


@F.pandas_udf(StructType().add("fingerprints", ArrayType(BinaryType())).add("likeness", ArrayType(DoubleType())))
def compared(*texts: pd.Series) -> pd.DataFrame:
    """The fingerprints of several text columns, and the likeness of the first to each of the others.

    A text that stands in several places of a batch is hashed once.
    """
    known = {t: fingerprint(t, _HASHES) for t in set().union(*texts)}
    prints = [[known[t] for t in own] for own in texts]
    rows = [np.frombuffer(b"".join(own), np.uint8).reshape(len(own), BINS * STORED_BITS // 8) for own in prints]
    return pd.DataFrame({"fingerprints": list(map(list, zip(*prints))),
                         "likeness": list(np.stack([likeness(rows[0], other) for other in rows[1:]], 1))})


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", name: str = "next_text",
              rows_per_range: int = 2000) -> DataFrame:
    """``docs`` with the text of the next document in descending order of ``key``; the last is followed by the first.

    Rows are sorted in ranges of keys, one task each. The first row of every
    range is also sent to the range before it, whose last row it follows. Null
    keys come last; rows with equal keys follow each other by text. Texts cross
    the network once.
    """
    bound_batches(docs.sparkSession)
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keys = docs.select(order.alias("_key"))
    total = keys.count()
    cuts = max(1, total // rows_per_range)
    found = keys.agg(F.percentile_approx("_key", [i / cuts for i in range(1, cuts)] or [0.5], 20 * cuts)).first()[0]
    bounds = np.unique(np.array(found or [], "int64"))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy("int64"), side="right"), dtype="int32")

    heads = {r[0]: r[1] for r in keys.groupBy(range_of("_key")).agg(F.max("_key")).collect()}  # one per range
    full = sorted(heads)
    follow = {heads[low]: high for low, high in zip(full, full[1:] + full[:1])}
    if full:
        follow[heads[full[-1]]] = full[0]
    firsts = np.array(sorted(follow), "int64")
    before = np.array([follow[x] for x in firsts.tolist()], "int32")

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        """The row's own range and, negative, the range whose end it follows."""
        keys = keys.to_numpy("int64")
        own = np.searchsorted(bounds, keys, side="right")
        at = np.minimum(np.searchsorted(firsts, keys), len(firsts) - 1)
        return pd.Series([[o] if firsts[i] != k else [o, -b - 1]
                          for k, o, i, b in zip(keys.tolist(), own.tolist(), at.tolist(), before[at].tolist())])

    range_ = F.when(F.col("_place") < 0, -F.col("_place") - 1).otherwise(F.col("_place"))
    placed = (docs.drop(name).withColumn("_key", order).withColumn("_place", F.explode(places("_key")))
              .withColumn("_range", range_).withColumn("_guest", F.col("_place") < 0))
    down = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"), text)
    return (placed.withColumn(name, F.lead(text).over(down)).where(~F.col("_guest"))
            .drop("_key", "_place", "_range", "_guest"))


def spliced(text: Column, other: Column) -> Column:
    """``text`` with its last third of code points replaced by the first as many of ``other``."""
    n = F.length(text)
    third = F.floor(n / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - third), F.substring(other, F.lit(1), third))
