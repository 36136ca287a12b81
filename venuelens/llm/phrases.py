"""Collocations: phrases whose words stand together more often than chance explains.

Each part of the corpus points at every word and sorts these suffixes by their first
``longest`` words, so equal beginnings lie together and are sent once with their count.
They are routed by their two leading words, which puts all beginnings of a phrase into
one bucket. There a multikey quicksort goes on word by word: an equal partition is a
phrase and its size the phrase's count. Partitions that are too small are abandoned at
once, with everything longer inside them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.common import bound_batches, release_memory, written

LONGEST = 3
LEAST = 10
SHARE = 50
TOP = 2000
SALTS = 32
BUCKET_BYTES = 8 << 20
BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes(10 if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _codes(body: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of ``body`` as numbers, -1 for the end of a piece, and the word of each number."""
    tokens = pc.split_pattern(pa.array([body.replace(b"\n", b" \n ")], pa.binary()), b" ").flatten().dictionary_encode()
    codes, words = tokens.indices.to_numpy(), tokens.dictionary
    length = pc.binary_length(words).to_numpy()[codes]
    return np.where(codes == words.index(pa.scalar(b"\n", pa.binary())).as_py(), -1, codes)[length > 0], words


def _suffixes(codes: np.ndarray, starts: np.ndarray, longest: int) -> np.ndarray:
    """One row for each depth: the word there of each suffix, -1 from the end of its piece on."""
    codes = np.append(codes, np.full(longest, -1, codes.dtype))
    rows = [codes[starts]]
    for depth in range(1, longest):
        rows.append(np.where(rows[-1] < 0, -1, codes[starts + depth]))
    return np.stack(rows)


def _joined(words: pa.Array, suffixes: np.ndarray) -> pa.Array:
    """The text of each suffix, its words separated by a space."""
    columns = [words.take(pa.array(row, pa.int32(), mask=row < 0)) for row in suffixes]
    return pc.binary_join_element_wise(*columns, b" ", null_handling="skip") if len(columns) > 1 else columns[0]


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _send(buckets: int, longest: int):
    """For each part of the texts: its distinct words, and its distinct beginnings of two words or more, with counts, by bucket."""

    def messages(texts: pd.Series) -> Iterator[tuple[int, bytes, bytes]]:
        codes, words = _codes("\n".join(t or "" for t in texts).encode().translate(FOLD))
        suffixes = _suffixes(codes, np.flatnonzero(codes >= 0), longest)
        order = np.lexsort(suffixes[::-1])
        suffixes = suffixes[:, order]
        first = np.flatnonzero(np.concatenate(([True], (suffixes[:, 1:] != suffixes[:, :-1]).any(0)))[:len(order)])
        times, suffixes = np.diff(first, append=len(order)), suffixes[:, first]
        longer = suffixes[1] >= 0 if longest > 1 else np.zeros(len(first), bool)
        single = np.full((longest, len(words)), -1, suffixes.dtype)
        single[0] = np.arange(len(words))
        often = np.bincount(codes[codes >= 0], minlength=len(words))
        single, often = single[:, often > 0], often[often > 0]
        suffixes, times = np.concatenate((single, suffixes[:, longer]), 1), np.concatenate((often, times[longer]))
        if not len(times):
            return
        sums = np.array([zlib.crc32(w) for w in words.to_pylist()] + [0], np.uint64)
        bucket = sums[suffixes[0]] * np.uint64(0x9E3779B97F4A7C15) + (sums[suffixes[1]] if longest > 1 else np.uint64(0))
        bucket = ((bucket * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(33)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        lines = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), _joined(words, suffixes[:, order]))
        times = times[order].astype("<u4")
        for i, text in enumerate(pc.binary_join(lines, b"\n")):
            if cut[i] < cut[i + 1]:
                yield i, _squeeze(text.as_py()), _squeeze(times[cut[i]:cut[i + 1]].tobytes())

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, own in batch.groupby("part")["text"]:
                yield pd.DataFrame([(group, *m) for m in messages(own)], columns=["part", "bucket", "phrases", "times"])

    return send


def equal_partitions(suffixes: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A multikey quicksort of suffixes, one word deeper each time.

    Yields for each depth one member of every equal partition of at least ``least``
    occurrences, and its size. Smaller partitions are not sorted any further.
    """
    rows, group = np.arange(len(times)), np.zeros(len(times), np.int64)
    for words in suffixes:
        inside = words[rows] >= 0
        rows, group = rows[inside], group[inside]
        order = np.lexsort((words[rows], group))
        rows, group = rows[order], group[order]
        word = words[rows]
        new = np.concatenate(([True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])))[:len(rows)]
        first = np.flatnonzero(new)
        size = np.add.reduceat(times[rows], first) if len(first) else np.zeros(0, np.int64)
        yield rows[first[size >= least]], size[size >= least]
        keep = (size >= least)[np.cumsum(new) - 1] if len(first) else new
        rows, group = rows[keep], (np.cumsum(new) - 1)[keep]


def _count(longest: int, least: int):
    """For each bucket: its frequent phrases with their counts, and the number of its words under a null phrase."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[tuple[str, int], list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for group, bucket, phrases, times in batch.itertuples(index=False):
                parts.setdefault((group, bucket), []).append((phrases, times))
        while parts:
            (group, _), some = parts.popitem()
            codes, words = _codes(b"\n".join(_expand(p) for p, _ in some))
            times = np.frombuffer(b"".join(_expand(t) for _, t in some), "<u4").astype(np.int64)
            suffixes = _suffixes(codes, np.concatenate(([0], np.flatnonzero(codes < 0) + 1)), longest)
            single = suffixes[1] < 0 if longest > 1 else np.ones(len(times), bool)
            found = [(1, *next(equal_partitions(suffixes[:, single], times[single], least)), suffixes[:, single])]
            deeper = enumerate(equal_partitions(suffixes[:, ~single], times[~single], least), 1)
            found += [(depth, rows, size, suffixes[:, ~single]) for depth, (rows, size) in deeper if depth > 1]
            yield pd.DataFrame({"part": [group], "phrase": [None], "words": [0], "times": [times[single].sum()]})
            for depth, rows, size, all_ in found:
                yield pd.DataFrame({"part": group, "phrase": _joined(words, all_[:depth, rows]).cast(pa.string()).to_pandas(),
                                    "words": depth, "times": size})
        release_memory()

    return count


def count_phrases(docs: DataFrame, text: str = "text", part: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """part, phrase, words and times of every phrase of up to ``longest`` words that occurs ``least`` times or more in its part.

    The rows with a null phrase add up to the number of all words of a part.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES + 1)
    texts = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("und")).alias("part"), F.col(text).alias("text"))
    sent = texts.mapInPandas(_send(buckets, longest), "part string, bucket int, phrases binary, times binary")
    return sent.repartition(buckets, "part", "bucket").mapInPandas(
        _count(longest, least), "part string, phrase string, words int, times long")


def collocations(docs: DataFrame, text: str = "text", part: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 share: int = SHARE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each part (a language) by score: part, rank, phrase, a, l, r, n and score.

    Texts are split into pieces at . , ; : ! ? and line ends, and pieces into words at blanks
    and tabs, with A-Z lower-cased. ``a`` counts the phrase, ``n`` all words of the part. Of all
    ways to cut a phrase in two, the one with the lowest score counts, at a tie the earliest;
    ``l`` and ``r`` count its sides, and the score is 1,000,000 a a / (l r), rounded down. A
    phrase goes if a longer frequent phrase holds it in ``share`` percent or more of its
    occurrences. A null text is empty; rows with a null part form the part ``und``.
    """
    counted = written(count_phrases(docs, text, part, longest, least), "phrase-counts")
    known = counted.where("phrase IS NOT NULL")
    phrases = known.where("words > 1")
    split = F.split("phrase", " ")

    def words(first: int | F.Column, n: int | F.Column) -> F.Column:
        return F.array_join(F.slice(split, first, n), " ")

    # A longer phrase is never more frequent than the one it extends by a word, so one word more tells.
    inner = F.explode(F.array(words(1, F.col("words") - 1), words(2, F.col("words") - 1)))
    around = (phrases.where("words > 2").select("part", inner.alias("phrase"), "times")
              .groupBy("part", "phrase").agg(F.max("times").alias("around")))
    kept = (phrases.join(around, ["part", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("times"))))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "part", "phrase", "times", "k", words(1, F.col("k")).alias("left"), words(F.col("k") + 1, F.col("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("part", F.col("phrase").alias(side), F.col("times").alias(name)), ["part", side])
    exact = {c: F.col(c).cast("decimal(14,0)") for c in ("times", "l", "r")}
    cuts = cuts.select("*", (F.lit(1_000_000).cast("decimal(7,0)") * exact["times"] * exact["times"]).alias("above"),
                       (exact["l"] * exact["r"]).alias("below")).withColumn("score", F.expr("above div below"))
    scored = (cuts.groupBy("part", "phrase", F.col("times").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("part", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["part", "salt"], ["part"]):  # a part's last task reads SALTS lists, however many tasks there were
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    sizes = counted.where("phrase IS NULL").groupBy("part").agg(F.sum("times").alias("n"))
    return best.join(sizes, "part").select("part", "rank", "phrase", "a", "l", "r", "n", "score")
