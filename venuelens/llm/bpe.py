"""Byte-level BPE encoding and decoding by replaying merges over a whole batch.

The distinct words of a batch are laid end to end as bytes. An index from each
mergeable pair (named by the rank of the token it makes) to the positions where
it stands lets every merge be applied everywhere at once, in rank order; a merge
updates only the pairs that touch it. Words already encoded stay in a cache of
bounded size in the Python worker.

Token ids are carried packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.common import bound_batches, slices

# The split pattern that belongs to the rank files: each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``<base64> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Merges:
    """The mergeable pairs of a vocabulary: two token ids, packed in one number, to the id they make.

    A token's id is its rank. ``ranks`` must hold all single bytes that occur.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of every word, all words merged together."""
        ranks, made_by = self.ranks, self.pairs.get
        ids: list[int] = []  # -1 where a merge took the token
        left: list[int] = []
        right: list[int] = []
        starts = []
        for word in words:
            first = len(ids)
            starts.append(first)
            ids += [ranks[word]] if word in ranks else [ranks[word[i:i + 1]] for i in range(len(word))]
            left += range(first - 1, len(ids) - 1)
            right += range(first + 1, len(ids) + 1)
            if len(ids) > first:
                left[first] = right[-1] = -1
        places: dict[int, list[int]] = {}
        for i, j in enumerate(right):
            if j >= 0 and (rank := made_by(ids[i] << 32 | ids[j])) is not None:
                places.setdefault(rank, []).append(i)
        due = list(places)
        heapq.heapify(due)
        while due:
            rank = heapq.heappop(due)
            here = places.pop(rank)
            here.sort()
            for n, i in enumerate(here):
                j = right[i]
                if j < 0 or ids[i] < 0 or made_by(ids[i] << 32 | ids[j]) != rank:
                    continue  # an earlier merge took one of the two
                ids[i], ids[j] = rank, -1
                after = right[i] = right[j]
                earlier = False
                if after >= 0:
                    left[after] = i
                    if (new := made_by(rank << 32 | ids[after])) is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(due, new)
                        places[new].append(i)
                        earlier = new < rank
                if (before := left[i]) >= 0 and (new := made_by(ids[before] << 32 | rank)) is not None:
                    if new not in places:
                        places[new] = []
                        heapq.heappush(due, new)
                    places[new].append(before)
                    earlier |= new < rank
                if earlier:  # the new pair goes first; the rest of this merge waits for its turn
                    if here[n + 1:]:
                        places[rank] = here[n + 1:]
                        heapq.heappush(due, rank)
                    break
        ends = [*starts[1:], len(ids)]
        return [[t for t in ids[a:b] if t >= 0] for a, b in zip(starts, ends)]


class Encoder:
    """Texts to packed token ids, a batch at a time."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merges, self.split = Merges(ranks), regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each whole text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, out, waiting, new = self.known, [], [], set()
        for text in texts:
            words = self.split(text)
            missing = set(words).difference(known)
            new |= missing
            waiting.append(words if missing else None)
            out.append(None if missing else b"".join(map(known.__getitem__, words)))
        if new:
            fresh = list(new)
            for word, ids in zip(fresh, self.merges.replay([w.encode() for w in fresh])):
                known[word] = np.array(ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, words)) if words is not None else ids
                for words, ids in zip(waiting, out)]


@lru_cache(1)
def _encoder_of(content: bytes, pattern: str) -> Encoder:
    """Kept in the Python worker, so that later tasks find the words already encoded."""
    return Encoder(parse_ranks(content), pattern)


def encoder(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """A column function: text to packed token ids, as special tokens were ordinary text.

    Null and empty texts give no ids. The rank file is read here and sent to
    the executors (its size is that of the vocabulary, not of the data).
    """
    bound_batches(spark)
    with open(rank_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _encoder_of(content.value, pattern)
        for texts in batches:
            yield pd.Series([ids for some in slices(texts, 1_000_000) for ids in own.encode(some)], dtype=object)

    return encode


def decoder(spark: SparkSession, rank_file: str):
    """A column function: packed token ids back to the bytes of the text; null stays null."""
    bound_batches(spark)
    with open(rank_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: t for t, rank in parse_ranks(content.value).items()}.__getitem__
        for ids in batches:
            yield pd.Series([None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist()))
                             for x in ids], dtype=object)

    return decode


def token_count(ids: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")
