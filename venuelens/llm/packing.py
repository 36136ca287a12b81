"""Packing token pieces into sequences of fixed capacity: exact complements first, then best fit.

Only the number of pieces of each length decides the packing, and there are at
most as many lengths as the capacity has tokens. The plan is therefore made from
that histogram: a gap is filled exactly by one, two or three available lengths
where their sum is known to fit, as many times over as the pieces last; what is
left goes by best fit. Pieces then take their places by their rank among those of
the same length, in parallel.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuelens.llm.common import bound_batches, rank_within, release_memory, slices, written

CAPACITY = 4096
# How the word tokenizer splits normalized text; each match is tokenized by itself.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, but not to the tokenizer


class _Sums:
    """Which lengths, pairs and triples of available lengths add up to a given sum.

    Availability is kept as one bit per length, in both directions, so all
    pairs with a given sum come from one shift.
    """

    def __init__(self, counts: list[int]):
        self.counts, self.top = counts, len(counts)
        self.up = sum(1 << x for x, n in enumerate(counts) if n)
        self.down = sum(1 << self.top - x for x, n in enumerate(counts) if n)

    def take(self, length: int, n: int = 1) -> None:
        """Remove ``n`` pieces of a length, or put them back if negative."""
        had = self.counts[length] > 0
        self.counts[length] -= n
        if had != (self.counts[length] > 0):
            self.up ^= 1 << length
            self.down ^= 1 << self.top - length

    def longest(self, room: int) -> int:
        """The longest available length up to ``room``; 0 if none."""
        return max(0, (self.up & (2 << room) - 1).bit_length() - 1)

    def pair(self, gap: int) -> tuple[int, int] | None:
        """The pair with the sum ``gap`` that has the longest piece."""
        both = self.up & self.down >> self.top - gap & (1 << gap) - 1
        if not gap & 1 and self.counts[gap // 2] == 1:
            both &= ~(1 << gap // 2)
        a = both.bit_length() - 1
        return (a, gap - a) if a > 0 else None

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths with exactly the sum ``gap``."""
        if self.counts[gap]:
            return (gap,)
        if two := self.pair(gap):
            return two
        a = self.longest(gap - 2) if gap > 2 else 0
        while a:
            self.take(a)
            two = self.pair(gap - a)
            self.take(a, -1)
            if two:
                return (a, *two)
            a = self.longest(a - 1)
        return None


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: rows (length, first, sequence, offset).

    The piece with rank r >= first among those of its length, up to the next
    ``first``, lies at ``offset`` in sequence ``sequence + r - first``.
    """
    sums = _Sums([histogram.get(length, 0) for length in range(capacity + 1)])
    taken, rows, sequence = [0] * (capacity + 1), [], 0
    while length := sums.longest(capacity):
        chosen, gap = [length], capacity - length
        sums.take(length)
        while gap:
            # without an exact complement, the longest piece that fits; then look again
            more = sums.fill(gap) or (sums.longest(gap),)
            if not more[0]:
                break
            for x in more:
                sums.take(x)
            chosen += more
            gap -= sum(more)
        # the same lengths again, as many times as the pieces allow
        again = min(sums.counts[x] // n for x, n in Counter(chosen).items())
        offset = 0
        for x in chosen:
            rows.append((x, taken[x], sequence, offset))
            taken[x] += again + 1
            sums.take(x, again)
            offset += x
        sequence += again + 1
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, key: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in sequences of at most ``capacity`` tokens.

    ``length`` is from 1 to ``capacity``; ``key`` tells pieces apart. Existing
    columns named ``sequence_id`` or ``offset`` are replaced. ``pieces`` is read
    more than once; pass a table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    plan = plan_packing(histogram, capacity)
    lengths, firsts, sequences, offsets = (plan[c].to_numpy("int64") for c in ("length", "first", "sequence", "offset"))
    span = max(histogram.values(), default=0) + 1
    starts = lengths * span + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy("int64")
        at = np.searchsorted(starts, length.to_numpy("int64") * span + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - firsts[at], "offset": offsets[at]})

    return (rank_within(pieces, [length], key, "_rank").withColumn("_place", place(length, "_rank"))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_rank", "_place"))


def cut_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", end_id: int = 1,
               capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: its tokens, closed by ``end_id``, cut where longer than ``capacity``.

    Adds piece (from 0), start, length and ids (packed little-endian unsigned
    32-bit integers), and drops the text. A null text counts as empty, so every
    document has at least one piece.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("array<struct<piece int, start long, length long, ids binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens_of(content.value)
        tail = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            out = []
            for part in slices(texts, 1_000_000):
                for ids in tokens.encode(part):
                    ids += tail
                    out.append([{"piece": n, "start": at // 4, "length": len(own) // 4, "ids": own}
                                for n, at in enumerate(range(0, len(ids), 4 * capacity))
                                for own in [ids[at:at + 4 * capacity]]])
            yield pd.Series(out, dtype=object)
        tokens.forget()
        release_memory()

    kept = docs.drop("piece", "start", "length", "ids")
    return kept.withColumn("_piece", F.explode(cut(F.col(text)))).select(
        *[F.col(c) for c in kept.columns if c != text], "_piece.*")


class WordTokens:
    """Packed token ids of whole texts, for a tokenizer that lower-cases, drops white space and splits words by WORD_PATTERN.

    No token crosses two matches of the pattern, so what stands between white space
    is tokenized once and remembered, in bounded number. New strings are tokenized
    many at a time and told apart by the tokens that end a match.
    """

    def __init__(self, tokenizer_json: bytes, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.apart = [*SEPARATORS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.match = regex.compile(WORD_PATTERN).findall
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}  # of strings between white space
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def _strings(self, text: str) -> list[str] | None:
        """What stands between white space in the normalized text; None if only the tokenizer itself can split the text."""
        if any(s in text for s in self.apart):
            return None
        # A capital sigma always becomes the same letter here, also at the end of a word.
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split()

    def _learn(self, new: list[str]) -> None:
        split = [self.match(string) for string in new]
        unseen = list(set(chain.from_iterable(split)).difference(self.words))
        for i in range(0, len(unseen), 1000):
            some = unseen[i:i + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(some):
                packed = ids.tobytes()
                self.words.update(zip(some, [packed[a:b] for a, b in zip([0, *ends], ends)]))
            else:  # a character that the tokenizer splits or drops unlike the pattern
                found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
                self.words.update((word, np.array(f.ids, "<u4").tobytes()) for word, f in zip(some, found))
        self.known.update((string, b"".join(map(self.words.__getitem__, words))) for string, words in zip(new, split))

    def forget(self) -> None:
        self.known.clear()
        self.words.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each whole text, without special tokens around it."""
        if len(self.known) > self.remembered:
            self.forget()
        split = [self._strings(t) for t in texts]
        new = list(set().union(*(s for s in split if s is not None)).difference(self.known))
        self._learn(new)
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if strings is None
                else b"".join(map(self.known.__getitem__, strings)) for text, strings in zip(texts, split)]


@lru_cache(1)
def _tokens_of(content: bytes) -> WordTokens:
    """The tokenizer stays in the Python worker for later tasks; what it remembers goes with each task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return WordTokens(content)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id",
                   capacity: int = CAPACITY) -> DataFrame:
    """Cut ``docs`` into pieces and pack them; the pieces are written once, with their ids."""
    return pack(written(cut_pieces(docs, tokenizer_file, capacity=capacity), "pieces"), [key, "piece"], capacity=capacity)
