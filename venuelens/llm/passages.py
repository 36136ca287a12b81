"""Removal of word sequences that repeat anywhere in a corpus, behind a count-min sketch.

A window is ``size`` consecutive words of one text. Each block of documents counts
its windows in a sparse count-min sketch; the sketches are added up strip by strip.
Their counts are never too low, so a window with an estimate of one occurs once, and
only the rest, a small part of all windows, is sent on by name and counted exactly.

A block names a window at most twice, however often it holds it, so a passage that
stands in a third of all documents reaches the counting task once or twice per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from venuelens.llm.common import bound_batches, holds, release_memory, slices

SIZE = 35
BLOCK_BYTES = 12 << 20
SLICE_CHARS = 1 << 20
STRIP = 1 << 24  # cells of one strip; each block of documents brings about 2 million windows
ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # one multiplier for each row of the sketch
ROLL = 0x5851F42D4C957F2D
NAME = np.dtype([("fast", "<u8"), ("exact", "<u8")])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Windows:
    """The windows of some texts: the words of each text, and begin, end, first word and a fast hash of each window."""

    def __init__(self, texts: list[str], size: int):
        words = [t.encode().split() for t in texts]
        self.size, self.body = size, b"".join(b" ".join(w) + b" " for w in words if w)
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(self.body, np.uint8)
        ends = np.flatnonzero(data == 32)
        n = np.maximum(self.counts - size + 1, 0)
        self.first = np.arange(n.sum()) + np.repeat(np.cumsum(self.counts) - self.counts - np.cumsum(n) + n, n)
        self.begin = np.concatenate(([0], ends[:-1] + 1))[self.first]
        self.end = ends[self.first + size - 1]
        powers, inverse = _powers(ROLL, len(data)), _powers(pow(ROLL, -1, 1 << 64), len(data))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers[:-1], dtype=np.uint64)))
        fast = (sums[self.end] - sums[self.begin]) * inverse[self.begin]
        fast ^= fast >> np.uint64(32)
        self.fast = fast * np.uint64(ROWS[0])

    def names(self, which: np.ndarray) -> np.ndarray:
        """The fast hash and half of a BLAKE2 digest of each chosen window's words: together 128 bits."""
        out = np.zeros(len(which), NAME)
        out["fast"] = self.fast[which]
        out["exact"] = np.frombuffer(b"".join(
            hashlib.blake2b(self.body[a:b], digest_size=8).digest()
            for a, b in zip(self.begin[which].tolist(), self.end[which].tolist())), "<u8")
        return out


def _cells(fast: np.ndarray, row: int, strips: int) -> np.ndarray:
    """The cell of each window in one row of the sketch; the rows lie one after the other."""
    width = np.uint64(strips * STRIP)
    mixed = fast * np.uint64(ROWS[row])
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(8)) % width + np.uint64(row) * width


def _pack(numbers: np.ndarray, start: int) -> bytes:
    """Sorted numbers from ``start`` on, as compressed steps."""
    steps = np.diff(numbers, prepend=np.uint64(start)).astype("<u4").tobytes()
    return len(steps).to_bytes(8, "little") + pa.compress(steps, "zstd", asbytes=True)


def _unpack(packed: bytes, start: int = 0) -> np.ndarray:
    steps = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.uint64) + np.uint64(start)


def _at_most_two(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted values to keep so that none is there more than twice."""
    keep = np.ones(len(ordered), bool)
    keep[2:] = ordered[2:] != ordered[:-2]
    return keep


def _sketch(strips: int, size: int, text: str):
    """For each block of documents: its sketch, by strip."""

    def sketch(table: pa.Table) -> pa.Table:
        fast = np.concatenate([Windows(some, size).fast for some in slices(table[text].to_pylist(), SLICE_CHARS)])
        cells = np.sort(np.concatenate([_cells(fast, row, strips) for row in range(len(ROWS))]))
        cells = cells[_at_most_two(cells)]
        cut = np.searchsorted(cells, np.arange(len(ROWS) * strips + 1, dtype=np.uint64) * np.uint64(STRIP))
        used = np.flatnonzero(np.diff(cut)).tolist()
        return pa.table({"strip": pa.array(used, pa.int32()), "block": pa.repeat(table["_block"][0], len(used)),
                         "cells": pa.array([_pack(cells[cut[i]:cut[i + 1]], i * STRIP) for i in used], pa.binary())})

    return sketch


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each strip: the cells counted more than once, to every block that counted in them."""
    parts: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        for strip, block, cells in batch.itertuples(index=False):
            parts.setdefault(strip, []).append((block, cells))
    for strip, some in parts.items():
        seen, often = np.zeros(STRIP, bool), np.zeros(STRIP, bool)
        for _, packed in some:
            cells = _unpack(packed)
            twice = cells[1:][cells[1:] == cells[:-1]]
            often[cells[seen[cells]]] = True
            often[twice] = True
            seen[cells] = True
        for block, packed in some:
            cells = np.unique(_unpack(packed))
            cells = cells[often[cells]]
            if len(cells):
                yield pd.DataFrame({"block": [block], "strip": [strip], "cells": [_pack(cells, 0)]})


def _send_names(strips: int, size: int, text: str):
    """For each block: the names of the windows with an estimate above one, by bucket."""

    def send(table: pa.Table, mail: pa.Table) -> pa.Table:
        often = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            _unpack(c, s * STRIP) for s, c in zip(mail["strip"].to_pylist(), mail["cells"].to_pylist())]))
        found = [np.zeros(0, NAME)]
        for some in slices(table[text].to_pylist(), SLICE_CHARS) if len(often) else []:
            windows = Windows(some, size)
            left = np.arange(len(windows.fast))
            for row in range(len(ROWS)):
                left = left[holds(often, _cells(windows.fast[left], row, strips))]
            found.append(windows.names(left))
        names = np.concatenate(found)
        bucket = names["exact"] % np.uint64(strips)
        order = np.lexsort((names["fast"], names["exact"], bucket))
        order = order[_at_most_two(names[order])]
        names, cut = names[order], np.searchsorted(bucket[order], np.arange(strips + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cut)).tolist()
        return pa.table({"bucket": pa.array(used, pa.int32()),
                         "block": pa.array([table["_block"][0].as_py() if table.num_rows else None] * len(used), pa.int32()),
                         "names": pa.array([names[cut[i]:cut[i + 1]].tobytes() for i in used], pa.binary())})

    return send


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket: the names that occur more than once, to every block that has them."""
    parts: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        for bucket, block, names in batch.itertuples(index=False):
            parts.setdefault(bucket, []).append((block, names))
    for some in parts.values():
        names = np.frombuffer(b"".join(n for _, n in some), NAME)
        block = np.repeat([b for b, _ in some], [len(n) // NAME.itemsize for _, n in some])
        order = np.lexsort((block, names["fast"], names["exact"]))
        names, block = names[order], block[order]
        new = np.concatenate(([True], names[1:] != names[:-1]))
        times = np.diff(np.flatnonzero(new), append=len(names))
        keep = np.repeat(times > 1, times) & (new | np.concatenate(([True], block[1:] != block[:-1])))
        names, block = names[keep], block[keep]
        order = np.argsort(block, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
            yield pd.DataFrame({"block": [block[own[0]]], "names": [names[own].tobytes()]})
        release_memory()


def _spans(windows: Windows, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words covered by the repeated windows, as maximal runs: how many each text has, their starts and their ends."""
    total = int(windows.counts.sum())
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, windows.first[repeated], 1)
    np.add.at(edge, windows.first[repeated] + windows.size, -1)
    covered = np.cumsum(edge[:-1]) > 0
    offset = np.cumsum(windows.counts) - windows.counts
    own = np.repeat(np.arange(len(offset)), windows.counts)
    bound = np.concatenate(([True], own[1:] != own[:-1], [True]))[:total + 1]
    start = np.flatnonzero(covered & (bound[:total] | ~np.concatenate(([False], covered[:-1]))))
    end = np.flatnonzero(covered & (bound[1:] | ~np.concatenate((covered[1:], [False])))) + 1
    text = own[start]
    return np.bincount(text, minlength=len(offset)), start - offset[text], end - offset[text]


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE,
                 name: str = "removed") -> DataFrame:
    """``docs`` with the word ranges (start, end) of each text that lie in a repeated window: sorted, apart, never null.

    Words are what white space (U+0020, U+0009 to U+000D) separates, unchanged. A window is
    repeated if its words also start anywhere else, in the same text or another; all its
    occurrences count as repeated. A null text has no words, and texts of fewer than ``size``
    words repeat nothing. ``key`` only spreads the rows; it may be null or repeated. Columns
    named ``name`` or ``_block`` are replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.drop(name, "_block")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_BYTES + 1)
    block = F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int")
    # The three steps over documents group the same rows in the same way, so Spark moves them once.
    placed = docs.withColumn("_block", block).repartition(blocks, "_block").groupBy("_block")
    sketches = placed.applyInArrow(_sketch(blocks, size, text), "strip int, block int, cells binary")
    often = sketches.repartition(blocks, "strip").mapInPandas(_add_up, "block int, strip int, cells binary")
    named = placed.cogroup(often.groupBy("block")).applyInArrow(
        _send_names(blocks, size, text), "bucket int, block int, names binary")
    repeated = named.repartition(blocks, "bucket").mapInPandas(_count, "block int, names binary")
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def add(table: pa.Table, mail: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(mail["names"].to_pylist()), NAME)
        known = known[np.lexsort((known["exact"], known["fast"]))]
        exact = np.sort(known["exact"])
        found = [(np.zeros(0, np.int64),) * 3]
        for some in slices(table[text].to_pylist(), SLICE_CHARS):
            windows = Windows(some, size)
            likely = np.flatnonzero(holds(known["fast"], windows.fast))
            found.append(_spans(windows, likely[holds(exact, windows.names(likely)["exact"])]))
        counts, start, end = (np.concatenate(x) for x in zip(*found))
        spans = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
            pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], fields=list(kind)))
        return table.drop_columns("_block").append_column(name, spans)

    shape = StructType([*docs.schema.fields, StructField(name, ArrayType(StructType(
        [StructField("start", LongType()), StructField("end", LongType())])))])
    return placed.cogroup(repeated.groupBy("block")).applyInArrow(add, shape)


def without(text: str | None, spans: list[dict]) -> tuple[int, bytes]:
    """The number of words of ``text``, and those outside the spans joined by single spaces."""
    words, kept, at = (text or "").encode().split(), [], 0
    for span in spans:
        kept += words[at:span["start"]]
        at = span["end"]
    return len(words), b" ".join(kept + words[at:])
