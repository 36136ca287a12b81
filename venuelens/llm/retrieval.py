"""Ranked lexical search of a corpus with Block-Max MaxScore.

``build_index`` cuts the corpus into segments and stores, for every term of a segment,
its postings in blocks, each with its last document and its largest gain, so a search
knows what a block can add before it unpacks it. ``search`` sends the postings of the
queries' terms, and nothing else, to one task per segment and block of queries, and
merges the best documents of all segments.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII,
with A-Z lower-cased. Scores are whole numbers: a term adds its weight, from the share
of documents that hold it, times its gain in the document, from how often it stands
there and how long the document is. No rounding can therefore change a rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.common import bound_batches, written

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 32 << 20
BLOCK = 128  # postings of a block
STEP = 2048  # documents scored together
QUERIES = 2000  # queries answered together
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))
POSTING = np.dtype([("doc", "<u4"), ("gain", "<u4")])
INDEX = ("segment long, ids array<long>, term string, docs long, most long, last binary, tops binary, "
         "full array<binary>, tail binary")


@dataclass(frozen=True)
class Index:
    """The stored postings, the number of documents with a term, and the number of all their terms."""

    postings: DataFrame
    documents: int
    terms: int


def _slices(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``data`` cut into consecutive binary values of so many elements each, without a copy per value."""
    ends = np.concatenate(([0], np.cumsum(counts))) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(data.tobytes())])


def _pack(block: np.ndarray) -> bytes:
    steps = np.diff(block["doc"], prepend=np.uint32(0))
    return pa.compress(np.concatenate((steps, block["gain"])).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(pa.decompress(packed, BLOCK * POSTING.itemsize, "zstd", asbytes=True), "<u4").astype(np.int64)
    return np.cumsum(both[:BLOCK]), both[BLOCK:]


def _segment(number: int, ids: list[int | None], lengths: list[int], numbers: dict[bytes, int], found: list[np.ndarray],
             documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """The rows of one segment: its document ids in order, and the postings of every term."""
    last = np.array([i is None for i in ids])
    order = np.lexsort(([i or 0 for i in ids], last))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    schema = pa.schema([("segment", pa.int64()), ("ids", pa.list_(pa.int64())), ("term", pa.string()), ("docs", pa.int64()),
                        ("most", pa.int64()), ("last", pa.binary()), ("tops", pa.binary()),
                        ("full", pa.list_(pa.binary())), ("tail", pa.binary())])
    yield pa.RecordBatch.from_pylist([{"segment": number, "ids": [ids[i] for i in order]}], schema)
    if not numbers:
        return
    term, doc, times = np.concatenate(found, axis=1)
    times = times.astype(np.int64)
    length = 75 + 25 * np.array(lengths)[doc] * documents // terms
    gain = 10**9 * times // (1000 * times + 12 * length)
    order = np.lexsort((place[doc], term))
    post = np.zeros(len(order), POSTING)
    post["doc"], post["gain"] = place[doc][order], gain[order]
    docs = np.bincount(term)
    start, blocks = np.cumsum(docs) - docs, -(-docs // BLOCK)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = np.repeat(start, blocks) + nth * BLOCK
    tops = np.maximum.reduceat(post["gain"], first)
    most = np.maximum.reduceat(tops, np.cumsum(blocks) - blocks)
    last = post["doc"][np.append(first[1:], len(post)) - 1]
    whole = docs // BLOCK
    full = [_pack(post[a:a + BLOCK]) for a in first[nth < np.repeat(whole, blocks)].tolist()]
    in_tail = np.arange(len(post)) >= np.repeat(start + whole * BLOCK, docs)
    texts = pa.array(list(numbers), pa.binary()).cast(pa.string())
    rows = pa.table([pa.repeat(pa.scalar(number, pa.int64()), len(docs)), pa.nulls(len(docs), schema.field("ids").type), texts,
                     pa.array(docs), pa.array(most, pa.int64()), _slices(last, blocks), _slices(tops, blocks),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(whole))), pa.int32()), pa.array(full, pa.binary())),
                     _slices(post[in_tail], docs % BLOCK)], schema=schema)
    yield from rows.to_batches(max_chunksize=20_000)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Index:
    """Index every whole text; ``key`` is a whole number.

    A null text has no terms. Rows with a null or repeated key are documents like others.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len((t or "").encode().translate(FOLD).split()) for t in texts], dtype="int64")

    found = docs.select(count("text").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, terms = found[0], found[1] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 24, 0
        ids, lengths, numbers, found = [], [], {}, []
        for batch in batches:
            for id_, body in zip(batch["id"].to_pylist(), batch["text"]):
                words = Counter((body.as_py() or "").encode().translate(FOLD).split())
                at = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
                times = np.fromiter(words.values(), np.int32, len(words))
                found.append(np.stack((at, np.full(len(words), len(ids), np.int32), times)))
                ids.append(id_)
                lengths.append(int(times.sum()))
                size += len(body.as_py() or "") + 1
                if size >= SEGMENT_BYTES:
                    yield from _segment(number, ids, lengths, numbers, found, documents, terms)
                    number, size = number + 1, 0
                    ids, lengths, numbers, found = [], [], {}, []
        if ids:
            yield from _segment(number, ids, lengths, numbers, found, documents, terms)

    return Index(written(docs.mapInArrow(index, INDEX), "lexical-index"), documents, terms)


class _Postings:
    """One term's postings in a segment; blocks are unpacked when first needed."""

    def __init__(self, last: bytes, tops: bytes, full: list[bytes], tail: bytes):
        self.last, self.tops = np.frombuffer(last, "<u4").astype(np.int64), np.append(np.frombuffer(tops, "<u4").astype(np.int64), 0)
        self.full, self.tail, self.open = full, tail, {}

    def blocks(self, which: Iterator[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents and gains of the chosen blocks, in order."""
        parts = []
        for b in which:
            if b not in self.open:
                rest = np.frombuffer(self.tail, POSTING)
                self.open[b] = _unpack(self.full[b]) if b < len(self.full) else (rest["doc"].astype(np.int64), rest["gain"].astype(np.int64))
            parts.append(self.open[b])
        if len(parts) == 1:
            return parts[0]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.last, (low, high - 1))
        docs, gains = self.blocks(range(a, min(b + 1, len(self.last))))
        a, b = np.searchsorted(docs, (low, high))
        return docs[a:b], gains[a:b]

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """The most that each document can gain, without unpacking anything."""
        return self.tops[np.searchsorted(self.last, docs)]

    def gains(self, docs: np.ndarray) -> np.ndarray:
        block = np.unique(np.searchsorted(self.last, docs))
        own, gains = self.blocks(block[block < len(self.last)].tolist())
        if not len(own):
            return np.zeros(len(docs), np.int64)
        at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
        return np.where(own[at] == docs, gains[at], 0)


def best_documents(lists: list[tuple[int, int, _Postings]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a segment and their scores, from (largest addition, weight, postings) of each term.

    Equal scores go to the earlier document.
    """
    lists = sorted(lists, key=lambda x: x[0])
    together = np.cumsum([x[0] for x in lists])
    docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for low in range(0, documents, STEP):
        # The first lists cannot lift a document over the least held score, not even all together.
        essential = int(np.searchsorted(together, least, side="right"))
        if essential == len(lists):
            break
        total = np.zeros(min(STEP, documents - low), np.int64)
        for _, weight, postings in lists[essential:]:
            own, gains = postings.between(low, low + len(total))
            total[own - low] += weight * gains
        near = np.flatnonzero(total)
        score, near = total[near], near + low
        if essential:
            bounds = np.stack([weight * postings.bounds(near) for _, weight, postings in lists[:essential]])
            open_ = bounds.sum(0)
            for i in reversed(range(essential)):
                keep = score + open_ > least
                near, score, bounds, open_ = near[keep], score[keep], bounds[:, keep], open_[keep]
                if not len(near):
                    break
                score = score + lists[i][1] * lists[i][2].gains(near)
                open_ = open_ - bounds[i]
        keep = score > least
        docs, scores = np.concatenate((docs, near[keep])), np.concatenate((scores, score[keep]))
        order = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 0
    return docs, scores


def search(index: Index, queries: DataFrame, k: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: its key, rank (from 1), doc_id and score.

    Only scores above 0 count; equal scores go to the smaller doc_id, null ids last. Queries
    that share a key are one query with the terms of all their different texts. A query with
    no known term has no rows.
    """
    ascii_lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    queries = queries.select(F.col(key).alias("item"), ascii_lower.alias("text")).distinct()
    groups = queries.select("item").distinct().count() // QUERIES + 1
    words = (queries.select("item", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
             .groupBy("item", "term").agg(F.count("*").alias("times")))
    held = index.postings.join(words.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * index.documents + 2) / (2.0 * F.col("held") + 1))) * F.col("times")
    wanted = (words.join(held, "term").select("term", "item", weight.alias("weight")).where("weight > 0")
              .groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("queries"), "term")
              .agg(F.collect_list(F.struct("item", "weight")).alias("items")))
    heads = index.postings.where("ids IS NOT NULL").withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    parts = index.postings.where("ids IS NULL").join(wanted, "term").unionByName(heads, allowMissingColumns=True)
    kind = queries.schema["item"].dataType.simpleString()

    def best(table: pa.Table) -> pa.Table:
        ids, lists = [], {}
        for row in table.to_pylist():
            if row["ids"] is not None:
                ids = row["ids"]
                continue
            postings = _Postings(row["last"], row["tops"], row["full"], row["tail"])
            for item in row["items"]:
                lists.setdefault(item["item"], []).append((item["weight"] * row["most"], item["weight"], postings))
        items, docs, scores = [], [], []
        for item, own in lists.items():
            found, score = best_documents(own, len(ids), k)
            items += [item] * len(found)
            docs += [ids[i] for i in found.tolist()]
            scores += score.tolist()
        return pa.table({"item": pa.array(items, table.schema.field("items").type.value_type.field("item").type),
                         "doc_id": pa.array(docs, pa.int64()), "score": pa.array(scores, pa.int64())})

    found = parts.groupBy("segment", "queries").applyInArrow(best, f"item {kind}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(key), "rank", "doc_id", "score")
