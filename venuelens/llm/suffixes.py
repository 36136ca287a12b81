"""Removal of byte strings that repeat across documents, by suffix sorting.

Every string of ``size`` bytes (a window) that also starts in a document with a
smaller id is removed. Windows are named by the smallest hash of the 16-byte
grams inside them, so equal windows have equal names, and neighbouring windows
mostly share one: such a run of windows travels as one short text.

1. Each document sends the names of its runs; those seen twice are sent back.
2. Runs with such a name meet in the bucket of their name, where their suffixes
   are sorted deep-shallow: a multikey quicksort, eight bytes a step, to a
   shallow depth, then blind tries for the groups that still agree. Equal windows
   end in one group, whose smallest document keeps its bytes.

Names that are very frequent, as at the edges of a common passage, are taken apart
into single windows, which spread over all buckets by their own hash. Whole copies
of a document are found by digest beforehand.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from venuelens.llm.common import bound_batches, holds, release_memory, written

SIZE = 50
GRAM = 16
SHALLOW = 24
CROWDED = 500
BLOCK_BYTES = 12 << 20
PARTS = 4  # buckets that a task compares one after the other, for each block
LAST = (1 << 63) - 1
RUN = np.dtype([("doc", "<i8"), ("sum", "<u4"), ("start", "<u4"), ("windows", "<u4")])
SPAN = np.dtype([("doc", "<i8"), ("sum", "<u4"), ("start", "<u4"), ("end", "<u4")])


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    words = _words(data)
    h = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += words[8:]
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return h


def window_names(data: np.ndarray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The name of the window at each position, and the gram hashes."""
    grams = _grams(data)
    least, width, need = grams, 1, size - GRAM + 1
    while width < need:
        step = min(width, need - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least, grams


def equal_windows(data: np.ndarray, starts: np.ndarray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The windows (as indices into ``starts``) that equal another one, and a group number for each.

    ``data`` must go on for eight bytes after the last window.
    """
    words = _words(data)
    here, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(by: np.ndarray) -> np.ndarray:
        """Sort by group and ``by``, renumber the groups, and return which rows still have company."""
        nonlocal here, group
        order = np.lexsort((by, group)) if group.any() else np.argsort(by, kind="stable")
        here, group, by = here[order], group[order], by[order]
        group = np.cumsum(np.concatenate(([False], (by[1:] != by[:-1]) | (group[1:] != group[:-1]))))
        keep = np.bincount(group)[group] > 1
        here, group = here[keep], group[keep]
        return order[keep]

    for depth in range(0, SHALLOW, 8):  # the multikey quicksort
        if len(here):
            split(words[starts[here] + depth])
    tails = data[starts[here][:, None] + np.arange(SHALLOW, size)] if len(here) else np.zeros((0, 1), np.uint8)
    found, numbers, count = [], [], 0
    while len(here):  # a level of all blind tries: each node holds only where its strings first branch
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        node = np.repeat(np.arange(len(first)), np.diff(first, append=len(group)))
        differs = tails != tails[first[node]]
        branch = np.minimum.reduceat(np.where(differs.any(1), differs.argmax(1), size), first)[node]
        equal = branch == size
        found.append(here[equal])
        numbers.append(node[equal] + count)
        count += len(first)
        here, group, tails, branch = here[~equal], node[~equal], tails[~equal], branch[~equal]
        if len(here):
            tails = tails[split(tails[np.arange(len(here)), branch])]
    return np.concatenate([here, *found]), np.concatenate([group, *numbers])


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, with room for wide reads, and where each begins (and the last ends)."""
    ends = np.cumsum([0] + [len(t) for t in texts])
    return np.frombuffer(b"".join(texts) + bytes(SIZE + 16), np.uint8), ends


def _runs(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """data, then per run of windows with one name: name, position, number of windows, text number; and the gram hashes."""
    data, ends = _joined(texts)
    names, grams = window_names(data, size)
    counts = np.maximum(np.diff(ends) - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) + np.repeat(ends[:-1] - np.cumsum(counts) + counts, counts)
    names = names[at]
    first = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])))[:len(at)])
    return data, names[first], at[first], np.diff(first, append=len(at)), owner[first], ends, grams


def _slices(texts: list[bytes], size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size or i == len(texts) - 1:
            yield begin, i + 1
            begin, total = i + 1, 0


def _spans(doc: np.ndarray, sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Covered windows, sorted by document and start, as maximal runs of removed bytes."""
    order = np.lexsort((starts, sums, doc))
    doc, sums, starts = doc[order], sums[order], starts[order].astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (sums[1:] != sums[:-1])
                                         | (starts[1:] > starts[:-1] + size)))[:len(doc)])
    out = np.zeros(len(new), SPAN)
    out["doc"], out["sum"], out["start"] = doc[new], sums[new], starts[new]
    if len(new):
        out["end"] = starts[np.append(new[1:], len(doc)) - 1] + size
    return out


def _whole(runs: np.ndarray, size: int) -> np.ndarray:
    """All bytes of each run as a span."""
    out = np.zeros(len(runs), SPAN)
    out["doc"], out["sum"], out["start"] = runs["doc"], runs["sum"], runs["start"]
    out["end"] = runs["start"] + runs["windows"] + np.uint32(size - 1)
    return out


def _covered(runs: np.ndarray, texts: list[bytes], size: int) -> np.ndarray:
    """The spans of ``runs`` whose windows also stand in a run of a document with a smaller id."""
    least: dict[bytes, int] = {}
    for text, doc in zip(texts, runs["doc"].tolist()):
        if doc < least.get(text, doc + 1):
            least[text] = doc
    whole = np.fromiter((least[t] for t in texts), np.int64, len(texts)) < runs["doc"]
    # Equal texts are compared once; what is found holds for every run with that text.
    numbers: dict[bytes, int] = {}
    rest = np.flatnonzero(~whole)
    number = np.fromiter((numbers.setdefault(texts[i], len(numbers)) for i in rest.tolist()), np.int64, len(rest))
    rest, times = rest[np.argsort(number, kind="stable")], np.bincount(number)
    begin = np.cumsum(times) - times
    data, ends = _joined(list(numbers))
    docs, counts = runs["doc"][rest[begin]], runs["windows"][rest[begin]].astype(np.int64)
    owner = np.repeat(np.arange(len(numbers)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    which, group = equal_windows(data, np.repeat(ends[:-1], counts) + inside, size)
    if len(which):
        order = np.argsort(group, kind="stable")
        which, group = which[order], group[order]
        holder = docs[owner[which]]
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        smallest = np.repeat(np.minimum.reduceat(holder, first), np.diff(first, append=len(group)))
        which = which[holder > smallest]
    part = _spans(owner[which], np.zeros(len(which), np.uint32), inside[which], size)  # by number of the text
    alike = times[part["doc"]]
    nth = np.arange(alike.sum()) - np.repeat(np.cumsum(alike) - alike, alike)
    part = np.repeat(part, alike)
    held = runs[rest[begin[part["doc"]] + nth]]
    part["doc"], part["sum"] = held["doc"], held["sum"]
    part["start"] += held["start"]
    part["end"] += held["start"]
    return np.concatenate((_whole(runs[whole], size), part))


def _pack_names(names: np.ndarray) -> bytes:
    """Names by their low 48 bits: two that then look alike cost a comparison, never a wrong result."""
    return names.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack_names(packed: list[bytes | None]) -> np.ndarray:
    short = np.frombuffer(b"".join(x for x in packed if x), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :6] = short
    return wide.view("<u8").ravel()


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _keys_and_bodies(table: pa.Table, key: str, text: str) -> tuple[list[int], list[bytes]]:
    """A null key counts as larger than all others, a null text as empty."""
    docs = [LAST if k is None else int(k) for k in table[key].to_pylist()]
    return docs, [(t or "").encode() for t in table[text].to_pylist()]


def _send_names(blocks: int, size: int):
    """Phase 1, for each part of the documents: the names of all runs, by bucket, with the block to answer to."""

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, places = [(t or "").encode() for t in batch["text"]], batch["block"].to_numpy()
            kept = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))]
            for a, b in _slices(bodies):
                _, name, _, _, owner, _, _ = _runs(bodies[a:b], size)
                kept.append((name, places[a + owner]))
            name, place = (np.concatenate(x) for x in zip(*kept))
            bucket = (name >> np.uint64(20)) % np.uint64(blocks)
            order = np.argsort(bucket, kind="stable")
            cut = np.searchsorted(bucket[order], np.arange(blocks + 1))
            yield pd.DataFrame([(i, _pack_names(name[o]), place[o].astype("<i4").tobytes())
                                for i in range(blocks) if cut[i] < cut[i + 1] for o in [order[cut[i]:cut[i + 1]]]],
                               columns=["bucket", "names", "places"])

    return names


def _answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phase 1, for each bucket: the names seen more than once, to every block that has them."""
    parts: dict[int, list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for bucket, n, p in batch.itertuples(index=False):
            parts.setdefault(bucket, []).append((n, p))
    for some in parts.values():
        name, place = _unpack_names([n for n, _ in some]), np.frombuffer(b"".join(p for _, p in some), "<i4")
        order = np.lexsort((place, name))
        name, place = name[order], place[order]
        new = np.concatenate(([True], name[1:] != name[:-1]))
        count = np.diff(np.flatnonzero(new), append=len(name))
        times = np.repeat(count, count)
        keep = (times > 1) & (new | np.concatenate(([True], place[1:] != place[:-1])))
        name, place, times = name[keep], place[keep], times[keep]
        order = np.argsort(place, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(order) else []:
            crowded = times[own] > CROWDED
            yield pd.DataFrame({"block": [place[own[0]]], "names": [_pack_names(name[own[~crowded]])],
                                "crowded": [_pack_names(name[own[crowded]])], "digest": [None], "doc": [None]})


def _send_runs(blocks: int, size: int, key: str, text: str):
    """Phase 2, for each block of documents: the runs with a shared name, by bucket, and what is settled already.

    Whole copies of an earlier document are removed at once. So is a run that an
    earlier document of the same block has too, and only the earliest is sent on;
    a common passage thus reaches a bucket once per block.
    """

    def send(table: pa.Table, mail: pa.Table) -> pa.Table:
        known, crowded = (np.sort(_unpack_names(mail[c].to_pylist())) for c in ("names", "crowded"))
        first = {d: doc for d, doc in zip(mail["digest"].to_pylist(), mail["doc"].to_pylist()) if d is not None}
        texts, docs, settled = [], [], [np.zeros(0, SPAN)]
        for doc, body in zip(*_keys_and_bodies(table, key, text)):
            if first and len(body) >= size and first.get(hashlib.sha256(body).hexdigest(), doc) < doc:
                settled.append(np.array([(doc, zlib.crc32(body), 0, len(body))], SPAN))
            else:
                texts.append(body)
                docs.append(doc)
        heads, pieces, buckets = [np.zeros(0, RUN)], [], [np.zeros(0, np.uint64)]
        for a, b in _slices(texts):
            data, name, at, n, owner, ends, grams = _runs(texts[a:b], size)
            sums = np.array([zlib.crc32(t) for t in texts[a:b]], np.uint32)
            short = name & np.uint64((1 << 48) - 1)
            whole, alone = holds(known, short), np.flatnonzero(holds(crowded, short))
            single = np.repeat(alone, n[alone])
            single_at = at[single] + np.arange(len(single)) - np.repeat(np.cumsum(n[alone]) - n[alone], n[alone])
            where, owner = np.concatenate((at[whole], single_at)), np.concatenate((owner[whole], owner[single]))
            run = np.zeros(len(where), RUN)
            run["doc"], run["sum"], run["start"] = np.array(docs[a:b], np.int64)[owner], sums[owner], where - ends[owner]
            run["windows"] = np.concatenate((n[whole], np.ones(len(single), int)))
            mixed = (grams[single_at] ^ (grams[single_at + size - GRAM] >> np.uint64(7))
                     ^ (grams[single_at + GRAM] << np.uint64(9)))
            joined = data.tobytes()
            heads.append(run)
            pieces += [joined[x:x + k] for x, k in zip(where.tolist(), (run["windows"] + np.uint32(size - 1)).tolist())]
            buckets.append((np.concatenate((name[whole], mixed)) >> np.uint64(20)) % np.uint64(blocks))
        run, bucket = np.concatenate(heads), np.concatenate(buckets)
        order = np.lexsort((run["doc"], bucket))
        earliest: dict[bytes, int] = {}
        repeats = np.zeros(len(run), bool)
        for i, doc in zip(order.tolist(), run["doc"][order].tolist()):
            repeats[i] = earliest.setdefault(pieces[i], doc) < doc
        settled.append(_whole(run[repeats], size))
        order = order[~repeats[order]]
        cut = np.searchsorted(bucket[order], np.arange(blocks + 1))
        rows = [(i, run[o].tobytes(), _squeeze(b"".join(pieces[j] for j in o.tolist())), None)
                for i in range(blocks) if cut[i] < cut[i + 1] for o in [order[cut[i]:cut[i + 1]]]]
        if sum(map(len, settled)):
            rows.append((0 if not table.num_rows else table["_block"][0].as_py(), None, None, np.concatenate(settled).tobytes()))
        return pa.table(list(zip(*rows)) or [[]] * 4, schema=pa.schema(
            [("bucket", pa.int32()), ("runs", pa.binary()), ("texts", pa.binary()), ("spans", pa.binary())]))

    return send


def _compare(blocks: int, size: int):
    """Phase 2, for each bucket: the spans that an earlier document has too, to the blocks of their documents."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for bucket, r, t, spans in batch.itertuples(index=False):
                if spans is not None:
                    yield from answers(np.frombuffer(spans, SPAN))
                else:
                    parts.setdefault(bucket, []).append((r, t))
        while parts:
            _, some = parts.popitem()
            runs, texts = np.frombuffer(b"".join(r for r, _ in some), RUN), []
            for own, packed in some:
                joined = _expand(packed)
                ends = np.cumsum(np.frombuffer(own, RUN)["windows"].astype(np.int64) + size - 1).tolist()
                texts += [joined[a:b] for a, b in zip([0, *ends[:-1]], ends)]
            yield from answers(_covered(runs, texts, size))
        release_memory()

    def answers(spans: np.ndarray) -> Iterator[pd.DataFrame]:
        place = _block_of(spans["doc"], blocks)
        order = np.argsort(place, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(order) else []
        yield pd.DataFrame({"block": [place[o[0]] for o in parts], "spans": [spans[o].tobytes() for o in parts]})

    return compare


def _block_of(docs: np.ndarray, blocks: int) -> np.ndarray:
    """Spread document keys over blocks, as ``_block_column`` does."""
    h = docs.astype(np.int64).view(np.uint64)
    return (((h ^ (h >> np.uint64(17)) ^ (h >> np.uint64(34))) & np.uint64(LAST)) % np.uint64(blocks)).astype(np.int32)


def _block_column(doc: Column, blocks: int) -> Column:
    mixed = doc.bitwiseXOR(F.shiftrightunsigned(doc, 17)).bitwiseXOR(F.shiftrightunsigned(doc, 34))
    return (mixed.bitwiseAND(F.lit(LAST)) % F.lit(blocks)).cast("int")


def _merge(spans: np.ndarray) -> dict[tuple[int, int], list[dict[str, int]]]:
    """By document, the spans in order, with those that touch or overlap joined."""
    out: dict[tuple[int, int], list[dict[str, int]]] = {}
    for doc, body, start, end in np.unique(spans).tolist():
        own = out.setdefault((doc, body), [])
        if own and start <= own[-1]["end"]:
            own[-1]["end"] = max(own[-1]["end"], end)
        else:
            own.append({"start": start, "end": end})
    return out


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE,
                 name: str = "removed") -> DataFrame:
    """``docs`` with the byte ranges (start, end) of each text that repeat an earlier document: sorted, apart, never null.

    Documents with equal keys do not remove each other's bytes. A null key
    counts as larger than all others, and a null text as empty. ``size`` is at
    least 32. Documents cross the network once, in blocks of about BLOCK_BYTES.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.drop(name, "_block")
    order = F.coalesce(F.col(key).cast("long"), F.lit(LAST))
    digests = written(docs.where(F.octet_length(text) >= size).select(
        order.alias("doc"), F.sha2(F.col(text).cast("binary"), 256).alias("digest"), F.octet_length(text).alias("n")), "digests")
    total = digests.agg(F.sum("n")).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_BYTES + 1)

    packed = (docs.select(F.col(text).alias("text"), _block_column(order, blocks).alias("block"))
              .mapInPandas(_send_names(blocks, size), "bucket int, names binary, places binary"))
    answers = packed.repartition(blocks, "bucket").mapInPandas(
        _answer, "block int, names binary, crowded binary, digest string, doc long")
    copied = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    nothing = F.lit(None).cast("binary")
    copies = (digests.join(copied, "digest").select(_block_column(F.col("doc"), blocks).alias("block"), nothing.alias("names"),
                                                    nothing.alias("crowded"), "digest", F.col("first").alias("doc")).distinct())
    # Both steps below group the same rows in the same way, so Spark moves them once.
    placed = docs.withColumn("_block", _block_column(order, blocks)).repartition(blocks, "_block").groupBy("_block")
    sent = placed.cogroup(answers.unionByName(copies).groupBy("block")).applyInArrow(
        _send_runs(blocks * PARTS, size, key, text), "bucket int, runs binary, texts binary, spans binary")
    found = sent.repartition(blocks, "bucket").mapInPandas(_compare(blocks, size), "block int, spans binary")

    def add(table: pa.Table, mail: pa.Table) -> pa.Table:
        own = _merge(np.frombuffer(b"".join(mail["spans"].to_pylist()), SPAN))
        removed = [own.get((doc, zlib.crc32(body)), []) if own else [] for doc, body in zip(*_keys_and_bodies(table, key, text))]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return table.drop_columns("_block").append_column(name, pa.array(removed, kind))

    shape = StructType([*docs.schema.fields, StructField(name, ArrayType(StructType(
        [StructField("start", LongType()), StructField("end", LongType())])))])
    return placed.cogroup(found.groupBy("block")).applyInArrow(add, shape)


def without(text: str, spans: list[dict], whole_characters: bool = False) -> bytes:
    """The bytes of ``text`` outside the spans; with ``whole_characters`` no character is cut."""
    body, kept, at = (text or "").encode(), [], 0
    for span in spans:
        a, b = span["start"], span["end"]
        if whole_characters:
            while a < b and body[a] & 0xC0 == 0x80:
                a += 1
            while a < b < len(body) and body[b] & 0xC0 == 0x80:
                b -= 1
        kept.append(body[at:a])
        at = b
    return b"".join(kept) + body[at:]
