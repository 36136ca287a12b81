"""Secret scans: fixed patterns, and a linear-chain conditional random field for what they miss.

The field labels every token as beginning a secret, inside one, or outside; no
token is outside by rule. More than three other characters between two tokens end
a chain. Features are the token's shape, the words around it, and the file. The
weights are learned from texts whose secrets the patterns find.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import bound_batches, release_memory

KINDS = ("assign", "access", "hex")
LEARNED = "learned"
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # runs are matched whole, so shorter ones never count
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

HINTS = re.compile(r"(?i:pass|pwd|secret|token|key|auth|bearer|credential|private|login)")
PADDING = re.compile("={0,2}")
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 27
GAP = 3
# Columns of the features that tell of a sign of assignment before the token.
ASSIGNED = [20, 25]
# Columns that hold a share of the token's characters; all others hold yes or no.
SHARES = [8, 15]
FLAGS = [i for i in range(FEATURES) if i not in SHARES]
FLAG_BYTES = -(-len(FLAGS) // 8)
PACKED_BYTES = FLAG_BYTES + 2 * len(SHARES)


def _among(chars: str) -> np.ndarray:
    """By character code, whether it is one of ``chars``; all codes beyond ASCII count as 128."""
    return np.isin(np.arange(129), [ord(c) for c in chars])


DIGIT, LOWER, UPPER = _among("0123456789"), _among("abcdefghijklmnopqrstuvwxyz"), _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_DIGIT, VOWEL, QUOTE, SIGN = _among("0123456789abcdef"), _among("aeiouyAEIOUY"), _among("\"'`"), _among("=:")
DASH, SLASH = _among("-_"), _among("+/")
TOKEN = DIGIT | LOWER | UPPER | DASH | SLASH
# A bit for each letter and digit, and one each for dashes and slashes.
BIT = np.where(TOKEN, np.uint64(1) << np.where(DASH, 62, np.where(SLASH, 63, np.cumsum(DIGIT | LOWER | UPPER) - 1)).clip(0).astype(np.uint64),
               np.uint64(0))


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself), by start and then kind as in KINDS."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def tokens(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each token starts and ends, and its features: its shape, its neighbourhood, and the file."""
    codes = np.minimum(np.frombuffer(f"\0{text}\0".encode("utf-32-le", "surrogatepass"), "<u4"), 128)
    inside = TOKEN[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]

    def count(flags: np.ndarray, a: np.ndarray = start, b: np.ndarray = end) -> np.ndarray:
        total = np.cumsum(flags, dtype=np.int32)
        return total[b] - total[a]

    n, digits, lower, upper = end - start, count(DIGIT[codes]), count(LOWER[codes]), count(UPPER[codes])
    letters = lower + upper
    distinct = np.bitwise_count(np.bitwise_or.reduceat(BIT[codes], edges + 1)[::2]) if len(edges) else n
    hints = np.array([m.span() for m in HINTS.finditer(text)], np.int64).reshape(-1, 2)

    def hinted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(hints[:, 1], b, "right") > np.searchsorted(hints[:, 0], a, "left")

    sign, hint = count(SIGN[codes], np.maximum(start - 4, 0), start) > 0, hinted(start - 30, start)
    address = (codes[start] == ord("@")) | (codes[end + 1] == ord("@"))
    if "://" in text:
        slashes = np.array([m.end() for m in re.finditer("://", text)])
        address |= np.searchsorted(slashes, start, "right") > np.searchsorted(slashes, start - 27, "left")
    rows = np.empty((len(n), FEATURES), np.float32)
    for i, column in enumerate((
            1, n >= 6, n >= 8, n >= 12, n >= 16, n >= 20, n >= 32, n >= 48, digits / n, digits > n / 2, (digits > 0) & (letters > 0),
            (lower > 0) & (upper == 0), (upper > 0) & (lower == 0), (lower > 0) & (upper > UPPER[codes[start + 1]]),
            count(HEX_DIGIT[codes]) == n, distinct / np.minimum(n, 32), count(DASH[codes]) > 0, count(SLASH[codes]) > 0,
            (letters >= 6) & (count(VOWEL[codes]) < letters / 4), QUOTE[codes[start]], sign, hint, hinted(end, end + 15),
            len(hints) > 0, address, sign & hinted(start - 12, start), (n >= 12) & hinted(start - 10, start))):
        rows[:, i] = column
    return start, end, rows


def packed(rows: np.ndarray) -> np.ndarray:
    """Features in PACKED_BYTES bytes a token: a bit for each flag, half precision for shares."""
    shares = np.ascontiguousarray(rows[:, SHARES], "<f2").view(np.uint8)
    return np.concatenate((np.packbits(rows[:, FLAGS] != 0, axis=1), shares), 1)


def unpacked(data: np.ndarray) -> np.ndarray:
    """The features that ``packed`` was given, for an array of any shape whose last axis holds the bytes."""
    rows = np.empty((*data.shape[:-1], FEATURES))
    rows[..., FLAGS] = np.unpackbits(data[..., :FLAG_BYTES], axis=-1, count=len(FLAGS))
    rows[..., SHARES] = np.ascontiguousarray(data[..., FLAG_BYTES:]).view("<f2")
    return rows


def _chains(start: np.ndarray, end: np.ndarray, chosen: np.ndarray) -> list[np.ndarray]:
    """The chosen tokens, cut where one between is not chosen or a chain ends."""
    cut = (np.diff(chosen) > 1) | (start[chosen[1:]] - end[chosen[:-1]] > GAP)
    return np.split(chosen, np.flatnonzero(cut) + 1) if len(chosen) else []


@dataclass
class Field:
    """Weights of the features for each label, and of each label after another."""

    emit: np.ndarray
    follow: np.ndarray

    def decode(self, rows: np.ndarray) -> list[int]:
        """The best labels of a chain (Viterbi); outside stands before and after it."""
        scores = rows @ self.emit
        best, back = scores[0] + self.follow[OUTSIDE], []
        for score in scores[1:]:
            steps = best[:, None] + self.follow
            back.append(steps.argmax(0))
            best = steps.max(0) + score
        labels = [int((best + self.follow[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def promising(self, rows: np.ndarray) -> np.ndarray:
        """The tokens that may be in a secret. All others are outside in the best labelling, so only these need decoding.

        A secret stands only if it scores more than its tokens do outside. No
        token adds more to that than ``gain``, so one is ruled out if no stretch
        around it has a positive sum.
        """
        scores, move = rows @ self.emit, self.follow - self.follow[OUTSIDE, OUTSIDE]
        gain = scores[:, BEGIN:].max(1) - scores[:, OUTSIDE] + move[:, BEGIN:].max() + max(0.0, move[BEGIN:, OUTSIDE].max())
        total = np.concatenate(([0.0], np.cumsum(gain)))
        return np.flatnonzero(np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1]) > -1e-6)


# An inside label needs a secret before it.
FORBIDDEN = np.zeros((3, 3))
FORBIDDEN[OUTSIDE, INSIDE] = -1e3


def train(examples: list[tuple[np.ndarray, list[int]]], steps: int = 300, rate: float = 0.1, decay: float = 1e-3,
          at_once: int = 1024) -> Field:
    """Maximise the likelihood of labelled chains of ``packed`` features by gradient ascent, ``at_once`` chains a step, all in turn.

    The patterns find only what is assigned to a name. Half of the chains are
    therefore shown without that sign, so that shape and other words count too.
    """
    emit, follow = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    emit[0, OUTSIDE] = 2.0
    if not examples:
        return Field(emit, follow + FORBIDDEN)
    sizes = np.array([len(y) for _, y in examples])
    length = sizes.max()
    chance_of = np.random.default_rng(0)
    turns, n = chance_of.permutation(len(sizes)), min(at_once, len(sizes))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (emit, follow)]
    for step in range(1, steps + 1):
        part = turns.take(np.arange((step - 1) * n, step * n), mode="wrap")
        here = np.arange(length) < sizes[part, None]
        small, truth = np.zeros((n, length, PACKED_BYTES), np.uint8), np.full((n, length + 2), OUTSIDE)  # outside before, after, and where a chain is over
        for i, (rows, labels) in enumerate(examples[e] for e in part.tolist()):
            small[i, :len(labels)], truth[i, 1:len(labels) + 1] = rows, labels
        x, gold = unpacked(small), np.eye(3)[truth]
        x[..., ASSIGNED] *= (chance_of.random(n) < 0.5)[:, None, None]
        want_emit = np.tensordot(x, gold[:, 1:-1] * here[..., None], ((0, 1), (0, 1)))
        links = np.concatenate((np.ones((n, 1), bool), here), 1)  # the step into each token, and out of the last
        want_follow = np.tensordot(gold[:, :-1] * links[..., None], gold[:, 1:], ((0, 1), (0, 1)))
        over = np.where(here[..., None], 0.0, np.array([0.0, -1e3, -1e3]))
        score, move = x @ emit + over, follow + FORBIDDEN
        fore, back = np.zeros((n, length + 2, 3)), np.zeros((n, length + 2, 3))
        fore[:, 0, 1:] = back[:, -1, 1:] = -1e3
        for t in range(1, length + 2):
            into = np.where(links[:, t - 1, None, None], move, 0.0)
            own = score[:, t - 1] if t <= length else np.array([0.0, -1e3, -1e3])
            fore[:, t] = np.logaddexp.reduce(fore[:, t - 1, :, None] + into, 1) + own
        expect_follow = np.zeros((3, 3))
        expect = np.zeros((n, length, 3))
        total = np.logaddexp.reduce(fore[:, -1], 1)
        for t in range(length, -1, -1):
            into = np.where(links[:, t, None, None], move, 0.0)
            own = score[:, t] if t < length else np.tile([0.0, -1e3, -1e3], (n, 1))
            ahead = into + (own + back[:, t + 1])[:, None]
            chance = np.exp(fore[:, t, :, None] + ahead - total[:, None, None])
            expect_follow += chance[links[:, t]].sum(0)
            if t < length:
                expect[:, t] = chance.sum(1) * here[:, t, None]
            back[:, t] = np.logaddexp.reduce(ahead, 2)
        slopes = ((want_emit - np.tensordot(x, expect, ((0, 1), (0, 1)))) / n - decay * emit, (want_follow - expect_follow) / n - decay * follow)
        for weights, slope, (mean, spread) in zip((emit, follow), slopes, moments):
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope ** 2 - spread)
            weights += rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return Field(emit, follow + FORBIDDEN)


def labelled_chains(text: str, chains: int = 4, longest: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training examples from anywhere in a text, a token being secret where a pattern found it.

    Chains are cut into parts of ``longest`` tokens, of which a hash chooses ``chains``.
    """
    start, end, rows = tokens(text)
    labels = np.zeros(len(start), np.uint8)
    for _, last, _, value in pattern_spans(text):
        own = labels[np.searchsorted(end, value, "right"):np.searchsorted(start, last, "left")]
        if not own.any():
            own[:1], own[1:] = BEGIN, INSIDE
    parts = [c[i:i + longest] for c in _chains(start, end, np.arange(len(start))) for i in range(0, len(c), longest)]
    parts.sort(key=lambda c: zlib.crc32(f"{c[0]} {text[start[c[0]]:end[c[-1]]]}".encode()))
    for part in parts[:chains]:
        own = labels[part]
        own[:1][own[:1] == INSIDE] = BEGIN
        yield rows[part], own


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 20_000, chains: int = 4,
        longest: int = 32) -> Field:
    """Learn from at most about ``documents`` texts, chosen by a hash of ``key``.

    That bound, and ``longest`` tokens a chain and ``chains`` chains a text, keep
    the examples that reach the driver small whatever the corpus holds.
    """
    bound_batches(docs.sparkSession)
    total = docs.count()
    sample = docs.where(F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(1 << 30)) < min(1.0, documents / max(total, 1)) * (1 << 30))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for t in batch["text"] if t for x in labelled_chains(t, chains, longest)]
            yield pd.DataFrame({"rows": [packed(x).tobytes() for x, _ in found], "labels": [y.tobytes() for _, y in found]})

    field = train(_gathered(sample.select(F.col(text).alias("text")).mapInPandas(examples, "rows binary, labels binary")))
    release_memory()
    return field


def _gathered(examples: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """The chains of ``fit``'s bounded sample, in an order that does not depend on which task ends first."""
    table = examples.toArrow()
    found = [(x.as_buffer(), y.as_buffer()) for x, y in zip(table["rows"], table["labels"])]  # no copies
    found.sort(key=lambda example: [hashlib.blake2b(part, digest_size=8).digest() for part in example])
    return [(np.frombuffer(x, np.uint8).reshape(-1, PACKED_BYTES), np.frombuffer(y, np.uint8)) for x, y in found]


def find(text: str | None, field: Field) -> list[tuple[int, int, str, int]]:
    """All spans of a whole text: those of the patterns, and learned ones that touch none of them."""
    if not text:
        return []
    spans = pattern_spans(text)
    found = list(spans)
    starts, ends, rows = tokens(text)
    at = 0
    for chain in _chains(starts, ends, field.promising(rows)):
        start = None
        places = [*zip(starts[chain].tolist(), ends[chain].tolist()), (0, 0)]
        for (a, b), label in zip(places, field.decode(rows[chain]) + [OUTSIDE]):
            if start is not None and label != INSIDE:
                end = PADDING.match(text, end).end()
                while at < len(spans) and spans[at][1] <= start:
                    at += 1
                if not any(s[0] < end and start < s[1] for s in spans[at:at + 8]):
                    found.append((start, end, LEARNED, start))
                start = None
            if label == BEGIN:
                start = a
            end = b
    return sorted(found, key=lambda s: (s[0], (*KINDS, LEARNED).index(s[2])))


def _rows(spans: list[tuple[int, int, str, int]]) -> list[dict]:
    return [dict(zip(("start", "end", "kind", "value"), s)) for s in spans]


def scan(docs: DataFrame, field: Field, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, end, kind, value) per text, in code points, end exclusive.

    ``value`` is where the secret itself starts, after the name it is assigned
    to. A null text has none. Every whole text is scanned.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<start:long,end:long,kind:string,value:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([_rows(find(t, shared.value)) for t in texts], dtype=object)

    return docs.withColumn(name, spans(F.col(text)))


def redacted(text: str | None, spans: list[dict], mark: str = "[secret]") -> str | None:
    """``text`` with each secret, though not the name it is assigned to, replaced by ``mark``."""
    if text is None:
        return None
    out, at = [], 0
    for value, end in sorted((s["value"], s["end"]) for s in spans):
        if value >= at:
            out += [text[at:value], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with every secret that ``scan`` finds replaced in the text (see ``redacted``)."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def safe(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, _rows(find(t, shared.value))) for t in texts], dtype=object)

    return docs.withColumn(text, safe(F.col(text)))
