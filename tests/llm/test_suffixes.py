"""Repeated byte strings against a plain search over all windows."""

import random

import numpy as np
import pytest

from venuelens.llm import suffixes


def plain(rows, size=50):
    """The removed byte positions of each row."""
    first = {}
    bodies = [(i if i is not None else 2 ** 63 - 1, (t or "").encode()) for i, t in rows]
    for doc, body in bodies:
        for i in range(len(body) - size + 1):
            w = body[i:i + size]
            first[w] = min(doc, first.get(w, doc))
    out = []
    for doc, body in bodies:
        gone = set()
        for i in range(len(body) - size + 1):
            if first[body[i:i + size]] < doc:
                gone.update(range(i, i + size))
        out.append((doc, body, tuple(sorted(gone))))
    return sorted(out)


def found(df):
    out = []
    for r in suffixes.with_repeats(df).collect():
        gone = tuple(x for s in r.removed for x in range(s.start, s.end))
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
        out.append((r.doc_id if r.doc_id is not None else 2 ** 63 - 1, (r.text or "").encode(), gone))
    return sorted(out)


def sample():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé ", k=rng.randrange(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = text(40), text(11)
    rows = [(i, text(rng.randrange(0, 120))) for i in range(60)]
    rows += [(100 + i, text(20) + passage[i % 9:] + text(9)) for i in range(25)]
    rows += [(200 + i, f"{text(15)}\n{line}\n{text(15)}") for i in range(40)]
    base = text(150)
    rows += [(50 + 7 * i, base[:i * 30] + "#" + base[i * 30:]) for i in range(12)]
    rows += [(300 - i, base) for i in range(9)] + [(5, "a" * 400), (400, "a" * 90 + "b" + "a" * 70), (6, "ab" * 100)]
    rows += [(None, None), (401, None), (402, ""), (403, "x" * 49), (404, "x" * 50), (405, "x" * 50), (None, passage), (5, base)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowded", [3, 500])
def test_equals_plain_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    rows = sample()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_line_repeated_in_a_document_and_partly_held_by_an_earlier_one(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, short = text(200), text(70)
    rows = [(1, text(30) + line[40:150] + text(30)), (2, "\n".join((text(60), line, text(40), line, line, text(9)))),
            (3, text(20) + short[5:62] + text(20)), (4, f"{short}\n{text(80)}\n{short}\n"), (4, f"{short}\n{text(10)}"), (5, f"{line}\n{short}")]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)


def test_equal_windows_by_sorting():
    rng = np.random.default_rng(0)
    data = np.concatenate((rng.integers(97, 99, 3000), np.tile(rng.integers(97, 99, 90), 9), np.zeros(66, int))).astype(np.uint8)
    starts = np.arange(len(data) - 66 - 50)
    which, group = suffixes.equal_windows(data, starts)
    plain_groups = {}
    for s in starts.tolist():
        plain_groups.setdefault(data[s:s + 50].tobytes(), []).append(s)
    got = {}
    for w, g in zip(which.tolist(), group.tolist()):
        got.setdefault(g, []).append(w)
    assert sorted(sorted(x) for x in got.values()) == sorted(x for x in plain_groups.values() if len(x) > 1)


def test_no_rows_and_whole_characters(spark):
    assert suffixes.with_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert suffixes.without("aéb", [{"start": 0, "end": 2}]) == b"\xa9b"
    assert suffixes.without("aéb", [{"start": 0, "end": 2}], whole_characters=True).decode() == "éb"
