"""Repeated word sequences against a plain count of all windows."""

import hashlib
import random
from collections import Counter

from venuelens.llm import jobs, passages

WHITE = " \t\n\x0b\x0c\r"


def words_of(text):
    for c in WHITE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain(texts, size):
    """For each text, whether each of its words lies in a window that occurs more than once."""
    words = [words_of(t) for t in texts]
    windows = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    covered = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if windows[tuple(w[i:i + size])] > 1:
                gone[i:i + size] = [True] * size
        covered.append(gone)
    return words, covered


def marked(spans, n):
    gone = [False] * n
    for s in spans:
        assert 0 <= s["start"] < s["end"] <= n
        gone[s["start"]:s["end"]] = [True] * (s["end"] - s["start"])
    return gone


def made_up_texts():
    """Random words with planted passages, copies, loops, and odd white space."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "Ä", "ß", "x y", "c ", "dd", "e."])
    passage = [word() for _ in range(9)]
    texts = [None, "", " \n ", "a", "a " * 40, "a b " * 12]
    for _ in range(150):
        own = [word() for _ in range(rng.randrange(30))]
        if rng.random() < 0.4:
            at = rng.randrange(len(own) + 1)
            own[at:at] = passage[rng.randrange(3):]
        texts.append("".join(w + rng.choice(WHITE) for w in own))
    long = " ".join(str(rng.randrange(10**6)) for _ in range(60_000))
    return texts + [texts[20]] * 40 + [long, "x " + long[1000:5000]]


def test_equals_a_plain_count(spark):
    texts = made_up_texts()
    ids = [None if i % 50 == 7 else i // 2 for i in range(len(texts))]  # nulls and repeated ids
    rows = [(i, t, n, "old") for n, (i, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, removed string").repartition(5)
    got = {r.n: r for r in passages.with_repeats(docs, size=7).collect()}
    words, covered = plain(texts, 7)
    assert len(got) == len(texts)
    for n, (w, gone) in enumerate(zip(words, covered)):
        assert got[n].text == texts[n]
        assert marked(got[n].removed, len(w)) == gone
        assert all(a["end"] < b["start"] for a, b in zip(got[n].removed, got[n].removed[1:]))
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert passages.without(texts[n], got[n].removed) == (len(w), kept.encode())
    assert any(map(any, covered)) and not all(all(g) for g in covered)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.with_repeats(docs).collect() == []


def test_job_digests_what_is_left(spark, tmp_path):
    line = " ".join(f"w{i}" for i in range(40))
    texts = [f"one {line} end", f"{line}\nother", None, "few words", line[3:]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r[1:] for r in jobs.repeated_words_job(spark, str(tmp_path)).collect()}
    for doc, (w, gone) in enumerate(zip(*plain(texts, 35))):
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert got[doc] == (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert got[0][1] == 40 and got[4][1] == 39
