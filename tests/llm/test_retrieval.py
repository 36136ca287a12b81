"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from venuelens.llm import jobs, retrieval

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain(docs, queries, k=20):
    """For each query, (score, doc_id) of its best documents, highest first."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in queries:
        scored = []
        for doc, c in counts:
            if not c:
                continue
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out[item] = [(-s, None if none else doc) for s, none, doc in sorted(scored)[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.item_id, r.rank)):
        own = out.setdefault(r.item_id, [])
        own.append((r.score, r.doc_id))
        assert r.rank == len(own)
    return out


def made_up(n, seed=3):
    """Texts of frequent and rare words, some long, with copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "don't", "x_y", "3.14"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda size: " ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(vocabulary, weights, k=size))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(n)]
    docs += [(n + i, docs[5][1]) for i in range(50)] + [(n + 60, None), (n + 61, ""), (n + 62, " ?! "), (n + 63, text(30_000)), (None, docs[5][1])]
    queries = [(i, text(rng.randrange(1, 40))) for i in range(25)] + [(25, docs[5][1]), (27, "w0 w0 w0 unknown")]
    rng.shuffle(docs)
    return docs, queries


@pytest.mark.parametrize("step", [64, 2048])
def test_equals_scoring_everything(spark, monkeypatch, step):
    docs, queries = made_up(1500)
    monkeypatch.setattr(retrieval, "STEP", step)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries + [(28, None), (29, "unknown"), queries[0]], "item_id long, text string")
    got = found(retrieval.search(retrieval.build_index(frame), asked))
    want = plain(docs, queries)
    assert got == {i: rows for i, rows in want.items() if rows}
    assert any(len(rows) == 20 for rows in got.values())


def test_blocks_are_left_packed():
    """Documents that cannot reach the best are rejected by the bounds of their blocks."""
    import numpy as np
    n = 128 * 40

    def postings(gains):
        post = np.zeros(n, retrieval.POSTING)
        post["doc"], post["gain"] = np.arange(n), gains
        blocks = post.reshape(-1, 128)
        return retrieval._Postings(blocks["doc"][:, -1].tobytes(), blocks["gain"].max(1).tobytes(), [retrieval._pack(b) for b in blocks], b"")

    common, rare = postings(np.where(np.arange(n) < 200, 900, 1)), postings(np.where(np.arange(n) < 200, 1000, 2))
    docs, scores = retrieval.best_documents([(900, 1, common), (50_000, 50, rare)], n, 5)
    assert docs.tolist() == [0, 1, 2, 3, 4] and set(scores.tolist()) == {50_900}
    assert len(common.open) < 20 < len(common.full)


def test_no_rows(spark):
    docs, queries = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert retrieval.search(retrieval.build_index(docs), some).collect() == []
    full = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert retrieval.search(retrieval.build_index(full), queries).collect() == []


def test_job(spark, tmp_path):
    docs, queries = made_up(200, seed=4)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert found(jobs.ranked_documents_job(spark, str(tmp_path))) == {i: r for i, r in plain(docs, queries).items() if r}
