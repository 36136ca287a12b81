"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from venuelens.llm import jobs, phrases


def plain(rows, longest=3, least=10, share=50, top=2000):
    """lang, rank, phrase, a, l, r, n and score, in Python's exact numbers."""
    n, count = Counter(), {}
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        f = count.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        within = Counter()
        for p in found:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i:i + k]] = max(within[p[i:i + k]], f[p])
        scored = []
        for p in found:
            a = f[p]
            if within[p] and 100 * within[p] >= share * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Random words with set phrases, odd characters, empty texts and one very long text."""
    rng = random.Random(11)
    vocabulary = ["a", "B", "Éa", "é", "x\x00y", "\xa0", "don't", "-", "new york", "new york city", "a a a", "of\tthe", "z"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda size: "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!?"])
                                for w in rng.choices(vocabulary, weights, k=size))
    rows = [(rng.choice(["en", "en", "fr", None]), text(rng.randrange(80))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("de", "few words"), ("fr", text(20_000))] + [("en", rows[3][1])] * 30


@pytest.mark.parametrize("longest, least", [(3, 10), (4, 4)])
def test_equals_a_plain_count(spark, longest, least):
    rows = made_up_rows()
    docs = spark.createDataFrame([(l, t, 1, "x") for l, t in rows], "lang string, text string, rank int, phrase string").repartition(4)
    got = sorted(map(tuple, phrases.collocations(docs, longest=longest, least=least).collect()))
    assert got == plain(rows, longest, least)
    assert {r[0] for r in got} == {"en", "fr", "und"}


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_job(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.collocations_job(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows)
