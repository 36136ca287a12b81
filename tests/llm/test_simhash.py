"""SimHash fingerprints and groups against a plain computation."""

import random
import re

import numpy as np
import xxhash

from venuelens.llm import simhash


def plain_fingerprint(text, width=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(rows, distance):
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if ((x ^ y) & (2 ** 64 - 1)).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_of_odd_texts():
    texts = [None, "", " \n\t", "one", "A b C", "a b c d", "É é  x y ÀB cd", "the cat sat " * 30000,
             "Ünï cödé Wörds ARE kept as they are except ascii"]
    for t in texts:
        assert simhash.fingerprint(t) == plain_fingerprint(t)


def test_groups_equal_brute_force_with_a_crowded_neighbourhood(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 6))) for p in prints for _ in range(2)]
    hub = rng.getrandbits(64)
    prints += [hub ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(120)] + [0, 0, 1, 15, 31]
    rng.shuffle(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    for distance in (0, 3, 4):
        got = {r.doc_id: r.component_id for r in simhash.linked_groups(df, distance).collect()}
        assert got == plain_groups(rows, distance)


def test_every_close_pair_meets_in_some_part():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    for total in (10, 10 ** 5, 10 ** 9, 10 ** 12):
        parts = simhash.plan_parts(sample, total, 4)
        assert sum(t + 1 for _, t in parts) == 5
        assert sum(m for m, _ in parts) == int(np.bitwise_or.reduce(np.array([m for m, _ in parts], np.uint64)))


def test_null_keys_and_no_rows(spark):
    df = spark.createDataFrame([(None, 5), (7, 5), (None, -99), (8, 5)], "doc_id long, fingerprint long")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.linked_groups(df, 2).collect()}
    assert got == {(None, 5, 7), (7, 5, 7), (8, 5, 7), (None, -99, None)}
    assert simhash.linked_groups(df.where("false"), 2).count() == 0
