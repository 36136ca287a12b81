"""MinHash fingerprints against exact Jaccard similarities, and the order of next documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from venuelens.llm import minhash


def test_likeness_is_close_to_jaccard():
    rng = random.Random(4)
    hashes = minhash.WordHashes()
    for share in (0.0, 0.2, 0.5, 0.8, 1.0):
        errors = []
        for _ in range(12):
            words = [str(rng.random()) for _ in range(700)]
            cut = int(700 * share)
            other = words[:cut] + [str(rng.random()) for _ in range(700 - cut)]
            a, b = ({tuple(w[i:i + 5]) for i in range(696)} for w in (words, other))
            prints = [np.frombuffer(minhash.fingerprint(" ".join(w), hashes), np.uint8)[None] for w in (words, other)]
            errors.append(minhash.likeness(*prints)[0] - len(a & b) / len(a | b))
        assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.12


def test_short_and_empty_texts():
    hashes = minhash.WordHashes()
    of = lambda t: minhash.fingerprint(t, hashes)
    assert of(None) == of("") == of(" \n") != of("one") == of("ONE ")
    assert len(of("a b c")) == minhash.BINS * minhash.STORED_BITS // 8


def test_next_document_in_descending_order(spark):
    rng = random.Random(6)
    ids = rng.sample(range(10 ** 6), 150) + [-5]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    down = sorted(ids, reverse=True)
    want = {a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}
    for size in (7, 40, 1000):
        got = minhash.with_next(df, rows_per_range=size).collect()
        assert len(got) == len(ids) and {r.doc_id: r.next_text for r in got} == want


def test_next_document_with_repeats_nulls_and_one_row(spark):
    rows = [(5, "a"), (5, "b"), (5, "b"), (9, None), (None, "n"), (2, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (1, 2, 100):
        assert minhash.with_next(df, rows_per_range=size).count() == len(rows)
    assert minhash.with_next(df.where("doc_id = 2")).first().next_text == "z"
    assert minhash.with_next(df.where("false")).count() == 0


def test_spliced(spark):
    df = spark.createDataFrame([("abcdefg🙂", "xy"), ("abcdefg", "12345"), ("", "q"), ("ab", "q")], "a string, b string")
    assert [r[0] for r in df.select(minhash.spliced(F.col("a"), F.col("b"))).collect()] == ["abcdefxy", "abcde12", "", "ab"]


def test_compared_columns_equal_single_fingerprints(spark):
    rows = [("a b c d e f", "a b c d e g", None), (None, "", "x"), ("a b c d e f", "a b c d e f", "a b c d e f")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    of = lambda t: minhash.fingerprint(t, minhash.WordHashes())
    for r in df.withColumn("found", minhash.compared("a", "b", "c")).collect():
        prints = [of(r.a), of(r.b), of(r.c)]
        own = [np.frombuffer(x, np.uint8)[None] for x in prints]
        assert [bytes(x) for x in r.found.fingerprints] == prints
        assert r.found.likeness == [minhash.likeness(own[0], other)[0] for other in own[1:]]
    assert df.where("false").select(minhash.compared("a", "b")).count() == 0
