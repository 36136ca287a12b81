"""Byte-level BPE against tiktoken, and the exact round trip."""

import numpy as np
import pytest
import tiktoken

from venuelens.llm.bpe import SPLIT_PATTERN, Merges, decoder, encoder, parse_ranks, token_count
from venuelens.llm.common import tokenizer_file

TEXTS = [
    None, "", " ", "\n\n  \t", "hello world", "Hello, WORLD! It's 1234567 o'clock", "don't  stop   now ",
    "élève çà et là, naïve", "日本語のテキスト 🙂🙃 𝔘𝔫𝔦", "<|endoftext|> is plain text", "a" * 5000, "ab" * 3000,
    "x = {\"k\": [1, 2, 3]}\r\n\tif x:\n\t\tpass", "\u0000\u0001 control", "the the the the",
]


@pytest.fixture(scope="module")
def ranks():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return parse_ranks(f.read())


def test_same_ids_as_tiktoken_and_exact_round_trip(spark, ranks):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    want = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(TEXTS)) + [(4, "hello world")], "id long, text string")
    from pyspark.sql import functions as F
    rows = (df.withColumn("ids", encoder(spark, path)("text")).withColumn("back", decoder(spark, path)("ids"))
            .withColumn("n", token_count(F.col("ids"))).collect())
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        expected = want.encode_ordinary(r.text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.n == len(expected)
        assert bytes(r.back) == (r.text or "").encode()


def test_a_merge_that_makes_an_earlier_pair_goes_first():
    # "bc" (9) makes "a"+"bc" (5) possible, which then goes before the next "bc".
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 5, b"bc": 9}
    assert Merges(ranks).replay([b"abcbc", b"", b"cb"]) == [[5, 9], [], [2, 1]]
