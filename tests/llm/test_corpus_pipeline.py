"""The pipeline on a few made-up documents, where each stage has one thing to do."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from venuelens.llm.common import tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def rows():
    rng = random.Random(11)
    words = {"en": "the cat and dog with house of this that were".split(), "fr": "le chat et chien avec maison des cette que sont".split()}
    vocabulary = {k: [a + b for a in v for b in v] for k, v in words.items()}
    text = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    out = [(i, text("en" if i % 3 else "fr", 150), "en" if i % 3 else "fr", "a", 0) for i in range(40)]
    passage = text("en", 60)
    out += [(100, out[5][1], "en", "b", 0), (5, out[5][1], "en", "a", 0), (101, out[7][1] + " end", "en", "b", 0),
            (102, text("en", 90) + " " + passage, "en", "c", 0), (103, passage + " " + text("en", 90), None, None, None),
            (104, text("en", 120) + ' token = "f00dfeedf00dfeedf00dfeed11"', "en", "c", 0),
            (105, "12 34 %%", "en", "c", 0), (106, None, None, None, None), (107, "", "en", "c", 0)]
    return out, passage


def test_each_stage_takes_effect(spark):
    given, passage = rows()
    docs, seen = spark.createDataFrame(given, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            docs = spark.createDataFrame(seen[name], COLUMNS)
    ids = lambda name: sorted(r.doc_id for r in seen[name])
    clean = list(range(40))
    assert ids("language_id") == sorted([*clean, 5, *range(100, 105)])
    assert ids("simhash_dedup") == [*clean, 102, 103, 104]
    texts = {r.doc_id: r.text for r in seen["suffix_dedup"]}
    assert passage in texts[102] and passage[:60] not in texts[103]
    assert all(texts[i] == given[i][1] for i in clean)
    texts = {r.doc_id: r.text for r in seen["secret_scan"]}
    assert texts[104].endswith('token = "[secret]"') and "f00d" not in texts[104]
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for r in seen["packing"]:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
