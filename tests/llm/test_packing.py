"""Packing: whole documents, no overlap, few sequences, and the tokenizer's own ids."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from venuelens.llm.common import tokenizer_file
from venuelens.llm.packing import cut_pieces, pack, plan_packing


def test_ids_equal_the_tokenizer_and_long_texts_are_cut(spark):
    texts = [None, "", "  \n", "Hello, World! don't 'LL 12", "<|endoftext|> a", "é É ünï 日本 🙂", "İ K ① ΑΣ ΟΔΟΣ", "e\u0301 x\u0301 \x1c a\x85b", "word " * 9000, "a" * 3000]
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = defaultdict(dict)
    for r in cut_pieces(df, path).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 4096 and r.start == 4096 * r.piece
        pieces[r.doc_id][r.piece] = ids
    for i, text in enumerate(texts):
        joined = [x for n in range(len(pieces[i])) for x in pieces[i][n]]
        assert joined == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_every_piece_has_its_own_place_and_sequences_are_full(spark):
    rng = random.Random(2)
    lengths = [int(rng.lognormvariate(3, 1)) % 100 + 1 for _ in range(900)] + [100] * 40 + [37] * 300
    df = spark.createDataFrame(list(enumerate(lengths)), "id long, length int")
    used = defaultdict(list)
    for r in pack(df, ["id"], capacity=100).collect():
        used[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, used.values())) == len(lengths)
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert len(used) <= -(-sum(lengths) // 100) + 2
    assert pack(df.where("false"), ["id"]).count() == 0


def test_plan_fills_gaps_exactly():
    plan = plan_packing({50: 1, 30: 1, 20: 1, 60: 1, 25: 1, 10: 1, 5: 1}, 100)
    assert plan.groupby("sequence")["length"].sum().tolist() == [100, 100]
