"""Connected components against a plain union-find."""

import random

from venuelens.operators.components import connected_components


def brute(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_long_chain_with_unfavourable_ids(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted((r.id, r.component) for r in got) == [(i, 0) for i in range(1000)]


def test_random_graph_with_loops_nulls_and_repeats(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    rows = edges + edges[:20] + [(b, a) for a, b in edges[:20]] + [(None, 3), (5, None), (900, 900)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    want = brute([e for e in edges if e[0] != e[1]])
    assert {r.id: r.component for r in got} == want and len(got) == len(want)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
