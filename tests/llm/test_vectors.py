"""Linked vectors against all pairwise cosines."""

import numpy as np

from venuelens.llm import vectors


def plain(rows, cosine=0.9):
    good = {}
    for i, (key, v) in enumerate(rows):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, float) / np.linalg.norm(v)
    links = {i: [j for j in good if j != i and i in good and len(good[i]) == len(good[j]) and good[i] @ good[j] >= cosine]
             for i in range(len(rows))}
    label = {i: rows[i][0] for i in range(len(rows))}
    changed = True
    while changed:
        changed = False
        for i in links:
            for j in links[i]:
                if label[j] < label[i]:
                    label[i], changed = label[j], True
    return sorted((rows[i][0], len(links[i]), label[i], label[i] == rows[i][0]) for i in links)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 120)
    monkeypatch.setattr(vectors, "LEAF", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 12))
    near = base[rng.integers(0, 40, 250)] + rng.normal(size=(250, 12)) * 0.25
    hub = base[0] + rng.normal(size=(120, 12)) * 0.05
    all_ = np.concatenate((base, near, hub, np.repeat(base[5:6], 60, 0)))
    ids = rng.permutation(len(all_) + 10)
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(ids, all_)]
    rows += [(int(i), v) for i, v in zip(ids[len(all_):], (None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6,
                                                          [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.linked_vectors(df).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_tree_covers_its_members():
    points = np.random.default_rng(3).normal(size=(3000, 3))
    points /= np.linalg.norm(points, axis=1)[:, None]
    waiting, seen = [vectors.Node(points, np.arange(3000), 1.0)], []
    while waiting:
        node = waiting.pop()
        assert np.linalg.norm(points[node.members] - node.centre, axis=1).max() <= node.radius
        waiting += node.children
        seen += [] if node.children else node.members.tolist()
    assert sorted(seen) == list(range(3000))


def test_spread_vectors_cost_few_centres(monkeypatch):
    points = np.random.default_rng(4).normal(size=(3000, 64))
    points[:60] = points[0] + np.random.default_rng(5).normal(size=(60, 64)) * 0.01
    points /= np.linalg.norm(points, axis=1)[:, None]
    tried, norm = [], np.linalg.norm
    monkeypatch.setattr(np.linalg, "norm", lambda *a, **k: tried.append(1) or norm(*a, **k))
    tree = vectors.Node(points, np.arange(3000), 1.0)
    assert tree.children and len(tried) < 300


def test_no_rows(spark):
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
