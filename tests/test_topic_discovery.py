"""The number of topics follows from the posts. All posts here are made up for the tests."""

import random
from collections import Counter

import pytest

from venuelens.operators.topic_discovery import discover_topics


@pytest.mark.parametrize("planted", [3, 20])
def test_finds_as_many_topics_as_were_planted(spark, planted):
    rng = random.Random(planted)
    words = ["".join(rng.choices("bcdfghklmnprstvw", k=6)) for _ in range(10 * planted)]
    posts = [(i, " ".join(rng.choices(words[i % planted * 10:][:10], k=8))) for i in range(100 * planted)]
    odd = [(-1, None), (-2, ""), (-3, "https://t.example/x1 unheard"), (-4, posts[0][1])]
    rng.shuffle(posts)
    got = {r.post_id: r for r in discover_topics(spark.createDataFrame(posts + odd, "post_id long, text string")).collect()}
    assert len(got) == len(posts) + 4 and {got[i].topic_id for i in (-1, -2, -3)} == {-1} and got[-4].topic_id == got[0].topic_id
    sizes = Counter(r.topic_id for r in got.values())
    assert all(r.topic_size == sizes[r.topic_id] for r in got.values())
    found = [sizes[t] for t in range(planted)]
    assert set(sizes) == {-1, *range(planted)} and found == sorted(found, reverse=True)
    main = Counter((r.topic_id, i % planted) for i, r in got.items() if i >= 0 and r.topic_id >= 0)
    assert sum(max(main[t, v] for v in range(planted)) for t in range(planted)) >= 0.9 * len(posts)


def test_no_posts(spark):
    assert discover_topics(spark.createDataFrame([], "post_id long, text string")).count() == 0
