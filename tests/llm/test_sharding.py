"""Bounded-load consistent hashing: balance, gapless slots, and limited movement."""

from collections import Counter, defaultdict

from venuelens.llm.sharding import assign_shards


def placed(spark, n, shards, **options):
    rows = spark.range(n).withColumnRenamed("id", "doc_id")
    return {r.doc_id: (r.shard, r.slot) for r in assign_shards(rows, "doc_id", shards, **options).collect()}


def test_counts_are_even_and_slots_gapless(spark):
    rows = [(i, "x") for i in range(500)] + [(None, "x")] * 3 + [(7, str(i % 40)) for i in range(250)]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    got = assign_shards(df, "doc_id", 8, ties=["doc_id"]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_rows_move_when_a_shard_is_added(spark):
    before, after = placed(spark, 4000, 8, slack=0.25), placed(spark, 4000, 9, slack=0.25)
    moved = sum(before[i][0] != after[i][0] for i in before)
    assert moved < 0.25 * len(before)  # a plain modulo would move 8 of 9
    assert max(Counter(s for s, _ in after.values()).values()) <= 1.25 * 4000 / 9 + 1


def test_fewer_rows_than_shards_and_none(spark):
    assert len(placed(spark, 3, 8)) == 3 and placed(spark, 0, 8) == {}
