"""Shards of equal size and equal mixture."""

from __future__ import annotations

from collections import Counter, defaultdict

from brewlens.llm.shards import assign_shards, mixture_shards, write_shards


def test_sizes_slots_and_mixture(spark):
    def source(i):
        return None if i % 50 == 0 else "big" if i % 3 else f"s{i % 7}"

    rows = [(i, source(i), i) for i in range(3001)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id bigint, source string, n int").repartition(5)).collect()
    assert sorted(r.doc_id for r in got) == list(range(3001))
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        mixture[source(r.doc_id)][r.shard] += 1
    assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for by in mixture.values():  # each source's rounding can shift a cut by half a row
        assert max(by[s] for s in range(16)) - min(by[s] for s in range(16)) <= len(mixture)


def test_odd_tables(spark, scratch):
    assert assign_shards(spark.createDataFrame([], "doc_id bigint, source string")).count() == 0
    few = assign_shards(spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id bigint, source string"), 2).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (0, 1), (1, 0)]
    df = spark.createDataFrame([(i, "a", f"t{i}") for i in range(20)], "doc_id bigint, source string, text string")
    write_shards(df, f"{scratch}/shards", 4)
    assert Counter(r.shard for r in spark.read.parquet(f"{scratch}/shards").collect()) == dict.fromkeys(range(4), 5)


def test_rows_without_an_id_or_with_the_same_one_keep_their_facts(spark, scratch):
    rows = [(None, "a", "x"), (None, None, "four"), (1, "a", "xx"), (1, "a", "xxx"), (2, "b", None)]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    got = mixture_shards(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == [(0, 2), (0, 5), (1, 3), (1, 4), (2, 1)]
    assert len({(r.shard, r.slot) for r in got}) == len(rows)
