from __future__ import annotations

from collections import defaultdict

from creaseline.llm.sharding import assign_shards
from tests.llm.rows import documents


def test_shards_fit_and_only_full_ones_split(spark):
    rows = [(i, "x" * (i * 37 % 400), "s") for i in range(600)]
    rows += [(1000, "y" * 9000, "s"), (1001, "z" * 9000, "s"), (1002, None, None), (None, "no id", None)] + [(2000, "same row" * 50, "s")] * 30
    found = assign_shards(documents(spark, rows), limit=5000).select("row.doc_id", "bytes", "shard").collect()
    assert sorted((r.doc_id or 0, r.bytes) for r in found) == sorted((i or 0, len(t or "")) for i, t, _ in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r.bytes)
    assert all(sum(b) <= 5000 or len(b) == 1 for b in shards.values())
    plain = [s for s in shards if "-" not in s]
    assert not any(a != b and b.startswith(a) for a in plain for b in plain)
    for s in plain:  # the bucket that was split to make this shard held too much
        parent = sum(sum(b) for name, b in shards.items() if name.startswith(s[:-1]))
        assert s == "s" or parent > 5000
    assert len([s for s in shards if "-" in s]) == 3


def test_small_and_empty_tables(spark):
    assert {r.shard for r in assign_shards(documents(spark, [(1, "a", "s"), (2, "", "s")]), 100).collect()} == {"s"}
    assert assign_shards(documents(spark, []), 100).count() == 0
