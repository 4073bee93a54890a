from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creaseline.llm import mixing
from tests.llm.rows import documents


def slow_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    left = share * sum(sizes.values())
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        open_ -= {s for s in open_ if target[s] >= most * sizes[s]}
        target = {s: min(target[s], most * sizes[s]) for s in names}
    return target


ROWS = [(i, "word " * (i % 13) + "ü\x1ce", f"s{i % 7}" if i % 11 else None) for i in range(300)]
ROWS += [(1000, None, "s1"), (1001, "", "é"), (1002, " \t", ""), (1003, "long " * 4000, "s2")]


def test_targets_and_taken_words(spark):
    found = mixing.curriculum(documents(spark, ROWS)).collect()
    assert len(found) == len(ROWS)
    sizes = defaultdict(int)
    for _, text, source in ROWS:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = slow_targets(sizes)
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.passes)
        assert all(0 <= p.position <= 1 for p in r.passes)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)


def test_reruns_and_layouts_agree(spark):
    docs = documents(spark, ROWS)
    once, again = (sorted(mixing.curriculum(d).select("doc_id", "taken", "passes").collect()) for d in (docs, docs.repartition(5, "lang", "text")))
    assert once == again


def test_positions_follow_the_schedule(spark):
    schedule = ((0.0, 1.0), (0.25, 3.0), (1.0, 0.0))
    found = spark.range(101).select((F.col("id") / 100).alias("part"), mixing.due_at(F.col("id") / 100, mixing._pieces(schedule)).alias("at")).collect()
    steps = 20_000

    def weight(t: float) -> float:
        return 1 + 8 * t if t < 0.25 else 4 * (1 - t)

    area = sum(weight((i + 0.5) / steps) for i in range(steps)) / steps
    for row in found:
        reached = sum(weight((i + 0.5) / steps) for i in range(round(row["at"] * steps))) / steps / area
        assert reached == pytest.approx(row.part, abs=2e-4)


def test_training_order_repeats_whole_documents(spark):
    docs = documents(spark, ROWS)
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns
    rows = ordered.collect()
    texts = {i: t for i, t, _ in ROWS}
    assert all(texts[r.doc_id] == r.text for r in rows)
    passes = {r.doc_id: sum(2 * p.words >= r.size for p in r.passes) for r in mixing.curriculum(docs).collect()}
    counts = defaultdict(int)
    for r in rows:
        counts[r.doc_id] += 1
    assert dict(counts) == {i: n for i, n in passes.items() if n}


def test_empty_tables_and_texts(spark):
    assert mixing.curriculum(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.curriculum(documents(spark, [(1, "", None), (None, None, None)])).collect()] == [0, 0]
