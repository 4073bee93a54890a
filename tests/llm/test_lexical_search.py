import math
import random
import re
from collections import Counter

import pytest

from creaseline.llm import lexical_search
from creaseline.llm.lexical_search import best_documents
from tests.llm.rows import documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def slow_ranking(texts, items, count):
    """Scores every document for every item."""
    held = {i: Counter(split(t)) for i, t in texts.items()}
    sizes = {i: c.total() for i, c in held.items()}
    named, total = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holders = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in items.items():
        scores = {}
        for i, counts in held.items():
            m = 25 + 75 * sizes[i] * named // max(total, 1)
            scores[i] = sum(
                math.floor(1000 * math.log((2 * named + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in split(text) if t in counts
            )
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:count]
        rows += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(rows)


def ranking(spark, texts, items, count):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in items.items()], "item_id long, text string, key string, score int")
    return sorted(tuple(r) for r in best_documents(documents(spark, [(i, t, "s") for i, t in texts.items()]), table, count).collect())


@pytest.mark.parametrize(("seed", "vocabulary"), [(1, 12), (2, 60), (3, 3000)])
def test_agrees_with_scoring_every_document(spark, monkeypatch, seed, vocabulary):
    monkeypatch.setattr(lexical_search, "BATCH", 50)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", 2000 if seed == 2 else 100_000)
    rng = random.Random(seed)
    words = ["É", "ñandú", "a1", "The", "the"] + [f"w{i}" for i in range(vocabulary)]
    some = lambda most: rng.choice([" ", "-", "_", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(1, most)))
    texts = {i: some(60) for i in range(600)} | {700: None, 701: "", 702: "!?", 703: "the " * 5000}
    texts |= {800 + i: texts[5] for i in range(30)}
    items = {i: some(90) for i in range(25)} | {90: None, 91: "", 92: "unseen", 93: "the"}
    assert ranking(spark, texts, items, 10) == slow_ranking(texts, items, 10)


def test_odd_rows(spark):
    table = documents(spark, [(5, "red fox", "s"), (5, "red fox", "s"), (None, "red fox", "s"), (6, "blue", None), (7, None, "s")])
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (None, "blue"), (3, None)], "item_id long, text string")
    found = best_documents(table, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in found) == [(0, 1, 6), (1, 1, 5), (1, 2, 5), (1, 3, 0)]
    assert best_documents(table.limit(0), items).count() == 0
    assert best_documents(table, items.limit(0)).count() == 0
