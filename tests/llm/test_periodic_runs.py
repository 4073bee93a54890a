import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from creaseline.llm import periodic_runs
from creaseline.llm.periodic_runs import CommonPrefixes, collapse_runs, run_report
from tests.llm.rows import documents


def slow_runs(words, times=4, shortest=6):
    """Every maximal periodic stretch, period by period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, times * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def slow_collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng, count):
    """Made-up words of which stretches repeat, some with a slip."""
    words = []
    while len(words) < count:
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 12)
        if rng.random() < 0.4:
            part[rng.randrange(len(part))] = "x"
        words += part[: rng.randrange(1, len(part) + 1)]
    return words[:count]


@pytest.mark.parametrize("size", [1, 2, 7, 8, 40, 300])
def test_common_prefixes_agree_with_comparing_words(size):
    rng = random.Random(size)
    words = np.array([1 + ord(w) - ord("a") for w in repetitive(rng, size)])
    pairs = np.array([(i, j) for i in range(size) for j in range(size) if i != j][:20_000], dtype=int).reshape(-1, 2)
    slow = [next((k for k in range(size) if max(i, j) + k >= size or words[i + k] != words[j + k]), 0) for i, j in pairs]
    assert CommonPrefixes(words).of(pairs[:, 0], pairs[:, 1]).tolist() == slow


@pytest.mark.parametrize("group", [1, 500, 200_000])
def test_agrees_with_every_period(spark, monkeypatch, group):
    rng = random.Random(group)
    texts = [repetitive(rng, rng.choice([3, 5, 6, 7, 30, 200, 700])) for _ in range(120)] + [["a"] * 2000, ["a", "b"] * 3 + ["a"], ["a", "b"] * 4]
    sizes = [len(t) for t in texts]
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", group)
    rows = [(i, rng.choice(["\n", " ", "\t \r"]).join(t), "s") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in collapse_runs(documents(spark, rows)).collect()}
    assert len(found) == len(sizes)
    for i, words in enumerate(texts):
        runs = slow_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == slow_collapse(words, runs)


def test_report(spark):
    rng = random.Random(3)
    texts = {i: repetitive(rng, 150) for i in range(40)} | {50: [], 51: ["one", "two"]}
    found = {r.doc_id: r for r in run_report(documents(spark, [(i, " ".join(t), "s") for i, t in texts.items()])).collect()}
    for i, words in texts.items():
        runs = slow_runs(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        milli = 1000 * best[1] // best[2] if runs else None
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (listed, slow_collapse(words, runs))]
        assert list(found[i]) == [i, len(runs), *best, milli, *digests]


def test_odd_rows(spark):
    rows = [(1, None, "s"), (2, "", None), (2, "", None), (None, "go go go go go go", "s"), (4, "É é " * 5 + "\x1c", "s")]
    found = sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in collapse_runs(documents(spark, rows)).collect())
    assert found == [(0, 1, "go"), (1, 0, ""), (2, 0, ""), (2, 0, ""), (4, 1, "É é \x1c")]
    assert collapse_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, rows), times=3)
