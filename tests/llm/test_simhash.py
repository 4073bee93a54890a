from __future__ import annotations

import random

import pytest
import xxhash

from creaseline.llm import simhash
from creaseline.llm.components import connected_components
from tests.llm.rows import documents, words


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    parts = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_match_all_pairs(spark):
    base = words(1, 300)
    texts = [" ".join(base), " ".join(base), " ".join([*base, "one"]), " ".join(["two", *base, "one"]), "", None, " \n ", "Single", "single", "a b c"]
    texts += [" ".join(words(k, 40)) for k in range(2, 12)] + ["x " * 600, "É é\x1cA"]
    rows = [(i * 3 + 1, t, "s") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component for r in found} == slow_groups(prints, 2)


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_close_pairs_connect_what_is_close(spark, distance):
    rng = random.Random(distance)
    values = {0}
    for _ in range(12):
        start = rng.getrandbits(64)
        values |= {start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(4)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    edges = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {v: found.get(v, v) for v in signed} == {k: v for k, v in slow_groups({v: v % (1 << 64) for v in sorted(signed)}, distance).items()}


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.close_pairs(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {n: 100 for n in [*range(101, 160), 200]}


def test_one_of_each_group_stays(spark):
    rows = [(4, "same words here now", "a"), (2, "same words here now", "b"), (2, "same words here now", "b"), (None, "same words here now", "c"), (9, "other text", "a"), (None, "no id at all", None)]
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id at all"), (2, "same words here now"), (9, "other text")]
    assert kept.columns == documents(spark, rows).columns
    assert simhash.keep_one_of_each(documents(spark, [])).count() == 0
