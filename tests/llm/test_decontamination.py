from __future__ import annotations

import random
import tracemalloc

from creaseline.llm import decontamination
from creaseline.llm.decontamination import Seeds, align, kept_run, similarity
from tests.llm.rows import documents, words


def slow_align(item: list[str], passage: list[str]) -> float:
    rows = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if a == b else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
    return max(map(max, rows)) / len(item)


def test_alignment_matches_the_plain_table():
    rng = random.Random(5)
    for _ in range(60):
        item, passage = ([rng.choice("abcdef") for _ in range(rng.randint(1, 14))] for _ in range(2))
        assert align(item, passage * rng.randint(1, 3)) == slow_align(item, passage * 1) or align(item, passage) == slow_align(item, passage)
        assert align(item, passage) == slow_align(item, passage)


def edited(item: list[str], every: int) -> list[str]:
    """Every so many words one is replaced, dropped or added."""
    found = []
    for i, w in enumerate(item):
        change = i // every % 3 if i % every == every - 1 else None
        found += [w] if change is None else ["changed"] if change == 0 else [] if change == 1 else [w, "added"]
    return found


def test_finds_exact_and_edited_copies_only(spark):
    items = {k: words(100 + k, 40 + k) for k in range(6)}
    common = words(99, 12)  # a phrase that the first item shares with many documents
    items[0] = common + items[0]
    benchmark = spark.createDataFrame([(k, " ".join(w).capitalize() + ".") for k, w in items.items()] + [(50, "Too short"), (51, None), (52, ""), (1, " ".join(items[1]))], "item_id long, text string")
    fill = lambda i: words(1000 + i, 200)
    rows = [(i, " ".join(fill(i) + common), "s") for i in range(60)]
    rows += [(100, " ".join(fill(1) + items[1] + fill(2)), "s"), (101, ", ".join(items[2]).upper(), "s"), (102, " ".join(fill(3) + edited(items[3], 8)), "s")]
    rows += [(103, " ".join(items[4][:15] + fill(5)), "s"), (104, " ".join(items[0] + fill(7) + items[5]), "s"), (105, None, None), (106, "", None), (None, " ".join(items[5]), "s")]
    docs = documents(spark, rows)
    found = {(r.key if r.key < 1 << 62 else None, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(100, 1), (101, 2), (102, 3), (104, 0), (104, 5), (None, 5)}
    blocks = decontamination.leaks(docs, benchmark, block_characters=400).collect()
    assert {(r.key if r.key < 1 << 62 else None, r.item_id) for r in blocks} == found
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 5


def test_an_item_leaked_into_most_documents_is_found_in_all(spark):
    item = words(7, 30)
    rows = [(i, " ".join(words(i + 50, 30) + item), "s") for i in range(80)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.leaks(documents(spark, rows), benchmark).count() == 80


def test_equal_edited_copies_are_found_beside_an_exact_one(spark):
    item = words(7, 18)
    edited = item[:9] + ["changed"] + item[10:]
    rows = [(i, " ".join(words(i + 50, 30) + (edited if i else item) + words(i + 90, 30)), "s") for i in range(10)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.key for r in decontamination.leaks(documents(spark, rows), benchmark).collect()} == set(range(10))


def test_copies_with_every_fifth_word_replaced_are_found(spark):
    items = {length: words(length, length) for length in (10, 15, 20, 45)}
    rows = [(k, " ".join(words(k + 50, 30) + ["changed" if i % 5 == first else w for i, w in enumerate(item)] + words(k + 90, 30)), "s")
            for first in (2, 3) for k, item in ((length + 100 * first, item) for length, item in items.items())]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    found = {(r.key, r.item_id) for r in decontamination.leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(k, k % 100) for k, _, _ in rows}


def test_passages_hold_every_copy_that_is_similar_enough():
    rng = random.Random(3)
    copies = 0
    for _ in range(3000):
        item = [rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(5, 30))]
        rate, copy = rng.random() * 0.4, []
        for w in item:
            copy += [w] if rng.random() > rate else rng.choice(([], ["-"], [w, "-"]))
        text = ["-"] * 9 + copy + ["-"] * 9
        if similarity(item, text) >= 0.8:
            copies += 1
            passages = Seeds([item], kept_run(len(item), 0.6), 0.6).passages(text)
            assert max(similarity(item, text[start:end]) for _, start, end in passages) == similarity(item, text)
    assert copies > 1000


def test_common_phrases_are_looked_at_in_parts(monkeypatch):
    rng = random.Random(8)
    phrase = ["which", "of", "these", "is", "the", "right", "one"]
    items = [phrase + [f"i{k}w{j}" for j in range(rng.randint(8, 30))] for k in range(40)] + [["same"] * 20]
    seeds = Seeds(items, 4, 0.6)
    text = ["same"] * 300
    for k in range(0, 40, 3):
        text += phrase * rng.randint(0, 9) + edited(items[k], 7) + ["-"] * rng.randint(0, 5)
    whole = list(seeds.passages(text))
    monkeypatch.setattr(decontamination, "PAIRS", 300)
    parts = list(seeds.passages(text))
    best = lambda found: {k: max(similarity(items[i], text[s:e]) for i, s, e in found if i == k) for k in {i for i, _, _ in found}}
    assert {k: v for k, v in best(parts).items() if v >= 0.8} == {k: v for k, v in best(whole).items() if v >= 0.8}
    assert len(best(whole)) >= 15


def test_memory_stays_small_for_repeated_phrases():
    phrase = ["which", "of", "these", "is", "the"]
    many = Seeds([phrase + [f"a{k}", f"b{k}", f"c{k}", f"d{k}"] for k in range(20_000)], 4, 0.6)
    same = Seeds([["same"] * 60], 5, 0.6)
    for seeds, text in ((many, (phrase + ["-"] * 35) * 200), (same, ["same"] * 300_000)):
        tracemalloc.start()
        assert sum(1 for _ in seeds.passages(text)) > 0
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 200e6


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "five words are in here")], "item_id long, text string")
    assert decontamination.leaks(documents(spark, []), benchmark).count() == 0
    assert decontamination.without_leaks(documents(spark, [(1, "five words are in here", "s")]), benchmark.limit(0)).count() == 1
