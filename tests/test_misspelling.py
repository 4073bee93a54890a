"""Misspelt names: every near name is found, as comparing all phrases with all names would."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from creaseline.operators.misspelling import misspelt_names, name_parts, possible_parts

NAMES = [
    ("batter", "K Talara"), ("batter", "KA Talara"), ("batter", "T Oro"), ("batter", "J O'Brien"), ("bowler", "K Talara"), ("bowler", "Zoë Smith"), ("bowler", "Ro"),
    ("team", "Harbourline Hawks"), ("team", "River Kings"), ("venue", "Old Mill Ground"), ("venue", "Oval"), ("venue", "!!"),
]


def clean(text):
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip(" ")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute_force(questions):
    """Compares every phrase with every name."""
    found = set()
    for number, text in questions.items():
        words = clean(text or "").split()
        said = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
        nearest = {}
        for kind, name in NAMES:
            if said and clean(name):
                nearest[kind, name] = min(edits(clean(name), p) for p in said)
        for kind in {k for k, _ in NAMES}:
            own = {n: d for (k, n), d in nearest.items() if k == kind}
            near = {n: d for n, d in own.items() if 0 < d <= (2 if len(clean(n)) > 5 else 1)}
            if near and 0 not in own.values():
                found |= {(number, kind, n, d) for n, d in near.items() if d == min(near.values())}
    return found


def slips(rng, name):
    """The name with one to three slips made up for the test."""
    for _ in range(rng.randrange(1, 4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "e", " ", "x"]) + name[at + rng.randrange(2) :]
    return name


def test_finds_what_comparing_everything_finds(spark):
    rng = random.Random(4)
    questions = {i: f"how many runs did {slips(rng, rng.choice(NAMES)[1])} score at {slips(rng, rng.choice(NAMES)[1])}?" for i in range(120)}
    questions |= {200: None, 201: "  ", 202: "K TALARA", 203: "ktalara", 204: "riverkings v harbour line hawks", 205: "o", 206: "ova l" * 300}
    table = spark.createDataFrame([*questions.items(), (203, "ktalara")], "question_id long, text string")
    found = misspelt_names(table, spark.createDataFrame(NAMES, "kind string, name string")).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(questions)


def test_without_names_there_are_no_suggestions(spark):
    questions = spark.createDataFrame([(1, "who?")], "question_id long, text string")
    assert misspelt_names(questions, spark.createDataFrame([], "kind string, name string")).count() == 0


def test_a_part_of_each_name_outlasts_two_edits(spark):
    rng = random.Random(7)
    pairs = []
    while len(pairs) < 4000:  # made-up names and misspellings, with few letters so that many are alike
        name = "".join(rng.choice("ab ") for _ in range(rng.randrange(1, 14)))
        phrase = name
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(phrase) + 1)
            phrase = phrase[:at] + rng.choice(["", "a", "x"]) + phrase[at + rng.randrange(2) :]
        if phrase:
            pairs.append((name, phrase))
    missed = spark.createDataFrame(pairs, "name string, phrase string").filter(~F.arrays_overlap(name_parts(F.col("name")), possible_parts(F.col("phrase"))))
    assert missed.collect() == []


def test_near_names_are_looked_for_once(spark):
    table = spark.createDataFrame([(1, "ktalara"), (None, "ktalara"), (2, None)], "question_id long, text string")
    names = spark.createDataFrame([*NAMES, (None, "K Talara"), ("batter", None)], "kind string, name string")
    found = misspelt_names(table, names)
    assert {tuple(r) for r in found.collect()} == {(1, "batter", "K Talara", 1), (1, "bowler", "K Talara", 1)}
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("levenshtein" in line and "Join" in line for line in steps) == 1
