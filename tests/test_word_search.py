"""The word search ranks as scoring every document for every question would."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from creaseline.operators.word_search import search_words, store_word_index
from creaseline.session import fresh_folder

MEASURES = {"player_form": ["total_runs", "fours", "matches_played"], "venue_strategy": ["matches", "chasing_win_percentage"], "phase_analysis": ["runs", "fours"]}


def clean(text):
    return re.sub("[^a-z0-9]+", " ", text.lower()).split()


def slow_search(documents, questions, most):
    words = {(s, k): Counter(clean(f"{s} {k} {' '.join(m)}")) for s, k, m in documents}
    mean = sum(c.total() for c in words.values()) / len(words)
    holders = Counter(w for c in words.values() for w in c)
    found = set()
    for number, text in questions.items():
        scores = {}
        for place, held in words.items():
            room = 1.2 * (0.25 + 0.75 * held.total() / mean)
            parts = (math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * held[w] / (held[w] + room) for w in set(clean(text or "")) if w in held)
            scores[place] = round(math.fsum(parts), 6)
        best = sorted((-score, *place) for place, score in scores.items() if score > 0)[:most]
        found |= {(number, rank + 1, s, k, -score) for rank, (score, s, k) in enumerate(best)}
    return found


def test_agrees_with_scoring_every_document(spark):
    rng = random.Random(6)
    keys = [f"{rng.choice('ABC')} {rng.choice(['Talara', 'Oro', 'Runs', 'Smith'])} {i % 7 or ''}".strip() for i in range(60)]
    documents = sorted({(s, k): (s, k, tuple(m[: rng.randint(1, len(m))])) for s, m in MEASURES.items() for k in keys}.values())
    questions = {i: " ".join(rng.choices(["runs", "RUNS!", "matches", "Talara", "oro", "a", "3", "fours", "how", "form", "venue", "smith"], k=rng.randint(1, 6))) for i in range(80)}
    questions |= {100: None, 101: " ", 102: "nothing known"}
    folder = fresh_folder(spark, "words")
    store_word_index(spark.createDataFrame([(s, k, dict.fromkeys(m, "1")) for s, k, m in documents], "source string, key string, metadata map<string,string>"), folder)
    found = search_words(spark, folder, spark.createDataFrame(list(questions.items()), "id long, text string")).collect()
    assert {tuple(r) for r in found} == slow_search(documents, questions, 4)


def test_long_texts_do_not_travel_with_the_documents_they_meet(spark):
    folder = fresh_folder(spark, "words")
    store_word_index(spark.createDataFrame([("player_form", "A Oro", {"fours": "1"})], "source string, key string, metadata map<string,string>"), folder)
    found = search_words(spark, folder, spark.createDataFrame([(1, "Oro " * 3)], "id long, text string"))
    steps = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line or "Window [" in line]
    assert steps and not any("words#" in line for line in steps)
