from __future__ import annotations

import zlib

import numpy as np

from creaseline.llm import toxicity
from tests.llm.rows import documents, words

# Invented insults in made-up prose.
INSULTS = ["grubwit", "snarlpot", "mudbrain"]


def text(i: int) -> tuple[str, int]:
    parts, bad = words(i, 30 + i % 50), i % 6 == 0
    if bad:
        parts[i % 25] = INSULTS[i % 18 // 6].upper()
    return " ".join(parts), int(bad)


def test_learns_to_score_held_out_documents(spark):
    made = {i: text(i) for i in range(900)}
    docs = documents(spark, [(i, t, "s") for i, (t, _) in made.items()] + [(5000, None, None), (5001, "", None), (None, "no id", None)])
    # Labels of held-out rows are turned around: they must not matter.
    labels = spark.createDataFrame([(i, 1 - y if zlib.crc32(str(i).encode()) % 4 == 2 else y) for i, (_, y) in made.items()] + [(5000, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).select("row.doc_id", "score", toxicity.held_out("row.doc_id").alias("out")).collect()
    assert len(scored) == 903 and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.out and r.doc_id in made]
    assert len(tested) > 150
    assert np.mean([(r.score >= 0.3) == made[r.doc_id][1] for r in tested]) > 0.97


def test_features_do_not_depend_on_case_spacing_or_chunks(monkeypatch):
    long = " ".join(words(3, 3000))
    whole = toxicity.features(long)
    assert set(whole) == set(toxicity.features(long.upper().replace(" ", " \n ")))
    monkeypatch.setattr(toxicity, "CHUNK", 700)
    assert set(whole) == set(toxicity.features(long))
    assert len(whole) == len(set(whole))


def test_one_label_or_no_rows(spark):
    docs = documents(spark, [(i, "some text", "s") for i in range(1, 9)])
    for labels, score in (([], 0.0), ([(i, 0) for i in range(1, 9)], 0.0), ([(i, 1) for i in range(1, 9)], 1.0)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {round(r.score, 6) for r in toxicity.with_toxicity(docs, model).collect()} == {score}
