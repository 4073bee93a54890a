"""Documents, ids, the index, exact search against DuckDB, and the approximate search's recall."""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creaseline.operators import retrieval as rt
from creaseline.plans import retrieval_jobs as rj
from creaseline.plans.analytics_jobs import GoldViews
from creaseline.plans.question_jobs import question_retrieval
from creaseline.session import fresh_folder
from tests.compare import assert_same, rows_of
from tests.conftest import duck


def test_documents_state_every_measure(spark, sf001):
    docs = rj.gold_documents(spark, sf001)
    tables = rj.document_sources(GoldViews(spark, sf001))
    assert docs.count() == sum(t.count() for t in tables.values())
    for r in docs.collect():
        assert r["key"] in r["text"]
        for name, value in r["metadata"].items():
            assert value in r["text"], (name, value, r["text"])
        if r["source"] == "team_performance":
            assert "." in r["metadata"]["win_percentage"] and len(r["metadata"]["win_percentage"].split(".")[1]) == 2


def test_document_ids_are_uuid5(spark, sf001):
    for r in rj.document_ids(spark, sf001).collect():
        assert r["id"] == str(uuid.uuid5(uuid.NAMESPACE_URL, f"gold:{r['source']}|{r['key']}"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vector_search_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(rj.vector_search(spark, root), duck(root), rj.VECTOR_SEARCH_SQL, digits=9)


def test_filter_hits_matches_sql(spark, sf001):
    assert_same(rj.filter_hits(spark, sf001, 0.33).unionByName(rj.filter_hits(spark, sf001)),
                duck(sf001), f"SELECT * FROM ({rj.FILTER_HITS_SQL.replace('0.45', '0.33')}) "
                f"UNION ALL SELECT * FROM ({rj.FILTER_HITS_SQL})")


def test_source_filter_is_applied_before_ranking(spark, sf001):
    e = spark.read.parquet(f"{sf001}/embeddings.parquet")
    hits = rt.vector_search(e, 3, sources=[1, 2])
    labels = {r["vec_id"]: r["label"] for r in e.select("vec_id", "label").collect()}
    got = hits.collect()
    assert got and all(labels[r["hit_id"]] in (1, 2) for r in got)
    assert all(r["rank"] <= 3 for r in got)


def test_approximate_recall(spark, sf001):
    exact = {(r["query_id"], r["hit_id"]) for r in rj.vector_search(spark, sf001).collect()}
    approx = rj.approximate_vector_search(spark, sf001).collect()
    got = {(r["query_id"], r["hit_id"]) for r in approx}
    assert len(exact & got) / len(exact) >= 0.9
    per_q = {}
    for r in approx:
        per_q.setdefault(r["query_id"], []).append(r)
    assert all(len(v) == 5 for v in per_q.values())
    assert len(per_q) == len({q for q, _ in exact})


def test_index_refresh_idempotent_and_rejects(spark, sf001):
    idx = rj.vector_index_refresh(spark, sf001)
    docs = rj.embed_documents(spark, sf001)
    assert rows_of(idx.select("id")) == rows_of(docs.select("id"))
    other = docs.limit(2).withColumn("source", F.lit("commentary")).withColumn("id", F.concat(F.lit("c-"), "id"))
    prior = rt.index_refresh(None, docs.unionByName(other))
    again = rt.index_refresh(prior, docs)
    assert again.filter(F.col("source") == "commentary").count() == 2
    assert again.count() == docs.count() + 2
    bad = docs.limit(1).withColumn("vector", F.array(F.lit(1.0).cast("float")))
    with pytest.raises(rt.IndexRejected):
        rt.index_refresh(prior, bad)
    with pytest.raises(rt.IndexRejected):
        rt.index_refresh(prior, docs.limit(0))


def test_vectors_count_each_token(spark):
    texts = spark.createDataFrame([("Runs, runs and wickets",), ("",), (None,)], "text string")
    counted, empty, missing = (r[0] for r in texts.select(rt.hashed_token_vector(F.col("text"), 16)).collect())
    want = np.zeros(16)
    for token in ("runs", "runs", "and", "wickets"):
        want[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 16] += 1
    assert np.allclose(counted, want / np.linalg.norm(want))
    assert empty == [0.0] * 16 and missing is None


def test_questions_search_the_stored_index(spark, sf001):
    index = fresh_folder(spark, "index")
    rj.vector_index_refresh(spark, sf001, index)
    hits = rows_of(question_retrieval(spark, sf001, index=index).drop("rank"))
    assert hits and hits == rows_of(question_retrieval(spark, sf001).drop("rank"))
    with pytest.raises(ValueError, match="no document index"):
        question_retrieval(spark, sf001, index=fresh_folder(spark, "nothing"))


def test_vectors_are_shuffled_as_stored_and_scored_in_double(spark, monkeypatch):
    monkeypatch.setattr(rt, "SCORES", 7)
    vectors = [(i, [float(i % 3 + 1), 0.1 * i]) for i in range(12)]
    rows = spark.createDataFrame(vectors, "id long, vector array<float>")
    assert rt.usable_vectors(rows, "id", "vector").schema["_vec"].dataType == rows.schema["vector"].dataType
    units = rt._units(pd.Series([np.array(v, dtype=np.float32) for _, v in vectors]))
    hits = rt._topk_kernel(3)((0,), *[pd.DataFrame({c: range(12), "_dim": 2, "_vec": [np.array(v, dtype=np.float32) for _, v in vectors]}) for c in ("qid", "cid")])
    for query, found in hits.groupby("query_id"):
        scores = units @ units[query]
        others = sorted((i for i in range(12) if i != query), key=lambda i: (-scores[i], i))[:3]
        assert np.allclose(sorted(scores[others]), sorted(found["score"]), atol=1e-14)
