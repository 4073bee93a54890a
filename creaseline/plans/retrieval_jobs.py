"""Retrieval jobs: Gold documents, ids, embeddings, the index refresh, exact and approximate search."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import retrieval as rt
from creaseline.plans.analytics_jobs import GoldViews
from creaseline.session import fresh_folder, stored, work_root
from creaseline.sources import published
from creaseline.sources.tables import League


def document_sources(g: GoldViews) -> dict[str, DataFrame]:
    """The Gold tables rendered as documents; team and venue tables with aliases merged."""
    return {
        "player_form": g.form,
        "team_performance": g.teams_merged,
        "venue_strategy": g.venues_merged,
        "toss_analysis": g.toss,
        "phase_analysis": g.phases,
    }


def gold_tables(g: GoldViews) -> dict[str, DataFrame]:
    """All eight Gold tables by name."""
    return {
        "top_batsmen": g.batsmen,
        "top_bowlers": g.bowlers,
        "team_performance": g.teams,
        "toss_analysis": g.toss,
        "player_matchups": g.matchups,
        "player_form": g.form,
        "venue_strategy": g.venues,
        "phase_analysis": g.phases,
    }


def gold_documents(spark: SparkSession, root: str) -> DataFrame:
    """One sentence per player, team, venue, toss and phase Gold row, with a metadata map."""
    return rt.gold_documents(document_sources(GoldViews(spark, root)))


def document_ids(spark: SparkSession, root: str, prefix: str = "gold") -> DataFrame:
    """Stable ids of the Gold documents."""
    return rt.document_ids(gold_documents(spark, root), prefix).select("source", "key", "id")


def embed_documents(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """Gold documents with ids and vectors from the encoder (the hashed-token encoder by default)."""
    docs = rt.document_ids(gold_documents(spark, root))
    return rt.embed(docs, "text", "vector", encoder).select("id", "source", "key", "text", "vector")


def vector_index_refresh(spark: SparkSession, root: str, index: str | None = None, encoder=None) -> DataFrame:
    """Bring the document index stored under ``index`` up to date with the Gold tables and return it.

    The batch is validated, prior entries of the Gold sources are removed, the
    documents are upserted by id, and the result becomes the current version
    beside the old one. Entries of other sources stay, and running it again on
    the same tables gives the same index. Without ``index`` a new one is made.
    """
    work_root(spark)
    docs = embed_documents(spark, root, encoder).checkpoint()
    base = index or fresh_folder(spark, "index")
    published.write_table(rt.index_refresh(published.read_table(spark, base), docs), base, ["source"])
    return published.read_table(spark, base).select("id", "source", "key", F.size("vector").cast("int").alias("dim"))


def published_documents(spark: SparkSession, base: str) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """The Gold tables published under ``base`` and the index of their documents."""
    state = json.loads(published.current(spark, base) or '{"tables": {}, "index": null}')
    tables = {name: spark.read.parquet(path) for name, path in state["tables"].items()}
    return tables, spark.read.parquet(state["index"]) if state["index"] else None


def publish_and_reindex(tables: dict[str, DataFrame], base: str, encoder=None, documents: DataFrame | None = None) -> DataFrame:
    """Publish fresh Gold tables under ``base`` together with the index of their documents.

    ``documents`` are the texts to index, by default one for each row of the
    tables that have a text. Returns ``(source, key, action)`` per document. Only
    inserted and updated documents are embedded; deleted ones leave the index,
    and entries of other sources stay. Everything is written beside the old
    tables and index, which stay current until all of it is complete.
    """
    spark = next(iter(tables.values())).sparkSession
    work_root(spark)
    folder = f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    state = json.loads(published.current(spark, base) or "{}")
    index = spark.read.parquet(state["index"]) if state else None
    paths = {name: f"{folder}/{name}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    texts = documents if documents is not None else rt.gold_documents({name: spark.read.parquet(path) for name, path in paths.items()})
    texts.write.parquet(f"{folder}/documents")
    before = spark.read.parquet(state["documents"]) if state else None
    changes = rt.document_ids(rt.document_changes(before, spark.read.parquet(f"{folder}/documents"))).checkpoint()
    changed = changes.filter("action != 'keep'")
    if changed.isEmpty() and state:
        current = state["index"]
    else:
        current = f"{folder}/index"
        entries = ["id", "source", "key", "text", "vector"]
        new = stored(rt.embed(changed.filter("action != 'delete'"), encoder=encoder).select(*entries), "embedded")
        if not new.isEmpty():
            rt.check_batch(index, new)
        kept = index.join(changed.select("id"), "id", "left_anti").select(*entries).unionByName(new) if index else new
        kept.write.parquet(current)
    published.publish(spark, base, json.dumps({"tables": paths, "documents": f"{folder}/documents", "index": current}))
    return changes.select("source", "key", "action")


def vector_search(spark: SparkSession, root: str, k: int = 5, sources: Sequence[int] | None = None) -> DataFrame:
    """Exact cosine top-k for every embedding row against all other rows."""
    return rt.vector_search(League(spark, root).embeddings, k, sources)


VECTOR_SEARCH_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
             AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
p AS (SELECT a.vec_id AS query_id, b.vec_id AS hit_id, list_cosine_similarity(a.v, b.v) AS score
      FROM e a JOIN e b ON a.vec_id <> b.vec_id AND len(a.v) = len(b.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, hit_id ASC) AS rank FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, hit_id, score FROM r WHERE rank <= 5
"""


def labelled_hits(spark: SparkSession, root: str, k: int) -> DataFrame:
    e = League(spark, root).embeddings
    hits = rt.vector_search(e, k)
    labels = e.select(F.col("vec_id").alias("hit_id"), F.col("label").cast("string").alias("source"))
    return hits.join(labels, "hit_id", "inner").withColumn("key", F.col("hit_id").cast("string"))


def filter_hits(spark: SparkSession, root: str, min_score: float = 0.45, resolved: DataFrame | None = None) -> DataFrame:
    """Top-4 hits kept when scored at least ``min_score`` and consistent with resolved keys.

    Default resolved keys: each even query resolves its own label to its own id.
    """
    e = League(spark, root).embeddings
    if resolved is None:
        resolved = e.filter(F.col("vec_id") % 2 == 0).select(
            F.col("vec_id").alias("query_id"), F.col("label").cast("string").alias("source"),
            F.col("vec_id").cast("string").alias("key"),
        )
    kept = rt.filter_hits(labelled_hits(spark, root, 4), resolved, min_score)
    return kept.select("query_id", "rank", "hit_id", "score")


FILTER_HITS_SQL = f"""
WITH h AS ({VECTOR_SEARCH_SQL.replace('rank <= 5', 'rank <= 4')}),
l AS (SELECT h.*, CAST(e.label AS VARCHAR) AS source, CAST(h.hit_id AS VARCHAR) AS key FROM h JOIN embeddings e ON e.vec_id = h.hit_id),
r AS (SELECT vec_id AS query_id, CAST(label AS VARCHAR) AS source, CAST(vec_id AS VARCHAR) AS key FROM embeddings
      WHERE vec_id % 2 = 0)
SELECT query_id, rank, hit_id, score FROM l
WHERE score >= 0.45 AND (NOT EXISTS (SELECT 1 FROM r WHERE r.query_id = l.query_id AND r.source = l.source)
      OR EXISTS (SELECT 1 FROM r WHERE r.query_id = l.query_id AND r.source = l.source AND lower(r.key) = lower(l.key)))
"""


def approximate_vector_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Approximate cosine top-k through k-means cells, with exact scores and an exact fallback."""
    e = League(spark, root).embeddings
    q = e.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vector"))
    c = e.select(F.col("vec_id").alias("cid"), F.col("embedding").alias("vector"))
    return rt.approximate_search(q, c, k)
