"""Documents and vector retrieval: Gold rows as text, stable ids, an encoder, an index, cosine top-k.

Exact search is all-pairs work, so it is blocked: queries are hashed into
query blocks, candidates into candidate blocks, and each (query block,
candidate block) pair is one cogroup whose score matrix is computed with
numpy; a group emits only its own top-k per query, never the pairs. Block
counts come from the row count so every group stays bounded. The approximate
search reuses the same kernel with k-means cells as blocks: a query visits its
nearest cells only, large cells are split into bounded sub-blocks, and queries
that end up short of k hits fall back to the exact search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creaseline.functions.hashing import uuid5_url
from creaseline.functions.text import clean_phrase
from creaseline.session import stored

# ---------------------------------------------------------------------------
# Documents


def _num(c: str, kind: str) -> Column:
    """A measure as text: whole numbers bare, doubles with two decimals, null as 'unknown'."""
    col = F.col(c)
    txt = F.format_string("%.2f", F.round(col, 2)) if kind == "double" else col.cast("string")
    return F.coalesce(txt, F.lit("unknown"))


def _meta(measures: Sequence[tuple[str, str]]) -> Column:
    entries = F.array(*[
        F.struct(F.lit(m).alias("k"), (F.format_string("%.2f", F.round(F.col(m), 2)) if t == "double" else F.col(m).cast("string")).alias("v"))
        for m, t in measures
    ])
    return F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))


# (source name, key column, measures with their kinds, sentence template over key and measures)
DOCUMENT_SPECS = (
    ("player_form", "batter",
     (("matches_played", "long"), ("total_runs", "long"), ("avg_runs_per_match", "double"), ("fours", "long"),
      ("sixes", "long")),
     "%s has scored %s runs in %s matches, averaging %s runs per match, with %s fours and %s sixes.",
     ("total_runs", "matches_played", "avg_runs_per_match", "fours", "sixes")),
    ("team_performance", "team",
     (("matches_played", "long"), ("wins", "long"), ("win_percentage", "double")),
     "%s played %s matches and won %s of them, a win rate of %s percent.",
     ("matches_played", "wins", "win_percentage")),
    ("venue_strategy", "venue",
     (("matches", "long"), ("avg_first_innings_score", "double"), ("avg_second_innings_score", "double"),
      ("chasing_win_percentage", "double")),
     "At %s, over %s matches, first innings averaged %s runs and second innings %s runs; chasing sides won %s percent.",
     ("matches", "avg_first_innings_score", "avg_second_innings_score", "chasing_win_percentage")),
    ("toss_analysis", "toss_decision",
     (("matches", "long"), ("toss_winner_wins", "long"), ("win_percentage", "double")),
     "Toss winners who chose to %s: %s matches, %s won, a win rate of %s percent.",
     ("matches", "toss_winner_wins", "win_percentage")),
    ("phase_analysis", "phase",
     (("deliveries", "long"), ("runs", "long"), ("fours", "long"), ("sixes", "long"), ("wickets", "long")),
     "The %s phase saw %s deliveries, %s runs, %s fours, %s sixes and %s wickets.",
     ("deliveries", "runs", "fours", "sixes", "wickets")),
)


def gold_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One searchable sentence per Gold row stating its key and every measure, with a metadata map."""
    out = None
    for source, key, measures, template, order in DOCUMENT_SPECS:
        kinds = dict(measures)
        df = tables[source]
        text = F.format_string(template, F.coalesce(F.col(key).cast("string"), F.lit("unknown")),
                               *[_num(m, kinds[m]) for m in order])
        part = df.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("key"), text.alias("text"),
                         _meta(measures).alias("metadata"))
        out = part if out is None else out.unionByName(part)
    return out


def document_ids(docs: DataFrame, prefix: str = "gold") -> DataFrame:
    """Stable version-5 UUID of prefix, source and key."""
    name = F.concat(F.lit(f"{prefix}:"), F.col("source"), F.lit("|"), F.col("key"))
    return docs.withColumn("id", uuid5_url(name))


# ---------------------------------------------------------------------------
# Encoder

DEFAULT_DIM = 128


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hashed_token_vector(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Lexical encoder: counts of cleaned tokens hashed into ``dim`` buckets, L2-normalised (float array).

    The bucket of a token is the first 32 bits of its MD5 modulo ``dim``, so
    any engine can reproduce it. With the buckets sorted, a bucket's count is the
    distance from its first place to the next bucket's. A text without tokens
    gives the zero vector, a null text no vector.
    """
    toks = F.filter(F.split(clean_phrase(text), " "), lambda t: t != "")
    buckets = F.array_sort(F.transform(
        toks, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int")
    ))

    def runs(ordered: Column) -> Column:
        firsts = F.transform(F.array_distinct(ordered), lambda b: F.struct(b.alias("b"), F.array_position(ordered, b).alias("at")))
        return _bound(firsts, lambda f: F.transform(
            f, lambda own, i: F.struct(own["b"], (F.coalesce(F.get(f, i + 1)["at"], F.size(ordered) + 1) - own["at"]).cast("double"))))

    def vector(counts: Column) -> Column:
        length = F.sqrt(F.aggregate(F.map_values(counts), F.lit(0.0), lambda total, n: total + n * n))
        return _bound(length, lambda size: F.transform(
            F.sequence(F.lit(0), F.lit(dim - 1)), lambda b: F.coalesce(F.try_element_at(counts, b) / size, F.lit(0.0)).cast("float")))

    return F.when(text.isNotNull(), _bound(F.map_from_entries(_bound(buckets, runs)), vector))


def embed(df: DataFrame, text_col: str = "text", out_col: str = "vector",
          encoder: Callable[[list[str]], list[list[float]]] | None = None, batch_size: int = 64,
          dim: int = DEFAULT_DIM) -> DataFrame:
    """Attach a vector to every row. The default encoder runs as native expressions; a supplied
    encoder is called on batches of ``batch_size`` texts inside ``mapInPandas``."""
    if encoder is None:
        return df.withColumn(out_col, hashed_token_vector(F.col(text_col), dim))
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size].copy()
                texts = part[text_col].fillna("").astype(str).tolist()
                part[out_col] = [list(map(float, v)) for v in encoder(texts)]
                yield part

    return df.mapInPandas(run, schema)


# ---------------------------------------------------------------------------
# Index

GOLD_SOURCES = ("player_matchups", "player_form", "team_performance", "venue_strategy", "toss_analysis", "phase_analysis")


class IndexRejected(ValueError):
    """The batch was empty or held vectors of the wrong dimension; the index is unchanged."""


def check_batch(prior: DataFrame | None, docs: DataFrame) -> None:
    """Rejects an empty batch, and vectors whose length differs from each other or from the prior index."""
    dims = docs.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("lo"), F.max(F.size("vector")).alias("hi")).first()
    if not dims["n"]:
        raise IndexRejected("empty document batch")
    if dims["lo"] != dims["hi"]:
        raise IndexRejected("documents hold vectors of different lengths")
    if prior is not None:
        p = prior.agg(F.min(F.size("vector")).alias("d")).first()["d"]
        if p is not None and p != dims["lo"]:
            raise IndexRejected(f"vector length {dims['lo']} differs from the index dimension {p}")


def index_refresh(prior: DataFrame | None, docs: DataFrame, sources: Sequence[str] = GOLD_SOURCES) -> DataFrame:
    """The new index: validate the batch, drop prior entries of ``sources``, upsert documents by id.

    Validation (:func:`check_batch`) runs before anything is built.
    """
    check_batch(prior, docs)
    fresh = docs.select("id", "source", "key", "text", "vector").dropDuplicates(["id"])
    if prior is None:
        return fresh
    keep = prior.filter(~F.col("source").isin(*sources)).join(fresh.select("id"), "id", "left_anti")
    return keep.select("id", "source", "key", "text", "vector").unionByName(fresh)


def document_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """``(source, key, text, action)`` per document in either set, which are told apart by their metadata.

    The action is insert, update, delete or keep; ``text`` is that of ``after``.
    """
    nothing = F.lit(None).cast("string")
    both = after.select("source", "key", "text", nothing.alias("old"), F.to_json("metadata").alias("new"))
    if before is not None:
        both = both.unionByName(before.select("source", "key", nothing.alias("text"), F.to_json("metadata").alias("old"), nothing.alias("new")))
    found = both.groupBy("source", "key").agg(*[F.max(c).alias(c) for c in ("text", "old", "new")])
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.col("old") != F.col("new"), "update").otherwise("keep")
    return found.select("source", "key", "text", action.alias("action"))


# ---------------------------------------------------------------------------
# Search

HIT_SCHEMA = "query_id long, hit_id long, score double"


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Rows whose vector is non-empty, holds no null and has a non-zero norm, with its length ``_dim``.

    ``_vec`` is the vector as it is stored, often in single precision: half as
    much to shuffle as its unit vector in double, which :func:`_units` makes
    where the vectors are compared.
    """
    v = F.col(vec_col)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    ok = v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull())
    return df.filter(ok).filter(norm > 0).withColumns({"_vec": v, "_dim": F.size(v)})


def _units(vectors: pd.Series) -> np.ndarray:
    """The unit vectors of ``vectors``, which are of one length, in double precision."""
    rows = np.vstack(vectors.to_numpy()).astype(np.float64)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _hits_frame(rows: list[tuple[int, int, float]]) -> pd.DataFrame:
    if not rows:
        return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "hit_id": pd.Series([], dtype="int64"),
                             "score": pd.Series([], dtype="float64")})
    return pd.DataFrame(rows, columns=["query_id", "hit_id", "score"])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best finite scores, best first, ties by id."""
    places = np.flatnonzero(np.isfinite(scores))
    if len(places) > k:
        least = np.partition(scores[places], -k)[-k]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))][:k]


#: How many scores a task holds at once.
SCORES = 1 << 23


def _topk_kernel(k: int):
    def topk(key, qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for dim, qg in qpdf.groupby("_dim"):
            cg = cpdf[cpdf["_dim"] == dim]
            if len(cg) == 0:
                continue
            qids, cids = qg["qid"].to_numpy(), cg["cid"].to_numpy()
            queries, candidates = _units(qg["_vec"]), _units(cg["_vec"]).T
            step = max(1, SCORES // len(cids))
            for start in range(0, len(qids), step):
                part = qids[start:start + step]
                scores = queries[start:start + step] @ candidates
                scores[part[:, None] == cids[None, :]] = -np.inf
                out += [(int(q), int(cids[j]), float(row[j])) for q, row in zip(part, scores) for j in _best(row, cids, k)]
        return _hits_frame(out)

    return topk


#: Rows in a piece of vectors. Each row is sent once for every piece it is compared with, so large pieces shuffle less.
BLOCK_ROWS = 16_384


def _pieces(df: DataFrame, name: str, block_rows: int) -> DataFrame:
    """How many pieces of about ``block_rows`` rows each block needs."""
    return df.groupBy("blk").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))


def blocked_topk(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top-k candidates per query within each shared block key ``blk``; all pairs are scored in numpy.

    ``queries``: (blk, qid, _dim, _vec); ``candidates``: (blk, cid, _dim, _vec).
    A block's queries and its candidates are both cut into pieces of about
    ``block_rows`` rows, and each pair of pieces is one group, so a popular
    block spreads over many tasks. Output (query_id, hit_id, score), at most k
    rows per query and group.
    """
    # One short row for each block, so the vectors need no shuffle to find theirs.
    sizes = F.broadcast(_pieces(queries, "_qn", block_rows).join(_pieces(candidates, "_cn", block_rows), "blk"))
    group = ["blk", "_qs", "_cs"]
    q = queries.join(sizes, "blk").withColumn("_qs", F.pmod(F.xxhash64("qid"), F.col("_qn")).cast("int"))
    q = q.select("*", F.explode(F.sequence(F.lit(0), F.col("_cn") - 1)).alias("_cs")).select(*group, "qid", "_dim", "_vec")
    c = candidates.join(sizes, "blk").withColumn("_cs", F.pmod(F.xxhash64("cid"), F.col("_cn")).cast("int"))
    c = c.select("*", F.explode(F.sequence(F.lit(0), F.col("_qn") - 1)).alias("_qs")).select(*group, "cid", "_dim", "_vec")
    return q.groupBy(*group).cogroup(c.groupBy(*group)).applyInPandas(_topk_kernel(k), HIT_SCHEMA)


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Final top-k per query across blocks, ranked by score descending then hit id."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("hit_id").asc())
    ranked = hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "hit_id", "score")


def exact_search(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k of every query among the candidates (self excluded by id).

    ``queries``: (qid, vector); ``candidates``: (cid, vector). Unusable vectors
    take no part; candidates must share the query's length.
    """
    everything = F.lit(0).cast("long").alias("blk")
    q = usable_vectors(queries, "qid", "vector").select(everything, "qid", "_dim", "_vec")
    c = usable_vectors(candidates, "cid", "vector").select(everything, "cid", "_dim", "_vec")
    return rank_hits(blocked_topk(q, c, k, block_rows), k)


def vector_search(embeddings: DataFrame, k: int = 5, sources: Sequence[int] | None = None,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every embedding row as a query against every other row (optionally only candidates whose label is listed)."""
    queries = embeddings.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vector"))
    cands = embeddings
    if sources is not None:
        cands = cands.filter(F.col("label").isin(list(sources)))
    cands = cands.select(F.col("vec_id").alias("cid"), F.col("embedding").alias("vector"))
    return exact_search(queries, cands, k, block_rows)


def filter_hits(hits: DataFrame, resolved: DataFrame, min_score: float = 0.45) -> DataFrame:
    """Hits at or above ``min_score`` whose key agrees (ignoring case) with any key resolved for (query, source).

    ``hits``: (query_id, rank, hit_id, score, source, key); ``resolved``: (query_id, source, key).
    """
    r = resolved.select("query_id", "source", F.lower("key").alias("_rk")).distinct()
    has = r.groupBy("query_id", "source").agg(F.collect_set("_rk").alias("_keys"))
    j = hits.filter(F.col("score") >= min_score).join(has, ["query_id", "source"], "left")
    keep = F.col("_keys").isNull() | F.array_contains(F.col("_keys"), F.lower(F.col("key")))
    return j.filter(keep).drop("_keys")


# ---------------------------------------------------------------------------
# Approximate search


def _nearest_cells(centers: np.ndarray, probes: int):
    def assign(batches):
        for pdf in batches:
            if len(pdf):
                nearness = _units(pdf["_vec"]) @ centers.T
                yield pdf.assign(_cells=np.argsort(-nearness, axis=1, kind="stable")[:, :probes].tolist())

    return assign


def approximate_search(queries: DataFrame, candidates: DataFrame, k: int = 5, cells: int = 64, probes: int = 44,
                       block_rows: int = BLOCK_ROWS, seed: int = 7, fit_rows: int = 20_000) -> DataFrame:
    """Cosine top-k through k-means cells (inverted-file search) with an exact fallback.

    Candidates live in their nearest cell; a query scans its ``probes`` nearest
    cells of ``cells``, whatever the number of rows. More probes find more of
    the exact hits; more cells with the same probes scan less. The centres are
    fitted on at most ``fit_rows`` candidates, chosen by a hash of their ids;
    every candidate is indexed. Large cells are cut into groups of bounded size
    (see :func:`blocked_topk`). Every returned score is the exact cosine.
    Queries with fewer than k hits while enough candidates exist are re-run
    exactly.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    q = usable_vectors(queries, "qid", "vector").select("qid", "_dim", "_vec")
    c = usable_vectors(candidates, "cid", "vector").select("cid", "_dim", "_vec")
    dims = [r["_dim"] for r in c.select("_dim").distinct().collect()]
    spark = queries.sparkSession
    results = []
    for dim in dims:
        cd, qd = (df.filter(F.col("_dim") == dim) for df in (c, q))
        sample = cd.orderBy(F.xxhash64("cid"), "cid").limit(fit_rows).select(array_to_vector(F.col("_vec").cast("array<double>")).alias("_v"))
        sample = Normalizer(inputCol="_v", outputCol="_unit").transform(sample)
        model = KMeans(k=cells, seed=seed, featuresCol="_unit", maxIter=20).fit(sample)
        centers = np.array([np.asarray(x) / (np.linalg.norm(x) or 1.0) for x in model.clusterCenters()])
        cc, qc = (df.mapInPandas(_nearest_cells(centers, n), T.StructType([*df.schema.fields]).add("_cells", T.ArrayType(T.LongType()))) for df, n in ((cd, 1), (qd, probes)))
        # A query is stored once with its list of cells, and copied to them afterwards.
        placed = [stored(df, "cells").withColumn("blk", F.explode("_cells")).drop("_cells") for df in (qc, cc)]
        results.append(rank_hits(blocked_topk(*placed, k, block_rows), k))
    approx = results[0] if results else spark.createDataFrame([], "query_id long, rank int, hit_id long, score double")
    for r in results[1:]:
        approx = approx.unionByName(r)
    approx = approx.checkpoint()
    cand_per_dim = c.groupBy("_dim").agg(F.count("*").alias("_nc"))
    member = c.select(F.col("cid").alias("qid"), F.lit(1).alias("_self"))
    got = approx.groupBy(F.col("query_id").alias("qid")).agg(F.count("*").alias("_got"))
    available = F.col("_nc") - F.coalesce(F.col("_self"), F.lit(0))
    short = (
        q.join(cand_per_dim, "_dim", "inner")
        .join(member, "qid", "left")
        .join(got, "qid", "left")
        .filter(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.lit(k), available))
        .select("qid")
    )
    if short.isEmpty():
        return approx
    redo_q = queries.join(short, "qid", "left_semi")
    exact = exact_search(redo_q, candidates, k, block_rows)
    return approx.join(short.select(F.col("qid").alias("query_id")), "query_id", "left_anti").unionByName(exact)
