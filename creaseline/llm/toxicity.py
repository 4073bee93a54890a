"""Toxicity scores from a linear classifier over character n-grams.

Which n-grams a text holds is weighted by naive Bayes log-count ratios, the
log of how much more often toxic texts hold an n-gram than others do, and a
logistic regression is fitted on the weighted values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.sources.tables import read_table

BUCKET_BITS = 18
LENGTHS = (4, 5, 6)
#: Characters hashed at once, which bounds the memory that a very long text needs.
CHUNK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct hash buckets of the text's n-grams; case and runs of white space don't matter."""
    codes = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "surrogatepass"), "<u4")
    reach = max(LENGTHS) - 1
    parts = [_buckets(codes[i : i + CHUNK + reach]) for i in range(0, max(len(codes) - reach, 1), CHUNK)]
    return np.unique(np.concatenate(parts)) if len(parts) > 1 else _distinct(parts[0])


def _buckets(codes: np.ndarray) -> np.ndarray:
    rolling, found = codes, []
    for n in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        if n in LENGTHS:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA77 + 2 * n)
            found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int32)


_LAST = np.zeros(1 << BUCKET_BITS, np.int32)


def _distinct(buckets: np.ndarray) -> np.ndarray:
    """Each bucket once: only the last place that wrote to a bucket finds itself there again."""
    places = np.arange(len(buckets), dtype=np.int32)
    _LAST[buckets] = places
    return buckets[_LAST[buckets] == places]


@dataclass(frozen=True)
class Model:
    """Weights per hash bucket, already multiplied by the log-count ratios, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str | None]) -> list[float]:
        table = np.zeros(1 << BUCKET_BITS)
        table[self.buckets] = self.weights
        return [float(1 / (1 + np.exp(-np.clip(table[features(t)].sum() + self.intercept, -30, 30)))) for t in texts]


def fit(texts: list[str | None], toxic: np.ndarray, kept: int = 2000, penalty: float = 1e-4, steps: int = 300) -> Model:
    """A model from labelled texts held in memory.

    The ``kept`` n-grams whose log-count ratio is most certainly not zero
    become features. Without examples of both labels the model gives every
    text the share of toxic ones (0 for no examples at all).
    """
    found = [features(t) for t in texts]
    bad, good = (np.zeros(1 << BUCKET_BITS) for _ in range(2))
    for own, label in zip(found, toxic):
        (bad if label else good)[own] += 1
    n, n_bad = len(texts), int(toxic.sum())
    if n_bad in (0, n):
        return Model(np.zeros(0, np.int64), np.zeros(0), 30.0 if n_bad else -30.0)
    ratio = np.log((bad + 1) / (n_bad + 2)) - np.log((good + 1) / (n - n_bad + 2))
    certain = np.abs(ratio) / np.sqrt(1 / (bad + 1) + 1 / (good + 1))
    certain[bad + good < 3] = 0
    buckets = np.argsort(-certain, kind="stable")[:kept]
    buckets = buckets[certain[buckets] > 1]
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    columns = [c[c >= 0] for c in (place[own] for own in found)]
    rows, columns = np.repeat(np.arange(n), [len(c) for c in columns]), np.concatenate(columns)
    values = ratio[buckets][columns]

    weights, first, second = (np.zeros(len(buckets) + 1) for _ in range(3))
    weights[-1] = np.log(n_bad / (n - n_bad))
    decay = np.append(np.full(len(buckets), penalty), 0)
    for step in range(1, steps + 1):  # Adam on the mean log loss
        margin = np.bincount(rows, values * weights[columns], minlength=n) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / n
        slope = np.append(np.bincount(columns, values * error[rows], minlength=len(buckets)), error.sum()) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return Model(buckets, weights[:-1] * ratio[buckets], float(weights[-1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, rows: int = 8000) -> Model:
    """A model from at most ``rows`` labelled documents that aren't held out.

    The bound is what lets one task fit the model and the sampled labels be
    broadcast, so the texts of other documents are never moved. Null labels
    and null ids are skipped.
    """
    usable = labels.filter("doc_id is not null and toxic is not null").filter(~held_out())
    sample = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(t, y) for b in batches for t, y in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist())]
        model = fit([t for t, _ in known], np.array([y for _, y in known], dtype=float))
        yield pa.RecordBatch.from_pydict({"buckets": [model.buckets.tolist()], "weights": [model.weights.tolist()], "intercept": [model.intercept]})

    fitted = texts.repartition(1).mapInArrow(run, "buckets array<long>, weights array<double>, intercept double").first()
    if fitted is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), -30.0)
    return Model(np.array(fitted.buckets, dtype=np.int64), np.array(fitted.weights), fitted.intercept)


def with_toxicity(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``(row, score)`` per document: the whole input row as a struct, and its score from 0 to 1.

    Null and empty texts are scored like any other, from the intercept alone.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype="float64")

    return rows.select("row", score("text").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from training."""
    documents = read_table(spark, root, "documents")
    model = train(documents, read_table(spark, root, "labels"))
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
