"""The documents that match a text's words best.

A document scores for every term that it shares with the query text: more for
terms that few documents hold, for repeated ones and in short documents. All
arithmetic after the terms' weights is on whole numbers, so scores are exact.

For each query text the documents of a batch are grouped by which of its terms
they hold, a mask of bits. No document can score more than its mask allows, so
masks are looked at from the highest possible score down, until no other mask
can reach the worst of the best scores found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.common import checkpointed, document_key
from creaseline.session import stored
from creaseline.sources.tables import read_table

#: Query texts of about so many characters are searched together; their terms are sent to all tasks.
BLOCK_CHARACTERS = 100_000
#: Documents grouped by mask at a time.
BATCH = 512
#: Of the weight of document length, in hundredths.
_LENGTH_SHARE = 75

#: A-Z become a-z; other ASCII characters that are neither letters nor digits become spaces.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | bytes | None) -> list[bytes]:
    """The runs of ASCII letters, digits and other characters beyond ASCII, with A-Z in lower case."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


def _held_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(key, doc_id, length, term, times)`` per document: its number of terms, and which of the numbered terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times, offsets = [], [], [], [0]
            for text in batch.column("text"):
                own = terms(text.as_py())
                counts = Counter(map(numbers.get, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found += counts.keys()
                times += counts.values()
                offsets.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(c, pa.int32())) for c in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["key", "doc_id", "length", "term", "times"])

    rows = documents.select(document_key().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "key long, doc_id long, length long, term array<int>, times array<int>")


class _Best:
    """The best ``count`` documents for one query text so far."""

    def __init__(self, query: dict[int, int], count: int) -> None:
        self.terms = np.fromiter(query.keys(), np.int64)
        self.repeats = np.fromiter(query.values(), np.int64)
        self.count = count
        self.found = np.zeros((0, 2), np.int64)  # score, row number

    def add(self, scores: np.ndarray, most: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> None:
        """Looks at a batch: ``scores`` per term and document, the highest of each term, and the documents' keys and row numbers."""
        known = most[self.terms] > 0
        own, repeats = self.terms[known], self.repeats[known]
        if not len(own):
            return
        table = scores[own]
        masks = np.ascontiguousarray(np.packbits(table > 0, axis=0).T)
        _, one, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
        highest = (repeats * most[own]) @ (table[:, one] > 0)
        possible = highest[group]
        order = np.argsort(-possible, kind="stable")
        at, step = 0, 2 * self.count
        while at < len(order):
            full = len(self.found) >= self.count
            # A document with the same score and a smaller key may still replace the worst one.
            if possible[order[at]] <= 0 or full and possible[order[at]] < self.found[-1, 0]:
                return
            some = order[at : at + step]
            values = repeats @ table[:, some]
            some, values = some[values > 0], values[values > 0]
            together = np.concatenate([self.found, np.stack([values, rows[some]], axis=1)])
            self.found = together[np.lexsort((keys[together[:, 1]], -together[:, 0]))[: self.count]]
            at += step
            step *= 2


def _ranked_in_part(held: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, mean: tuple[int, int], count: int) -> DataFrame:
    """``(query, key, doc_id, score)``: each partition's best documents for each query."""
    documents, total = mean

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(query, count) for query in queries]
        keys = np.zeros(0, np.int64)
        ids: list[int | None] = []
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                size = batch.num_rows
                length = batch.column("length").to_numpy()
                share = 100 - _LENGTH_SHARE + (_LENGTH_SHARE * length * documents) // max(total, 1)
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "times"))
                place = np.repeat(np.arange(size), [len(x) for x in batch.column("term")])
                scores = np.zeros((len(weights), size), np.int64)
                scores[term, place] = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * share[place]))
                # Only documents that are among the best are kept from one batch to the next.
                rows = len(keys) + np.arange(size)
                keys = np.concatenate([keys, batch.column("key").to_numpy()])
                ids += batch.column("doc_id").to_pylist()
                most = scores.max(axis=1, initial=0)
                for one in best:
                    one.add(scores, most, keys, rows)
                used = np.unique(np.concatenate([one.found[:, 1] for one in best]))
                for one in best:
                    one.found[:, 1] = np.searchsorted(used, one.found[:, 1])
                keys, ids = keys[used], [ids[i] for i in used]
        for number, one in enumerate(best):
            score, row = one.found.T
            columns = [pa.array([number] * len(row), pa.int32()), pa.array(keys[row]), pa.array([ids[i] for i in row], pa.int64()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "key", "doc_id", "score"])

    return held.mapInArrow(run, "query int, key long, doc_id long, score long")


def _ranked(documents: DataFrame, items: list[tuple[int | None, str | None]], count: int) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` for one block of query texts."""
    spark = documents.sparkSession
    texts = [terms(text) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted({t for text in texts for t in text}))}
    held = stored(_held_terms(documents, numbers), "held-terms")
    named, total = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.full(len(numbers), 0, np.int64)
    for term, holders in held.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # a row for each term of the block at most
        weights[term] = math.floor(1000 * math.log((2 * named + 2) / (2 * holders + 1)))
    queries = [dict(Counter(numbers[t] for t in text)) for text in texts]
    parts = _ranked_in_part(held, queries, weights, (named, total), count)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id long")
    ranked = parts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each item's text the ``count`` documents with the highest scores above 0.

    Equal scores go by ascending id. Null texts hold no terms: such items have no
    rows, and such documents count for no statistics. Repeated items are searched
    once; repeated documents are ranked one after the other. Documents without an
    id come last among equals. Empty tables give an empty result; other columns
    are ignored.

    Items are searched in blocks of bounded size; each block reads the documents'
    texts once. Only a block's items and the number of documents that hold each
    of its terms pass through the driver.
    """
    spark = documents.sparkSession
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    wanted = checkpointed(wanted)
    characters = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = [tuple(row) for row in wanted.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        if part:
            found = found.unionByName(_ranked(documents, part, count))
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), count=10)
