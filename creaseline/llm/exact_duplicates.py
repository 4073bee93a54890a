"""Exact duplicates found by sorting documents by content.

Sorting puts equal texts side by side, so comparing each text with the one
before it finds every group. Ties are part of the sort key, so a text with any
number of copies spreads over as many partitions as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import SPACES, checkpointed, document_key, shuffle_partitions
from creaseline.sources.tables import read_table

_RUNS = "key long, doc_id long, sha string, characters int, first boolean, keep_key long, keep_id long, size long, border boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the first document of its run of equal neighbours and the run's length.

    Only one text and the ids of one run are held at a time. ``border`` marks
    the first and the last run of the partition, which neighbours may continue.
    """
    schema = pa.schema([
        ("key", pa.int64()), ("doc_id", pa.int64()), ("sha", pa.string()), ("characters", pa.int32()), ("first", pa.bool_()),
        ("keep_key", pa.int64()), ("keep_id", pa.int64()), ("size", pa.int64()), ("border", pa.bool_()),
    ])
    run: list[tuple[int, int | None, str, int]] = []
    text, opening, ready = None, True, []

    def close(border: bool) -> None:
        ready.extend((*row, i == 0, run[0][0], run[0][1], len(run), border) for i, row in enumerate(run))
        run.clear()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
        ready.clear()
        return out

    for batch in batches:
        content = batch.column("content")
        for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "sha", "characters")))):
            if run and not (run[-1][2] == row[2] and content[i].as_py() == text):
                close(opening)
                opening = False
            if not run:
                text = content[i].as_py()
            run.append(row)
        if len(ready) >= 10_000:
            yield flush()
    if run:
        close(True)
    if ready:
        yield flush()


def exact_duplicates(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(key, doc_id, keep_key, keep_id, group_size, text_sha256)`` per row.

    Texts are equal if they are identical without their ASCII white space. Of
    equal texts the one with the most characters stays, then the one with the
    smallest id. ``text_sha256`` is the digest of the text without white space.

    Splitters sampled from the start of the texts, their digests and the order
    within a group cut the sorted rows into partitions. Groups cut by a border
    are joined again by their digests, from one row for each partition end.
    Null texts count as empty; documents without an id get a key from their
    text and come last within a group; other columns are ignored.
    """
    content = F.translate(F.coalesce("text", F.lit("")), SPACES, "")
    rows = documents.select(
        document_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"), F.coalesce(F.length("text"), F.lit(0)).alias("characters")
    ).withColumn("sha", F.sha2(F.col("content").cast("binary"), 256))
    order = [F.substring("content", 1, 16), F.col("sha"), F.col("characters").desc(), F.col("key")]
    ranged = rows.repartitionByRange(partitions or shuffle_partitions(documents), *order)
    neighbours = ranged.sortWithinPartitions(*order).select("key", "doc_id", "sha", "characters", F.col("content").cast("binary").alias("content"))
    runs = checkpointed(neighbours.mapInArrow(_runs, _RUNS))

    ends = runs.filter("border and first").groupBy(F.col("sha").alias("end_sha"))
    best = F.struct(-F.col("characters"), F.col("key"))
    joined = ends.agg(F.min_by("key", best).alias("end_key"), F.min_by("doc_id", best).alias("end_id"), F.sum("size").alias("end_size"))
    # At most two runs for each partition, whatever the number of documents.
    found = runs.join(F.broadcast(joined), F.col("border") & (F.col("sha") == F.col("end_sha")), "left")
    cut = F.col("end_sha").isNotNull()
    return found.select(
        "key", "doc_id",
        F.when(cut, F.col("end_key")).otherwise(F.col("keep_key")).alias("keep_key"),
        F.when(cut, F.col("end_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(cut, F.col("end_size")).otherwise(F.col("size")).alias("group_size"),
        F.col("sha").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("key") == F.col("keep_key")).alias("kept"), "text_sha256")
