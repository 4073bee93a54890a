"""Helpers the corpus operators share: keys, checkpoints and white space."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import work_root

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: A run of characters without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Keys from here on stand for documents without an id.
UNNAMED = 1 << 62


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later steps neither recompute nor lose them."""
    work_root(df.sparkSession)
    return df.checkpoint()


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The document's id; without one, a large number derived from its text.

    Rows with equal keys are one document to the operators that use the key.
    """
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text).bitwiseAND(UNNAMED - 1) + F.lit(UNNAMED))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query that ends in this block.

    For operators of several large steps that write what the next one needs;
    otherwise the files of all steps stay on the executors' disks together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
