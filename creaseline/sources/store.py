"""Stored tables: the delivery fact partitioned by match bucket, and plain Parquet snapshots.

The fact is partitioned by ``match_bucket = pmod(xxhash64(match_id), buckets)``
rather than by raw match id: a folder per match would mean millions of tiny
folders at league-history scale, while a fixed bucket count keeps file sizes
healthy and still lets an incremental refresh rewrite only the buckets that
hold changed matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_BUCKETS = 64


def match_bucket(match_id: str = "match_id", buckets: int = MATCH_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(match_id).cast("string")), F.lit(buckets)).cast("int")


def by_match_bucket(df: DataFrame, match_id: str = "match_id", buckets: int = MATCH_BUCKETS) -> DataFrame:
    """The rows dealt out by match bucket, which becomes the column ``match_bucket``.

    The rebalance hint lets adaptive execution size the write tasks: small
    buckets are coalesced and an oversized bucket is split, so each bucket
    folder gets a few well-sized files.
    """
    return df.withColumn("match_bucket", match_bucket(match_id, buckets)).hint("rebalance", "match_bucket")


def write_match_partitioned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows of :func:`by_match_bucket` partitioned by match bucket, rows of one match kept together."""
    (
        df.sortWithinPartitions("match_bucket", "match_id")
        .write.mode(mode)
        .option("compression", "zstd")
        .partitionBy("match_bucket")
        .parquet(path)
    )


def read_match_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
