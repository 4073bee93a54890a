"""Headered CSV exports read with a declared schema, reporting rows that do not fit it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_malformed_record"

# Timestamps are ISO 8601 with microseconds and an offset, so nothing is lost in a round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header against ``schema`` (no inference).

    Fields that do not fit their type become null and the raw line is kept in
    ``_malformed_record``; no row is dropped. Any Hadoop-compatible path works.
    Quotes within a quoted field are doubled. ``multi_line`` allows line breaks
    within quoted fields, at the price of one task for each file.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headered UTF-8 CSV: nulls as empty fields, quotes where needed, ISO timestamps,
    surrounding spaces of labels kept."""
    (
        df.write.option("header", "true")
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _content(cols: Sequence[str]) -> list[Column]:
    """Two sums of 64-bit row hashes: equal for two tables that hold the same rows equally often, in any order."""
    # A hash skips nulls, so each value comes with whether it is null.
    values = [value for c in cols for value in (F.col(c).isNull(), F.col(c))]
    return [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"_sum{seed}") for seed in (1, 2)]


def ingest_report(name: str, parsed: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """One row: records read, malformed records, and whether the rows equal ``source`` as a multiset.

    Rows are compared by sums of their hashes, so each table is read once and
    none of its rows are shuffled or stored. Without ``source``, the parsed rows
    are checkpointed: Spark parses a CSV's malformed-record column only together
    with the data columns.
    """
    from creaseline.session import work_root

    cols = [c for c in parsed.columns if c != CORRUPT]
    totals = [F.count("*").alias("rows"), F.count_if(F.col(CORRUPT).isNotNull()).alias("malformed")]
    if source is None:
        work_root(parsed.sparkSession)
        counts = parsed.checkpoint().agg(*totals)
        return counts.select(F.lit(name).alias("table_name"), "rows", "malformed", F.lit(None).cast("boolean").alias("equal_to_source"))
    content = ("rows", "_sum1", "_sum2")
    held = source.agg(F.count("*").alias("rows"), *_content(cols)).select(F.struct(*content)).scalar()
    equal = F.struct(*content).eqNullSafe(held)
    return parsed.agg(*totals, *_content(cols)).select(F.lit(name).alias("table_name"), "rows", "malformed", equal.alias("equal_to_source"))
