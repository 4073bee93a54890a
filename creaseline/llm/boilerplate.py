"""Removing lines that many sites share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import SPACES, checkpointed, document_key
from creaseline.sources.tables import read_table


def line_hashes(text: Column) -> Column:
    """One hash per line, white space at its ends aside; null for a blank line."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def shared_lines(documents: DataFrame, site: str, sites: int, sketch_bits: int = 12) -> DataFrame:
    """``line``: the hashes of lines that occur on at least ``sites`` distinct sites.

    Every line's sites are counted by a HyperLogLog sketch, which merges in any
    order and stays small for a line on very many sites. The estimate decides
    where it is more than five standard errors (at least one site) from the
    threshold; lines nearer to it are counted exactly.
    """
    lines = documents.select(F.col(site).alias("site"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line")).filter(
        "line is not null and site is not null"
    )
    spread = checkpointed(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("estimate")).filter(F.col("estimate") >= sites / 2)
    )
    margin = max(1.0, 5 * 1.04 * 2 ** (-sketch_bits / 2) * sites)
    near = F.abs(F.col("estimate") - sites) <= margin
    exact = lines.join(spread.filter(near).select("line"), "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("count"))
    sure = spread.filter(~near & (F.col("estimate") > sites)).select("line")
    return sure.unionByName(exact.filter(F.col("count") >= sites).select("line"))


def without_shared_lines(documents: DataFrame, site: str = "source", sites: int = 5, sketch_bits: int = 12) -> DataFrame:
    """``(row, text, removed)`` per document: the input row, its text without shared lines, and how many went.

    A line is shared if it occurs on at least ``sites`` distinct sites. Blank
    lines stay, and other lines keep their order and spacing. Null texts stay
    null; documents without a site lose shared lines but don't count towards
    any; an empty table gives an empty result. Lines that are both common and
    widespread don't gather anywhere: only their hashes are grouped.
    """
    shared = shared_lines(documents, site, sites, sketch_bits)
    held = documents.select(document_key().alias("key"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    marked = held.join(shared, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("shared"))
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row")).join(marked, "key", "left")
    kept = F.filter(
        F.arrays_zip(F.split("row.text", "\n").alias("line"), line_hashes(F.col("row.text")).alias("hash")),
        lambda part: part["hash"].isNull() | ~F.array_contains("shared", part["hash"]),
    )
    found = rows.withColumn("kept", F.when(F.col("shared").isNotNull(), kept))
    text = F.when(F.col("shared").isNull(), F.col("row.text")).otherwise(F.array_join("kept.line", "\n"))
    removed = F.when(F.col("shared").isNull(), 0).otherwise(F.size(F.split("row.text", "\n")) - F.size("kept"))
    return found.select("row", text.alias("text"), removed.alias("removed"))


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return without_shared_lines(read_table(spark, root, "documents")).select("row.doc_id", "row.source", "text", "removed")
