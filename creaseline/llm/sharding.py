"""Cutting a corpus into shards of limited size by extendible hashing.

A directory indexed by the leading bits of each document's hash names its
shard. A bucket over the limit splits on its next bit, and only that bucket,
so shards have as few bits as their documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import checkpointed, shuffle_partitions
from creaseline.operators.chase import running_totals
from creaseline.sources.tables import read_table


def _prefix(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits)


def _split(open_rows: DataFrame, above: int, bits: int, limit: int) -> DataFrame:
    """``(cell, shard, full)`` per bucket of ``bits`` bits from ``(hash, bytes)`` rows.

    The shard is the shortest prefix of more than ``above`` bits whose
    documents fit; it is null if the bucket must split further, and ``full``
    says that it can't, because all its hashes are equal.
    """
    totals = {"bytes": F.sum("bytes"), "rows": F.sum("rows"), "low": F.min("low"), "high": F.max("high")}
    rows = open_rows.select(_prefix(F.col("hash"), bits).alias("cell"), "bytes", F.lit(1).alias("rows"), F.col("hash").alias("low"), F.col("hash").alias("high"))
    cells = checkpointed(rows.groupBy("cell").agg(*[c.alias(n) for n, c in totals.items()]))
    prefixes = F.transform(
        F.sequence(F.lit(above), F.lit(bits)),
        lambda depth: F.concat(F.lit("s"), F.substring(F.lpad(F.bin("cell"), bits, "0"), F.lit(1), depth)),
    )
    levels = cells.select("*", F.explode(prefixes).alias("shard"))
    fitting = levels.groupBy("shard").agg(*[c.alias(n) for n, c in totals.items()]).filter((F.col("bytes") <= limit) | (F.col("rows") == 1)).select("shard")
    shortest = levels.join(fitting, "shard", "left_semi").groupBy("cell").agg(F.min_by("shard", F.length("shard")).alias("shard"))
    return checkpointed(cells.join(shortest, "cell", "left").select("cell", "shard", (F.col("shard").isNull() & (F.col("low") == F.col("high"))).alias("full")))


def assign_shards(documents: DataFrame, limit: int, text: str = "text") -> DataFrame:
    """``(row, bytes, shard)`` per document: the input row, its text's UTF-8 size and its shard's name.

    A shard's texts hold at most ``limit`` bytes together; a single larger text
    gets a shard of its own. The name is ``s`` and the shard's hash bits. Identical
    rows can't be told apart by hashing, so if they exceed the limit together
    they fill numbered pages one after another. Null texts have size 0; an
    empty table gives an empty result. Counting moves only sizes, and the
    directory is joined like any table.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text).alias("hash"), size.alias("bytes"))
    sizes = checkpointed(rows.select("hash", "bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits, above = max((total // limit).bit_length() + 4, 1), 0
    placed = rows.withColumn("shard", F.lit(None).cast("string")).withColumn("full", F.lit(False))
    pages = False
    while True:
        directory = _split(sizes, above, bits, limit).withColumnRenamed("shard", "found").withColumnRenamed("full", "stuck")
        unplaced = placed.withColumn("cell", F.when(F.col("shard").isNull() & ~F.col("full"), _prefix(F.col("hash"), bits)))
        # A directory of 16 bits has 65,536 entries at most; larger ones are joined by a shuffle.
        placed = unplaced.join(F.broadcast(directory) if bits <= 16 else directory, "cell", "left")
        placed = placed.select("row", "hash", "bytes", F.coalesce("shard", "found").alias("shard"), (F.col("full") | F.coalesce("stuck", F.lit(False))).alias("full"))
        large = directory.filter("found is null and not stuck").select("cell")
        pages = pages or not directory.filter("stuck").isEmpty()
        if bits == 64 or large.isEmpty():
            break
        sizes = checkpointed(sizes.withColumn("cell", _prefix(F.col("hash"), bits)).join(large, "cell", "left_semi").drop("cell"))
        above, bits = bits + 1, min(bits + 8, 64)
    fitting = placed.filter("shard is not null").select("row", "bytes", "shard")
    if not pages:
        return fitting
    overfull = placed.filter("shard is null").withColumn("number", F.monotonically_increasing_id())
    filled = running_totals(overfull, "hash", [F.col("number")], {"end": F.sum("bytes")}, pieces=shuffle_partitions(documents))
    each = F.greatest(F.floor(F.lit(limit) / F.col("bytes")), F.lit(1))
    page = F.floor((F.col("end") / F.col("bytes") - 1) / each)
    return fitting.unionByName(filled.select("row", "bytes", F.concat(F.lit("s"), F.lpad(F.bin("hash"), 64, "0"), F.lit("-"), page.cast("string")).alias("shard")))


def document_shards(spark: SparkSession, root: str, limit: int = 64 << 20) -> DataFrame:
    """Every document's shard, with at most 64 MB of text in each."""
    return assign_shards(read_table(spark, root, "documents"), limit).select("row.doc_id", "bytes", "shard")
