"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints that differ in at most ``distance`` bits have a value halfway
between them, at most ``distance / 2`` bits from either. So every distinct
fingerprint is sent to all values within half the distance, and fingerprints
that meet at a value are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.common import UNNAMED, checkpointed, document_key
from creaseline.llm.components import connected_components
from creaseline.sources.tables import read_table

_LANES = np.uint64(0x0101010101010101)
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    rows = np.concatenate([hashes, np.zeros(-len(hashes) % 255, np.uint64)]).reshape(-1, 255)
    counts = np.empty(64, np.int64)
    for bit in range(8):  # eight byte-wide counters in one word; 255 additions can't overflow them
        sums = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def fingerprint(text: bytes, words: int = 3) -> int:
    """The fingerprint of a UTF-8 text: a bit is set if over half of its shingles' hashes have it set.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    than ``words`` words is one shingle; a text without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    count = len(parts) - size + 1
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(size))))
    hashes = np.fromiter(map(_HASH, shingles), np.uint64, count)
    set_bits = np.flatnonzero(2 * _bit_counts(hashes) > count)
    return sum(1 << int(bit) for bit in set_bits)


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``(key, doc_id, fingerprint)`` per row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py() or b"", words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), pa.array(values.view(np.int64))], ["key", "doc_id", "fingerprint"]
            )

    rows = documents.select(document_key().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "key long, doc_id long, fingerprint long")


def _flips(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``(node, other)`` that connect all fingerprints at most ``distance`` bits apart.

    Fingerprints that meet at one value are all within ``distance`` of each
    other, and there are at most 65 of them for a distance of 2, so linking
    each to the smallest keeps every connection without listing all pairs.
    """
    if distance % 2 or not 0 <= distance <= 4:
        raise ValueError("distance must be 0, 2 or 4, so that half of it is a whole number of bits")
    masks = F.array(*[F.lit(m).cast("long") for m in _flips(distance // 2)])
    sent = distinct.select("fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("meeting"))
    met = sent.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("meeting")).alias("other"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return met.filter((F.col("fingerprint") != F.col("other")) & (apart <= distance)).select(F.col("fingerprint").alias("node"), "other").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Per row ``(key, doc_id, fingerprint, component)``: documents linked directly or through others share a component.

    ``component`` is the smallest key in the group (see
    :func:`creaseline.llm.common.document_key`). Empty and null texts share
    fingerprint 0; an empty table gives an empty result; other columns are
    ignored. Identical fingerprints are grouped first, so copies are never
    paired with each other.
    """
    prints = checkpointed(fingerprints(documents, words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("key").alias("key")))
    groups = connected_components(close_pairs(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component"))
    return prints.join(rooted.drop("component", "key").join(smallest, "root").drop("root"), "fingerprint").select("key", "doc_id", "fingerprint", "component")


def keep_one_of_each(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one left of each near-duplicate group, the one with the smallest id.

    Repeated rows of one document leave one row. A document without an id stays
    only if nothing in its group has one.
    """
    stay = near_duplicates(documents, words, distance).filter("key = component").select("key").distinct()
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    once = Window.partitionBy("key").orderBy("key")
    return rows.join(stay, "key", "left_semi").withColumn("copy", F.row_number().over(once)).filter("copy = 1").select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id it is linked to."""
    found = near_duplicates(read_table(spark, root, "documents"), words=3, distance=2)
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("component") < UNNAMED, F.col("component")).alias("component_id"),
    )
