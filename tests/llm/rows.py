"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, size int"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text, source) with further columns, some named like those the operators make."""
    return spark.createDataFrame([(i, t, "en", s, None, "k", "r", 1) for i, t, s in rows], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    state, found = seed * 7919 + 1, []
    for _ in range(count):
        state = (state * 1103515245 + 12345) % (1 << 31)
        found.append("".join(chr(97 + (state >> shift) % 26) for shift in (3, 8, 13, 18)))
    return found
