"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids, with a separator after each document.
Blocks of ids are searched for separators independently; what each block must
know of earlier ones, the last separator before it, comes from a scan over the
blocks' summaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.common import shuffle_partitions


def _opened(path: str) -> pa.NativeFile:
    store, name = FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(name)


def _can_open(path: str) -> bool:
    try:
        _opened(path).close()
    except (OSError, pa.ArrowInvalid):
        return False
    return True


def separator_blocks(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block: int = 1 << 20, span: int = 1 << 26) -> DataFrame:
    """``(file, begin, tokens, ends)`` per block of at most ``block`` ids: where it begins, and where separators stand in the file."""
    width = np.dtype(dtype).itemsize
    span = max(span // width, 1) * width

    def cut(file: str, offset: int, raw: pa.Buffer) -> Iterator[pa.RecordBatch]:
        ids, before = np.frombuffer(raw, dtype, len(raw) // width), offset // width
        for begin in range(0, len(ids), block):
            part = ids[begin : begin + block]
            ends = (np.flatnonzero(part == separator) + before + begin).tolist()
            yield pa.RecordBatch.from_pydict({"file": [file], "begin": [before + begin], "tokens": [len(part)], "ends": pa.array([ends], pa.list_(pa.int64()))})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                yield from cut(file, 0, content.as_buffer())

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, offset in zip(batch.column("path").to_pylist(), batch.column("offset").to_pylist()):
                with _opened(file) as opened:
                    opened.seek(offset)
                    yield from cut(file, offset, opened.read_buffer(span))

    columns = "file string, begin long, tokens long, ends array<long>"
    files = spark.read.format("binaryFile").load(path)
    long = files.filter(F.col("length") > span).select("path", "length")
    sample = long.first()
    if sample is None or not _can_open(sample.path):
        return files.select("path", "content").mapInArrow(whole, columns)
    offsets = long.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(span).cast("long"))).alias("offset"))
    short = files.filter(F.col("length") <= span).select("path", "content").mapInArrow(whole, columns)
    return short.unionByName(offsets.repartition(shuffle_partitions(files)).mapInArrow(ranges, columns))


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block: int = 1 << 20, span: int = 1 << 26) -> DataFrame:
    """``(file, document, start, n_tokens, closed)`` per document in the token files at ``path``.

    ``document`` numbers a file's documents from 0 and ``start`` is the first
    id's place in the file; the separator isn't counted. Ids after the last
    separator are one more document that isn't ``closed``; a document may be
    empty; an empty file holds none, and bytes that don't fill an id are left
    out. A document may span any number of blocks but not files.

    Files of more than ``span`` bytes are read in ranges of that size, by any
    number of tasks, which open the files themselves. In a store that only
    Spark's readers reach, one task reads a file, which can't exceed 2 GB there.
    """
    blocks = separator_blocks(spark, path, separator, dtype, block, span)
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocks.select(
        "*",
        F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.lead("begin").over(Window.partitionBy("file").orderBy("begin")).isNull().alias("last"),
    )
    length = F.col("begin") + F.col("tokens")
    tail = F.col("last") & (length > F.coalesce(F.array_max("ends") + 1, F.col("open")))
    stops = F.when(tail, F.concat("ends", F.array(length))).otherwise(F.col("ends"))
    each = scanned.select("file", "open", "before", tail.alias("tail"), stops.alias("stops")).select("*", F.posexplode("stops").alias("place", "stop"))
    start = F.when(F.col("place") == 0, F.col("open")).otherwise(F.get("stops", F.col("place") - 1) + 1)
    return each.select(
        "file", (F.col("before") + F.col("place")).alias("document"), start.alias("start"), (F.col("stop") - start).alias("n_tokens"),
        (~F.col("tail") | (F.col("place") < F.size("stops") - 1)).alias("closed"),
    )
