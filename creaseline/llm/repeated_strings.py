"""Removing strings of bytes that an earlier document already holds.

The operator finds every string of ``length`` bytes that also starts in a
document with a smaller id, by prefix doubling: positions are ranked by the k
bytes that follow them, then by pairs of ranks at an offset, which stand for
2k bytes, then by pairs of those, which stand for the whole length. After each
ranking a string found in one document only is out, and so is every longer
string that holds it.

Two measures keep the tables small. The first ranking covers only sampled
positions: of all k-byte strings inside a string of the full length, the one
with the smallest hash, so that equal strings are sampled alike wherever they
stand. And where a whole stretch of text around a sampled position is a copy,
only its first document goes on to the longer ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.common import document_key, shuffles_removed
from creaseline.session import stored
from creaseline.sources.tables import read_table

#: Positions ranked at a time, so that a very long text needs no more memory than this many positions do.
PIECE = 1 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S = np.uint64(31)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for a pair of numbers."""
    mixed = (first ^ (first >> _S)) * _A + second
    return (mixed ^ (mixed >> _S)) * _B


def _ranks(text: bytes, size: int) -> np.ndarray:
    """A number for the ``size`` bytes (8 or more) from each position on; equal strings have equal numbers."""
    count = len(text) - size + 1
    words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    found = words[:count] * _B
    for offset in (*range(8, size - 7, 8), *([size - 8] if size % 8 else [])):
        found = _pair(found, words[offset : offset + count])
    return found ^ (found >> _S)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _sampled(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``(start, count, position, rank, whole)`` for each stretch of neighbouring strings that share a sampled position.

    A stretch is the ``count`` strings of ``length`` bytes that start from
    ``start`` on; ``whole`` stands for all the text that they cover.
    """
    size = length // 3
    ranks = _ranks(text, size)
    place = np.arange(len(ranks), dtype=np.uint64)
    low = np.uint64(PIECE * 2 - 1)
    least = _sliding_min((ranks & ~low) | place, length - size + 1)
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    count = np.diff(start, append=len(least))
    position = (least[start] & low).astype(np.int64)
    words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    whole = count.astype(np.uint64)
    for end in (start, start + count - 1):  # two strings of the full length cover the stretch
        for offset in (*range(0, length - 7, 8), length - 8):
            whole = _pair(whole, words[end + offset])
    return start, count, position, ranks[position], whole


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """The text in overlapping pieces that together hold every string of ``length`` bytes once."""
    for at in range(0, max(len(text) - length + 1, 0), PIECE):
        yield at, text[at : at + PIECE + length - 1]


def _tag(text: bytes) -> int:
    """25 bits that tell apart the texts of documents with the same id."""
    return zlib.crc32(text) >> 7


def _packed(start: np.ndarray, count: np.ndarray | int, tag: int) -> np.ndarray:
    """Start, count (under 128) and text tag in one number."""
    return (start.astype(np.int64) << 7) | count | (tag << 38)


def _unpacked(places: np.ndarray, tag: int) -> tuple[np.ndarray, np.ndarray]:
    own = places[places >> 38 == tag]
    return (own >> 7) & ((1 << 31) - 1), own & 127


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Joins tuples of equally long arrays into batches of about 200,000 rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0])
        if size >= 200_000:
            yield pa.RecordBatch.from_arrays([_column(c) for c in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([_column(c) for c in zip(*held)], names)


def _column(parts: tuple) -> pa.Array:
    if isinstance(parts[0], np.ndarray):
        return _signed(np.concatenate(parts))
    return pa.array([value for part in parts for value in part], pa.binary())


def _texts(batches: Iterator[pa.RecordBatch], *others: str) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("text")[i].as_py() or b"", *(batch.column(c)[i] for c in others)


def _first_ranks(documents: DataFrame, length: int) -> DataFrame:
    """``(rank, whole, key, place)`` for each sampled position of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text, key in _texts(batches, "key"):
            tag = _tag(text)
            for at, piece in _pieces(text, length):
                start, count, _, rank, whole = _sampled(piece, length)
                yield rank, whole, np.full(len(rank), key.as_py()), _packed(start + at, count, tag)

    names = ["rank", "whole", "key", "place"]
    return documents.mapInArrow(lambda batches: _batches(rows(batches), names), ", ".join(f"{n} long" for n in names))


def _second_ranks(documents: DataFrame, length: int) -> DataFrame:
    """``(first, second, key, place, around)``: pairs of ranks at both sides of the sampled positions in ``places``.

    Each string of the full length around a sampled position holds the 2k
    bytes up to its end or the 2k bytes from its start on. ``place`` has the
    strings that hold the pair, ``around`` the text that they cover.
    """
    size = length // 3

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for text, key, places in _texts(batches, "key", "places"):
            tag = _tag(text)
            starts, counts = _unpacked(places.values.to_numpy(), tag)
            for at, piece in _pieces(text, length):
                here = (starts >= at) & (starts < at + PIECE)
                if not here.any():
                    continue
                start, count = starts[here] - at, counts[here]
                ranks = _ranks(piece, size)
                low = np.uint64(PIECE * 2 - 1)
                last = start + count - 1
                # The sampled position lies in all strings of the stretch, so in the part that they share.
                shared = last[:, None] + np.arange(length - size + 1)
                inside = shared <= start[:, None] + length - size
                keys = np.where(inside, ranks[np.minimum(shared, len(ranks) - 1)] & ~low, ~np.uint64(0))
                position = last + keys.argmin(axis=1)
                middle = position - size  # strings from here back hold the bytes before the position
                for begin, end, pair in (
                    (start, np.minimum(last, middle), position - size),
                    (np.maximum(start, middle + 1), last, position),
                ):
                    some = begin <= end
                    begin, end, pair = begin[some], end[some], pair[some]
                    if len(begin):
                        yield (
                            ranks[pair], ranks[pair + size], np.full(len(pair), key.as_py()), _packed(begin + at, end - begin + 1, tag),
                            [piece[b : e + length] for b, e in zip(begin.tolist(), end.tolist())],
                        )

    names = ["first", "second", "key", "place", "around"]
    return documents.mapInArrow(lambda batches: _batches(rows(batches), names), "first long, second long, key long, place long, around binary")


def _last_ranks(stretches: DataFrame, length: int) -> DataFrame:
    """``(first, second, key, place)`` for each string of the full length: the ranks of 2k bytes at its start and its end."""
    size = length // 3

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            counts = places & 127
            if not len(counts):
                continue
            text = b"".join(batch.column("around").to_pylist())
            ranks = _ranks(text, size)
            double = _pair(ranks[:-size], ranks[size:])
            ends = np.cumsum(counts + length - 1)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.repeat(ends - counts - length + 1, counts) + nth
            yield double[at], double[at + length - 2 * size], np.repeat(batch.column("key").to_numpy(), counts), np.repeat((places & ~127) | 1, counts) + (nth << 7)

    names = ["first", "second", "key", "place"]
    return stretches.mapInArrow(lambda batches: _batches(rows(batches), names), ", ".join(f"{n} long" for n in names))


def _in_several(*rank: str) -> Column:
    """Whether documents with different keys hold the rank."""
    alike = Window.partitionBy(*rank)
    return F.min("key").over(alike) != F.max("key").over(alike)


def repeated_places(documents: DataFrame, length: int = 50) -> DataFrame:
    """``(key, place)``: starts of strings that a document with a smaller key holds too; texts are in the binary column ``text``."""
    with shuffles_removed(documents.sparkSession):
        dealt = _first_ranks(documents, length).repartition("rank")
        copies, alike = Window.partitionBy("rank", "whole"), Window.partitionBy("rank")
        ranked = dealt.withColumn("earliest", F.min("key").over(copies)).withColumn("differ", F.min("whole").over(alike) != F.max("whole").over(alike))
        ranked = ranked.withColumn("several", _in_several("rank")).withColumn("copied", F.col("key") > F.col("earliest"))
        found = stored(ranked.filter("copied or (differ and several)").select("key", "place", "copied"), "repeated-positions")

        pending = found.filter("not copied").groupBy("key").agg(F.collect_list("place").alias("places"))
        pairs = _second_ranks(documents.join(pending, "key"), length)
        longer = stored(pairs.withColumn("several", _in_several("first", "second")).filter("several").drop("several"), "repeated-pairs")

        whole = _last_ranks(longer.select("key", "place", "around"), length)
        held = whole.withColumn("earliest", F.min("key").over(Window.partitionBy("first", "second")))
        single = stored(held.filter("key > earliest").select("key", "place"), "repeated-strings")
    return found.filter("copied").select("key", "place").unionByName(single)


def _kept(text: bytes, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without the strings that start at the given places, and the number of gaps."""
    order = np.argsort(starts)
    begin, end = starts[order], np.maximum.accumulate((starts + counts + length - 1)[order])
    opens = np.concatenate([[True], begin[1:] > end[:-1]])
    cuts = zip(begin[opens].tolist(), end[np.append(opens[1:], True)].tolist())
    parts, at = [], 0
    for b, e in cuts:
        parts.append(text[at:b])
        at = e
    return b"".join([*parts, text[at:]]), int(opens.sum())


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``(key, doc_id, kept, n_bytes, n_removed, n_spans)`` per row: its text in UTF-8 without what earlier documents hold.

    A byte goes if a string of ``length`` bytes (24 to 140) around it also
    starts in a document with a smaller id. Strings are compared as the texts
    came in, so of a chain of copies only the first document keeps its text. A
    repeat within one document stays.

    Null texts count as empty. Documents without an id get a key from their text
    (see :func:`creaseline.llm.common.document_key`) and come after all others.
    Rows with the same id never remove anything from each other. An empty table
    gives an empty result; other columns are ignored.
    """
    if not 24 <= length <= 140:
        raise ValueError("length must be from 24 to 140 bytes")
    rows = documents.select(document_key().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    places = repeated_places(rows.select("key", "text"), length).groupBy("key").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in _texts([batch], "places"):
                own = _unpacked(places.values.to_numpy(), _tag(text)) if places.is_valid else ((), ())
                kept, spans = _kept(text, *own, length) if len(own[0]) else (text, 0)
                out.append((kept, len(text), len(text) - len(kept), spans))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), *columns], ["key", "doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(places, "key", "left").mapInArrow(run, "key long, doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents hold."""
    found = without_repeats(read_table(spark, root, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
