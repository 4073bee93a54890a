"""Finding benchmark items inside training documents, edited copies included.

Every copy that keeps enough of an item keeps some of its short word sequences,
however the edits are spread. Each document's sequences are looked up among those
of the items, and where it has as many of an item's as a copy must keep, a local
alignment of the words decides how much of the item it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import UNNAMED, checkpointed, document_key
from creaseline.sources.tables import read_table

TOKEN = re.compile(r"[^\W_]+")
#: Pairs of a document's and an item's sequence looked at together.
PAIRS = 500_000


def normal_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; punctuation and spacing don't count."""
    return TOKEN.findall((text or "").lower())


def align(item: list[str], passage: list[str]) -> float:
    """The best local alignment's score (match 1, other word -1, gap -1) over the item's length: at most 1."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(item))}
    there = np.fromiter(map(numbers.get, passage, repeat(-1)), np.int64, len(passage))
    ramp = np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(there == numbers[word], 1, -1))
        above = np.maximum.accumulate(row + ramp) - ramp  # gaps along the row
        best = max(best, int(above.max()))
    return best / len(item)


def similarity(item: list[str], passage: list[str]) -> float:
    """The share of the item's words that the passage keeps: 1 for an exact copy, 0.8 with every fifth word replaced."""
    if f" {' '.join(item)} " in f" {' '.join(passage)} ":
        return 1.0
    return (1 + align(item, passage)) / 2


class Seeds:
    """The word sequences of items whose copies all keep ``run`` words in a row, ready to be looked up in documents.

    A copy with a score of ``share`` of the item's length has at most ``spare``
    edits between the words it keeps, and they leave at least ``needed`` sequences
    whole, at shifts that differ by ``spare`` at most.
    """

    def __init__(self, items: list[list[str]], run: int, share: float) -> None:
        self.run = run
        self.vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for item in items for w in item))}
        self.length = np.array([len(item) for item in items])
        self.spare = np.floor((1 - share) * self.length + 1e-9).astype(np.int64)
        self.needed = np.maximum(self.length - run + 1 - max(run - 1, 1) * self.spare, 1)
        found = [self.sequences(self.numbers(item)) for item in items]
        owner = np.repeat(np.arange(len(items)), [len(f) for f in found])
        place = np.concatenate([np.arange(len(f)) for f in found])
        every = np.concatenate(found)
        order = np.argsort(every, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.keys, self.begin, self.count = np.unique(every[order], return_index=True, return_counts=True)

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))

    def sequences(self, numbers: np.ndarray) -> np.ndarray:
        """A 64-bit hash for each sequence of words; 0 where a word is in no item."""
        count = max(len(numbers) - self.run + 1, 0)
        mixed, known = np.zeros(count, np.uint64), np.ones(count, bool)
        for i in range(self.run):
            part = numbers[i : i + count]
            mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            known &= part > 0
        return np.where(known, mixed, 0).view(np.int64)

    def passages(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Where the document may hold an item: the item's number, the first word and the end."""
        found = self.sequences(self.numbers(words))
        places = np.flatnonzero(found)
        index = np.minimum(np.searchsorted(self.keys, found[places]), len(self.keys) - 1)
        hit = self.keys[index] == found[places]
        places, index = places[hit], index[hit]
        # A phrase that many items share, or that a document repeats, gives very many pairs, so they are taken
        # in parts. Parts overlap by the longest copy, so each copy lies in one of them whole.
        span = int((self.length + self.spare).max())
        pairs, begin = np.cumsum(self.count[index]), 0
        while begin < len(places):
            before = pairs[begin - 1] if begin else 0
            end = max(np.searchsorted(pairs, before + PAIRS, "right"), np.searchsorted(places, places[begin] + 2 * span))
            yield from self._passages(places[begin:end], index[begin:end], len(words))
            if end >= len(places):
                return
            begin = int(np.searchsorted(places, places[end] - span))

    def _passages(self, places: np.ndarray, index: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
        """The passages that some of a document's known sequences, of ``size`` words, give."""
        count = self.count[index]
        own = np.arange(count.sum()) + np.repeat(self.begin[index] - np.cumsum(count) + count, count)
        item, shift = self.owner[own], np.repeat(places, count) - self.place[own]
        order = np.lexsort((shift, item))
        item, shift = item[order], shift[order]
        last = np.arange(len(item)) + self.needed[item] - 1
        inside = np.minimum(last, len(item) - 1)
        enough = (last == inside) & (item[inside] == item) & (shift[inside] - shift <= self.spare[item])
        item, shift = item[enough], shift[enough]
        if not len(item):
            return
        starts = np.maximum(shift - self.spare[item], 0)
        ends = np.minimum(shift + self.length[item] + self.spare[item], size)
        cuts = np.flatnonzero((item[1:] != item[:-1]) | (starts[1:] > ends[:-1])) + 1
        firsts, lasts = np.append(0, cuts), np.append(cuts, len(item)) - 1
        yield from zip(item[firsts].tolist(), starts[firsts].tolist(), ends[lasts].tolist())


def kept_run(length: int, share: float) -> int:
    """How many words in a row every copy keeps that scores ``share`` of an item's ``length``."""
    return -(-length // (int((1 - share) * length + 1e-9) + 1))


def _leaks_of_block(documents: DataFrame, items: DataFrame, words: int, least: float) -> DataFrame:
    share = 2 * least - 1  # the alignment score that gives this similarity
    runs: dict[int, list[tuple[int, list[str]]]] = {}
    for row in items.select("item", "text").collect():
        if len(text := normal_words(row.text)) >= words:
            runs.setdefault(min(kept_run(len(text), share), words), []).append((row.item, text))
    blocks = [(Seeds([text for _, text in own], run, share), own) for run, own in runs.items()]

    def held(document: list[str]) -> Iterator[tuple[int, float, int]]:
        for seeds, own in blocks:
            for number, start, end in seeds.passages(document):
                item, text = own[number]
                passage = document[start:end]
                there = set(passage)
                if sum(w in there for w in text) >= max(words, share * len(text) - 1e-9) and (found := similarity(text, passage)) >= least:
                    yield item, found, start

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k.as_py(), *h) for k, t in zip(batch.column("key"), batch.column("text")) for h in held(normal_words(t.as_py()))]
            columns = list(zip(*rows)) or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "item", "similarity", "start"])

    return documents.select(document_key().alias("key"), "text").mapInArrow(find, "key long, item long, similarity double, start long")


def leaks(documents: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8, block_characters: int = 16_000_000) -> DataFrame:
    """``(key, item_id, similarity, start)`` for every document and benchmark item that it holds.

    ``least`` is the smallest :func:`similarity` that counts; every passage that
    reaches it is found, however many documents or items share its words.
    ``start`` is the first word of the passage that holds the item.

    The benchmark is taken in blocks of about ``block_characters``, which bounds
    what each task holds; every block reads all documents. Fewer than ``words``
    words can't be told from chance: shorter items match nothing, and neither do
    passages with fewer of an item's words. Null texts hold nothing, repeated
    items are reported once for each id, and empty tables give an empty result.
    Rows with the same key are one document.
    """
    items = checkpointed(
        benchmark.filter("text is not null").select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id())
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_characters + 1
    found = None
    for block in range(blocks):
        own = _leaks_of_block(documents, items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), words, least)
        found = own if found is None else found.unionByName(own)
    best = found.join(items.select("item", "item_id"), "item").groupBy("key", "item_id")
    return best.agg(F.max("similarity").alias("similarity"), F.max_by("start", "similarity").alias("start"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, **settings: object) -> DataFrame:
    """The documents that hold no benchmark item; takes the settings of :func:`leaks`."""
    held = leaks(documents, benchmark, **settings).select("key").distinct()
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(held, "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it they keep."""
    found = leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.when(F.col("key") < UNNAMED, F.col("key")).alias("doc_id"), "item_id", "similarity", "start")
