"""Finding and collapsing stretches of text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period``
words before it. The operator looks at a grid of word pairs for each period:
any run of that period has a pair of equal words on the grid, and the words
that the pair's two suffixes and prefixes share give the run's ends.

Shared words are counted without comparing them one by one. Only suffixes at a
difference cover (three of every seven positions) are sorted. For any two
positions, fewer than seven words further on both are in the cover; from there
the smallest value between their ranks in the array of common prefixes is the
answer, and a sparse table gives it at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.common import document_key

#: Differences of these residues give every residue modulo STEP.
COVER, STEP = (0, 1, 3), 7
#: Words looked at together; a longer text is looked at alone.
GROUP_WORDS = 200_000

_AHEAD = np.array([[next(d for d in range(STEP) if (a + d) % STEP in COVER and (b + d) % STEP in COVER) for b in range(STEP)] for a in range(STEP)])


def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the pairs in sorted order; equal pairs have equal ranks."""
    return np.unique((first.astype(np.int64) << 32) | second, return_inverse=True)[1] + 1


class CommonPrefixes:
    """How many words the suffixes from any two positions have in common."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are numbers from 1 on."""
        self.words = np.concatenate([words, np.zeros(STEP, words.dtype)])
        places = np.arange(len(words) + 1)
        sampled = places[np.isin(places % STEP, COVER)]
        self.index = np.full(len(words) + 1, -1)
        self.index[sampled] = np.arange(len(sampled))
        rank = self.words[sampled]
        for offset in range(1, STEP):
            rank = _ranked(rank, self.words[np.minimum(sampled + offset, len(words))])
        levels = [rank]
        while rank.max() < len(rank):  # suffixes differ at the latest where the shorter one ends
            hop = len(COVER) << (len(levels) - 1)  # the sampled position STEP * 2**level words ahead
            rank = _ranked(rank, np.concatenate([rank[hop:], np.zeros(min(hop, len(rank)), rank.dtype)]))
            levels.append(rank)
        self.rank = rank - 1
        order = np.argsort(rank)
        self.table = [self._neighbours(sampled, order, levels)]
        while (span := 1 << len(self.table)) <= len(self.table[0]):
            last = self.table[-1]
            self.table.append(np.minimum(last[: -span // 2], last[span // 2 :]))

    def _neighbours(self, sampled: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sampled suffix shares with the next one in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.maximum(a, b) < len(order)
            same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
            shared += same * (STEP << level)
            a += same * (len(COVER) << level)
            b += same * (len(COVER) << level)
        left, right = sampled[order[:-1]] + shared, sampled[order[1:]] + shared
        return shared + self._compared(left, right, np.full(len(left), STEP))

    def _compared(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from two positions on, word by word, up to ``most``."""
        last = len(self.words) - 1
        shared, same = np.zeros(len(left), np.int64), np.ones(len(left), bool)
        for offset in range(STEP):
            one, other = self.words[np.minimum(left + offset, last)], self.words[np.minimum(right + offset, last)]
            same &= (offset < most) & (one == other) & (one > 0)
            shared += same
        return shared

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words from the positions ``left`` and ``right`` (never equal) on."""
        ahead = _AHEAD[left % STEP, right % STEP]
        shared = self._compared(left, right, ahead)
        on = np.flatnonzero((shared == ahead) & (np.maximum(left, right) + ahead < len(self.index)))
        one, other = self.rank[self.index[left[on] + ahead[on]]], self.rank[self.index[right[on] + ahead[on]]]
        low, width = np.minimum(one, other), np.abs(one - other)
        level = np.frexp(width)[1] - 1
        for step in np.unique(level):
            at = level == step
            row = self.table[step]
            shared[on[at]] += np.minimum(row[low[at]], row[low[at] + width[at] - (1 << step)])
        return shared


def _suspects(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position, period)`` of grid pairs with three equal neighbours; every run has one. Longer texts come first."""
    places, periods = [], []
    for period in range(1, int(sizes.max(initial=0)) // times + 1):
        size = ends[np.searchsorted(-sizes, -times * period, "right") - 1]  # shorter texts can't hold the period often enough
        step = max(shortest - period, (times - 1) * period)
        found = np.flatnonzero(words[: size - period : step] == words[period:size:step]) * step
        if len(found):
            near = found[:, None] + np.arange(-2, 3)
            valid = (near >= 0) & (near + period < size)
            near = np.where(valid, near, 0)
            a, b, _, c, d = (valid & (words[near] == words[near + period])).T
            found = found[(a & b) | (b & c) | (c & d)]
            places.append(found)
            periods.append(np.full(len(found), period))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def find_runs(words: np.ndarray, sizes: np.ndarray, times: int, shortest: int) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs, by text, start and period.

    ``words`` holds the numbered words of texts of the given sizes, longest text
    first. A run repeats its smallest period at least ``times`` times (4 or more),
    has at least ``shortest`` words and can't be extended.
    """
    ends = np.cumsum(sizes)
    place, period = _suspects(words, ends, sizes, times, shortest)
    text = np.searchsorted(ends, place, "right")
    inside = place + period < ends[text]
    place, period, text = place[inside], period[inside], text[inside]
    if not len(place):
        return np.zeros((0, 4), np.int64)
    # Only texts with suspects are sorted.
    used = np.unique(text)
    moved = np.cumsum(sizes[used]) - ends[used]
    chosen = np.repeat(np.isin(np.arange(len(sizes)), used), sizes)
    part = words[chosen] + 1
    at = place + moved[np.searchsorted(used, text)]
    after = np.minimum(CommonPrefixes(part).of(at, at + period), ends[text] - place - period)
    size = len(part)
    before = np.minimum(CommonPrefixes(part[::-1].copy()).of(size - at, size - at - period), place - (ends[text] - sizes[text]))
    start, length = place - before, before + period + after
    long_enough = length >= np.maximum(shortest, times * period)
    rows = np.stack([text, start - (ends - sizes)[text], length, period], axis=1)[long_enough]
    # A run shows up again at multiples of its period, with the same ends.
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[first]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapsed(texts: list[list[bytes]], times: int, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the repeats in them."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    words = [word for i in order for word in texts[i]]
    sizes = np.array([len(texts[i]) for i in order])
    numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(numbers, sizes, times, shortest)
    begin = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    left, at = [b""] * len(texts), 0
    for i in order:
        end = at + len(texts[i])
        own = kept[at:end]
        left[i] = b" ".join(texts[i] if own.all() else compress(texts[i], own.tolist()))
        at = end
    runs[:, 0] = np.array(order, np.int64)[runs[:, 0]]
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(left, pa.binary()).cast(pa.string())


def collapse_runs(documents: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """``(key, doc_id, runs, collapsed)`` per row.

    ``runs`` lists each run's ``start`` (word number from 0), ``length`` in words
    and smallest ``period``, by start and period. ``collapsed`` is the text's
    words, joined by single spaces, without those that only repeat an earlier
    period of a run. A run has at least ``times`` periods (4 or more) and
    ``shortest`` words, and neither neighbouring word continues it. Words end at ASCII white space.

    Null and empty texts have no runs and an empty ``collapsed``. Each row is
    looked at alone, so repeated rows give repeated results; an empty table
    gives an empty result; other columns are ignored.
    """
    if times < 4:
        raise ValueError("times must be at least 4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, first, count = [], 0, 0
            for i in range(batch.num_rows):
                held.append((batch.column("text")[i].as_py() or b"").split())
                count += len(held[-1])
                if count >= GROUP_WORDS or i == batch.num_rows - 1:
                    ids = [batch.column(c).slice(first, len(held)) for c in ("key", "doc_id")]
                    yield pa.RecordBatch.from_arrays([*ids, *_collapsed(held, times, shortest)], ["key", "doc_id", "runs", "collapsed"])
                    held, first, count = [], i + 1, 0

    rows = documents.select(document_key().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "key long, doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive run and digests of all runs and of the collapsed text."""
    # Exact order by length / period: cross-multiplied, since quotients may round to the same number.
    best = (
        "reduce(runs, CAST(null AS struct<start: bigint, length: bigint, period: bigint>), (best, r) -> "
        "CASE WHEN best IS NULL OR r.length * best.period > best.length * r.period THEN r ELSE best END)"
    )
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    found = collapse_runs(documents, times=4, shortest=6)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.expr(best).alias("r"), F.expr(listed).alias("listed"), "collapsed").select(
        "doc_id", "n_runs", "r.start", "r.length", "r.period", F.expr("1000 * r.length div r.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
