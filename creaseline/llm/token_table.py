"""Token ids stored in ORC, in document order.

ORC packs runs of integers within stripes that separate tasks can read. Each
stripe keeps the range of document ids for every few thousand rows and a Bloom
filter on them, so looking up documents reads few stripes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creaseline.llm.common import checkpointed, shuffle_partitions
from creaseline.operators.chase import running_totals
from creaseline.session import fresh_folder
from creaseline.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Letters that stay single letters when normalised and lower-cased.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ž"
#: A word that the tokenizer cuts in two at most: letters, then ASCII marks other than those of contractions and special tokens.
_PLAIN = f"^(?P<letters>[{_LETTERS}]*)(?P<marks>[!-&(-/:;=-@\\[-`{{-~]*)$"
WORD_END = "</w>"


class WordEncoder:
    """Encodes texts by their distinct words, remembering the ids of word parts already seen.

    Fits tokenizers that lower-case, drop white space, split letters, digits
    and other characters before merging and mark the last token of each piece,
    so that a text's ids are those of its words one after another. At most
    about ``room`` parts are remembered.
    """

    def __init__(self, definition: str, room: int = 300_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._room = room
        self._known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        """Encodes parts that the tokenizer doesn't cut further: together, then cut at the word ends."""
        for first in range(0, len(parts), 1000):
            some = parts[first : first + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<i4")
            stops, raw = ((np.flatnonzero(self._ends[ids]) + 1) * 4).tolist(), ids.tobytes()
            self._known.update((part, raw[a:b]) for part, a, b in zip(some, [0, *stops], stops))

    def _part_ids(self, parts: list[str], odd: set[str]) -> list[bytes]:
        if len(self._known) > self._room:
            self._known.clear()
        self._known[""] = b""
        new = [p for p in parts if p not in self._known]
        self._learn([p for p in new if p not in odd])
        rest = [p for p in new if p in odd]
        for part, found in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._known[part] = np.array(found.ids, "<i4").tobytes()
        return [self._known[p] for p in parts]

    def encode(self, texts: pa.Array, end_id: int, step: int = 500) -> Iterator[pa.ListArray]:
        """The ids of each text and ``end_id``, for ``step`` texts at a time; nulls are empty texts."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, stops = split.flatten().dictionary_encode(), np.cumsum([0, *pc.list_value_length(split).to_pylist()])
        distinct = words.dictionary
        cut = pc.extract_regex(distinct, _PLAIN)
        letters, marks = (pc.struct_field(cut, name) for name in ("letters", "marks"))
        parts = pa.concat_arrays([pc.coalesce(pc.ascii_lower(letters), distinct), pc.fill_null(marks, "")]).dictionary_encode()
        ids = self._part_ids(parts.dictionary.to_pylist(), set(distinct.filter(cut.is_null()).to_pylist()))
        every = np.frombuffer(b"".join([*ids, np.array([end_id], "<i4").tobytes()]), "<i4")
        lengths = np.array([*(len(i) // 4 for i in ids), 1])
        starts = np.cumsum(lengths) - lengths
        both = parts.indices.to_numpy().reshape(2, -1).T  # each distinct word's letters and marks
        order = words.indices.to_numpy()
        for first in range(0, len(texts), step):
            cuts = stops[first : first + step + 1]
            pieces = both[order[cuts[0] : cuts[-1]]].ravel()
            ends = 2 * (cuts[1:] - cuts[0])
            pieces = np.insert(pieces, ends, len(ids))  # the end of each text
            size = lengths[pieces]
            total = np.cumsum(size)
            found = every[np.repeat(starts[pieces] - total + size, size) + np.arange(total[-1])]
            yield pa.ListArray.from_arrays(pa.array(np.append(0, total[ends + np.arange(len(ends))]), pa.int32()), pa.array(found))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def write_token_table(documents: DataFrame, path: str, definition: str, end_id: int, files: int | None = None) -> None:
    """Writes ``(doc_id, ids)`` to ORC files at ``path``, in ascending document order across and within files.

    ``definition`` is the tokenizer's JSON text; ``end_id`` is added after each
    document. Null texts are empty; null ids come first; repeated rows are all
    written; other columns are ignored. Texts move once, before encoding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids in word_encoder(definition).encode(batch.column("text"), end_id):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(ids)), ids], ["doc_id", "ids"])
                first += len(ids)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(files or shuffle_partitions(documents), "doc_id").sortWithinPartitions("doc_id")
    options = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20), "compression": "zstd"}
    ordered.mapInArrow(run, "doc_id long, ids array<int>").write.options(**options).orc(path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``(doc_id, ids)`` of a few documents; the files' ranges and Bloom filters rule out most stripes."""
    return spark.read.orc(path).filter(F.col("doc_id").isin(doc_ids))


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per stored document, in one pass over the stripes.

    ``start`` counts the ids of all documents before it; the checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"]
            )

    read = checkpointed(spark.read.orc(path).mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long")).withColumn("all", F.lit(0))
    summed = running_totals(read, "all", [F.col("doc_id"), F.col("ids_crc32")], {"end": F.sum("n_tokens")}, pieces=shuffle_partitions(read))
    return summed.select("doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encodes every document into an ORC token table and reads its spans back.

    ``tokenizer`` is a tokenizer file, by default the word-level one in the
    folder named by TOKENIZER_DIR; only the calling process reads it.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    path = fresh_folder(spark, "tokens")
    write_token_table(read_table(spark, root, "documents"), path, definition, end_id)
    return token_spans(spark, path)
