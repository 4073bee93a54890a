"""Mixing sources into one training order whose composition changes over time.

Each source gets a target number of words and a schedule, its relative weight
over the course of training. The schedule's integral says how much of the
target is due by any moment; inverting it gives each document the moment at
which its words are due. Sorting by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.common import WORD, checkpointed, document_key, shuffle_partitions
from creaseline.operators.chase import running_totals
from creaseline.sources.tables import read_table

Schedule = Sequence[tuple[float, float]]

#: Relative weights of the sources in name order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: (progress, relative weight) points for the same sources: heavy ones fade, light ones grow.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.5), (0.8, 1.0), (1.0, 2.5)),
)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target, turn)`` per source from ``(source, source_size)``.

    The sources share ``share`` times all words by weight; a target stops at
    ``most`` times its source's size and the others take the excess by weight.
    That is one common level: each target is the smaller of its limit and its
    weight times the level. ``turn`` is the source's place in the repeating
    weights, null sources last. One task ranks the sources, one row for each.
    """
    everyone = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("turn", turn).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    filled = everyone.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everyone) - stopped) / sharing
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.max("level").over(everyone) * F.col("weight")).alias("target"), "turn"
    )


def _pieces(schedule: Schedule) -> Column:
    """The schedule's segments with the share of its integral reached at their start."""
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:]))
    done, pieces = 0.0, []
    for (start, low), (end, high) in zip(schedule, schedule[1:]):
        values = {"start": start, "done": done, "weight": low / area, "slope": (high - low) / (end - start) / area}
        pieces.append(F.struct(*[F.lit(float(v)).alias(k) for k, v in values.items()]))
        done += (end - start) * (low + high) / 2 / area
    return F.array(*pieces)


def due_at(part: Column, pieces: Column) -> Column:
    """The progress at which ``part`` (0 to 1) of a source's words is due: the inverse of the schedule's integral."""
    piece = F.element_at(F.filter(pieces, lambda p: p["done"] <= part), -1)
    left = part - piece["done"]
    root = F.sqrt(F.greatest(piece["weight"] ** 2 + 2 * piece["slope"] * left, F.lit(0.0)))
    return piece["start"] + F.when(left > 0, 2 * left / (piece["weight"] + root)).otherwise(0.0)


def curriculum(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, schedules: Sequence[Schedule] = SCHEDULES
) -> DataFrame:
    """What the mix takes of every document, and when.

    Returns one row per document: ``key, doc_id, source, size, source_size,
    target, taken`` and ``passes``, an array of ``(words, position)``, one per
    time the document is read; ``position`` is the progress through training,
    0 to 1. A source is read in a fixed shuffled order, again from its start
    when its words run out, until exactly its target is reached, so the last
    document read may be taken in part.

    Sizes are words between ASCII white space. Null texts have size 0, and
    documents of size 0 are never taken; null sources form one source; an
    empty table gives an empty result. A source may hold any share of the rows:
    its running word count is summed in pieces.
    """
    sized = documents.select(
        document_key().alias("key"), F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    sized = checkpointed(sized.withColumn("group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    order = [F.xxhash64("key", F.lit("shuffle")), F.col("key")]
    read = running_totals(sized, "group", order, {"end": F.sum("size")}, pieces=shuffle_partitions(sized))
    joined = read.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).withColumn("begin", F.col("end") - F.col("size"))
    pieces = F.element_at(F.array(*map(_pieces, schedules)), F.col("turn") % len(schedules) + 1)
    goal = F.round("target").cast("long")

    def one_pass(n: Column) -> Column:
        before = n * F.col("source_size") + F.col("begin")
        words = F.greatest(F.least(goal - before, F.col("size")), F.lit(0))
        return F.struct(words.alias("words"), due_at(F.coalesce(F.try_divide(before + words / 2, F.col("target")), F.lit(0.0)), pieces).alias("position"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), one_pass), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return joined.withColumn("passes", passes).select("key", "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "passes")


def training_order(documents: DataFrame, **settings: object) -> DataFrame:
    """The documents in the order to train on them, repeated as often as the mix reads them.

    Takes the settings of :func:`curriculum` and returns the input's columns.
    Documents stay whole: a last reading of less than half a document is left
    out, one of half or more is given in full. Repeated rows of one document
    are each read as often as the document.
    """
    mix = curriculum(documents, **settings).select("key", "size", F.explode("passes").alias("reading"))
    reads = mix.filter(2 * F.col("reading.words") >= F.col("size")).groupBy("key").agg(F.sort_array(F.collect_set("reading.position")).alias("positions"))
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    placed = rows.join(reads, "key").select("row", "key", F.explode("positions").alias("position"))
    return placed.repartitionByRange(shuffle_partitions(documents), "position", "key").sortWithinPartitions("position", "key").select("row.*")


def with_stored_order(documents: DataFrame, name: str = "position") -> DataFrame:
    """The documents with their number, from 0, in the order in which they were written.

    ``documents`` must be read from the files of one write, such as that of
    :func:`training_order`; their numbers are then the order to train in. An
    input column called ``name`` is replaced.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    sizes = documents.groupBy(file.alias("_file")).agg(F.count("*").alias("_rows"))
    # One row for each file; names end in equally long random parts, so longer ones have higher numbers.
    earlier = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != name.lower()]
    placed = documents.select(*kept, file.alias("_file"), row.alias("_row")).join(starts, "_file")
    return placed.withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document, in the order in which they are first read."""
    mix = curriculum(read_table(spark, root, "documents")).withColumn("position", F.get("passes.position", F.lit(0)))
    order = [F.col("position").asc_nulls_last(), F.col("key")]
    ordered = mix.repartitionByRange(shuffle_partitions(mix), *order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "size", "source_size", "target", "taken", "position")
