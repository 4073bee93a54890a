"""Chat training samples from every participant's point of view.

A conversation gives one view for each speaker: that speaker is the assistant,
whose words are trained on, and all others are users with their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import shuffle_partitions
from creaseline.operators.chase import running_totals
from creaseline.sources.tables import read_table

OPEN, CLOSE = "<|turn|>", "<|end|>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def render(turns: Sequence[dict], speaker: str, narrators: Sequence[str]) -> tuple[str, list[dict]]:
    """The dialogue as the speaker sees it, and the character spans to train on.

    A turn is a header line, its text and a closing mark. The speaker's texts
    are trained on together with their closing marks. Marks inside a text are
    broken up so that they can't pass for real ones.
    """
    parts, spans, length = [], [], 0
    for turn in turns:
        name, text = turn["speaker"], (turn["text"] or "").replace("<|", "< |")
        own = name == speaker
        role = "assistant" if own else name if name in narrators else f"user name={(name or 'unknown').replace('<|', '< |')}"
        head, body = f"{OPEN}{role}\n", f"{text}{CLOSE}"
        if own:
            spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
        parts += [head, body, "\n"]
        length += len(head) + len(body) + 1
    return "".join(parts), spans


def speaker_views(turns: DataFrame, narrators: Sequence[str] = ("system",), room: int | None = None) -> DataFrame:
    """``(conversation, part, speaker, text, trained)`` per conversation, part and participant.

    ``turns`` has ``conv_id, turn, role, text``; a distinct role is a
    participant, apart from ``narrators``, who keep their role in every view.
    ``trained`` lists the spans of ``text`` the speaker said, empty where they
    are silent. Conversations stay whole, as part 0, unless ``room`` is given:
    then long ones are cut between turns into parts of about so many characters,
    numbered from 0; a longer single turn stays whole. Each part starts with what
    narrators say before anybody else speaks, such as a system turn.

    Turns are ordered by number, nulls last, ties by role and text. Turns
    without a role are an unnamed user's, who gets no view; null texts are
    empty; turns without a conversation id form one conversation. Repeated
    turns are kept.
    """
    rows = turns.select(
        F.col("conv_id").alias("conversation"), F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("group"), F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.col("role").alias("speaker"), "text", (F.coalesce(F.length("text"), F.lit(0)) + 40).alias("size"),
    )
    order = [F.col("turn"), F.coalesce("speaker", F.lit("")), F.xxhash64("text")]
    placed = running_totals(rows, "group", order, {"end": F.sum("size")}, pieces=shuffle_partitions(rows))
    placed = placed.withColumn("part", (F.floor((F.col("end") - F.col("size")) / room) if room else F.lit(0)).cast("long"))
    said = F.struct(F.col("_seq").alias("place"), "speaker", "text")
    parts = placed.groupBy("group", "part").agg(F.first("conversation").alias("conversation"), F.sort_array(F.collect_list(said)).alias("turns"))
    named = F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators)
    if room:
        spoken = placed.groupBy("group").agg(F.min(F.when(F.coalesce(named, F.lit(True)), F.col("_seq"))).alias("first"))
        rules = placed.join(spoken, "group").filter("_seq < first").groupBy("group").agg(F.max("part").alias("last"), F.sort_array(F.collect_list(said)).alias("opening"))
        opened = F.when(F.col("part") > F.col("last"), F.concat("opening", "turns")).otherwise(F.col("turns"))
        parts = parts.join(rules, "group", "left").withColumn("turns", F.coalesce(opened, "turns"))
    speakers = rows.filter(named).select("group", "speaker").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [render(t, s, narrators) for t, s in zip(batch.column("turns").to_pylist(), batch.column("speaker").to_pylist())]
            columns = [batch.column(c) for c in ("conversation", "part", "speaker")]
            columns += [pa.array([t for t, _ in seen], pa.string()), pa.array([s for _, s in seen], pa.list_(_SPAN))]
            yield pa.RecordBatch.from_arrays(columns, ["conversation", "part", "speaker", "text", "trained"])

    views = parts.join(speakers, "group").select("conversation", "part", "speaker", "turns")
    return views.mapInArrow(run, "conversation long, part long, speaker string, text string, trained array<struct<start: int, end: int>>")


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as each of its participants would continue it."""
    return speaker_views(read_table(spark, root, "conversations"))
