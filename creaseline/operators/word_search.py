"""Searching short documents by their words, with the BM25 score.

The part that a word adds to a document's score depends on the document alone,
so the index holds it ready. Most words of Gold documents are the same in all
documents of a source (its name and those of its measures). Documents that such
words score alike form a group. Unless a question has a word of its key, only
the first documents of a group can be among the best, so common words never
bring a question together with every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.text import clean_phrase
from creaseline.session import stored

#: How soon repeats of a word stop counting, and how much long documents lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _words(*parts: Column) -> Column:
    return F.filter(F.split(clean_phrase(F.concat_ws(" ", *parts)), " "), lambda w: w != "")


def store_word_index(documents: DataFrame, folder: str, most: int = 4) -> None:
    """Write the word index of documents ``(source, key, metadata)`` to the new folder ``folder``.

    A document's words are those of its source, its key and its measures' names.
    The index answers searches for up to ``most`` documents.
    """
    measures = F.array_join(F.map_keys("metadata"), " ")
    split = documents.select("source", "key", _words("source", "key", measures).alias("words"), _words("source", measures).alias("frame"))
    count, mean = split.agg(F.count("*"), F.avg(F.size("words"))).first()
    held = split.select("source", "key", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("source", "key", "length", "word").agg(F.count("*").alias("f"))
    holders = held.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(count) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    room = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
    common = split.select(F.explode("frame").alias("word")).distinct().withColumn("common", F.lit(True))
    parts = held.join(holders, "word").join(common, "word", "left").select(
        "source", "key", "word", (rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + room)).alias("part"), F.coalesce("common", F.lit(False)).alias("common")
    )
    alike = F.sort_array(F.collect_list(F.when(F.col("common"), F.struct("word", "part"))))
    grouped = parts.groupBy("source", "key").agg(alike.alias("parts")).withColumn("group", F.md5(F.to_json("parts")))
    parts.filter("not common").join(grouped.drop("parts"), ["source", "key"]).drop("common").write.parquet(f"{folder}/words")
    grouped.groupBy("group").agg(F.first("parts").alias("parts")).select("group", F.explode("parts").alias("p")).select("group", "p.*").write.parquet(f"{folder}/groups")
    place = F.row_number().over(Window.partitionBy("group").orderBy("source", "key"))
    grouped.select("group", "source", "key", place.alias("place")).filter(F.col("place") <= most).drop("place").write.parquet(f"{folder}/first")


def search_words(spark: SparkSession, folder: str, texts: DataFrame, most: int = 4) -> DataFrame:
    """``(id, rank, source, key, score)``: the ``most`` documents that score highest for each text ``(id, text)``.

    Only scores above 0 count, rounded to 6 decimals; equal ones go by source,
    then key. Texts with the same words are searched once, under the digest of
    these words: it stays short where a long text meets many documents. ``most``
    may not be more than the index was written for.
    """
    words, groups, first = (spark.read.parquet(f"{folder}/{name}") for name in ("words", "groups", "first"))
    split = texts.select("id", F.array_sort(F.array_distinct(_words("text"))).alias("words")).filter(F.size("words") > 0)
    asked = stored(split.withColumn("said", F.unhex(F.sha2(F.array_join("words", " "), 256))), "asked")
    said = asked.select("said", "words").dropDuplicates(["said"]).select("said", F.explode("words").alias("word"))
    shared = said.join(groups, "word").groupBy("said", "group").agg(F.sum("part").alias("shared"))
    own = said.join(words, "word").groupBy("said", "group", "source", "key").agg(F.sum("part").alias("own"))
    named = own.join(shared.hint("shuffle_hash"), ["said", "group"], "left").select("said", "source", "key", (F.col("own") + F.coalesce("shared", F.lit(0.0))).alias("score"))
    others = shared.join(first, "group").select("said", "source", "key", F.col("shared").alias("score"))
    scored = named.unionByName(others).withColumn("score", F.round("score", 6)).filter("score > 0")
    best = Window.partitionBy("said").orderBy(F.desc("score"), "source", "key")
    # A document with a word of its own may be among the first of its group too; its higher score counts.
    leading = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= 2 * most)
    once = leading.groupBy("said", "source", "key").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return asked.join(ranked, "said").select("id", "rank", "source", "key", "score")
