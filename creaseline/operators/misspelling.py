"""The names that a text most likely means where it spells none correctly.

Two strings within two edits of each other become equal when at most two
letters are deleted from each. So each name is indexed under all such
shortened forms, and each phrase of a text is looked up under its own. Phrases
meet only names that are nearly alike; the exact distance then decides.

A phrase has hundreds of such forms, and most phrases are like no name at all.
Two edits leave one third of a name as it is, so only phrases that hold some
name's third where it belongs are shortened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.text import clean_phrase, is_blank
from creaseline.operators.linking import distinct_questions, mention_pairs

#: Names of up to so many characters may differ by one edit, longer ones by two.
SHORT = 5


def one_deleted(text: Column) -> Column:
    """The text without each of its characters in turn."""
    shortened = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, shortened).otherwise(F.array().cast("array<string>"))


def deletions(text: Column) -> Column:
    """The text and all that is left of it without one or two characters."""
    one = F.array_distinct(one_deleted(text))
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, one_deleted))))


def _third(length: Column) -> Column:
    return F.floor(length / 3).cast("int")


def name_parts(name: Column) -> Column:
    """The first, middle and last third of a name, marked as such."""
    size, third = F.length(name), _third(F.length(name))
    return F.array(
        F.concat(F.lit("first "), F.substring(name, F.lit(1), third)),
        F.concat(F.lit("middle "), F.substring(name, third + 1, size - third * 2)),
        F.concat(F.lit("last "), F.substring(name, size - third + 1, third)),
    )


def possible_parts(phrase: Column) -> Column:
    """What the phrase holds where names at most two edits away have their parts.

    At least one of such a name's :func:`name_parts` is among them. Either its first
    or its last part is unchanged, or both have one edit each: then the middle part
    is unchanged and at most one place further from, or nearer to, each end.
    """
    size, found = F.length(phrase), []
    for longer in range(-2, 3):  # by how much the phrase is longer than the name
        name = F.greatest(size - longer, F.lit(0))
        third = _third(name)
        found += [F.concat(F.lit("first "), F.substring(phrase, F.lit(1), third)), F.concat(F.lit("last "), F.substring(phrase, size - third + 1, third))]
        for moved in range(max(-1, longer - 1), min(1, longer + 1) + 1):
            found.append(F.concat(F.lit("middle "), F.substring(phrase, F.greatest(third + 1 + moved, F.lit(1)), name - third * 2)))
    return F.array_distinct(F.array(*found))


def phrases(texts: DataFrame, words: int, shortest: int, longest: int) -> DataFrame:
    """``(id, phrase)``: distinct runs of at most ``words`` neighbouring words, of ``shortest`` to ``longest`` characters.

    ``texts`` has the columns ``id`` and ``clean``, words separated by one space.
    """
    split = texts.filter("clean != ''").select("id", F.split("clean", " ").alias("w"))
    size = F.size("w")
    runs = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(words), size - i + 1)), lambda n: F.array_join(F.slice("w", i, n), " ")),
    )
    return split.select("id", F.explode(F.flatten(runs)).alias("phrase")).filter(F.length("phrase").between(shortest, longest)).distinct()


def near_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(id, kind, name, distance)`` for every name at most two edits (one for short names) from a phrase of the text.

    ``texts``: (id, text); ``names``: (kind, name). Both are cleaned as for
    mentions. ``distance`` is the smallest over the text's phrases; 0 means that
    the text mentions the name.
    """
    known = names.select("kind", "name", clean_phrase("name").alias("clean")).filter("clean != ''")
    spelt = known.select("clean").distinct()
    words, shortest, longest = spelt.agg(F.max(F.size(F.split("clean", " "))), F.min(F.length("clean")), F.max(F.length("clean"))).first()
    if words is None:
        return texts.select("id", F.lit("").alias("kind"), F.lit("").alias("name"), F.lit(0).alias("distance")).limit(0)
    # Each edit can split or join words once.
    said = phrases(texts.filter(~is_blank("text")).select("id", clean_phrase("text").alias("clean")), words + 2, max(shortest - 2, 1), longest + 2)
    index = spelt.select("clean", F.explode(deletions(F.col("clean"))).alias("form"))
    parts = spelt.select(F.explode(name_parts(F.col("clean"))).alias("part")).distinct()
    placed = said.select("phrase").distinct().select("phrase", F.explode(possible_parts(F.col("phrase"))).alias("part"))
    likely = placed.join(parts.hint("shuffle_hash"), "part", "left_semi").select("phrase").distinct()
    forms = likely.select("phrase", F.explode(deletions(F.col("phrase"))).alias("form"))
    distance = F.levenshtein("phrase", "clean", 2)
    near = (
        forms.join(index.hint("shuffle_hash"), "form").select("phrase", "clean").distinct().withColumn("distance", distance)
        .filter((F.col("distance") >= 0) & (F.col("distance") <= F.when(F.length("clean") > SHORT, 2).otherwise(1)))
    )
    return said.join(near.hint("shuffle_hash"), "phrase").groupBy("id", "clean").agg(F.min("distance").alias("distance")).join(known, "clean").select("id", "kind", "name", "distance")


def misspelt_names(questions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(question_id, kind, name, distance)``: per question and kind that it names nobody of, the nearest names; ties all stay."""
    texts = distinct_questions(questions).select(F.col("question_id").alias("id"), "text")
    named = mention_pairs(texts, dictionary).select("id", "kind").distinct()
    near = near_names(texts, dictionary).join(named, ["id", "kind"], "left_anti").dropna(subset=["id", "kind"])
    least = F.min("distance").over(Window.partitionBy("id", "kind"))
    return near.withColumn("least", least).filter("distance = least").select(F.col("id").alias("question_id"), "kind", "name", "distance")
