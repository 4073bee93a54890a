"""Players who were registered more than once, though some details differ.

Each detail on which two records agree or differ speaks for or against their
being one person. How strongly is learned from the records themselves, without
labelled pairs: expectation maximisation splits all pairs into those of one
person and those of two. Only pairs that could be one person are looked at one
by one; the others enter as counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import is_blank, label_key
from creaseline.operators.misspelling import one_deleted

#: Detail of a record and the column it comes from.
DETAILS = {"name": "PlayerName", "birth": "DateOfBirth", "team": "TeamName", "role": "PlayerRole", "batting": "BattingStyle", "bowling": "BowlingStyle"}
UNKNOWN, DIFFERENT, NEAR, SAME = -1, 0, 1, 2
#: How often records of one person show each level, before anything is learned; counts as one pair.
EXPECTED = np.array([0.05, 0.05, 0.9])


def _details(records: DataFrame) -> DataFrame:
    texts = [F.when(~is_blank(c), label_key(c)).alias(d) for d, c in DETAILS.items() if d != "birth"]
    return records.select("record_id", F.col(DETAILS["birth"]).cast("date").alias("birth"), *texts)


def _level(detail: str) -> Column:
    """How well the pair's records agree on a detail."""
    a, b = F.col(f"a.{detail}"), F.col(f"b.{detail}")
    near = {"name": F.levenshtein(a, b) <= 1, "birth": F.abs(F.datediff(a, b)) == 1}.get(detail, F.lit(False))
    return F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, SAME).when(near, NEAR).otherwise(DIFFERENT)


def candidates(people: DataFrame) -> DataFrame:
    """``(record_a, record_b, levels)`` for all pairs with the same date of birth and names at most one edit apart, or the same name and dates one day apart.

    Names one edit apart become equal when at most one letter is deleted from each.
    """
    def day(shift: int) -> Column:
        return F.coalesce(F.date_add("birth", shift).cast("string"), F.lit("unknown"))

    forms = F.transform(F.array_distinct(F.concat(F.array("name"), one_deleted(F.col("name")))), lambda form: F.concat(F.lit("form "), day(0), F.lit(" "), form))
    days = F.array(*[F.concat(F.lit("name "), day(shift), F.lit(" "), F.col("name")) for shift in (0, 1)])
    keyed = people.filter("name is not null").select(F.struct("*").alias("person"), F.explode(F.array_distinct(F.concat(forms, days))).alias("key"))
    pairs = keyed.withColumnRenamed("person", "a").join(keyed.withColumnRenamed("person", "b"), "key").filter("a.record_id < b.record_id")
    levels = F.array(*[_level(d) for d in DETAILS])
    return pairs.select(F.col("a.record_id").alias("record_a"), F.col("b.record_id").alias("record_b"), levels.alias("levels")).distinct()


def pair_counts(people: DataFrame) -> np.ndarray:
    """How many of all pairs of records are different, near and the same in each detail, from counts of equal values."""
    found = []
    for detail in DETAILS:
        values = people.filter(F.col(detail).isNotNull()).groupBy(F.col(detail).alias("value")).agg(F.count("*").cast("double").alias("n"))
        total, squares = values.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0.0))).first()
        same, near = (squares - total) / 2, 0.0
        if detail == "birth":
            next_day = values.select(F.date_add("value", 1).alias("value"), F.col("n").alias("m"))
            near = values.join(next_day, "value").agg(F.sum(F.col("n") * F.col("m"))).first()[0]
        if detail == "name":  # counts a pair once for each form that both names have, so rather too many
            forms = values.select("n", F.explode(F.array_distinct(F.concat(F.array("value"), one_deleted(F.col("value"))))).alias("form"))
            shared = forms.groupBy("form").agg(((F.sum("n") ** 2 - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
            near = shared.agg(F.sum("pairs")).first()[0]
        near = near or 0.0
        found.append([max(total * (total - 1) / 2 - same - near, 0.0), near, same])
    return np.array(found)


def probabilities(levels: np.ndarray, count: np.ndarray, all_pairs: np.ndarray, total: float, rounds: int = 500) -> np.ndarray:
    """The chance that a pair is one person, for each combination of levels.

    ``count`` says how many candidates have the combination, ``all_pairs`` how
    many of all ``total`` pairs show each level of each detail.
    """
    shows = levels[:, :, None] == np.arange(3)  # combination, detail, level
    chance = np.zeros(len(levels))
    one_person = np.tile(EXPECTED, (levels.shape[1], 1))
    matches, seen = np.sqrt(2 * total) / 10, np.zeros(all_pairs.shape)  # to begin with, a tenth of the records are repeated
    for _ in range(rounds):
        others = np.maximum(all_pairs - seen, 0) + 1
        weight = np.log(one_person) - np.log(others / others.sum(axis=1, keepdims=True))
        odds = np.log(matches / max(total - matches, 1)) + (shows * weight).sum(axis=(1, 2))
        before, chance = chance, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(chance - before).max() < 1e-9:
            break
        matches = max(float(count @ chance), 1e-9)
        seen = np.einsum("c,cdl->dl", count * chance, shows)
        one_person = (seen + EXPECTED) / (seen.sum(axis=1, keepdims=True) + 1)
    return chance


def duplicate_registrations(records: DataFrame, least: float = 0.5) -> DataFrame:
    """``(record_a, record_b, probability)``: the pairs of records that are one person with a probability of ``least`` or more.

    ``records`` are roster rows with a unique text ``record_id``, which is no
    evidence. Case and surrounding white space don't matter, and a missing detail
    speaks neither for nor against. Records without a name match nothing; one
    without a date of birth is compared with others that lack it.
    """
    people = _details(records).checkpoint()
    pairs = candidates(people).checkpoint()
    seen = pairs.groupBy("levels").count().collect()  # at most a few hundred combinations
    if not seen:
        return pairs.select("record_a", "record_b", F.lit(0.0).alias("probability"))
    n = people.count()
    chance = probabilities(np.array([r["levels"] for r in seen]), np.array([r["count"] for r in seen], float), pair_counts(people), n * (n - 1) / 2)
    learned = records.sparkSession.createDataFrame([(r["levels"], float(p)) for r, p in zip(seen, chance)], "levels array<int>, probability double")
    return pairs.join(learned, "levels").filter(F.col("probability") >= least).select("record_a", "record_b", "probability")


def linkage_quality(found: DataFrame, known: DataFrame) -> DataFrame:
    """One row ``(known, found, recall, precision)`` for pairs that are ``known`` to be one person.

    ``precision`` is the share of known pairs among the found ones that hold a known pair's ``record_b``.
    """
    right = found.join(known, ["record_a", "record_b"], "left_semi").count()
    copies = known.select(F.col("record_b").alias("end"))
    ends = found.select("record_a", "record_b", F.explode(F.array("record_a", "record_b")).alias("end"))
    touching = ends.join(copies, "end", "left_semi").select("record_a", "record_b").distinct().count()
    total = known.count()
    return found.sparkSession.createDataFrame([(total, right, right / total if total else None, right / touching if touching else None)], "known long, found long, recall double, precision double")
