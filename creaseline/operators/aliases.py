"""Alias dictionary: canonical team and venue names, and merging tables aggregated under raw labels.

Lookups are one-step and exact on the trimmed, lower-cased label; an unknown
label passes through. The dictionary is a small table joined to the data, so
Spark broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.numbers import hundredths, r2_hundredths, r2_percent
from creaseline.functions.text import label_key, strip_ws


def alias_table(aliases: DataFrame, kind: str) -> DataFrame:
    """(label, canonical) of one kind; repeated dictionary rows collapse to one."""
    return (
        aliases.filter(F.col("kind") == kind)
        .select(F.col("label").alias("_alias_label"), F.col("canonical").alias("_alias_canonical"))
        .dropDuplicates(["_alias_label"])
    )


def canonical_column(df: DataFrame, column: str, aliases: DataFrame, kind: str, keep: str = "trimmed") -> DataFrame:
    """Replace ``column`` by its canonical name.

    ``keep`` decides what an unknown label becomes: ``"trimmed"`` (surrounding
    white space removed, case kept) or ``"raw"`` (unchanged).
    """
    table = alias_table(aliases, kind)
    joined = df.join(table, label_key(F.col(column)) == F.col("_alias_label"), "left")
    fallback = strip_ws(column) if keep == "trimmed" else F.col(column)
    return joined.withColumn(column, F.coalesce(F.col("_alias_canonical"), fallback)).drop(
        "_alias_label", "_alias_canonical"
    )


def canonical_names(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical team and venue names for every match row."""
    out = matches.select("match_number", "team1", "team2", "toss_winner", "winner", "venue")
    for c in ("team1", "team2", "toss_winner", "winner"):
        out = canonical_column(out, c, aliases, "team", keep="trimmed")
    out = canonical_column(out, "venue", aliases, "venue", keep="trimmed")
    return out.select("match_number", "team1", "team2", "toss_winner", "winner", "venue")


def team_alias_merge(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merge a team table aggregated under raw labels into canonical teams.

    Counts are summed (bad or null counts add 0) and the win percentage is
    recomputed from the sums; it is null for a team with no matches.
    """
    mapped = canonical_column(teams, "team", aliases, "team", keep="trimmed")
    played = F.coalesce(F.col("matches_played").try_cast("long"), F.lit(0).cast("long"))
    won = F.coalesce(F.col("wins").try_cast("long"), F.lit(0).cast("long"))
    return (
        mapped.groupBy("team")
        .agg(F.sum(played).alias("matches_played"), F.sum(won).alias("wins"))
        .withColumn("win_percentage", r2_percent("wins", "matches_played"))
    )


VENUE_MEASURES = ("avg_first_innings_score", "avg_second_innings_score", "chasing_win_percentage")


def venue_alias_merge(venues: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merge venue rows under raw labels into canonical venues.

    Each measure becomes the match-weighted mean of the already rounded values,
    computed in exact hundredths: a null value adds nothing but keeps its
    weight, and zero total weight gives null.
    """
    mapped = canonical_column(venues, "venue", aliases, "venue", keep="trimmed")
    weight = F.coalesce(F.col("matches").cast("long"), F.lit(0).cast("long"))
    sums = [F.sum(F.coalesce(hundredths(m) * weight, F.lit(0).cast("long"))).alias(f"_n_{m}") for m in VENUE_MEASURES]
    agg = mapped.groupBy("venue").agg(F.sum(weight).alias("matches"), *sums)
    return agg.select("venue", "matches", *[r2_hundredths(f"_n_{m}", "matches").alias(m) for m in VENUE_MEASURES])


def alias_catalog(aliases: DataFrame) -> DataFrame:
    """Every distinct (kind, canonical, label) of the dictionary."""
    return aliases.select("kind", "canonical", "label").distinct()
