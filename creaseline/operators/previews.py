"""What was known before each match: both sides' season so far, their past meetings, chases at the ground.

Results are summed per day first, so that the running totals of a team, a pair
or a ground have one row for each day on which it played, whatever its share
of all matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.aliases import canonical_column
from creaseline.operators.deliveries import parse_date_lenient
from creaseline.operators.gold import innings_totals


def match_results(balls: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every dated match with canonical names, whether it was played, had a chase, and whether the chaser won."""
    innings = innings_totals(balls).select("ID", "n_first", "n_second", "chaser")
    dated = matches.select(
        F.col("match_number").alias("ID"), parse_date_lenient("match_date").alias("day"), "season", "team1", "team2", "winner", "venue"
    ).filter("day is not null")
    chased = (F.col("n_first") > 0) & (F.col("n_second") > 0) & F.col("venue").isNotNull()
    results = dated.join(innings, "ID", "left").select(
        *dated.columns, _one(F.col("n_first").isNotNull()).alias("played"), _one(chased).alias("chased"),
        _one(chased & (F.col("winner") == F.col("chaser"))).alias("chase_won"),
    )
    for column, kind in (("team1", "team"), ("team2", "team"), ("winner", "team"), ("venue", "venue")):
        results = canonical_column(results, column, aliases, kind)
    return results


def _one(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0).cast("long")


def totals_before(rows: DataFrame, keys: Sequence[str], counts: dict[str, Column]) -> DataFrame:
    """Per key and day on which it occurs, the sums of ``counts`` over the key's earlier days."""
    days = rows.groupBy(*keys, "day").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "day", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in counts])


def match_previews(results: DataFrame) -> DataFrame:
    """One briefing per row of :func:`match_results`, from matches of earlier days only; nothing earlier gives 0."""
    played = F.col("played")
    sides = results.withColumn("team", F.explode(F.array_distinct(F.array("team1", "team2"))))
    form = totals_before(sides, ["season", "team"], {"games": played, "won": played * _one(F.col("winner") == F.col("team"))})
    pair = results.withColumns({"low": F.least("team1", "team2"), "high": F.greatest("team1", "team2")})
    met = totals_before(pair, ["low", "high"], {
        "meetings": played, "low_won": played * _one(F.col("winner") == F.col("low")), "high_won": played * _one(F.col("winner") == F.col("high"))
    })
    ground = totals_before(results, ["venue"], {"venue_matches": F.col("chased"), "venue_chase_wins": F.col("chase_won")})

    briefed = pair
    for side in ("team1", "team2"):
        own = form.withColumnsRenamed({"team": side, "games": f"{side}_played", "won": f"{side}_won"})
        briefed = briefed.join(own, ["season", side, "day"], "left")
    briefed = briefed.join(met, ["low", "high", "day"], "left").join(ground, ["venue", "day"], "left")
    briefed = briefed.withColumn("team1_meeting_wins", F.when(F.col("team1") == F.col("low"), F.col("low_won")).otherwise(F.col("high_won")))
    counts = ("team1_played", "team1_won", "team2_played", "team2_won", "meetings", "team1_meeting_wins", "venue_matches", "venue_chase_wins")
    return briefed.select(F.col("ID").alias("match_number"), "team1", "team2", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
