"""Batting and bowling records of registered players.

The feed names players by initials and surname, which several players may
share; the side they play for tells most of them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import bowler_wicket, legal_gold, runs_conceded
from creaseline.functions.numbers import r2
from creaseline.functions.text import label_key, strip_ws
from creaseline.operators.aliases import canonical_column
from creaseline.operators.deliveries import fact_deliveries


def scorecard_name(full_name: Column) -> Column:
    """The lookup key of a full name's scorecard form: 'Ana Bel Corwood' gives 'ab corwood'."""
    words = F.split(strip_ws(full_name), r"\s+")
    initials = F.transform(F.slice(words, 1, F.size(words) - 1), lambda word: F.substring(word, 1, 1))
    return label_key(F.concat(F.array_join(initials, ""), F.lit(" "), F.element_at(words, -1)))


def with_owner(records: DataFrame, name: str, side: str, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds the registered ``player`` whom each record belongs to, or the ``reason`` why there is none.

    ``name`` is the column with the scorecard name and ``side`` the one with the
    player's canonical team. The record belongs to the player of the name who is
    registered with the side, else to the only one of the name in any team.
    """
    player = F.struct("player_id", strip_ws("PlayerName").alias("player_name"))
    register = canonical_column(roster, "TeamName", aliases, "team").select(
        scorecard_name(F.col("PlayerName")).alias("_name"), F.col("TeamName").alias(side), player.alias("player")
    ).distinct()
    in_side = register.groupBy("_name", side).agg(F.count("*").alias("side_count"), F.min("player").alias("side_player"))
    anywhere = register.groupBy("_name").agg(F.count("*").alias("count"), F.min("player").alias("only_player"))
    found = records.withColumn("_name", label_key(name)).join(in_side, ["_name", side], "left").join(anywhere, "_name", "left")
    owner = F.when(F.col("side_count") == 1, F.col("side_player")).when(F.col("side_count").isNull() & (F.col("count") == 1), F.col("only_player"))
    reason = (
        F.when(owner.isNotNull(), None)
        .when(F.col("count").isNull(), "not registered")
        .when(F.col("side_count") > 1, "shared within the team")
        .otherwise("shared between other teams")
    )
    return found.select(*records.columns, owner.alias("player"), reason.alias("reason"))


def batting_by_player(balls: DataFrame, matches: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Runs and boundaries per match, scorecard name and side, with the registered player they belong to (see :func:`with_owner`)."""
    innings = fact_deliveries(balls, matches).groupBy("ID", "Batter", "BattingTeam").agg(
        F.sum("BatsmanRun").alias("runs"), F.count_if(F.col("BatsmanRun") == 4).alias("fours"), F.count_if(F.col("BatsmanRun") == 6).alias("sixes")
    )
    return with_owner(canonical_column(innings, "BattingTeam", aliases, "team"), "Batter", "BattingTeam", roster, aliases)


def bowling_by_player(balls: DataFrame, matches: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Balls, runs conceded and wickets per match, scorecard name and bowling side, with the registered player they belong to.

    The bowling side is the match's side that isn't batting; it is null where
    the batting side is unknown or isn't exactly one of the two.
    """
    spells = fact_deliveries(balls, matches).groupBy("ID", "Bowler", "BattingTeam").agg(
        F.count_if(legal_gold()).alias("legal_balls"), F.sum(runs_conceded()).alias("runs_conceded"), F.count_if(bowler_wicket()).alias("wickets")
    )
    sides = matches.select(F.col("match_number").alias("ID"), "team1", "team2")
    known = canonical_column(spells, "BattingTeam", aliases, "team").join(canonical_column(canonical_column(sides, "team1", aliases, "team"), "team2", aliases, "team"), "ID")
    first, second = F.col("team1") == F.col("BattingTeam"), F.col("team2") == F.col("BattingTeam")
    side = F.when(first & ~second, F.col("team2")).when(second & ~first, F.col("team1"))
    return with_owner(known.select("ID", "Bowler", side.alias("side"), "legal_balls", "runs_conceded", "wickets"), "Bowler", "side", roster, aliases)


def bowling_careers(spells: DataFrame) -> DataFrame:
    """Career totals per registered player from :func:`bowling_by_player`."""
    sums = [F.sum(c).alias(c) for c in ("legal_balls", "runs_conceded", "wickets")]
    per_match = spells.filter("player is not null").groupBy("player", "ID").agg(*sums)
    careers = per_match.groupBy("player").agg(F.count("*").alias("matches"), *sums)
    return careers.select("player.player_id", "player.player_name", "matches", "legal_balls", "runs_conceded", "wickets", r2(F.col("runs_conceded") * 6, "legal_balls").alias("economy"))


def unlinked_bowlers(spells: DataFrame) -> DataFrame:
    """Scorecard names whose wickets no registered player gets, per bowling side, with the reason."""
    return spells.filter("player is null").groupBy(F.col("Bowler").alias("bowler"), F.col("side").alias("team"), "reason").agg(F.sum("wickets").alias("wickets"))


def registered_careers(innings: DataFrame) -> DataFrame:
    """Career totals per registered player from :func:`batting_by_player`."""
    sums = [F.sum(c).alias(c) for c in ("runs", "fours", "sixes")]
    per_match = innings.filter("player is not null").groupBy("player", "ID").agg(*sums)
    careers = per_match.groupBy("player").agg(F.count("*").alias("matches_played"), *sums)
    return careers.select("player.player_id", "player.player_name", "matches_played", F.col("runs").alias("total_runs"), "fours", "sixes")


def unlinked_batters(innings: DataFrame) -> DataFrame:
    """Scorecard names whose runs no registered player gets, per side, with the reason."""
    return innings.filter("player is null").groupBy(F.col("Batter").alias("batter"), F.col("BattingTeam").alias("team"), "reason").agg(F.sum("runs").alias("runs"))
