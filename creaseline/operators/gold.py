"""Gold aggregates over the distinct delivery fact.

Each aggregate follows one plan shape: deduplicate the feed (one shuffle by
match), partially aggregate to ``(ID, key)`` grain, keep only ids
with a match row, then finish the aggregate by key. The full-width rows cross
the network once; everything after works on partial sums. Hot keys (a team
batting a tenth of all balls, one prolific batter) are absorbed by Spark's
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import bowler_wicket, legal_gold, matchup_dismissal, phase_of
from creaseline.functions.numbers import r2, r2_or_zero, r2_percent
from creaseline.operators.aliases import canonical_column
from creaseline.operators.deliveries import distinct_balls, matches_with_deliveries, of_known_matches

PHASES = ("Powerplay", "Middle", "Death")


def _rows(balls: DataFrame, prepared: bool) -> DataFrame:
    """The distinct feed rows; a prepared fact (already distinct, known matches only) is used as it is."""
    return balls if prepared else distinct_balls(balls)


def _known(df: DataFrame, matches: DataFrame, prepared: bool) -> DataFrame:
    return df if prepared else of_known_matches(df, matches)


def batting_totals(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """Career batting per batter: runs, matches batted in, runs per match, fours, sixes."""
    per_match = (
        _rows(balls, prepared)
        .groupBy("ID", "Batter")
        .agg(
            F.sum("BatsmanRun").alias("runs"),
            F.count_if(F.col("BatsmanRun") == 4).alias("fours"),
            F.count_if(F.col("BatsmanRun") == 6).alias("sixes"),
        )
    )
    return (
        _known(per_match, matches, prepared)
        .groupBy(F.col("Batter").alias("batter"))
        .agg(
            F.sum("runs").alias("total_runs"),
            F.count("*").alias("matches_played"),
            F.sum("fours").alias("fours"),
            F.sum("sixes").alias("sixes"),
        )
        .withColumn("avg_runs_per_match", r2("total_runs", "matches_played"))
    )


def top_batsmen(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    return batting_totals(balls, matches, prepared).select(
        "batter", "total_runs", "matches_played", "avg_runs_per_match", "fours", "sixes"
    )


def player_form(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """The batting totals in the column order the question layer reads."""
    return batting_totals(balls, matches, prepared).select(
        "batter", "matches_played", "total_runs", "avg_runs_per_match", "fours", "sixes"
    )


def top_bowlers(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """Bowler-credited wickets per bowler; bowlers without one have no row."""
    wickets = _rows(balls.filter(bowler_wicket()), prepared)
    per_match = wickets.groupBy("ID", "Bowler").agg(F.count("*").alias("w"))
    return (
        _known(per_match, matches, prepared)
        .groupBy(F.col("Bowler").alias("bowler"))
        .agg(F.sum("w").alias("wickets"))
    )


def player_matchups(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """Head-to-head record of every batter against every bowler they faced."""
    per_match = (
        _rows(balls, prepared)
        .groupBy("ID", "Batter", "Bowler")
        .agg(
            F.count_if(legal_gold()).alias("legal"),
            F.sum("BatsmanRun").alias("runs"),
            F.count_if(matchup_dismissal()).alias("outs"),
            F.sum(F.when(F.col("BatsmanRun").isin(4, 6), F.col("BatsmanRun")).otherwise(0)).alias("boundary"),
        )
    )
    return (
        _known(per_match, matches, prepared)
        .groupBy(F.col("Batter").alias("batter"), F.col("Bowler").alias("bowler"))
        .agg(
            F.count("*").alias("matches"),
            F.sum("legal").alias("balls_faced"),
            F.sum("runs").alias("runs"),
            F.sum("outs").alias("dismissals"),
            F.sum("boundary").alias("boundary_runs"),
        )
        .select(
            "batter", "bowler", "matches", "balls_faced", "runs",
            r2_or_zero(F.col("runs") * 100, "balls_faced").alias("strike_rate"),
            "dismissals", "boundary_runs",
        )
    )


def team_appearances(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Two rows per match with deliveries: (match_number, team, winner) for each side."""
    played = matches_with_deliveries(matches, balls)
    return played.select(
        "match_number",
        F.explode(F.array(F.col("team1"), F.col("team2"))).alias("team"),
        "winner",
    )


def team_performance(balls: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Matches, wins and win percentage per canonical team (team and winner both canonicalised)."""
    apps = team_appearances(matches, balls)
    apps = canonical_column(apps, "team", aliases, "team", keep="raw")
    apps = canonical_column(apps, "winner", aliases, "team", keep="raw")
    return (
        apps.groupBy("team")
        .agg(F.count("*").alias("matches_played"), F.count_if(F.col("winner") == F.col("team")).alias("wins"))
        .withColumn("win_percentage", r2_percent("wins", "matches_played"))
    )


def team_performance_raw(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Per raw team label: appearances and wins, before alias merging."""
    return (
        team_appearances(matches, balls)
        .groupBy("team")
        .agg(F.count("*").alias("matches_played"), F.count_if(F.col("winner") == F.col("team")).alias("wins"))
        .withColumn("win_percentage", r2_percent("wins", "matches_played"))
    )


def toss_analysis(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Per toss decision: matches and how often the toss winner won (raw labels)."""
    return (
        matches_with_deliveries(matches, balls)
        .filter(F.col("toss_decision").isNotNull())
        .groupBy("toss_decision")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_wins"),
        )
        .withColumn("win_percentage", r2_percent("toss_winner_wins", "matches"))
    )


def innings_totals(balls: DataFrame, prepared: bool = False) -> DataFrame:
    """Per match id: runs of each innings, whether each innings exists, and the chasing side label."""
    return (
        _rows(balls, prepared)
        .groupBy("ID")
        .agg(
            F.sum(F.when(F.col("Innings") == 1, F.col("TotalRun")).otherwise(0)).alias("first"),
            F.sum(F.when(F.col("Innings") == 2, F.col("TotalRun")).otherwise(0)).alias("second"),
            F.count_if(F.col("Innings") == 1).alias("n_first"),
            F.count_if(F.col("Innings") == 2).alias("n_second"),
            F.max(F.when(F.col("Innings") == 2, F.col("BattingTeam"))).alias("chaser"),
        )
    )


def venue_strategy(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """Per raw venue label: matches, mean innings scores and the chasing side's win rate."""
    per_match = innings_totals(balls, prepared).filter((F.col("n_first") > 0) & (F.col("n_second") > 0))
    m = matches.filter(F.col("venue").isNotNull()).select(F.col("match_number").alias("ID"), "venue", "winner")
    return (
        per_match.join(m.hint("shuffle_hash"), "ID", "inner")
        .groupBy("venue")
        .agg(
            F.count("*").alias("matches"),
            F.sum("first").alias("sum_first"),
            F.sum("second").alias("sum_second"),
            F.count_if(F.col("winner") == F.col("chaser")).alias("chase_wins"),
        )
        .select(
            "venue", "matches",
            r2("sum_first", "matches").alias("avg_first_innings_score"),
            r2("sum_second", "matches").alias("avg_second_innings_score"),
            r2_percent("chase_wins", "matches").alias("chasing_win_percentage"),
        )
    )


def per_over_totals(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """Distinct deliveries of known matches, summed per over number."""
    per_match = (
        _rows(balls, prepared)
        .groupBy("ID", "Overs")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("TotalRun").alias("runs"),
            F.count_if(F.col("BatsmanRun") == 4).alias("fours"),
            F.count_if(F.col("BatsmanRun") == 6).alias("sixes"),
            F.sum("IsWicketDelivery").alias("wickets"),
        )
    )
    return (
        _known(per_match, matches, prepared)
        .groupBy("Overs")
        .agg(*[F.sum(c).alias(c) for c in ("deliveries", "runs", "fours", "sixes", "wickets")])
    )


def phase_analysis(balls: DataFrame, matches: DataFrame, prepared: bool = False) -> DataFrame:
    """Deliveries, runs, boundaries and wickets per innings phase.

    Totals are first reduced to one row per over number, so choosing the phase
    cuts from the lowest over scans a table of a few dozen rows.
    """
    overs = per_over_totals(balls, matches, prepared)
    low = overs.select(F.min("Overs")).scalar()
    return (
        overs.withColumn("phase", phase_of("Overs", low))
        .groupBy("phase")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("deliveries", "runs", "fours", "sixes", "wickets")])
    )
