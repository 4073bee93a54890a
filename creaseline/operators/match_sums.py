"""Each match's share of the Gold tables, as sums that add up over any set of matches.

A Gold table is the total of its matches' shares with rates worked out at the
end. So when a match changes, its old share can be subtracted and its new one
added, and no other match is aggregated again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import bowler_wicket, legal_gold, matchup_dismissal, phase_of
from creaseline.functions.numbers import r2, r2_or_zero, r2_percent
from creaseline.operators.aliases import canonical_column
from creaseline.operators.deliveries import matches_with_deliveries
from creaseline.operators.gold import innings_totals

#: The keys and the sums of each kind of share. A key whose first sum is 0 has no row.
SHARES = {
    "batting": (("batter",), ("matches", "runs", "fours", "sixes")),
    "bowling": (("bowler",), ("wickets",)),
    "pairs": (("batter", "bowler"), ("matches", "legal", "runs", "dismissals", "boundary_runs")),
    "overs": (("over",), ("deliveries", "runs", "fours", "sixes", "wickets")),
    "sides": (("team", "winner"), ("matches",)),
    "tosses": (("toss_decision",), ("matches", "toss_winner_wins")),
    "chases": (("venue",), ("matches", "first_runs", "second_runs", "chase_wins")),
}


def _count(condition: Column) -> Column:
    return F.count_if(condition)


def match_shares(fact: DataFrame, matches: DataFrame) -> dict[str, DataFrame]:
    """Per kind of share ``(match_id, keys, sums)``.

    ``fact`` holds the distinct feed rows of the given match rows; give the
    matches whose shares are wanted. Matches without deliveries have none.
    """
    four, six = F.col("BatsmanRun") == 4, F.col("BatsmanRun") == 6
    by_match = F.col("ID").cast("string").alias("match_id")
    played = matches_with_deliveries(matches, fact)
    number = F.col("match_number").cast("string").alias("match_id")
    pairs = fact.groupBy(by_match, F.col("Batter").alias("batter"), F.col("Bowler").alias("bowler")).agg(
        F.lit(1).cast("long").alias("matches"), _count(legal_gold()).alias("legal"), F.sum("BatsmanRun").alias("runs"), _count(matchup_dismissal()).alias("dismissals"),
        F.sum(F.when(four | six, F.col("BatsmanRun")).otherwise(0)).alias("boundary_runs"),
    )
    batting = fact.groupBy(by_match, F.col("Batter").alias("batter")).agg(
        F.lit(1).cast("long").alias("matches"), F.sum("BatsmanRun").alias("runs"), _count(four).alias("fours"), _count(six).alias("sixes")
    )
    overs = fact.groupBy(by_match, F.col("Overs").alias("over")).agg(
        F.count("*").alias("deliveries"), F.sum("TotalRun").alias("runs"), _count(four).alias("fours"), _count(six).alias("sixes"), F.sum("IsWicketDelivery").alias("wickets")
    )
    chases = innings_totals(fact, prepared=True).filter("n_first > 0 and n_second > 0").join(
        matches.filter("venue is not null").select(F.col("match_number").alias("ID"), "venue", "winner"), "ID"
    )
    one = F.lit(1).cast("long").alias("matches")
    return {
        "batting": batting,
        "bowling": fact.filter(bowler_wicket()).groupBy(by_match, F.col("Bowler").alias("bowler")).agg(F.count("*").alias("wickets")),
        "pairs": pairs,
        "overs": overs,
        "sides": played.select(number, F.explode(F.array("team1", "team2")).alias("team"), "winner").groupBy("match_id", "team", "winner").agg(F.count("*").alias("matches")),
        "tosses": played.filter("toss_decision is not null").select(
            number, "toss_decision", one, F.coalesce((F.col("toss_winner") == F.col("winner")).cast("long"), F.lit(0).cast("long")).alias("toss_winner_wins")
        ),
        "chases": chases.select(
            by_match, "venue", one, F.col("first").alias("first_runs"), F.col("second").alias("second_runs"),
            F.coalesce((F.col("winner") == F.col("chaser")).cast("long"), F.lit(0).cast("long")).alias("chase_wins"),
        ),
    }


def added_up(shares: DataFrame, kind: str, *by: str) -> DataFrame:
    """The sums of a kind's rows by its keys (and ``by``), without rows in which every sum is 0."""
    keys, sums = SHARES[kind]
    total = shares.groupBy(*by, *keys).agg(*[F.sum(s).alias(s) for s in sums])
    return total.filter(F.greatest(*[F.abs(s) for s in sums], F.lit(0)) > 0)


def taken_back(shares: DataFrame, kind: str) -> DataFrame:
    """The same rows with every sum negated."""
    return shares.withColumns({s: -F.col(s) for s in SHARES[kind][1]})


def gold_tables(totals: dict[str, DataFrame], aliases: DataFrame) -> dict[str, DataFrame]:
    """All eight Gold tables from the shares' totals over all matches."""
    batting, pairs, chases = (totals[k].filter("matches > 0") for k in ("batting", "pairs", "chases"))
    form = batting.select("batter", F.col("matches").alias("matches_played"), F.col("runs").alias("total_runs"), r2("runs", "matches").alias("avg_runs_per_match"), "fours", "sixes")
    sides = canonical_column(canonical_column(totals["sides"], "team", aliases, "team", keep="raw"), "winner", aliases, "team", keep="raw")
    won = F.when(F.col("winner") == F.col("team"), F.col("matches")).otherwise(0)
    overs = totals["overs"].filter("deliveries > 0")
    lowest = overs.select(F.min("over")).scalar()
    return {
        "top_batsmen": form.select("batter", "total_runs", "matches_played", "avg_runs_per_match", "fours", "sixes"),
        "top_bowlers": totals["bowling"].filter("wickets > 0"),
        "team_performance": sides.groupBy("team").agg(F.sum("matches").alias("matches_played"), F.sum(won).alias("wins")).withColumn("win_percentage", r2_percent("wins", "matches_played")),
        "toss_analysis": totals["tosses"].withColumn("win_percentage", r2_percent("toss_winner_wins", "matches")),
        "player_matchups": pairs.select(
            "batter", "bowler", "matches", F.col("legal").alias("balls_faced"), "runs", r2_or_zero(F.col("runs") * 100, "legal").alias("strike_rate"), "dismissals", "boundary_runs"
        ),
        "player_form": form,
        "venue_strategy": chases.select(
            "venue", "matches", r2("first_runs", "matches").alias("avg_first_innings_score"), r2("second_runs", "matches").alias("avg_second_innings_score"),
            r2_percent("chase_wins", "matches").alias("chasing_win_percentage"),
        ),
        "phase_analysis": overs.withColumn("phase", phase_of("over", lowest)).groupBy("phase").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("deliveries", "runs", "fours", "sixes", "wickets")]
        ),
    }


def changed_figures(before: DataFrame | None, after: DataFrame, source: str, keys: tuple[str, ...]) -> DataFrame:
    """``(source, key, bowler, measure, before, after)`` for each figure that differs between two versions of a Gold table."""
    measures = [c for c in after.columns if c not in keys]
    old = (after.limit(0) if before is None else before).select(*keys, F.struct(*measures).alias("old"))
    both = old.join(after.select(*keys, F.struct(*measures).alias("new")), list(keys), "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").cast("double").alias("before"), F.col(f"new.{m}").cast("double").alias("after")) for m in measures])
    second = F.col(keys[1]) if len(keys) > 1 else F.lit("")
    rows = both.select(F.lit(source).alias("source"), F.col(keys[0]).alias("key"), second.alias("bowler"), F.explode(values).alias("v"))
    return rows.select("source", "key", "bowler", "v.*").filter("not before <=> after")
