"""Super overs told apart from regular play, and the tables that need them apart.

A tied match is settled by a super over, whose balls the feed writes as second
innings again. The scorers' flags say which records they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.cricket import INNINGS_BALLS, INNINGS_WICKETS, legal_gold
from creaseline.functions.numbers import r2, signed_ratio
from creaseline.operators.aliases import canonical_column
from creaseline.operators.deliveries import fact_deliveries, silver_deliveries


def mark_super_overs(balls: DataFrame, flags: DataFrame) -> DataFrame:
    """Every feed row with ``super_over``: whether it belongs to a super over."""
    # A match's few flagged records are listed in one row, so the feed is only dealt out by match, as other steps need it.
    record = ["BallNumber", "FeedTime"]
    found = flags.filter("SuperOver > 0").dropna(subset=record).groupBy("ID").agg(F.collect_set(F.struct(*[F.col(c).cast(balls.schema[c].dataType).alias(c) for c in record])).alias("_flagged"))
    marked = balls.join(found, "ID", "left")
    flag = F.coalesce(F.array_contains("_flagged", F.struct(*record)) & (F.col("Innings") == 2) & (F.col("Overs") == 0), F.lit(False))
    return marked.select(*balls.columns, flag.alias("super_over"))


def regular_play(balls: DataFrame, flags: DataFrame) -> DataFrame:
    return mark_super_overs(balls, flags).filter("not super_over").drop("super_over")


def flagged_fact(balls: DataFrame, matches: DataFrame, flags: DataFrame) -> DataFrame:
    """The typed delivery fact with ``super_over``; no delivery is left out."""
    return silver_deliveries(mark_super_overs(balls, flags), matches, marks=["super_over"])


def figures(table: DataFrame, source: str, key: str, bowler: str | None = None) -> DataFrame:
    """A Gold table in long form: ``(source, key, bowler, measure, value)``; all measures have one type."""
    measures = [c for c in table.columns if c not in (key, bowler)]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in measures])
    who = F.col(bowler) if bowler else F.lit("")
    return table.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("key"), who.alias("bowler"), F.inline(pairs))


def changed_figures(before: DataFrame, after: DataFrame, source: str, key: str, bowler: str | None = None) -> DataFrame:
    """``(source, key, bowler, measure, before, after)`` for each figure that differs between two versions of a Gold table.

    A row missing from one version gives null there. Whole rows are brought
    together, so a row's keys are shuffled once and not for each measure.
    """
    keys = [c for c in (key, bowler) if c]
    measures = [c for c in after.columns if c not in keys]

    def side(table: DataFrame, name: str) -> DataFrame:
        values = {n: [F.col(c).cast("double") if n == name else F.lit(None).cast("double") for c in measures] for n in ("before", "after")}
        return table.select(*keys, *[v.alias(f"{n}_{c}") for n in values for c, v in zip(measures, values[n])])

    both = side(before, "before").unionByName(side(after, "after")).groupBy(*keys).agg(
        *[F.struct(F.max(f"before_{c}").alias("before"), F.max(f"after_{c}").alias("after")).alias(c) for c in measures]
    )
    return figures(both, source, key, bowler).select("source", "key", "bowler", "measure", "value.*").filter("not before <=> after")


def batting_position_form(balls: DataFrame, matches: DataFrame, flags: DataFrame) -> DataFrame:
    """Runs and strike rate per batter and batting position.

    Players take positions in the order in which the feed first names them in
    an innings, the striker before the non-striker, and keep them.
    """
    play = regular_play(fact_deliveries(balls, matches), flags)
    innings = ["ID", "Innings"]
    moment = [F.col(c) for c in ("Overs", "BallNumber", "FeedTime")]
    named = play.select(*innings, F.inline(F.array(*[
        F.struct(F.col(c).alias("batter"), F.struct(*moment, F.lit(i).alias("place")).alias("at")) for i, c in enumerate(("Batter", "NonStriker"))
    ])))
    came_in = named.groupBy(*innings, "batter").agg(F.min("at").alias("at"))
    positions = came_in.withColumn("position", F.row_number().over(Window.partitionBy(*innings).orderBy("at", "batter"))).drop("at")
    faced = play.groupBy(*innings, F.col("Batter").alias("batter")).agg(F.sum("BatsmanRun").alias("runs"), F.count_if(legal_gold()).alias("balls"))
    form = positions.join(faced, [*innings, "batter"], "left").groupBy("batter", "position").agg(
        F.count("*").alias("innings"), F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"), F.coalesce(F.sum("balls"), F.lit(0)).cast("long").alias("balls")
    )
    return form.withColumn("strike_rate", r2(F.col("runs") * 100, "balls"))


def season_standings(balls: DataFrame, matches: DataFrame, aliases: DataFrame, flags: DataFrame) -> DataFrame:
    """The league table of every season: points from results, net run rate from regular play of decided matches."""
    league = matches.filter("match_type = 'League'")
    sides = league.select(F.col("match_number").alias("ID"), "season", "winner", F.explode(F.array("team1", "team2")).alias("team"))
    sides = canonical_column(canonical_column(sides, "team", aliases, "team"), "winner", aliases, "team")
    results = sides.groupBy("season", "team").agg(
        F.count("*").alias("played"), F.count_if(F.col("winner") == F.col("team")).alias("won"), F.count_if(F.col("winner").isNull()).alias("no_result")
    ).withColumn("points", F.col("won") * 2 + F.col("no_result"))

    innings = regular_play(fact_deliveries(balls, league.filter("winner is not null")), flags).groupBy("ID", "Innings").agg(
        F.max("BattingTeam").alias("batting"), F.sum("TotalRun").alias("runs"), F.count_if(legal_gold()).alias("legal"), F.sum("IsWicketDelivery").alias("wickets")
    )
    innings = canonical_column(innings, "batting", aliases, "team").withColumn(
        "balls", F.when(F.col("wickets") >= INNINGS_WICKETS, F.lit(INNINGS_BALLS)).otherwise(F.col("legal")))
    own = F.col("batting") == F.col("team")
    rates = sides.join(innings, "ID").groupBy("season", "team").agg(
        *[F.coalesce(F.sum(F.when(own if mine else ~own, F.col(c))), F.lit(0)).alias(f"{c}_{name}") for c in ("runs", "balls") for name, mine in (("for", True), ("against", False))]
    )
    margin = (F.col("runs_for") * F.col("balls_against") - F.col("runs_against") * F.col("balls_for")) * 6
    rates = rates.select("season", "team", signed_ratio(margin, F.col("balls_for") * F.col("balls_against"), 3).alias("net_run_rate"))
    order = Window.partitionBy("season").orderBy(F.col("points").desc(), F.col("net_run_rate").desc_nulls_last())
    return results.join(rates, ["season", "team"], "left").select(
        "season", "team", "played", "won", "no_result", "points", "net_run_rate", F.rank().over(order).alias("position")
    )


def result_audit(balls: DataFrame, matches: DataFrame, aliases: DataFrame, flags: DataFrame) -> DataFrame:
    """Whether each decided match's winner and margin in the league's record follow from its deliveries.

    The feed names no winner of a level match, which a super over decides, nor
    where a side or an innings is unknown; ``agrees`` then rests on the margin.
    """
    decided = matches.filter("winner is not null")
    play = regular_play(fact_deliveries(balls, decided), flags).filter("Innings in (1, 2)")
    innings = play.groupBy("ID").agg(*[
        total(F.when(F.col("Innings") == i, F.col(c))).alias(f"{name}{i}") for i in (1, 2) for name, total, c in (("runs", F.sum, "TotalRun"), ("side", F.max, "BattingTeam"))
    ])
    higher = F.when(F.col("runs1") > F.col("runs2"), F.col("side1")).when(F.col("runs2") > F.col("runs1"), F.col("side2"))
    feed = canonical_column(innings.select("ID", F.abs(F.col("runs1") - F.col("runs2")).alias("feed_margin"), higher.alias("feed_winner")), "feed_winner", aliases, "team")
    league = canonical_column(decided.select(F.col("match_number").alias("ID"), F.col("winner").alias("league_winner"), F.col("result_margin").alias("league_margin")), "league_winner", aliases, "team")
    agrees = (F.col("feed_margin") == F.col("league_margin")) & (F.col("feed_winner").isNull() | (F.col("feed_winner") == F.col("league_winner")))
    return league.join(feed, "ID", "left").select(
        F.col("ID").alias("match_number"), "league_winner", "feed_winner", "league_margin", "feed_margin", F.coalesce(agrees, F.lit(False)).alias("agrees")
    )
