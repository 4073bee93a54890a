"""Jobs that keep super overs apart from regular play."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import gold
from creaseline.operators import super_overs as so
from creaseline.operators.deliveries import fact_deliveries
from creaseline.plans import sqltext as q
from creaseline.session import fresh_folder, stored
from creaseline.sources.tables import League, read_table

#: Gold tables that super-over balls distort: how each is built, its key and its bowler column.
TABLES = {
    "player_form": (gold.player_form, "batter", None),
    "top_bowlers": (gold.top_bowlers, "bowler", None),
    "player_matchups": (gold.player_matchups, "batter", "bowler"),
    "venue_strategy": (gold.venue_strategy, "venue", None),
    "phase_analysis": (gold.phase_analysis, "phase", None),
}


def super_over_corrections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every Gold figure that changes without super-over balls.

    The new ``folder`` (by default one in the work folder) gets the flagged
    delivery fact under ``deliveries`` and each corrected table under its name.
    """
    t, folder = League(spark, root), folder or fresh_folder(spark, "super-over-corrections")
    flags = read_table(spark, root, "super_over_flags")
    so.flagged_fact(t.balls, t.matches, flags).write.option("compression", "zstd").parquet(f"{folder}/deliveries")
    fact = stored(so.mark_super_overs(fact_deliveries(t.balls, t.matches), flags), "distinct-deliveries")
    changed = []
    for name, (build, key, bowler) in TABLES.items():
        build(fact.filter("not super_over").drop("super_over"), t.matches, prepared=True).write.parquet(f"{folder}/{name}")
        before = build(fact.drop("super_over"), t.matches, prepared=True)
        changed.append(so.changed_figures(before, spark.read.parquet(f"{folder}/{name}"), name, key, bowler))
    return reduce(DataFrame.unionByName, changed)


def batting_position_form(spark: SparkSession, root: str) -> DataFrame:
    """Runs and strike rate of every batter at each batting position."""
    t = League(spark, root)
    return so.batting_position_form(t.balls, t.matches, read_table(spark, root, "super_over_flags"))


REGULAR = f"""{q.DELIVERIES},
r AS (SELECT * FROM d WHERE NOT (Innings = 2 AND Overs = 0 AND EXISTS (
    SELECT 1 FROM super_over_flags f WHERE f.ID = d.ID AND f.BallNumber = d.BallNumber AND f.FeedTime = d.FeedTime AND f.SuperOver > 0)))"""

BATTING_POSITION_FORM_SQL = f"""
WITH {REGULAR},
n AS (SELECT ID, Innings, Batter AS batter, Overs, BallNumber, FeedTime, 0 AS place FROM r
      UNION ALL SELECT ID, Innings, NonStriker, Overs, BallNumber, FeedTime, 1 FROM r),
f AS (SELECT ID, Innings, batter, min((Overs, BallNumber, FeedTime, place)) AS came_in FROM n GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY ID, Innings ORDER BY came_in, batter) AS position FROM f),
b AS (SELECT ID, Innings, Batter AS batter, sum(BatsmanRun) AS runs, count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS balls FROM r GROUP BY ALL),
g AS (SELECT batter, CAST(position AS INTEGER) AS position, count(*) AS innings, CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
             CAST(coalesce(sum(balls), 0) AS BIGINT) AS balls
      FROM p LEFT JOIN b USING (ID, Innings, batter) GROUP BY ALL)
SELECT *, {q.r2('100 * runs', 'balls')} AS strike_rate FROM g
"""


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """The league table of every season."""
    t = League(spark, root)
    return so.season_standings(t.balls, t.matches, t.aliases, read_table(spark, root, "super_over_flags"))


SEASON_STANDINGS_SQL = f"""
WITH {REGULAR},
m AS (SELECT match_number AS ID, season, {q.canonical('winner', 'team')} AS winner, {q.canonical('team1', 'team')} AS a, {q.canonical('team2', 'team')} AS b
      FROM match_info WHERE match_type = 'League'),
s AS (SELECT ID, season, winner, a AS team FROM m UNION ALL SELECT ID, season, winner, b FROM m),
i AS (SELECT ID, Innings, max(BattingTeam) AS batting, sum(TotalRun) AS runs,
             CASE WHEN sum(IsWicketDelivery) >= 10 THEN 120 ELSE count(*) FILTER (WHERE {q.LEGAL_GOLD}) END AS balls FROM r GROUP BY ALL),
c AS (SELECT ID, {q.canonical('batting', 'team')} AS batting, runs, balls FROM i),
t AS (SELECT season, team, sum(runs) FILTER (WHERE batting = team) AS rf, sum(balls) FILTER (WHERE batting = team) AS bf,
             sum(runs) FILTER (WHERE batting <> team) AS ra, sum(balls) FILTER (WHERE batting <> team) AS ba
      FROM s JOIN c USING (ID) WHERE winner IS NOT NULL GROUP BY ALL),
g AS (SELECT season, team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS won, count(*) FILTER (WHERE winner IS NULL) AS no_result FROM s GROUP BY ALL),
n AS (SELECT g.*, 2 * won + no_result AS points, CASE WHEN bf > 0 AND ba > 0 THEN
             CAST(sign(rf * ba - ra * bf) * ((12000 * abs(rf * ba - ra * bf) + bf * ba) // (2 * bf * ba)) AS DOUBLE) / 1000 END AS net_run_rate
      FROM g LEFT JOIN t USING (season, team))
SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC, net_run_rate DESC NULLS LAST) AS INTEGER) AS position FROM n
"""


def league_result_audit(spark: SparkSession, root: str) -> DataFrame:
    """The league's winner and margin of every decided match beside those that its deliveries give."""
    t = League(spark, root)
    return so.result_audit(t.balls, t.matches, t.aliases, read_table(spark, root, "super_over_flags"))


LEAGUE_RESULT_AUDIT_SQL = f"""
WITH {REGULAR},
i AS (SELECT ID, Innings, sum(TotalRun) AS runs, max(BattingTeam) AS side FROM r GROUP BY ALL),
c AS (SELECT ID, Innings, runs, {q.canonical('side', 'team')} AS side FROM i),
m AS (SELECT match_number, {q.canonical('winner', 'team')} AS league_winner, result_margin AS league_margin FROM match_info WHERE winner IS NOT NULL),
b AS (SELECT m.*, CASE WHEN a.runs > b.runs THEN a.side WHEN b.runs > a.runs THEN b.side END AS feed_winner, CAST(abs(a.runs - b.runs) AS BIGINT) AS feed_margin
      FROM m LEFT JOIN c a ON a.ID = match_number AND a.Innings = 1 LEFT JOIN c b ON b.ID = match_number AND b.Innings = 2)
SELECT match_number, league_winner, feed_winner, league_margin, feed_margin,
       coalesce(feed_margin = league_margin AND (feed_winner IS NULL OR feed_winner = league_winner), false) AS agrees FROM b
"""
