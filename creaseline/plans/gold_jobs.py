"""Gold table jobs: each reads the raw tables under ``root`` and returns one Gold table.

Each job has a DuckDB statement beside it that states the same result over
the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import aliases as al
from creaseline.operators import gold
from creaseline.plans import sqltext as q
from creaseline.sources.tables import League


def top_batsmen(spark: SparkSession, root: str) -> DataFrame:
    """Career batting totals per batter."""
    t = League(spark, root)
    return gold.top_batsmen(t.balls, t.matches)


TOP_BATSMEN_SQL = f"""
WITH {q.DELIVERIES},
g AS (SELECT Batter AS batter, CAST(sum(BatsmanRun) AS BIGINT) AS total_runs,
             CAST(count(DISTINCT ID) AS BIGINT) AS matches_played,
             CAST(count(*) FILTER (WHERE BatsmanRun = 4) AS BIGINT) AS fours,
             CAST(count(*) FILTER (WHERE BatsmanRun = 6) AS BIGINT) AS sixes
      FROM d GROUP BY Batter)
SELECT batter, total_runs, matches_played, {q.r2('total_runs', 'matches_played')} AS avg_runs_per_match, fours, sixes
FROM g
"""


def player_form(spark: SparkSession, root: str) -> DataFrame:
    """Career batting record per batter, in the question layer's column order."""
    t = League(spark, root)
    return gold.player_form(t.balls, t.matches)


PLAYER_FORM_SQL = f"""
SELECT batter, matches_played, total_runs, avg_runs_per_match, fours, sixes FROM ({TOP_BATSMEN_SQL})
"""


def top_bowlers(spark: SparkSession, root: str) -> DataFrame:
    """Bowler-credited wickets per bowler."""
    t = League(spark, root)
    return gold.top_bowlers(t.balls, t.matches)


TOP_BOWLERS_SQL = f"""
WITH {q.DELIVERIES}
SELECT Bowler AS bowler, CAST(count(*) AS BIGINT) AS wickets FROM d WHERE {q.BOWLER_WICKET} GROUP BY Bowler
"""


def player_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head record of every batter against every bowler."""
    t = League(spark, root)
    return gold.player_matchups(t.balls, t.matches)


PLAYER_MATCHUPS_SQL = f"""
WITH {q.DELIVERIES},
g AS (SELECT Batter AS batter, Bowler AS bowler, CAST(count(DISTINCT ID) AS BIGINT) AS matches,
             CAST(count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS BIGINT) AS balls_faced,
             CAST(sum(BatsmanRun) AS BIGINT) AS runs,
             CAST(count(*) FILTER (WHERE {q.MATCHUP_DISMISSAL}) AS BIGINT) AS dismissals,
             CAST(coalesce(sum(BatsmanRun) FILTER (WHERE BatsmanRun IN (4, 6)), 0) AS BIGINT) AS boundary_runs
      FROM d GROUP BY Batter, Bowler)
SELECT batter, bowler, matches, balls_faced, runs, coalesce({q.r2('100 * runs', 'balls_faced')}, 0.0) AS strike_rate,
       dismissals, boundary_runs
FROM g
"""

# Matches that have at least one delivery.
PLAYED = "p AS (SELECT * FROM match_info WHERE match_number IN (SELECT ID FROM ball_by_ball))"


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    """Matches, wins and win percentage per canonical team."""
    t = League(spark, root)
    return gold.team_performance(t.balls, t.matches, t.aliases)


TEAM_PERFORMANCE_SQL = f"""
WITH {PLAYED},
a AS (SELECT team1 AS team, winner FROM p UNION ALL SELECT team2 AS team, winner FROM p),
c AS (SELECT {q.canonical('team', 'team', 'raw')} AS team, {q.canonical('winner', 'team', 'raw')} AS winner FROM a),
g AS (SELECT team, CAST(count(*) AS BIGINT) AS matches_played,
             CAST(count(*) FILTER (WHERE winner = team) AS BIGINT) AS wins FROM c GROUP BY team)
SELECT team, matches_played, wins, {q.r2_pct('wins', 'matches_played')} AS win_percentage FROM g
"""


def toss_analysis(spark: SparkSession, root: str) -> DataFrame:
    """How often the toss winner won, per toss decision."""
    t = League(spark, root)
    return gold.toss_analysis(t.balls, t.matches)


TOSS_ANALYSIS_SQL = f"""
WITH {PLAYED},
g AS (SELECT toss_decision, CAST(count(*) AS BIGINT) AS matches,
             CAST(count(*) FILTER (WHERE toss_winner = winner) AS BIGINT) AS toss_winner_wins
      FROM p WHERE toss_decision IS NOT NULL GROUP BY toss_decision)
SELECT toss_decision, matches, toss_winner_wins, {q.r2_pct('toss_winner_wins', 'matches')} AS win_percentage FROM g
"""


def venue_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Per raw venue label: matches, mean innings scores and chase win rate."""
    t = League(spark, root)
    return gold.venue_strategy(t.balls, t.matches)


VENUE_STRATEGY_SQL = f"""
WITH {q.DELIVERIES},
m AS (SELECT ID, sum(TotalRun) FILTER (WHERE Innings = 1) AS first, sum(TotalRun) FILTER (WHERE Innings = 2) AS second,
             count(*) FILTER (WHERE Innings = 1) AS n1, count(*) FILTER (WHERE Innings = 2) AS n2,
             max(BattingTeam) FILTER (WHERE Innings = 2) AS chaser
      FROM d GROUP BY ID),
j AS (SELECT mi.venue, m.first, m.second, (mi.winner = m.chaser) AS chase_won
      FROM m JOIN match_info mi ON mi.match_number = m.ID WHERE mi.venue IS NOT NULL AND n1 > 0 AND n2 > 0),
g AS (SELECT venue, CAST(count(*) AS BIGINT) AS matches, sum(first) AS sf, sum(second) AS ss,
             count(*) FILTER (WHERE chase_won) AS cw FROM j GROUP BY venue)
SELECT venue, matches, {q.r2('sf', 'matches')} AS avg_first_innings_score,
       {q.r2('ss', 'matches')} AS avg_second_innings_score, {q.r2_pct('cw', 'matches')} AS chasing_win_percentage
FROM g
"""


def phase_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, runs, boundaries and wickets per innings phase."""
    t = League(spark, root)
    return gold.phase_analysis(t.balls, t.matches)


PHASE_CASE = """CASE WHEN (SELECT min(Overs) FROM d) = 0
     THEN (CASE WHEN Overs <= 5 THEN 'Powerplay' WHEN Overs <= 14 THEN 'Middle' ELSE 'Death' END)
     ELSE (CASE WHEN Overs <= 6 THEN 'Powerplay' WHEN Overs <= 15 THEN 'Middle' ELSE 'Death' END) END"""

PHASE_ANALYSIS_SQL = f"""
WITH {q.DELIVERIES}
SELECT {PHASE_CASE} AS phase, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(TotalRun) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE BatsmanRun = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE BatsmanRun = 6) AS BIGINT) AS sixes,
       CAST(sum(IsWicketDelivery) AS BIGINT) AS wickets
FROM d GROUP BY 1
"""


def team_alias_merge(spark: SparkSession, root: str) -> DataFrame:
    """Team table under raw labels merged into canonical teams."""
    t = League(spark, root)
    return al.team_alias_merge(gold.team_performance_raw(t.balls, t.matches), t.aliases)


TEAM_ALIAS_MERGE_SQL = f"""
WITH {PLAYED},
a AS (SELECT team1 AS team, winner FROM p UNION ALL SELECT team2 AS team, winner FROM p),
raw AS (SELECT team, count(*) AS mp, count(*) FILTER (WHERE winner = team) AS w FROM a GROUP BY team),
c AS (SELECT {q.canonical('team', 'team')} AS team, mp, w FROM raw),
g AS (SELECT team, CAST(sum(mp) AS BIGINT) AS matches_played, CAST(sum(w) AS BIGINT) AS wins FROM c GROUP BY team)
SELECT team, matches_played, wins, {q.r2_pct('wins', 'matches_played')} AS win_percentage FROM g
"""


def venue_alias_merge(spark: SparkSession, root: str) -> DataFrame:
    """Venue rows under raw labels merged into canonical venues."""
    t = League(spark, root)
    return al.venue_alias_merge(gold.venue_strategy(t.balls, t.matches), t.aliases)


def _weighted(col: str) -> str:
    num = f"sum(coalesce(CAST(round({col} * 100) AS BIGINT) * matches, 0))"
    return (
        f"(CASE WHEN sum(matches) > 0 THEN CAST((2 * CAST({num} AS HUGEINT) + sum(matches)) // (2 * sum(matches)) "
        f"AS DOUBLE) / 100 END)"
    )


VENUE_ALIAS_MERGE_SQL = f"""
WITH vs AS ({VENUE_STRATEGY_SQL}),
c AS (SELECT {q.canonical('venue', 'venue')} AS venue, matches, avg_first_innings_score, avg_second_innings_score,
             chasing_win_percentage FROM vs)
SELECT venue, CAST(sum(matches) AS BIGINT) AS matches, {_weighted('avg_first_innings_score')} AS avg_first_innings_score,
       {_weighted('avg_second_innings_score')} AS avg_second_innings_score,
       {_weighted('chasing_win_percentage')} AS chasing_win_percentage
FROM c GROUP BY venue
"""


def season_batting(spark: SparkSession, root: str) -> DataFrame:
    """Batting totals per batter and season."""
    from creaseline.operators.seasons import season_batting as build

    t = League(spark, root)
    return build(t.balls, t.matches)


SEASON_BATTING_SQL = f"""
WITH {q.DELIVERIES},
s AS (SELECT d.*, year(coalesce(try_strptime(mi.match_date, '%Y-%m-%d'), try_strptime(mi.match_date, '%d/%m/%Y'))) AS season
      FROM d JOIN match_info mi ON mi.match_number = d.ID),
g AS (SELECT CAST(season AS INTEGER) AS season, Batter AS batter, CAST(sum(BatsmanRun) AS BIGINT) AS runs,
             CAST(count(DISTINCT ID) AS BIGINT) AS matches,
             CAST(count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS BIGINT) AS balls,
             CAST(count(*) FILTER (WHERE BatsmanRun = 4) AS BIGINT) AS fours,
             CAST(count(*) FILTER (WHERE BatsmanRun = 6) AS BIGINT) AS sixes
      FROM s WHERE season IS NOT NULL GROUP BY season, Batter)
SELECT season, batter, runs, matches, balls, fours, sixes, {q.r2('100 * runs', 'balls')} AS strike_rate FROM g
"""


def team_venue_record(spark: SparkSession, root: str) -> DataFrame:
    """Win record of each canonical team at each canonical venue."""
    from creaseline.operators.seasons import team_venue_record as build

    t = League(spark, root)
    return build(t.balls, t.matches, t.aliases)


TEAM_VENUE_RECORD_SQL = f"""
WITH {PLAYED},
a AS (SELECT team1 AS team, winner, venue FROM p WHERE venue IS NOT NULL
      UNION ALL SELECT team2 AS team, winner, venue FROM p WHERE venue IS NOT NULL),
c AS (SELECT {q.canonical('team', 'team')} AS team, {q.canonical('winner', 'team')} AS winner,
             {q.canonical('venue', 'venue')} AS venue FROM a),
g AS (SELECT team, venue, CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE winner = team) AS BIGINT) AS wins
      FROM c GROUP BY team, venue)
SELECT team, venue, matches, wins, {q.r2_pct('wins', 'matches')} AS win_percentage FROM g
"""


def bowler_phase_economy(spark: SparkSession, root: str) -> DataFrame:
    """Economy and credited wickets of each bowler in each innings phase."""
    from creaseline.operators.seasons import bowler_phase_economy as build

    t = League(spark, root)
    return build(t.balls, t.matches)


BOWLER_PHASE_ECONOMY_SQL = f"""
WITH {q.DELIVERIES},
x AS (SELECT *, {PHASE_CASE} AS phase FROM d),
g AS (SELECT Bowler AS bowler, phase, CAST(count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS BIGINT) AS legal_balls,
             CAST(sum(CASE WHEN lower(ExtraType) LIKE 'legbye%' OR lower(ExtraType) LIKE 'bye%'
                           THEN TotalRun - ExtrasRun ELSE TotalRun END) AS BIGINT) AS runs_conceded,
             CAST(count(*) FILTER (WHERE {q.BOWLER_WICKET}) AS BIGINT) AS wickets
      FROM x GROUP BY Bowler, phase)
SELECT bowler, phase, legal_balls, runs_conceded, wickets, {q.r2('6 * runs_conceded', 'legal_balls')} AS economy FROM g
"""


def venue_phase_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Run rate and wickets of each innings phase at each ground."""
    from creaseline.operators.seasons import venue_phase_scoring as build

    t = League(spark, root)
    return build(t.balls, t.matches, t.aliases)


VENUE_PHASE_SCORING_SQL = f"""
WITH {q.DELIVERIES},
x AS (SELECT ID, Innings, TotalRun, IsWicketDelivery, {PHASE_CASE} AS phase FROM d),
m AS (SELECT match_number, {q.canonical('venue', 'venue')} AS venue FROM match_info WHERE venue IS NOT NULL),
g AS (SELECT venue, phase, count(DISTINCT (ID, Innings)) AS innings, count(*) AS deliveries,
             CAST(sum(TotalRun) AS BIGINT) AS runs, CAST(sum(IsWicketDelivery) AS BIGINT) AS wickets
      FROM x JOIN m ON match_number = ID GROUP BY venue, phase)
SELECT *, {q.r2('6 * runs', 'deliveries')} AS run_rate FROM g
"""


def partnership_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs, legal balls and boundaries of each batting pair per innings."""
    from creaseline.operators.seasons import partnership_runs as build

    t = League(spark, root)
    return build(t.balls, t.matches)


PARTNERSHIP_RUNS_SQL = f"""
WITH {q.DELIVERIES}
SELECT CAST(ID AS VARCHAR) AS match_id, CAST(Innings AS INTEGER) AS innings, least(Batter, NonStriker) AS batter_a,
       greatest(Batter, NonStriker) AS batter_b, CAST(sum(TotalRun) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS BIGINT) AS balls,
       CAST(count(*) FILTER (WHERE BatsmanRun = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE BatsmanRun = 6) AS BIGINT) AS sixes,
       CAST(sum(IsWicketDelivery) AS BIGINT) AS wickets
FROM d GROUP BY ID, Innings, least(Batter, NonStriker), greatest(Batter, NonStriker)
"""


def bowler_spell_economy(spark: SparkSession, root: str) -> DataFrame:
    """Overs, runs conceded, wickets and economy of every bowling spell."""
    from creaseline.operators.seasons import bowler_spell_economy as build

    t = League(spark, root)
    return build(t.balls, t.matches)


BOWLER_SPELL_ECONOMY_SQL = f"""
WITH {q.DELIVERIES},
o AS (SELECT ID, Innings, Bowler, Overs, count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS legal,
             sum(CASE WHEN lower(ExtraType) LIKE 'legbye%' OR lower(ExtraType) LIKE 'bye%'
                      THEN TotalRun - ExtrasRun ELSE TotalRun END) AS conceded,
             count(*) FILTER (WHERE {q.BOWLER_WICKET}) AS w
      FROM d GROUP BY ID, Innings, Bowler, Overs),
s AS (SELECT *, CASE WHEN lag(Overs) OVER w IS NULL OR Overs - lag(Overs) OVER w > 2 THEN 1 ELSE 0 END AS st
      FROM o WINDOW w AS (PARTITION BY ID, Innings, Bowler ORDER BY Overs)),
n AS (SELECT *, sum(st) OVER (PARTITION BY ID, Innings, Bowler ORDER BY Overs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS spell FROM s),
g AS (SELECT ID, Innings, Bowler, spell, min(Overs) AS first_over, max(Overs) AS last_over, count(*) AS overs,
             sum(legal) AS legal_balls, sum(conceded) AS runs_conceded, sum(w) AS wickets
      FROM n GROUP BY ID, Innings, Bowler, spell)
SELECT CAST(ID AS VARCHAR) AS match_id, CAST(Innings AS INTEGER) AS innings, Bowler AS bowler,
       CAST(spell AS INTEGER) AS spell, CAST(first_over AS INTEGER) AS first_over, CAST(last_over AS INTEGER) AS last_over,
       CAST(overs AS BIGINT) AS overs, CAST(legal_balls AS BIGINT) AS legal_balls, CAST(runs_conceded AS BIGINT) AS runs_conceded,
       CAST(wickets AS BIGINT) AS wickets, {q.r2('6 * runs_conceded', 'legal_balls')} AS economy
FROM g
"""
