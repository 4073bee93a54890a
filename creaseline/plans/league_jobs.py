"""Jobs for the league's editors: match briefings and the records of registered players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import careers, matchup_estimates as estimates, par_scores, previews, registrations, strength
from creaseline.plans import sqltext as q
from creaseline.session import fresh_folder, stored
from creaseline.sources.tables import League


def match_previews(spark: SparkSession, root: str) -> DataFrame:
    """A briefing for every match from the matches of earlier days."""
    t = League(spark, root)
    return previews.match_previews(stored(previews.match_results(t.balls, t.matches, t.aliases), "match-results"))


def registered_careers(spark: SparkSession, root: str, unlinked: str | None = None) -> DataFrame:
    """Career batting record per registered player.

    Scorecard names without a clear player are written to the new folder
    ``unlinked`` (by default one in the work folder) with team, runs and reason.
    """
    t = League(spark, root)
    innings = stored(careers.batting_by_player(t.balls, t.matches, t.roster, t.aliases), "batting-by-player")
    careers.unlinked_batters(innings).write.parquet(unlinked or fresh_folder(spark, "unlinked-batters"))
    return careers.registered_careers(innings)


def bowling_careers(spark: SparkSession, root: str, unlinked: str | None = None) -> DataFrame:
    """Career bowling record per registered player.

    Scorecard names without a clear player are written to the new folder
    ``unlinked`` (by default one in the work folder) with bowling side, wickets and reason.
    """
    t = League(spark, root)
    spells = stored(careers.bowling_by_player(t.balls, t.matches, t.roster, t.aliases), "bowling-by-player")
    careers.unlinked_bowlers(spells).write.parquet(unlinked or fresh_folder(spark, "unlinked-bowlers"))
    return careers.bowling_careers(spells)


def season_team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Every team's strength in every season, fair to those with strong opponents."""
    t = League(spark, root)
    return strength.season_team_strength(t.matches, t.matches, t.aliases)


def matchup_estimates(spark: SparkSession, root: str, later: str = "2024", folder: str | None = None) -> DataFrame:
    """The strike rate to expect of every batter against every bowler, from the seasons before ``later``.

    The new ``folder`` (by default one in the work folder) also gets the
    estimates over ``all`` seasons, and under ``errors`` how well the earlier
    seasons' estimates foretold the later ones, beside two plainer forecasts.
    """
    t, folder = League(spark, root), folder or fresh_folder(spark, "matchup-estimates")
    season = F.col("season").try_cast("int") < int(later)
    before, after = (stored(estimates.pair_totals(t.balls, t.matches.filter(own)), "pair-totals") for own in (season, ~season))
    sums = [F.sum(c).alias(c) for c in ("balls_faced", "runs", "squares")]
    estimates.matchup_estimates(before.unionByName(after).groupBy(*estimates.PAIR).agg(*sums)).write.parquet(f"{folder}/all")
    estimates.matchup_estimates(before).write.parquet(f"{folder}/earlier")
    expected = spark.read.parquet(f"{folder}/earlier")
    estimates.estimate_errors(expected, after).write.parquet(f"{folder}/errors")
    return expected


def venue_phase_par_scores(spark: SparkSession, root: str, first: str | None = None, last: str | None = None, summaries: str | None = None) -> DataFrame:
    """Low, par and high score of each innings phase at each ground over the seasons from ``first`` to ``last``.

    ``summaries`` is the folder of stored summaries; without one, they are made first.
    """
    if summaries is None:
        t, summaries = League(spark, root), fresh_folder(spark, "score-summaries")
        par_scores.score_summaries(t.balls, t.matches, t.aliases).write.parquet(summaries)
    return par_scores.par_scores(spark.read.parquet(summaries), first, last)


def duplicate_registrations(records: DataFrame, known: DataFrame, report: str | None = None) -> DataFrame:
    """Pairs of roster records that are probably one person; how many of the ``known`` pairs are found is written to the new folder ``report``."""
    spark = records.sparkSession
    found = stored(registrations.duplicate_registrations(records), "duplicate-registrations")
    registrations.linkage_quality(found, known).write.parquet(report or fresh_folder(spark, "linkage-quality"))
    return found


MATCH_PREVIEWS_SQL = f"""
WITH {q.DELIVERIES},
i AS (SELECT ID, count(*) FILTER (WHERE Innings = 1) > 0 AND count(*) FILTER (WHERE Innings = 2) > 0 AS chased,
             max(BattingTeam) FILTER (WHERE Innings = 2) AS chaser FROM d GROUP BY ID),
m AS (SELECT match_number, CAST(coalesce(try_strptime(match_date, '%Y-%m-%d'), try_strptime(match_date, '%d/%m/%Y')) AS DATE) AS day, season,
             {q.canonical('team1', 'team')} AS team1, {q.canonical('team2', 'team')} AS team2, {q.canonical('winner', 'team')} AS won_by,
             {q.canonical('venue', 'venue')} AS venue, i.ID IS NOT NULL AS played, coalesce(chased, false) AS chased, coalesce(winner = chaser, false) AS chase_won
      FROM match_info LEFT JOIN i ON i.ID = match_number)
SELECT a.match_number, a.team1, a.team2,
       count(*) FILTER (WHERE b.season = a.season AND a.team1 IN (b.team1, b.team2)) AS team1_played,
       count(*) FILTER (WHERE b.season = a.season AND a.team1 IN (b.team1, b.team2) AND b.won_by = a.team1) AS team1_won,
       count(*) FILTER (WHERE b.season = a.season AND a.team2 IN (b.team1, b.team2)) AS team2_played,
       count(*) FILTER (WHERE b.season = a.season AND a.team2 IN (b.team1, b.team2) AND b.won_by = a.team2) AS team2_won,
       count(*) FILTER (WHERE (b.team1, b.team2) IN ((a.team1, a.team2), (a.team2, a.team1))) AS meetings,
       count(*) FILTER (WHERE (b.team1, b.team2) IN ((a.team1, a.team2), (a.team2, a.team1)) AND b.won_by = a.team1) AS team1_meeting_wins,
       count(*) FILTER (WHERE b.venue = a.venue AND b.chased) AS venue_matches,
       count(*) FILTER (WHERE b.venue = a.venue AND b.chased AND b.chase_won) AS venue_chase_wins
FROM m a LEFT JOIN m b ON b.day < a.day AND b.played
WHERE a.day IS NOT NULL GROUP BY a.match_number, a.team1, a.team2
"""

_REGISTER_SQL = f"""w AS (SELECT player_id, {q.strip_ws('PlayerName')} AS player_name, {q.canonical('TeamName', 'team')} AS team FROM player_roster),
s AS (SELECT *, string_split_regex(player_name, '\\s+') AS words FROM w),
r AS (SELECT DISTINCT player_id, player_name, team, {q.label_key("list_aggregate(list_transform(words[:-2], lambda x: x[1]), 'string_agg', '') || ' ' || words[-1]")} AS name FROM s
      WHERE len(words) > 1)"""

REGISTERED_CAREERS_SQL = f"""
WITH {q.DELIVERIES},
b AS (SELECT ID, {q.label_key('Batter')} AS name, BatsmanRun, {q.canonical('BattingTeam', 'team')} AS team FROM d),
{_REGISTER_SQL},
l AS (SELECT b.*, (SELECT CASE WHEN count(*) FILTER (WHERE r.team = b.team) = 1 THEN min(player_id) FILTER (WHERE r.team = b.team)
                               WHEN count(*) FILTER (WHERE r.team = b.team) = 0 AND count(*) = 1 THEN min(player_id) END
                   FROM r WHERE r.name = b.name) AS player_id FROM b)
SELECT player_id, (SELECT min(player_name) FROM r WHERE r.player_id = l.player_id) AS player_name, count(DISTINCT ID) AS matches_played,
       CAST(sum(BatsmanRun) AS BIGINT) AS total_runs, count(*) FILTER (WHERE BatsmanRun = 4) AS fours, count(*) FILTER (WHERE BatsmanRun = 6) AS sixes
FROM l WHERE player_id IS NOT NULL GROUP BY player_id
"""

BOWLING_CAREERS_SQL = f"""
WITH {q.DELIVERIES},
m AS (SELECT match_number, {q.canonical('team1', 'team')} AS team1, {q.canonical('team2', 'team')} AS team2 FROM match_info),
c AS (SELECT d.*, {q.canonical('BattingTeam', 'team')} AS batting FROM d),
b AS (SELECT c.*, {q.label_key('Bowler')} AS name,
             CASE WHEN batting = team1 AND batting <> team2 THEN team2 WHEN batting = team2 AND batting <> team1 THEN team1 END AS team
      FROM c JOIN m ON match_number = ID),
{_REGISTER_SQL},
l AS (SELECT b.*, (SELECT CASE WHEN count(*) FILTER (WHERE r.team = b.team) = 1 THEN min(player_id) FILTER (WHERE r.team = b.team)
                               WHEN count(*) FILTER (WHERE r.team = b.team) = 0 AND count(*) = 1 THEN min(player_id) END
                   FROM r WHERE r.name = b.name) AS player_id FROM b),
g AS (SELECT player_id, (SELECT min(player_name) FROM r WHERE r.player_id = l.player_id) AS player_name, count(DISTINCT ID) AS matches,
             count(*) FILTER (WHERE {q.LEGAL_GOLD}) AS legal_balls,
             CAST(sum(TotalRun - CASE WHEN lower(ExtraType) LIKE 'legbye%' OR lower(ExtraType) LIKE 'bye%' THEN ExtrasRun ELSE 0 END) AS BIGINT) AS runs_conceded,
             count(*) FILTER (WHERE {q.BOWLER_WICKET}) AS wickets
      FROM l WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT *, {q.r2('6 * runs_conceded', 'legal_balls')} AS economy FROM g
"""
