"""Delivery-level jobs: the typed fact, cleaning, keys, flags, phases and canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import aliases as al
from creaseline.operators import deliveries as dv
from creaseline.plans import sqltext as q
from creaseline.session import fresh_folder
from creaseline.sources.store import by_match_bucket, read_match_partitioned, write_match_partitioned
from creaseline.sources.tables import League


def silver_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the typed delivery fact, write it partitioned by match bucket, and return the stored table.

    ``target`` is the folder to write (a fresh folder under the work root by default).
    """
    t = League(spark, root)
    silver = dv.silver_deliveries(t.balls, t.matches, lambda rows: by_match_bucket(rows, "ID"), ["match_bucket"])
    path = target or fresh_folder(spark, "silver")
    write_match_partitioned(silver, path)
    return read_match_partitioned(spark, path).select(*dv.SILVER_COLUMNS)


def standardize_types(spark: SparkSession, root: str) -> DataFrame:
    """Working types for every feed row; unparseable values become null."""
    t = League(spark, root)
    return dv.standardize_types(t.balls, t.matches)


STANDARDIZE_TYPES_SQL = """
SELECT CAST(b.ID AS VARCHAR) AS match_id, CAST(try_strptime(m.match_date, '%Y-%m-%d') AS DATE) AS match_date,
       TRY_CAST(Innings AS INTEGER) AS innings, TRY_CAST(Overs AS INTEGER) AS over,
       TRY_CAST(BallNumber AS INTEGER) AS ball_number, TRY_CAST(BatsmanRun AS INTEGER) AS batsman_runs,
       TRY_CAST(ExtrasRun AS INTEGER) AS extras_runs, TRY_CAST(TotalRun AS INTEGER) AS total_runs,
       TRY_CAST(IsWicketDelivery AS INTEGER) AS is_wicket
FROM ball_by_ball b LEFT JOIN match_info m ON m.match_number = b.ID
"""


def lenient_coerce(spark: SparkSession, root: str) -> DataFrame:
    """The model's lenient cleaning of raw deliveries."""
    return dv.lenient_coerce(League(spark, root).balls)


LENIENT_COERCE_SQL = f"""
SELECT CAST(ID AS VARCHAR) AS match_id,
       coalesce(TRY_CAST(Innings AS BIGINT), 0) AS innings, coalesce(TRY_CAST(Overs AS BIGINT), 0) AS over,
       coalesce(TRY_CAST(BallNumber AS BIGINT), 0) AS ball_number,
       coalesce(TRY_CAST(BatsmanRun AS BIGINT), 0) AS batsman_runs,
       coalesce(TRY_CAST(ExtrasRun AS BIGINT), 0) AS extras_runs,
       coalesce(TRY_CAST(TotalRun AS BIGINT), 0) AS total_runs,
       coalesce(TRY_CAST(IsWicketDelivery AS BIGINT), 0) AS is_wicket,
       coalesce({q.strip_ws('BattingTeam')}, '') AS batting_team, ExtraType AS extra_type
FROM ball_by_ball
"""


def delivery_key(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its whole-row identity key."""
    return dv.with_delivery_key(League(spark, root).balls)


def delivery_flags(spark: SparkSession, root: str) -> DataFrame:
    """Legal-ball, wicket and boundary flags of every feed row."""
    return dv.delivery_flags(League(spark, root).balls)


DELIVERY_FLAGS_SQL = f"""
SELECT ID, Innings, Overs, BallNumber, {q.LEGAL_GOLD} AS legal_gold, {q.LEGAL_MODEL} AS legal_model,
       {q.BOWLER_WICKET} AS wicket_bowler, {q.MATCHUP_DISMISSAL} AS wicket_matchup,
       coalesce(IsWicketDelivery = 1, false) AS wicket_any, coalesce(BatsmanRun = 4, false) AS is_four,
       coalesce(BatsmanRun = 6, false) AS is_six
FROM ball_by_ball
"""


def phase_assign(spark: SparkSession, root: str) -> DataFrame:
    """Innings phase of every feed row."""
    return dv.phase_assign(League(spark, root).balls)


PHASE_ASSIGN_SQL = """
SELECT ID, Innings, Overs, BallNumber,
       CASE WHEN (SELECT min(Overs) FROM ball_by_ball) = 0
            THEN (CASE WHEN Overs <= 5 THEN 'Powerplay' WHEN Overs <= 14 THEN 'Middle' ELSE 'Death' END)
            ELSE (CASE WHEN Overs <= 6 THEN 'Powerplay' WHEN Overs <= 15 THEN 'Middle' ELSE 'Death' END) END AS phase
FROM ball_by_ball
"""


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical team and venue names of every match row."""
    t = League(spark, root)
    return al.canonical_names(t.matches, t.aliases)


CANONICAL_NAMES_SQL = f"""
SELECT match_number, {q.canonical('team1', 'team')} AS team1, {q.canonical('team2', 'team')} AS team2,
       {q.canonical('toss_winner', 'team')} AS toss_winner, {q.canonical('winner', 'team')} AS winner,
       {q.canonical('venue', 'venue')} AS venue
FROM match_info
"""


def alias_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The alias dictionary as distinct (kind, canonical, label) rows."""
    return al.alias_catalog(League(spark, root).aliases)


ALIAS_CATALOG_SQL = "SELECT DISTINCT kind, canonical, label FROM name_aliases"
