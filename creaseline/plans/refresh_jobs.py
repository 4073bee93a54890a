"""Jobs around the refresh: the whole refresh, manifests, run log, exports and store health.

Each job that needs a store creates a fresh one under the session's work
folder (``spark.checkpoint.dir``), so jobs never share or overwrite state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import incremental as inc
from creaseline.plans import refresh as rf
from creaseline.session import fresh_folder
from creaseline.sources.tables import League


def sources(spark: SparkSession, root: str) -> rf.Sources:
    t = League(spark, root)
    return rf.Sources(t.balls, t.matches, t.roster, t.teams, t.aliases)


def incremental_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring a store up to date; returns the appended run record, or no row when a check failed.

    The refresh continues from what the last one left in ``store``; without
    one, a new store is filled.
    """
    state = rf.load_state(spark, store or fresh_folder(spark, "store"))
    return rf.refresh(spark, sources(spark, root), state).record


def ungated_store(spark: SparkSession, root: str) -> rf.StoreState:
    """A store published by the refresh with its checks skipped (for serving and health views)."""
    return rf.refresh(spark, sources(spark, root), rf.StoreState(fresh_folder(spark, "store")), skip_gate=True).state


def gold_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the six question-layer Gold tables (aliases merged on load) and report their row counts."""
    t = League(spark, root)
    loaded = rf.load_question_tables(spark, ungated_store(spark, root), t.aliases)
    frames = [df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in loaded.items()]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    return u


def table_health(spark: SparkSession, root: str) -> DataFrame:
    """Readiness and row count of each Gold table in a freshly published store."""
    return rf.table_health(spark, ungated_store(spark, root))


def leaderboard_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Top batters and bowlers, teams and toss decisions as boards; also written as one CSV per board."""
    t = League(spark, root)
    tables = rf.build_gold(t.balls, t.matches, t.aliases)
    boards = rf.leaderboard_boards(tables)
    rf.export_boards(boards, folder or fresh_folder(spark, "exports"))
    return boards


def match_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per match: content fingerprint and delivery count."""
    t = League(spark, root)
    return inc.match_manifest(t.balls, t.matches)


MATCH_MANIFEST_COUNTS_SQL = """
SELECT CAST(m.match_number AS VARCHAR) AS match_id, CAST(count(b.ID) AS BIGINT) AS source_delivery_count
FROM match_info m LEFT JOIN ball_by_ball b ON b.ID = m.match_number GROUP BY m.match_number
"""


def run_log_append(spark: SparkSession, root: str, log: str | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Append one run record of source counts to a run log (a new one by default) and return the log."""
    t = League(spark, root)
    path = log or fresh_folder(spark, "run_log")
    at = now or dt.datetime.now(dt.timezone.utc)
    inc.run_record(inc.source_counts(t.balls, t.matches, t.roster, t.teams), at).write.mode("append").parquet(path)
    return spark.read.parquet(path)


RUN_LOG_COUNTS_SQL = """
SELECT (SELECT count(*) FROM ball_by_ball) AS delivery_count,
       (SELECT count(DISTINCT match_number) FROM match_info) AS match_count,
       (SELECT count(*) FROM player_roster) AS player_count, (SELECT count(*) FROM team_info) AS team_count,
       (SELECT count(DISTINCT year(try_strptime(match_date, '%Y-%m-%d'))) FROM match_info) AS season_count
"""
