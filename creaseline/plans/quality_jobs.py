"""Quality jobs over the raw tables: checks, audit, the all-checks report, the gate and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import deliveries as dv
from creaseline.operators import gold
from creaseline.operators import quality as qc
from creaseline.sources.tables import League


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Required columns missing or mistyped in matches, deliveries and roster; reads no rows."""
    t = League(spark, root)
    return qc.check_schema(spark, t.matches, t.balls, t.roster)


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null count per required column, one pass per table."""
    t = League(spark, root)
    return qc.check_nulls(t.matches, t.balls)


CHECK_NULLS_SQL = """
SELECT table_name, column_name, CAST(nulls AS BIGINT) AS nulls, nulls = 0 AS passed FROM (
  SELECT 'match_info' AS table_name, * FROM (UNPIVOT (SELECT
      count(*) FILTER (WHERE match_number IS NULL) AS match_number,
      count(*) FILTER (WHERE try_strptime(match_date, '%Y-%m-%d') IS NULL) AS match_date,
      count(*) FILTER (WHERE team1 IS NULL) AS team1, count(*) FILTER (WHERE team2 IS NULL) AS team2
    FROM match_info) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
  UNION ALL
  SELECT 'ball_by_ball', * FROM (UNPIVOT (SELECT
      count(*) FILTER (WHERE ID IS NULL) AS ID, count(*) FILTER (WHERE Innings IS NULL) AS Innings,
      count(*) FILTER (WHERE Overs IS NULL) AS Overs, count(*) FILTER (WHERE BallNumber IS NULL) AS BallNumber,
      count(*) FILTER (WHERE Batter IS NULL) AS Batter, count(*) FILTER (WHERE Bowler IS NULL) AS Bowler,
      count(*) FILTER (WHERE NonStriker IS NULL) AS NonStriker, count(*) FILTER (WHERE BatsmanRun IS NULL) AS BatsmanRun,
      count(*) FILTER (WHERE ExtrasRun IS NULL) AS ExtrasRun, count(*) FILTER (WHERE TotalRun IS NULL) AS TotalRun,
      count(*) FILTER (WHERE IsWicketDelivery IS NULL) AS IsWicketDelivery,
      count(*) FILTER (WHERE BattingTeam IS NULL) AS BattingTeam
    FROM ball_by_ball) ON COLUMNS(*) INTO NAME column_name VALUE nulls))
"""


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated match numbers and exactly repeated delivery rows, with their occurrences."""
    t = League(spark, root)
    return qc.check_unique(t.matches, t.balls)


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Delivery match ids with no match row."""
    t = League(spark, root)
    return qc.check_orphans(t.balls, t.matches)


CHECK_ORPHANS_SQL = """
SELECT ID, CAST(count(*) AS BIGINT) AS orphan_rows FROM ball_by_ball b
WHERE NOT EXISTS (SELECT 1 FROM match_info m WHERE m.match_number = b.ID) GROUP BY ID
"""


def check_roster(spark: SparkSession, root: str) -> DataFrame:
    """Player names in deliveries that the roster does not resolve."""
    t = League(spark, root)
    return qc.check_roster(t.balls, t.roster)


_NORM = "trim(lower(regexp_replace({x}, '[^A-Za-z0-9 ]', '', 'g')))"

CHECK_ROSTER_SQL = f"""
WITH n AS (SELECT name, count(*) AS occurrences FROM (
             SELECT Batter AS name FROM ball_by_ball UNION ALL SELECT Bowler FROM ball_by_ball
             UNION ALL SELECT NonStriker FROM ball_by_ball UNION ALL SELECT PlayerOut FROM ball_by_ball)
           WHERE name IS NOT NULL GROUP BY name),
nk AS (SELECT name, occurrences, {_NORM.format(x='name')} AS k FROM n),
nk2 AS (SELECT name, occurrences, replace(k, ' ', '') AS full, substr(string_split_regex(k, '\\s+')[1], 1, 1) AS ini,
               string_split_regex(k, '\\s+')[-1] AS last FROM nk),
r AS (SELECT {_NORM.format(x='trim(PlayerName)')} AS k FROM player_roster
      WHERE PlayerName IS NOT NULL AND trim(PlayerName) <> ''),
r2 AS (SELECT replace(k, ' ', '') AS full, substr(string_split_regex(k, '\\s+')[1], 1, 1) AS ini,
              string_split_regex(k, '\\s+')[-1] AS last FROM r)
SELECT name, CAST(occurrences AS BIGINT) AS occurrences FROM nk2
WHERE NOT EXISTS (SELECT 1 FROM r2 WHERE r2.full = nk2.full)
  AND NOT EXISTS (SELECT 1 FROM r2 WHERE r2.ini = nk2.ini AND r2.last = nk2.last)
"""


def check_season_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years with no match between the first and last match year."""
    return qc.check_season_gaps(League(spark, root).matches)


CHECK_SEASON_GAPS_SQL = """
WITH y AS (SELECT DISTINCT year(try_strptime(match_date, '%Y-%m-%d')) AS y FROM match_info
           WHERE try_strptime(match_date, '%Y-%m-%d') IS NOT NULL),
b AS (SELECT min(y) AS lo, max(y) AS hi FROM y)
SELECT CAST(NULL AS INTEGER) AS missing_year FROM b WHERE lo IS NULL
UNION ALL
SELECT CAST(s AS INTEGER) FROM b, range(b.lo + 1, b.hi) t(s) WHERE b.lo IS NOT NULL AND s NOT IN (SELECT y FROM y)
"""


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit: date range, matches without winner, inconsistent totals, reused coordinates, repeats."""
    t = League(spark, root)
    return qc.source_audit(t.matches, t.balls)


SOURCE_AUDIT_SQL = """
SELECT CAST(min(try_strptime(match_date, '%Y-%m-%d')) AS DATE) AS first_date,
       CAST(max(try_strptime(match_date, '%Y-%m-%d')) AS DATE) AS last_date,
       CAST(count(*) AS BIGINT) AS matches, CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS no_winner,
       (SELECT CAST(count(*) AS BIGINT) FROM ball_by_ball) AS deliveries,
       (SELECT CAST(count(*) FILTER (WHERE coalesce(TotalRun <> BatsmanRun + ExtrasRun, true)) AS BIGINT) FROM ball_by_ball)
         AS total_mismatch,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT ID FROM (SELECT DISTINCT * FROM ball_by_ball)
          GROUP BY ID, Innings, Overs, BallNumber HAVING count(*) > 1)) AS reused_coordinates,
       (SELECT CAST(count(*) AS BIGINT) FROM ball_by_ball) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ball_by_ball))
         AS exact_repeats
FROM match_info
"""


def source_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every source check with its violation count, all in one job."""
    t = League(spark, root)
    return qc.source_validation(t.matches, t.balls, t.roster)


ALL_BALL_COLUMNS = ", ".join(dv.BALL_COLUMNS)

SOURCE_VALIDATION_SQL = f"""
WITH v AS (
  SELECT 'match_nulls' AS "check", (SELECT count(*) FROM match_info WHERE match_number IS NULL OR team1 IS NULL
        OR team2 IS NULL OR try_strptime(match_date, '%Y-%m-%d') IS NULL) AS violations
  UNION ALL SELECT 'delivery_nulls', (SELECT count(*) FROM ball_by_ball WHERE ID IS NULL OR Innings IS NULL
        OR Overs IS NULL OR BallNumber IS NULL OR Batter IS NULL OR Bowler IS NULL OR NonStriker IS NULL
        OR BatsmanRun IS NULL OR ExtrasRun IS NULL OR TotalRun IS NULL OR IsWicketDelivery IS NULL OR BattingTeam IS NULL)
  UNION ALL SELECT 'match_unique', (SELECT count(*) FROM (SELECT match_number FROM match_info GROUP BY match_number
        HAVING count(*) > 1))
  UNION ALL SELECT 'delivery_unique', (SELECT count(*) FROM (SELECT {ALL_BALL_COLUMNS}, count(*) AS n
        FROM ball_by_ball GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'orphans', (SELECT count(*) FROM ({CHECK_ORPHANS_SQL}))
  UNION ALL SELECT 'roster', (SELECT count(*) FROM ({CHECK_ROSTER_SQL}))
  UNION ALL SELECT 'season_gaps', (SELECT count(*) FROM ({CHECK_SEASON_GAPS_SQL}))
  UNION ALL SELECT 'total_mismatch', (SELECT count(*) FROM ball_by_ball WHERE coalesce(TotalRun <> BatsmanRun + ExtrasRun, true))
  UNION ALL SELECT 'coordinate_repeats', (SELECT count(*) FROM (SELECT ID FROM (SELECT DISTINCT * FROM ball_by_ball)
        GROUP BY ID, Innings, Overs, BallNumber HAVING count(*) > 1)))
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""


def quality_gate(spark: SparkSession, root: str, raise_on_failure: bool = False) -> DataFrame:
    """Run the blocking checks stage by stage and return the report with a final 'gate' verdict.

    Stages run in order (nulls, uniqueness, orphans, roster, season gaps) and
    later stages are skipped after a failure. With ``raise_on_failure`` a
    failed gate raises :class:`QualityGateError` carrying the report, which
    is how the refresh job stops before any write.
    """
    t = League(spark, root)
    result = qc.run_gate(qc.validation_checks(t.matches, t.balls, t.roster))
    if raise_on_failure:
        qc.enforce(result)
    return qc.gate_report(spark, result)


def reconcile(balls: DataFrame, matches: DataFrame, silver: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Conservation checks from the raw feed through the delivery fact to Gold, one row per check."""
    played = dv.matches_with_deliveries(matches, balls)
    frames = [
        balls.agg(F.count("*").alias("raw_rows"), F.sum("BatsmanRun").alias("raw_bat"), F.sum("TotalRun").alias("raw_total")),
        silver.agg(
            F.count("*").alias("silver_rows"),
            F.count_distinct(F.when(F.col("toss_decision").isNotNull(), F.col("match_id"))).alias("silver_toss"),
        ),
        played.agg(F.count_distinct("match_number").alias("played")),
        tables["top_batsmen"].agg(F.sum("total_runs").alias("tb_runs")),
        tables["player_form"].agg(F.sum("total_runs").alias("pf_runs")),
        tables["player_matchups"].agg(F.sum("runs").alias("pm_runs")),
        tables["phase_analysis"].agg(F.sum("runs").alias("ph_runs"), F.sum("deliveries").alias("ph_deliveries")),
        tables["team_performance"].agg(F.sum("matches_played").alias("tp_apps")),
        tables["toss_analysis"].agg(F.sum("matches").alias("ta_matches")),
    ]
    names = ("raw_rows", "raw_bat", "raw_total", "silver_rows", "silver_toss", "played", "tb_runs", "pf_runs",
             "pm_runs", "ph_runs", "ph_deliveries", "tp_apps", "ta_matches")
    row = qc._fold_one_row_frames(frames, {n: "long" for n in names})
    row = row.select(*[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in names])
    pairs = [
        ("silver_rows", "raw_rows", "silver_rows"),
        ("top_batsmen_runs", "raw_bat", "tb_runs"),
        ("player_form_runs", "raw_bat", "pf_runs"),
        ("player_matchups_runs", "raw_bat", "pm_runs"),
        ("phase_runs", "raw_total", "ph_runs"),
        ("phase_deliveries", "silver_rows", "ph_deliveries"),
        ("team_appearances", "played * 2", "tp_apps"),
        ("toss_matches", "silver_toss", "ta_matches"),
    ]
    stack = "stack({n}, {body}) AS (check, expected, observed)".format(
        n=len(pairs), body=", ".join(f"'{c}', CAST({e} AS BIGINT), CAST({o} AS BIGINT)" for c, e, o in pairs)
    )
    return row.selectExpr(stack).withColumn("passed", F.col("expected") == F.col("observed"))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation of the raw feed, the delivery fact and the Gold tables."""
    t = League(spark, root)
    silver = dv.silver_deliveries(t.balls, t.matches)
    tables = {
        "top_batsmen": gold.top_batsmen(t.balls, t.matches),
        "player_form": gold.player_form(t.balls, t.matches),
        "player_matchups": gold.player_matchups(t.balls, t.matches),
        "phase_analysis": gold.phase_analysis(t.balls, t.matches),
        "team_performance": gold.team_performance(t.balls, t.matches, t.aliases),
        "toss_analysis": gold.toss_analysis(t.balls, t.matches),
    }
    return reconcile(t.balls, t.matches, silver, tables)


def _sum_sql(src: str, col: str) -> str:
    return f"(SELECT CAST(coalesce(sum({col}), 0) AS BIGINT) FROM ({src}))"


def _reconcile_sql() -> str:
    from creaseline.plans import gold_jobs as gj

    silver = "SELECT b.*, m.toss_decision FROM ball_by_ball b JOIN match_info m ON m.match_number = b.ID"
    raw_bat = "(SELECT CAST(coalesce(sum(BatsmanRun), 0) AS BIGINT) FROM ball_by_ball)"
    rows = [
        ("silver_rows", "(SELECT count(*) FROM ball_by_ball)", f"(SELECT count(*) FROM ({silver}))"),
        ("top_batsmen_runs", raw_bat, _sum_sql(gj.TOP_BATSMEN_SQL, "total_runs")),
        ("player_form_runs", raw_bat, _sum_sql(gj.PLAYER_FORM_SQL, "total_runs")),
        ("player_matchups_runs", raw_bat, _sum_sql(gj.PLAYER_MATCHUPS_SQL, "runs")),
        ("phase_runs", "(SELECT CAST(coalesce(sum(TotalRun), 0) AS BIGINT) FROM ball_by_ball)",
         _sum_sql(gj.PHASE_ANALYSIS_SQL, "runs")),
        ("phase_deliveries", f"(SELECT count(*) FROM ({silver}))", _sum_sql(gj.PHASE_ANALYSIS_SQL, "deliveries")),
        ("team_appearances", "(SELECT 2 * count(DISTINCT match_number) FROM match_info "
                             "WHERE match_number IN (SELECT ID FROM ball_by_ball))",
         _sum_sql(gj.TEAM_PERFORMANCE_SQL, "matches_played")),
        ("toss_matches", f"(SELECT count(DISTINCT ID) FROM ({silver}) WHERE toss_decision IS NOT NULL)",
         _sum_sql(gj.TOSS_ANALYSIS_SQL, "matches")),
    ]
    body = " UNION ALL ".join(
        f"SELECT '{c}' AS \"check\", CAST({e} AS BIGINT) AS expected, CAST({o} AS BIGINT) AS observed" for c, e, o in rows
    )
    return f'SELECT "check", expected, observed, expected = observed AS passed FROM ({body})'


RECONCILE_TOTALS_SQL = _reconcile_sql()
