"""No table with a row for each question or match is broadcast, however small its files look."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creaseline.operators import deliveries as dv
from creaseline.operators import followups as fu
from creaseline.session import fresh_folder


def broadcast(df, key: str) -> list[str]:
    """The joins on ``key`` that send one side to every task."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin [" in line and f"[{key}#" in line]


def rows(spark, columns: str, *values: str):
    """A table that Spark knows to be small; its questions are made up for the test."""
    return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t({columns})")


def linked(spark):
    players = rows(spark, "question_id, batter, bowler", "(1L, 'A Oro', 'B Sel')")
    teams = rows(spark, "question_id, team", "(1L, 'Oro Owls')")
    venues = rows(spark, "question_id, venue", "(1L, 'Oro Oval')")
    matchups = rows(spark, "question_id, batter, bowler, balls_faced, runs, strike_rate, dismissals", "(1L, 'A Oro', 'B Sel', 6L, 9L, 150D, 0L)")
    return players, teams, venues, matchups, rows(spark, "question_id, kind, name", "(1L, 'batter', 'A Oro')")


def test_matches_of_deliveries(spark):
    balls, matches = rows(spark, "ID, Overs", "(1L, 0), (2L, 0)"), rows(spark, "match_number", "(1L)")
    known = dv.of_known_matches(balls, matches)
    assert not broadcast(known, "ID") and [r["ID"] for r in known.collect()] == [1]


def test_followups(spark):
    asked = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 9), "A Oro"), (2, dt.datetime(2024, 1, 1, 9, 5), None)], "question_id long, asked_at timestamp, batter string")
    asked = asked.select("*", F.lit("u").alias("user"), *[F.lit(None).cast("string").alias(c) for c in ("bowler", "team")])
    folder = fresh_folder(spark, "asked")
    asked.write.parquet(folder)
    found = fu.resolve_followups(spark.read.parquet(folder))
    assert not broadcast(found, "user") and {r["question_id"]: r["carried_from"] for r in found.collect()} == {1: None, 2: 1}
