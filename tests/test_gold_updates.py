"""Gold tables kept up to date from match shares equal full builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creaseline.operators import gold
from creaseline.plans.gold_updates import current_gold, refresh_gold
from creaseline.session import fresh_folder
from creaseline.sources.tables import League
from tests.conftest import data_root


def full_build(balls, matches, aliases):
    return {
        "top_batsmen": gold.top_batsmen(balls, matches),
        "top_bowlers": gold.top_bowlers(balls, matches),
        "team_performance": gold.team_performance(balls, matches, aliases),
        "toss_analysis": gold.toss_analysis(balls, matches),
        "player_matchups": gold.player_matchups(balls, matches),
        "player_form": gold.player_form(balls, matches),
        "venue_strategy": gold.venue_strategy(balls, matches),
        "phase_analysis": gold.phase_analysis(balls, matches),
    }


def rows(df):
    return {tuple(r) for r in df.collect()}


def figures(tables):
    """{(source, key, bowler, measure): value}, without top_batsmen."""
    found = {}
    for name, df in tables.items():
        keys = 2 if name == "player_matchups" else 1
        for r in df.collect() if name != "top_batsmen" else ():
            for measure, value in list(r.asDict().items())[keys:]:
                found[name, r[0], r[1] if keys == 2 else "", measure] = None if value is None else float(value)
    return found


@pytest.fixture(scope="module")
def history(spark):
    """Three states of one league: up to April, all of it, and with corrections made up for the test."""
    league = League(spark, f"{data_root()}/sf0.001")
    balls, matches = league.balls.checkpoint(), league.matches.checkpoint()
    cutoff = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
    early = (balls.filter(F.col("FeedTime") < F.lit(cutoff)), matches.filter("match_date < '2026-04-15'"))
    some = [r[0] for r in matches.join(balls, matches.match_number == balls.ID, "left_semi").orderBy("match_number").select("match_number").limit(3).collect()]
    corrected = balls.filter(f"ID != {some[0]} or Innings = 1").withColumn("Batter", F.when(F.col("ID") == some[1], "Z Newcomer").otherwise(F.col("Batter")))
    renamed = matches.withColumn("winner", F.when(F.col("match_number") == some[2], F.col("team2")).otherwise(F.col("winner")))
    return [early, (balls, matches), (corrected, renamed), (balls, matches)], league.aliases


def test_every_refresh_equals_a_full_build(spark, history):
    states, aliases = history
    base, before = fresh_folder(spark, "gold-updates"), {}
    for balls, matches in states:
        listed = refresh_gold(balls, matches, aliases, base)
        moved = {tuple(r)[:4]: tuple(r)[4:] for r in listed.collect()}
        expected, found = full_build(balls, matches, aliases), current_gold(spark, base)
        assert set(found) == set(expected)
        for name, table in expected.items():
            assert found[name].columns == table.columns
            assert rows(found[name]) == rows(table), name
        after = figures(expected)
        assert moved == {k: (before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
        before = after
        assert refresh_gold(balls, matches, aliases, base).count() == 0


def test_only_changed_matches_enter_the_ledger(spark, history):
    states, aliases = history
    base = fresh_folder(spark, "gold-updates")
    refresh_gold(*states[1], aliases, base)
    refresh_gold(*states[2], aliases, base)
    entries = spark.read.parquet(f"{base}/shares/pairs").groupBy("refresh").agg(F.count_distinct("match_id").alias("n")).collect()
    assert sorted(r.n for r in entries)[0] == 2 and len(entries) == 2
