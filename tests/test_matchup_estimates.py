"""Expected strike rates: their formula, their laws and how well they foretell later seasons."""

from __future__ import annotations

from creaseline.operators import matchup_estimates as me
from creaseline.plans import gold_jobs, league_jobs
from creaseline.session import fresh_folder
from creaseline.sources.tables import League
from tests.compare import rows_of

COLUMNS = "batter string, bowler string, balls_faced long, runs long, squares long"


def test_more_balls_lean_more_on_the_own_rate(spark):
    # Made-up pairs: two hit every ball for four or for nothing, one met for a single ball.
    pairs = spark.createDataFrame([("A", "X", 60, 240, 960), ("B", "X", 60, 0, 0), ("C", "X", 1, 4, 16), ("D", "X", 30, 60, 240), ("E", "X", 0, 1, 1)], COLUMNS)
    got = {r.batter: r.expected_strike_rate for r in me.matchup_estimates(pairs).collect()}
    overall = 100 * 304 / 151
    assert set(got) == {"A", "B", "C", "D"}
    assert overall < got["C"] < got["A"] < 400 and 0 < got["B"] < overall
    assert got["A"] > 380


def test_pairs_that_say_nothing_get_the_common_rate(spark):
    single = spark.createDataFrame([("A", "X", 1, 4, 16), ("B", "X", 1, 0, 0)], COLUMNS)
    assert [r.expected_strike_rate for r in me.matchup_estimates(single).collect()] == [200.0, 200.0]
    assert me.matchup_estimates(single.limit(0)).count() == 0


def test_estimates_beat_own_rates_on_later_seasons(spark, sf001):
    folder = fresh_folder(spark, "estimates")
    got = league_jobs.matchup_estimates(spark, sf001, folder=folder)
    errors = spark.read.parquet(f"{folder}/errors").first()
    assert errors.pairs >= 400 and errors.estimate < errors.own_rate and errors.estimate <= 1.05 * errors.one_rate
    t = League(spark, sf001)
    before = t.matches.filter("season < '2024'")
    everyone = rows_of(gold_jobs.player_matchups(spark, sf001).filter("balls_faced > 0").select("batter", "bowler", "balls_faced", "runs"))
    assert rows_of(spark.read.parquet(f"{folder}/all").select("batter", "bowler", "balls_faced", "runs")) == everyone
    alone = me.matchup_estimates(me.pair_totals(t.balls, before))
    assert rows_of(alone, 6) == rows_of(got, 6)
