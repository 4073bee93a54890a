"""The league's results against its deliveries: the DuckDB statement and a few hand-worked matches."""

from __future__ import annotations

import datetime as dt

import pytest

from creaseline.operators.super_overs import result_audit
from creaseline.plans import super_over_jobs as j
from creaseline.sources.tables import League
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(j.league_result_audit(spark, root), duck(root), j.LEAGUE_RESULT_AUDIT_SQL)


def test_worked_matches(spark, sf0001):
    """Made-up matches: a clear win sent twice, a wrong margin, a level one with its super over, one without a second innings."""
    t, at = League(spark, sf0001), dt.datetime(2020, 1, 1)
    rows = [(1, 1, 0, 6, "Reds"), (1, 1, 0, 6, "Reds"), (1, 2, 0, 4, "blues"), (2, 1, 0, 6, "Reds"), (2, 2, 0, 1, "Blues"), (3, 1, 0, 2, "Reds"), (3, 2, 1, 2, "Blues"), (3, 2, 0, 6, "Blues"), (4, 1, 0, 3, "Reds")]
    balls = spark.createDataFrame([(m, i, o, 1, r, team, at) for m, i, o, r, team in rows], "ID long, Innings int, Overs int, BallNumber int, TotalRun int, BattingTeam string, FeedTime timestamp")
    flags = spark.createDataFrame([(3, 1, at, 1)], "ID long, BallNumber int, FeedTime timestamp, SuperOver int")
    matches = spark.createDataFrame([(1, "Reds", 2), (2, "Reds", 4), (3, "Blues", 0), (4, "Reds", 3), (5, None, None)], "match_number long, winner string, result_margin int")
    got = {r.match_number: (r.feed_winner, r.feed_margin, r.agrees) for r in result_audit(balls, matches, t.aliases, flags).collect()}
    assert got == {1: ("Reds", 2, True), 2: ("Reds", 5, False), 3: (None, 0, True), 4: (None, None, False)}
