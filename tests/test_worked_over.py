"""One invented over and a half, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt

from creaseline.operators import gold

SCHEMA = """ID long, Innings int, Overs int, BallNumber int, Batter string, Bowler string, NonStriker string, ExtraType string,
    BatsmanRun int, ExtrasRun int, TotalRun int, IsWicketDelivery int, PlayerOut string, Kind string, FieldersInvolved string,
    BattingTeam string, FeedTime timestamp"""
MATCH = """match_number long, match_date string, season string, team1 string, team2 string, toss_winner string, toss_decision string,
    winner string, result_margin int, player_of_match string, venue string, city string, match_type string"""
# over, ball, batter, extra, runs off the bat, extras, player out, kind
BALLS = [
    (0, 1, "A", None, 4, 0, None, None), (0, 2, "A", "wides", 0, 1, None, None), (0, 3, "A", "noballs", 6, 1, None, None), (0, 4, "A", "legbyes", 0, 1, None, None),
    (0, 5, "B", None, 0, 0, "B", "run out"), (0, 6, "A", None, 6, 0, None, None), (6, 1, "A", None, 0, 0, "A", "caught"), (15, 1, "C", None, 1, 0, None, None),
    (15, 2, "D", None, 0, 0, "D", "retired hurt"),
]


def tables(spark):
    at = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1, o, n, b, "Z", "N", x, r, e, r + e, int(out is not None), out, kind, None, "Reds", at) for o, n, b, x, r, e, out, kind in BALLS]
    match = (1, "2024-04-01", "2024", "Reds", "Blues", "Reds", "bat", "Reds", 10, None, "Oval", None, "League")
    return spark.createDataFrame([*rows, rows[0]], SCHEMA), spark.createDataFrame([match], MATCH)


def test_figures_worked_by_hand(spark):
    balls, matches = tables(spark)
    batting = {r["batter"]: r.asDict() for r in gold.top_batsmen(balls, matches).collect()}
    assert {b: (r["total_runs"], r["fours"], r["sixes"]) for b, r in batting.items()} == {"A": (16, 1, 2), "B": (0, 0, 0), "C": (1, 0, 0), "D": (0, 0, 0)}
    assert {r["bowler"]: r["wickets"] for r in gold.top_bowlers(balls, matches).collect()} == {"Z": 1}
    pairs = {r["batter"]: (r["balls_faced"], r["runs"], r["dismissals"]) for r in gold.player_matchups(balls, matches).collect()}
    assert pairs == {"A": (4, 16, 1), "B": (1, 0, 0), "C": (1, 1, 0), "D": (1, 0, 0)}
    phases = {r["phase"]: tuple(r)[1:] for r in gold.phase_analysis(balls, matches).collect()}
    assert phases == {"Powerplay": (6, 19, 1, 2, 1), "Middle": (1, 0, 0, 0, 1), "Death": (2, 1, 0, 0, 1)}
