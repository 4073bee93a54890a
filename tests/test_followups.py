"""Follow-up questions and team strength, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

from creaseline.operators.followups import resolve_followups
from creaseline.operators.strength import season_team_strength

START = dt.datetime(2025, 4, 1, 22, 0)


def slow_followups(questions):
    found = set()
    for user in {q[1] for q in questions}:
        before = opened = named = None
        for number, _, at, *names in sorted((q for q in questions if q[1] == user), key=lambda q: (q[2], q[0])):
            if before is None or at - before > dt.timedelta(minutes=30):
                opened, named = at, None
            before = at
            if any(names):
                found.add((number, opened, *names, None))
                named = (number, names)
            else:
                found.add((number, opened, *(named[1] if named else [None] * 3), named and named[0]))
    return found


def test_names_carry_over_within_a_session(spark):
    rng = random.Random(2)
    names = lambda: rng.choice([(None, None, None)] * 3 + [("K Talara", None, None), (None, "Z Oro", "Hawks")])
    questions = [(i, rng.choice(["web", "app"]), START + dt.timedelta(minutes=rng.choice([0, 30, 31, 5]) + 25 * rng.randrange(400)), *names()) for i in range(400)]
    table = spark.createDataFrame(questions, "question_id long, user string, asked_at timestamp, batter string, bowler string, team string")
    assert {tuple(r) for r in resolve_followups(table).collect()} == slow_followups(questions)


def test_strength_is_the_likeliest_rating(spark):
    rng = random.Random(3)
    teams = ["A", "B", "C", "D"]
    pairs = [rng.sample(teams, 2) for _ in range(25)] + [["A", "E"]] * 3  # E loses every match
    matches = [(i, a.lower() if i % 5 == 0 else a, b, a, a if rng.random() < 0.7 or b == "E" else b, "v", "2020") for i, (a, b) in enumerate(pairs)]
    matches += [(100, "A", "B", "A", None, "v", "2020"), (101, "A", "A", "A", "A", "v", "2020"), (102, "C", "D", "C", "D", "v", "2021")]
    matches = [(n, a, b, t, a if w.upper() == a.upper() else b, v, s) if w else (n, a, b, t, w, v, s) for n, a, b, t, w, v, s in matches]
    table = spark.createDataFrame(matches, "match_number long, team1 string, team2 string, toss_winner string, winner string, venue string, season string")
    aliases = spark.createDataFrame([("team", t.lower(), t) for t in "ABCDE"], "kind string, label string, canonical string")
    found = {(r.season, r.team): r for r in season_team_strength(table, table, aliases).collect()}
    games = [(w.upper(), (b if w.upper() == a.upper() else a).upper()) for n, a, b, _, w, _, s in matches if s == "2020" and w and a != b]
    s = dict.fromkeys("ABCDE", 0.0)
    for _ in range(6000):  # plain gradient steps
        slope = {t: -v for t, v in s.items()}
        for w, l in games:
            upset = 1 / (1 + math.exp(s[w] - s[l]))
            slope[w] += upset
            slope[l] -= upset
        s = {t: v + 0.05 * slope[t] for t, v in s.items()}
    for team, rating in s.items():
        row = found["2020", team]
        assert (row.played, row.won) == (sum(team in g for g in games), sum(team == g[0] for g in games))
        assert abs(row.win_chance - 1 / (1 + math.exp(-rating))) < 1e-9
    assert found["2021", "C"].win_chance + found["2021", "D"].win_chance == 1 and len(found) == 7
