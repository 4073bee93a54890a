"""Answers whether to chase: made-up matches worked by hand."""

from __future__ import annotations

import datetime as dt

from creaseline.operators import chase_decisions as cd
from creaseline.sources.tables import League

AT = dt.datetime(2020, 1, 1)


def test_records_answer_questions(spark, sf0001):
    balls, matches = League(spark, sf0001).balls, League(spark, sf0001).matches
    # match, team that bats first, chasing team, winner, ground; the last one's chasing side isn't playing
    played = [(1, "Reds", "Blues", "Blues", "Oval"), (2, "Blues", "Reds", "Blues", "Oval"), (3, "Reds", "Blues", "Reds", None), (4, "Reds", "Greens", "Reds", "Park"), (5, "Reds", "Greys", "Reds", "Oval")]
    sides = {5: ("Reds", "Blues")}
    rows = [dict(ID=m, Innings=i, Overs=0, BallNumber=1, Batter="a", Bowler="b", NonStriker="c", BatsmanRun=i, ExtrasRun=0, TotalRun=i, IsWicketDelivery=0, BattingTeam=team, FeedTime=AT)
            for m, first, second, _, _ in played for i, team in ((1, first), (2, second))]
    feed = spark.createDataFrame([tuple(r.get(c) for c in balls.columns) for r in rows], balls.schema)
    office = [dict(match_number=m, team1=sides.get(m, (a, b))[0], team2=sides.get(m, (a, b))[1], winner=w, venue=v) for m, a, b, w, v in played]
    record = spark.createDataFrame([tuple(r.get(c) for c in matches.columns) for r in office], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in matches.schema))
    records = cd.chase_records(feed, record, League(spark, sf0001).aliases)

    asked = {1: "Should Blues chase at the Oval?", 2: "should we BAT first?", 3: "Should Reds field?", 4: "Who chases best?", 5: "Should Greens chase at the Oval?", 6: "Should Blues battle on?", 7: None}
    questions = spark.createDataFrame([*asked.items(), (1, asked[1])], "question_id long, text string")
    teams = spark.createDataFrame([(1, "Blues"), (2, None), (3, "Reds"), (5, "Greens")], "question_id long, team string")
    venues = spark.createDataFrame([(1, "Oval"), (5, "Oval")], "question_id long, venue string")
    got = {r.question_id: r for r in cd.chase_decision_answers(questions, teams, venues, records).collect()}
    assert {k: tuple(r[c] for c in cd.COUNTS) for k, r in got.items()} == {1: (1, 1, 1, 1), 2: (4, 1, 4, 3), 3: (1, 0, 3, 2), 5: (0, 0, 0, 0)}
    assert got[1].answer == "Blues won 1 of 1 matches chasing and 1 of 1 batting first at Oval."
    assert got[2].answer == "All teams together won 1 of 4 matches chasing and 3 of 4 batting first over all grounds."
