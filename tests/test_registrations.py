"""Players registered twice: what counts as evidence, odd records, and the counts of all pairs against brute force."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from creaseline.operators import registrations as rg

SCHEMA = "record_id string, PlayerName string, DateOfBirth date, TeamName string, PlayerRole string, BattingStyle string, BowlingStyle string"


def roster(spark, extra=()):
    """Made-up players with different names and dates of birth, and further rows."""
    first, last = ("Arun", "Belo", "Cato", "Dima", "Egon", "Faro", "Gino", "Hale"), ("Marwick", "Norling", "Ospreyd", "Pellino", "Quarrie", "Rostovy")
    people = [(f"p{i:02d}", f"{first[i % 8]} {last[i % 6]}", dt.date(1985 + i % 17, 1 + i % 12, 1 + i % 28), f"Team {i % 5}", ("Batter", "Bowler")[i % 2], "Right", None) for i in range(24)]
    return spark.createDataFrame(people + list(extra), SCHEMA)


def test_changed_details_and_odd_records(spark):
    base = roster(spark).filter("record_id = 'p03'").first()
    extra = [
        ("q1", f"  {base.PlayerName.upper()} ", base.DateOfBirth, None, base.PlayerRole, "Right", None),
        ("q2", "D" + base.PlayerName[2:], base.DateOfBirth, "Team 4", base.PlayerRole, "Right", ""),
        ("q3", base.PlayerName, base.DateOfBirth + dt.timedelta(days=1), base.TeamName, base.PlayerRole, "Right", None),
        ("q4", base.PlayerName, base.DateOfBirth + dt.timedelta(days=900), base.TeamName, base.PlayerRole, "Right", None),
        ("q5", None, base.DateOfBirth, base.TeamName, base.PlayerRole, "Right", None),
        ("q6", " ", None, None, None, None, None),
    ]
    got = rg.duplicate_registrations(roster(spark, extra)).collect()
    pairs = {(r.record_a, r.record_b) for r in got}
    assert {("p03", "q1"), ("p03", "q2"), ("p03", "q3"), ("q1", "q2"), ("q1", "q3")} <= pairs
    assert not {r for pair in pairs for r in pair} & {"q4", "q5", "q6"}
    assert all(0.5 <= r.probability <= 1 and r.record_a < r.record_b for r in got)


def test_no_records_and_no_repeats(spark):
    assert rg.duplicate_registrations(roster(spark).limit(0)).count() == 0
    assert rg.duplicate_registrations(roster(spark)).count() == 0


def test_counts_of_all_pairs(spark):
    people = rg._details(roster(spark, [("x", "Arun Marwick", None, None, "Bowler", None, None), ("y", "Aun Marwick", dt.date(1985, 1, 2), None, None, None, None)]))
    rows = people.collect()
    got = dict(zip(rg.DETAILS, rg.pair_counts(people).tolist()))
    for detail in ("birth", "team", "role", "batting", "bowling"):
        want = [0.0, 0.0, 0.0]
        for a, b in combinations([r[detail] for r in rows if r[detail] is not None], 2):
            want[rg.SAME if a == b else rg.NEAR if detail == "birth" and abs((a - b).days) == 1 else rg.DIFFERENT] += 1
        assert got[detail] == want
    assert got["name"][rg.NEAR] >= 2 and got["name"][rg.SAME] == sum(a["name"] == b["name"] for a, b in combinations(rows, 2))


def test_quality_of_found_pairs(spark):
    pairs = "record_a string, record_b string"
    known = spark.createDataFrame([("a", "copy-a"), ("b", "copy-b")], pairs)
    found = spark.createDataFrame([("a", "copy-a"), ("a", "copy-b"), ("a", "b")], pairs)
    assert tuple(rg.linkage_quality(found, known).first()) == (2, 1, 0.5, 0.5)
    assert tuple(rg.linkage_quality(found.limit(0), known.limit(0)).first()) == (0, 0, None, None)


@pytest.mark.parametrize("case", [str.lower, str.title])
def test_case_is_no_evidence(spark, case):
    extra = [("z", case("arun marwick"), dt.date(1985, 1, 1), None, None, None, None)]
    assert rg.duplicate_registrations(roster(spark, extra)).filter(F.col("record_b") == "z").count() == 1
