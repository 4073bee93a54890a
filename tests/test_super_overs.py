"""Tables that keep super overs apart, against their DuckDB statements and their laws."""

from __future__ import annotations

import pytest

from creaseline.operators.super_overs import changed_figures
from creaseline.plans import super_over_jobs as j
from creaseline.plans.delivery_jobs import silver_deliveries
from creaseline.session import fresh_folder
from tests.compare import assert_same, rows_of
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [(j.batting_position_form, j.BATTING_POSITION_FORM_SQL), (j.season_standings, j.SEASON_STANDINGS_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_corrections_never_raise_a_count(spark, sf001):
    folder = fresh_folder(spark, "corrections")
    rows = j.super_over_corrections(spark, sf001, folder).collect()
    con = duck(sf001)
    balls = con.execute("SELECT count(*) FROM super_over_flags WHERE SuperOver > 0").fetchone()[0]
    assert bool(rows) == bool(balls)
    fact = spark.read.parquet(f"{folder}/deliveries")
    assert rows_of(fact.drop("super_over")) == rows_of(silver_deliveries(spark, sf001))
    left_out = con.execute(f"WITH {j.REGULAR} SELECT (SELECT count(*) FROM d) - (SELECT count(*) FROM r)").fetchone()[0]
    assert fact.filter("super_over").dropDuplicates(["delivery_key"]).count() == left_out
    counts = {"total_runs", "runs", "wickets", "deliveries", "balls_faced", "fours", "sixes", "matches"}
    for r in rows:
        assert r["before"] != r["after"]
        if r["measure"] in counts:
            assert r["before"] is not None and (r["after"] or 0) <= r["before"], r
    total = con.execute(f"WITH {j.REGULAR} SELECT (SELECT sum(TotalRun) FROM d) - (SELECT sum(TotalRun) FROM r)").fetchone()[0]
    assert sum(r["before"] - r["after"] for r in rows if (r["source"], r["measure"]) == ("phase_analysis", "runs")) == (total or 0)


def test_whole_rows_are_compared_before_figures_are_listed(spark):
    table = "batter string, bowler string, runs long, rate double"
    before = spark.createDataFrame([("A", "Z", 4, 1.5), ("B", "Z", 6, None), (None, "Z", 3, 1.0), ("C", None, 1, None), ("D", "Z", None, 2.0)], table)
    after = spark.createDataFrame([("A", "Z", 4, 1.5), ("B", "Z", 2, None), (None, "Z", 3, 2.0), ("D", "Z", 0, 2.0), ("E", "Y", 0, None)], table)
    changed = changed_figures(before, after, "pairs", "batter", "bowler")
    assert {tuple(r) for r in changed.collect()} == {
        ("pairs", "B", "Z", "runs", 6.0, 2.0), ("pairs", None, "Z", "rate", 1.0, 2.0), ("pairs", "C", None, "runs", 1.0, None),
        ("pairs", "D", "Z", "runs", None, 0.0), ("pairs", "E", "Y", "runs", None, 0.0),
    }
    steps = changed._jdf.queryExecution().optimizedPlan().toString()
    assert steps.count("Generate") == 1 and steps.index("Generate") < steps.index("Aggregate")
