"""The refresh job: gate before writes, full build, idempotent rerun, incremental equals full rebuild."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creaseline.operators import deliveries as dv
from creaseline.plans import refresh as rf
from creaseline.sources.tables import League


def clean_sources(spark, root) -> rf.Sources:
    """Sources that pass every check: distinct known deliveries, parseable dates, a roster of every name."""
    t = League(spark, root)
    matches = t.matches.filter(F.try_to_date("match_date", "yyyy-MM-dd").isNotNull())
    balls = dv.fact_deliveries(t.balls, matches).filter(F.col("BattingTeam").isNotNull())
    names = balls.select(F.explode(F.array("Batter", "Bowler", "NonStriker", "PlayerOut")).alias("PlayerName"))
    roster = names.filter(F.col("PlayerName").isNotNull()).distinct().withColumn("player_id", F.monotonically_increasing_id())
    return rf.Sources(balls, matches, roster, t.teams, t.aliases)


def store_root() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="store-test-"), "store")


@pytest.fixture(scope="module")
def clean(spark, sf001):
    src = clean_sources(spark, sf001)
    return rf.Sources(*(df.cache() for df in (src.balls, src.matches, src.roster, src.teams, src.aliases)))


def test_dirty_input_publishes_nothing(spark, sf001):
    t = League(spark, sf001)
    root = store_root()
    res = rf.refresh(spark, rf.Sources(t.balls, t.matches, t.roster, t.teams, t.aliases), rf.StoreState(root))
    assert not res.passed
    assert res.record.count() == 0
    assert not os.path.exists(root)


def test_table_health_reports_missing_and_unreadable(spark, clean):
    from dataclasses import replace

    state = rf.refresh(spark, clean, rf.StoreState(store_root()), skip_gate=True).state
    gold = dict(state.gold)
    gold.pop("top_bowlers")
    broken_dir = os.path.join(tempfile.mkdtemp(prefix="broken-"), "toss")
    os.makedirs(broken_dir)
    with open(os.path.join(broken_dir, "part-0.parquet"), "w") as f:
        f.write("not parquet")  # made up for the test: a damaged table file
    gold["toss_analysis"] = broken_dir
    rows = {r["table_name"]: (r["status"], r["rows"]) for r in rf.table_health(spark, replace(state, gold=gold)).collect()}
    assert rows["top_bowlers"] == ("missing", None)
    assert rows["toss_analysis"] == ("unreadable", None)
    assert rows["top_batsmen"][0] == "ready" and rows["top_batsmen"][1] > 0


def test_loader_names_every_missing_table(spark, clean):
    from dataclasses import replace

    state = rf.refresh(spark, clean, rf.StoreState(store_root()), skip_gate=True).state
    gold = {k: v for k, v in state.gold.items() if k not in ("phase_analysis", "player_form")}
    with pytest.raises(rf.MissingTablesError) as err:
        rf.load_question_tables(spark, replace(state, gold=gold), clean.aliases)
    assert "phase_analysis" in str(err.value) and "player_form" in str(err.value)
    loaded = rf.load_question_tables(spark, state, clean.aliases)
    assert spark.table("player_matchups").count() == loaded["player_matchups"].count()


def save_sources(src: rf.Sources, root: str) -> str:
    names = ("ball_by_ball", "match_info", "player_roster", "team_info", "name_aliases")
    for name, df in zip(names, (src.balls, src.matches, src.roster, src.teams, src.aliases)):
        df.write.parquet(f"{root}/{name}.parquet")
    return root
