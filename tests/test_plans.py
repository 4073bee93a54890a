"""Plan shape and invariance: no all-pairs joins or row-at-a-time Python, results independent of layout."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from creaseline.operators import gold, linking, misspelling
from creaseline.plans import analytics_jobs as a
from creaseline.plans import chase_jobs as c
from creaseline.plans import gold_jobs as g
from creaseline.plans import quality_jobs as qj
from creaseline.plans import question_jobs as qq
from creaseline.sources.tables import League
from tests.compare import rows_of

JOBS = [
    g.top_batsmen, g.top_bowlers, g.player_matchups, g.team_performance, g.toss_analysis, g.venue_strategy,
    g.phase_analysis, g.team_alias_merge, g.venue_alias_merge, g.season_batting, g.team_venue_record,
    g.bowler_phase_economy, g.partnership_runs, g.bowler_spell_economy, a.overview_kpis, a.leaderboard, a.best_row, a.entity_dictionary,
    qj.check_nulls, qj.check_unique, qj.check_orphans, qj.check_roster, qj.source_audit, qj.source_validation,
    qj.reconcile_totals, c.chase_targets, c.chase_states, c.chase_batch_scoring, qq.entity_mentions, qq.link_players,
    qq.link_teams, qq.link_venues, qq.link_matchups, qq.extract_fields, qq.name_search, qq.lookup_or_top,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_all_pairs_or_python_rows(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    found = [f for f in FORBIDDEN if f in text]
    assert not found, found


def test_reads_only_needed_columns(spark, sf0001):
    text = plan_text(g.toss_analysis(spark, sf0001))
    assert "ReadSchema: struct<ID:bigint>" in text


def test_results_do_not_depend_on_layout(spark, sf001):
    t = League(spark, sf001)
    shuffled = t.balls.orderBy(F.rand(7)).repartition(13)
    reordered = shuffled.select(*reversed(t.balls.columns))
    matches = t.matches.repartition(3)
    for build in (gold.player_matchups, gold.top_batsmen, gold.venue_strategy, gold.phase_analysis):
        assert rows_of(build(reordered, matches)) == rows_of(build(t.balls, t.matches))


@pytest.mark.parametrize(("job", "shuffles"), [(g.player_matchups, 3), (c.chase_states, 2)], ids=["player_matchups", "chase_states"])
def test_the_feed_is_shuffled_once(spark, sf0001, job, shuffles):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan_text(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    # The feed and the match rows by match; head-to-head records then sum up by pair.
    assert text.split("\n\n")[0].count("Exchange") <= shuffles


@pytest.mark.parametrize("job", [qj.check_unique, qj.source_audit, qj.source_validation], ids=lambda job: job.__name__)
def test_repeats_are_counted_by_short_digests(spark, sf0001, job):
    keys = [line for line in plan_text(job(spark, sf0001)).splitlines() if line.startswith("Keys")]
    assert any("digest" in line for line in keys)
    assert not any("FieldersInvolved" in line for line in keys)


def estimated_large(spark, rows, *names):
    """A table of a few rows that Spark takes for a large one, as it does names that come from the feed."""
    return spark.range(10**8).filter(F.col("id") < len(rows)).select(
        *[F.get(F.array(*[F.lit(r[i]) for r in rows]), F.col("id").cast("int")).alias(name) for i, name in enumerate(names)])


TEXT_JOINS = {
    "link_venues": lambda asked, names, aliases: linking.link_venues(asked, names.select(F.col("name").alias("venue")), aliases),
    "link_players": lambda asked, names, aliases: linking.link_players(asked, names),
    "misspelt_names": lambda asked, names, aliases: misspelling.misspelt_names(asked, names),
}


@pytest.mark.parametrize("job", TEXT_JOINS)
def test_texts_taken_apart_are_not_broadcast(spark, job):
    asked = spark.range(1).select(F.col("id").alias("question_id"), F.concat(F.lit("how many runs at the river ground "), F.col("id").cast("string")).alias("text"))
    names = estimated_large(spark, [("batter", "K Talara"), ("venue", "River Ground")], "kind", "name")
    aliases = estimated_large(spark, [("venue", "river", "River Ground")], "kind", "label", "canonical")
    assert "BroadcastExchange" not in plan_text(TEXT_JOINS[job](asked, names, aliases))
