"""Match briefings and registered players' records, against their DuckDB statements and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creaseline.operators import previews
from creaseline.operators.careers import scorecard_name
from creaseline.operators.deliveries import fact_deliveries
from creaseline.plans import gold_jobs as g
from creaseline.plans import league_jobs as j
from creaseline.session import fresh_folder
from creaseline.sources.tables import League
from tests.compare import assert_same, rows_of
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [(j.match_previews, j.MATCH_PREVIEWS_SQL), (j.registered_careers, j.REGISTERED_CAREERS_SQL),
                                     (j.bowling_careers, j.BOWLING_CAREERS_SQL), (g.venue_phase_scoring, g.VENUE_PHASE_SCORING_SQL)])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_later_matches_change_no_preview(spark, sf001):
    t = League(spark, sf001)
    early = t.matches.filter(F.col("season") < "2015")
    before = previews.match_previews(previews.match_results(t.balls, early, t.aliases))
    kept = j.match_previews(spark, sf001).join(early.select("match_number"), "match_number", "left_semi")
    assert rows_of(before) == rows_of(kept)


def test_every_run_belongs_to_a_player_or_is_reported(spark, sf001):
    t = League(spark, sf001)
    folder = fresh_folder(spark, "unlinked")
    linked = j.registered_careers(spark, sf001, folder).agg(F.sum("total_runs")).first()[0]
    unlinked = spark.read.parquet(folder)
    assert {r[0] for r in unlinked.select("reason").distinct().collect()} <= {"not registered", "shared within the team", "shared between other teams"}
    runs = fact_deliveries(t.balls, t.matches).agg(F.sum("BatsmanRun")).first()[0]
    assert linked + unlinked.agg(F.sum("runs")).first()[0] == runs


def test_scorecard_names(spark):
    names = spark.createDataFrame([("Ana Bel Corwood",), (" Zoë  Łuk ",), ("Solo",), ("",), (None,)], "name string")
    assert [r[0] for r in names.select(scorecard_name(F.col("name"))).collect()] == ["ab corwood", "z łuk", "solo", "", None]
