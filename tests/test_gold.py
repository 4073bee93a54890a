"""Gold tables against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from creaseline.plans import gold_jobs as g
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (g.top_batsmen, g.TOP_BATSMEN_SQL),
    (g.player_form, g.PLAYER_FORM_SQL),
    (g.top_bowlers, g.TOP_BOWLERS_SQL),
    (g.player_matchups, g.PLAYER_MATCHUPS_SQL),
    (g.team_performance, g.TEAM_PERFORMANCE_SQL),
    (g.toss_analysis, g.TOSS_ANALYSIS_SQL),
    (g.venue_strategy, g.VENUE_STRATEGY_SQL),
    (g.phase_analysis, g.PHASE_ANALYSIS_SQL),
    (g.team_alias_merge, g.TEAM_ALIAS_MERGE_SQL),
    (g.venue_alias_merge, g.VENUE_ALIAS_MERGE_SQL),
    (g.season_batting, g.SEASON_BATTING_SQL),
    (g.team_venue_record, g.TEAM_VENUE_RECORD_SQL),
    (g.bowler_phase_economy, g.BOWLER_PHASE_ECONOMY_SQL),
    (g.partnership_runs, g.PARTNERSHIP_RUNS_SQL),
    (g.bowler_spell_economy, g.BOWLER_SPELL_ECONOMY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gold_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
