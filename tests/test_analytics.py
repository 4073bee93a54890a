"""Delivery-level and analytics jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creaseline.plans import analytics_jobs as a
from creaseline.plans import delivery_jobs as d
from creaseline.plans import gold_jobs as g
from tests.compare import assert_same, rows_of
from tests.conftest import duck

CASES = [
    (d.standardize_types, d.STANDARDIZE_TYPES_SQL),
    (d.lenient_coerce, d.LENIENT_COERCE_SQL),
    (d.delivery_flags, d.DELIVERY_FLAGS_SQL),
    (d.phase_assign, d.PHASE_ASSIGN_SQL),
    (d.canonical_names, d.CANONICAL_NAMES_SQL),
    (d.alias_catalog, d.ALIAS_CATALOG_SQL),
    (a.phase_rates, a.PHASE_RATES_SQL),
    (a.matchup_profile, a.MATCHUP_PROFILE_SQL),
    (a.overview_kpis, a.OVERVIEW_KPIS_SQL),
    (a.leaderboard, a.LEADERBOARD_SQL),
    (a.best_row, a.BEST_ROW_SQL),
    (a.entity_dictionary, a.ENTITY_DICTIONARY_SQL),
    (a.team_lookup, a.TEAM_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_delivery_key_is_content_key(spark, odd):
    keyed = d.delivery_key(spark, odd)
    assert keyed.filter(F.length("delivery_key") != 64).count() == 0
    distinct_rows = keyed.drop("delivery_key").distinct().count()
    assert keyed.select("delivery_key").distinct().count() == distinct_rows
    reordered = keyed.drop("delivery_key").select(*reversed(keyed.drop("delivery_key").columns))
    from creaseline.operators.deliveries import with_delivery_key

    again = with_delivery_key(reordered).select("delivery_key")
    assert rows_of(again) == rows_of(keyed.select("delivery_key"))


def test_silver_written_and_complete(spark, sf001):
    silver = d.silver_deliveries(spark, sf001)
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM ball_by_ball WHERE ID IN (SELECT match_number FROM match_info)").fetchone()[0]
    assert silver.count() == n
    assert silver.columns[0] == "delivery_key" and len(silver.columns) == 25


def test_lookups(spark, sf001):
    form = {r["batter"]: r for r in g.player_form(spark, sf001).collect()}
    some = sorted(form)[:2]
    got = a.player_lookup(spark, sf001, some + some[:1] + ["Nobody Atall"]).collect()
    assert sorted(r["batter"] for r in got) == some
    long = a.compare_players(spark, sf001, some).collect()
    assert len(long) == 8 and {r["metric"] for r in long} == {"Total Runs", "Avg Runs Per Match", "Fours", "Sixes"}
    v1 = a.venue_lookup(spark, sf001, "Ashvale Bowl, Ashvale").collect()
    v2 = a.venue_lookup(spark, sf001, "  ashvale bowl ").collect()
    assert v1 == v2 and len(v1) == 1
    t = a.team_lookup(spark, sf001, ["kestrel gate chargers", "Kestrel Gate Royals ", "No Such Side"]).collect()
    assert [r["team"] for r in t] == ["Kestrel Gate Royals"]
    mm = a.matchup_lookup(spark, sf001).collect()
    assert len({r["batter"] for r in mm}) == 1 and len(mm) > 1
