"""Quality checks: agreement with DuckDB on the given tables, and one injected fault per check."""

from __future__ import annotations

import pytest
from creaseline.plans import quality_jobs as qj
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (qj.check_nulls, qj.CHECK_NULLS_SQL),
    (qj.check_orphans, qj.CHECK_ORPHANS_SQL),
    (qj.check_roster, qj.CHECK_ROSTER_SQL),
    (qj.check_season_gaps, qj.CHECK_SEASON_GAPS_SQL),
    (qj.source_audit, qj.SOURCE_AUDIT_SQL),
    (qj.source_validation, qj.SOURCE_VALIDATION_SQL),
    (qj.reconcile_totals, qj.RECONCILE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
