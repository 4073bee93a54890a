"""What the steps on deliveries shuffle, read from their plans and jobs."""

from __future__ import annotations

import datetime as dt

from creaseline.operators import deliveries as dv
from creaseline.operators.super_overs import flagged_fact
from creaseline.sources.store import by_match_bucket
from creaseline.sources.tables import League, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_delivery_keys_are_worked_out_after_the_rows_are_dealt_out(spark, sf0001):
    t = League(spark, sf0001)
    steps = plan(dv.silver_deliveries(t.balls, t.matches, lambda rows: by_match_bucket(rows, "ID"), ["match_bucket"]))
    assert steps.index("sha2(") < steps.index("RebalancePartitions") and steps.count("sha2(") == 1


def test_flagged_fact_is_not_joined_by_delivery_key(spark, sf0001):
    t = League(spark, sf0001)
    joins = [line for line in plan(flagged_fact(t.balls, t.matches, read_table(spark, sf0001, "super_over_flags"))).splitlines() if "Join " in line]
    assert len(joins) == 2 and not any("delivery_key" in line for line in joins)
