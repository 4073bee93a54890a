"""Row keys, ordinary CSV, stored versions and published tables, on rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from creaseline.functions.hashing import with_row_key
from creaseline.session import fresh_folder
from creaseline.sources import csv_ingest

FACT = "match_id string, match_date date, runs int"


def keys(df):
    return [r["delivery_key"] for r in with_row_key(df).orderBy("n").collect()]


def test_row_key_sees_microseconds_but_not_time_zone_or_column_order(spark):
    at = dt.datetime(2024, 4, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, at), (1, at + dt.timedelta(microseconds=1)), (1, None)], "n int, at timestamp").checkpoint()
    found = keys(df)
    assert len(set(found)) == 3
    assert sorted(keys(df.select("at", "n"))) == sorted(found)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert sorted(keys(df)) == sorted(found)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reads_doubled_quotes_backslashes_and_line_breaks(spark, tmp_path):
    text = 'name,runs\n"a ""b"", c",1\n"back\\slash",2\nplain \\ one,3\n"x,""",4\n'
    (tmp_path / "plain.csv").write_text(text, encoding="utf-8")
    schema = spark.createDataFrame([], "name string, runs int").schema
    found = {r["runs"]: r["name"] for r in csv_ingest.read_csv(spark, str(tmp_path), schema).collect()}
    assert found == {1: 'a "b", c', 2: "back\\slash", 3: "plain \\ one", 4: 'x,"'}
    rows = spark.createDataFrame([('q"uo"te', 1), ("two\nlines", 2), ("\\", 3)], schema)
    folder = fresh_folder(spark, "csv")
    csv_ingest.write_csv(rows, folder)
    again = csv_ingest.read_csv(spark, folder, schema, multi_line=True).select("name", "runs")
    assert sorted(again.collect()) == sorted(rows.collect())


def test_only_changed_documents_are_embedded(spark):
    from creaseline.plans import retrieval_jobs as rj

    schemas = {
        "player_form": "batter string, matches_played long, total_runs long, avg_runs_per_match double, fours long, sixes long",
        "team_performance": "team string, matches_played long, wins long, win_percentage double",
        "venue_strategy": "venue string, matches long, avg_first_innings_score double, avg_second_innings_score double, chasing_win_percentage double",
        "toss_analysis": "toss_decision string, matches long, toss_winner_wins long, win_percentage double",
        "phase_analysis": "phase string, deliveries long, runs long, fours long, sixes long, wickets long",
    }

    def tables(*batters):
        return {n: spark.createDataFrame([(b, 1, runs, 1.0, 0, 0) for b, runs in batters] if n == "player_form" else [], t) for n, t in schemas.items()}

    def actions(found):
        return {(r["key"], r["action"]) for r in found.collect()}

    def fail(texts):
        raise AssertionError("nothing to embed")

    base = fresh_folder(spark, "published")
    assert actions(rj.publish_and_reindex(tables(("A", 1), ("a", 2), ("C", 3)), base)) == {("A", "insert"), ("a", "insert"), ("C", "insert")}
    short = lambda texts: [[1.0, 2.0]] * len(texts)
    with pytest.raises(rj.rt.IndexRejected):
        rj.publish_and_reindex(tables(("A", 5)), base, short)
    assert {r["key"] for r in rj.published_documents(spark, base)[1].collect()} == {"A", "a", "C"}
    changed = tables(("A", 1), ("a", 5), ("D", 4))
    assert actions(rj.publish_and_reindex(changed, base)) == {("A", "keep"), ("a", "update"), ("C", "delete"), ("D", "insert")}
    assert {r["key"] for r in rj.published_documents(spark, base)[1].collect()} == {"A", "a", "D"}
    assert {a for _, a in actions(rj.publish_and_reindex(changed, base, fail))} == {"keep"}
