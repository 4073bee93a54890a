"""Topic tags, evidence, metrics, reports, retrieval and the whole question job on the question log."""

from __future__ import annotations

import pytest

from creaseline.plans import question_jobs as qj


@pytest.fixture(scope="module")
def links(spark, sf001):
    return qj.QuestionLinks(spark, sf001)


def test_tags(links):
    tags = {r["question_id"]: r for r in links.tags.collect()}
    texts = {r["question_id"]: r["text"] for r in links.c.questions.collect()}
    for qid, r in tags.items():
        t = (texts[qid] or "").lower()
        if "year by year" in t or " season " in f" {t} ":
            assert r["season"]
        if not t.strip():
            assert r["topics"] == []
        if "toss" in t.split():
            assert "toss" in r["topics"]
    assert any("matchups" in r["topics"] for r in tags.values())
    assert any(r["prediction"] for r in tags.values())


def test_report_is_deterministic_and_guarded(links):
    ev = links.evidence().checkpoint()
    a = {r["question_id"]: r["answer"] for r in links.report(ev).collect()}
    b = {r["question_id"]: r["answer"] for r in links.report(ev).collect()}
    assert a == b and all(a.values())
    texts = {r["question_id"]: r["text"] for r in links.c.questions.collect()}
    for qid, ans in a.items():
        t = (texts[qid] or "").lower()
        if "strength" in t and "team_performance" in ans:
            assert "win records only" in ans


def test_retrieval_and_answering(spark, sf001, links):
    hits = qj.retrieve(links, 4, 0.0).collect()
    assert hits and all(r["rank"] <= 4 for r in hits)
    allowed = {r["question_id"]: set(r["topics"]) for r in links.tags.collect()}
    for r in hits:
        topic = {v: k for k, v in qj.TOPIC_SOURCES.items()}[r["source"]]
        assert topic in allowed[r["question_id"]]
    kept = {r["source"] for r in qj.retrieve(links).select("source").distinct().collect()}
    assert kept >= {"player_form", "team_performance", "venue_strategy", "phase_analysis"}
    out = qj.question_answering(spark, sf001)
    assert out.count() == links.c.questions.select("question_id").distinct().count()


# Invented questions: what they are about, sources of the answer, and words it must hold.
ASKED = [
    ("Which team has the best win percentage?", {"team"}, {"team_performance"}, "win percentage"),
    ("How did Ashvale Titans do in season 2019?", {"team"}, set(), "In season 2019 Ashvale Titans won"),
    ("How did Kestrel Gate Chargers do in season 2019?", set(), set(), "In season 2019 Kestrel Gate Royals won"),
    ("Was the season good for Ashvale Titans?", {"team"}, set(), "Name one season"),
    ("Season 1999 for Ashvale Titans", {"team"}, set(), "no clear record"),
    ("Season 2019 or 2020 for Ashvale Titans", {"team"}, set(), "Name one season"),
    ("Should Ashvale Titans chase at Northbank Stadium?", {"team", "venue"}, {"team_performance", "venue_strategy"}, "separate facts"),
    ("Which phase has the fastest run rate?", {"phase"}, {"phase_analysis"}, "Powerplay"),
    ("Who bowls best in the death overs, which bowler?", {"phase"}, {"phase_analysis"}, "The leading wicket-taker: "),
    ("How much does the toss matter?", {"toss"}, {"toss_analysis"}, "win percentage"),
    ("What are the strengths of Ashvale Titans?", {"team"}, {"team_performance"}, "win records only"),
    ("Win probability with runs_required=12, balls_remaining=28", set(), set(), "Chase features missing"),
    ("Win probability with runs_required=12, balls_remaining=28, wickets_remaining=5, current_run_rate=8.0, required_run_rate=2.57", set(), {"chase_model"}, "Estimated win probability"),
    ("Nice weather today", set(), set(), "No supporting evidence"),
    ("", set(), set(), "The question is empty."),
]


def test_season_answers_come_from_that_season(spark, sf001):
    found = {r["question_id"]: r for r in qj.season_question_answers(spark, sf001).collect()}
    assert {r["status"] for r in found.values()} <= {"answered", "refused"} and found
    for r in found.values():
        figures = (r["matches"], r["wins"], r["runs"])
        assert (figures == (None, None, None)) == (r["status"] == "refused")


def test_probabilities_come_from_the_trained_model(spark, sf001):
    rows = qj.question_win_probability(spark, sf001).collect()
    assert rows and all((r["win_probability"] is None) == bool(r["missing"]) for r in rows)
