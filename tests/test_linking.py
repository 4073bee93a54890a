"""Linking jobs against brute-force Python versions of the same rules, on the regular and odd tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from creaseline.plans import question_jobs as qj


def clean(x: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", x.lower()).strip()


def blank(t) -> bool:
    return t is None or t.strip() == ""


def mentioned(text, name) -> bool:
    if blank(text) or clean(name) == "":
        return False
    return f" {clean(name)} " in f" {clean(text)} "


def sole(values):
    values = set(values)
    return next(iter(values)) if len(values) == 1 else None


def link_rule(text, names):
    if blank(text):
        return None
    hits = {n for n in names if mentioned(text, n)}
    if len(hits) == 1:
        return next(iter(hits))
    if hits:
        return None
    words = set(re.findall("[a-z]+", text.lower()))
    return sole(n for n in names if n.strip().split()[-1].lower() in words)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def ctx(request, spark):
    root = request.getfixturevalue(request.param)
    c = qj.QuestionContext(spark, root)
    d = c.dictionary.toPandas()
    q = c.questions.toPandas().drop_duplicates("question_id")[["question_id", "text"]]
    return {
        "spark": spark, "root": root, "q": q,
        "names": {k: sorted(d[d.kind == k].name) for k in ("batter", "bowler", "team", "venue")},
        "teams": c.t.teams.toPandas(), "aliases": c.t.aliases.toPandas(),
    }


def _text(r):
    return None if pd.isna(r.text) else r.text


def test_entity_mentions(ctx):
    got = {tuple(r) for r in qj.entity_mentions(ctx["spark"], ctx["root"]).collect()}
    want = set()
    for r in ctx["q"].itertuples():
        for kind, names in ctx["names"].items():
            for n in names:
                if mentioned(_text(r), n):
                    want.add((r.question_id, kind, n))
    assert got == want


def test_link_players(ctx):
    got = {r["question_id"]: (r["batter"], r["bowler"]) for r in qj.link_players(ctx["spark"], ctx["root"]).collect()}
    want = {r.question_id: (link_rule(_text(r), ctx["names"]["batter"]), link_rule(_text(r), ctx["names"]["bowler"]))
            for r in ctx["q"].itertuples()}
    assert got == want


def test_link_teams(ctx):
    teams = ctx["names"]["team"]
    codes = [(c.lower(), n) for c, n in zip(ctx["teams"].short_code, ctx["teams"].team_name)]
    want = {}
    for r in ctx["q"].itertuples():
        t = _text(r)
        if blank(t):
            want[r.question_id] = None
            continue
        cands = {n for n in teams if mentioned(t, n)}
        cands |= {n for c, n in codes if n in teams and re.search(rf"(?<![a-z0-9_]){re.escape(c)}(?![a-z0-9_])", t.lower())}
        want[r.question_id] = sole(cands)
    got = {r["question_id"]: r["team"] for r in qj.link_teams(ctx["spark"], ctx["root"]).collect()}
    assert got == want


def test_link_venues(ctx):
    venues = ctx["names"]["venue"]
    a = ctx["aliases"]
    amap = {l: c for k, l, c in zip(a.kind, a.label, a.canonical) if k == "venue"}
    vwords = {}
    for v in venues:
        for w in set(v.strip().lower().split()):
            vwords.setdefault(w, set()).add(v)
    want = {}
    for r in ctx["q"].itertuples():
        t = _text(r)
        res = None
        if not blank(t):
            hits = {v for v in venues if mentioned(t, v)}
            if len(hits) == 1:
                res = next(iter(hits))
            else:
                sub = {v for v in venues if v.lower() in t.lower()}
                later = next(iter(sub)) if len(sub) == 1 else None
                if later is None:
                    for w in re.findall("[a-z]+", t.lower()):
                        if len(w) > 3 and len(vwords.get(w, ())) == 1:
                            later = next(iter(vwords[w]))
                            break
                res = amap.get(later.lower(), later) if later is not None else None
        want[r.question_id] = res
    got = {r["question_id"]: r["venue"] for r in qj.link_venues(ctx["spark"], ctx["root"]).collect()}
    assert got == want


def test_link_matchups(ctx):
    want = {}
    for r in ctx["q"].itertuples():
        t = _text(r)
        if t is None:
            continue
        m = re.search(r"\b(against|versus|vs)\b", t, re.I)
        if not m:
            continue
        want[r.question_id] = (link_rule(t[: m.start()], ctx["names"]["batter"]),
                               link_rule(t[m.end():], ctx["names"]["bowler"]))
    rows = qj.link_matchups(ctx["spark"], ctx["root"]).collect()
    assert {r["question_id"]: (r["batter"], r["bowler"]) for r in rows} == want
    linked = [r for r in rows if r["batter"] and r["bowler"]]
    assert all((r["runs"] is None) == (r["balls_faced"] is None) for r in linked)


FEATURES = ("runs_required", "balls_remaining", "wickets_remaining", "current_run_rate", "required_run_rate")


def test_extract_fields(ctx):
    want = {}
    for r in ctx["q"].itertuples():
        t = _text(r)
        if t is None:
            continue
        vals = {}
        for f in FEATURES:
            pat = r"(?<![A-Za-z0-9])" + f.replace("_", "[ _]+") + r"\s*[=:]\s*(-?\d+(?:\.\d+)?)"
            m = re.search(pat, t, re.I | re.ASCII)
            vals[f] = float(m.group(1)) if m else None
        if any(v is not None for v in vals.values()):
            want[r.question_id] = (tuple(vals[f] for f in FEATURES), tuple(f for f in FEATURES if vals[f] is None))
    got = {r["question_id"]: (tuple(r[f] for f in FEATURES), tuple(r["missing"]))
           for r in qj.extract_fields(ctx["spark"], ctx["root"]).collect()}
    assert got == want and len(got) > 0


def test_name_search(ctx, spark):
    terms = spark.createDataFrame(
        [("bowler", ctx["names"]["bowler"][0].split()[-1].upper()), ("batter", "  " + ctx["names"]["batter"][0].lower()),
         ("team", "kestrel gate chargers"), ("venue", "ashvale bowl, ashvale"), ("venue", ""), ("team", "zzz"),
         ("batter", ctx["names"]["batter"][1][1:5])],
        "kind string, term string",
    )
    got = {(r["kind"], r["term"]): r["name"] for r in qj.name_search(spark, ctx["root"], terms).collect()}
    a = ctx["aliases"]
    amap = {(k, l): c for k, l, c in zip(a.kind, a.label, a.canonical)}
    for (kind, term), name in got.items():
        q = term
        if kind in ("team", "venue"):
            q = amap.get((kind, term.strip().lower()), term)
        qk = q.strip().lower()
        names = ctx["names"][kind]
        exact = sorted(n for n in names if n.strip().lower() == qk)
        if exact:
            want = exact[0]
        else:
            subs = [n for n in names if qk in n.strip().lower()]
            if len(subs) == 1:
                want = subs[0]
            elif kind == "bowler":
                want = sole(n for n in names if n.strip().split()[-1].lower() == qk)
            else:
                want = None
        assert name == want, (kind, term)


def test_lookup_or_top(ctx, spark):
    rows = qj.lookup_or_top(spark, ctx["root"]).collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r["question_id"], []).append(r)
    assert set(by_q) == set(ctx["q"].question_id)
    for qid, rs in by_q.items():
        if not rs[0]["resolved"]:
            assert len(rs) == min(5, len(ctx["names"]["team"]))
            assert [r["win_percentage"] for r in rs] == sorted((r["win_percentage"] for r in rs), reverse=True)
        else:
            assert len(rs) == 1
