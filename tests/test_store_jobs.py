"""Manifest, run log, CSV exports, the encoder and the Gold loader: checked against SQL, laws or Python."""

from __future__ import annotations

import glob
import hashlib
import os
import re
import tempfile

import numpy as np
from creaseline.operators import retrieval as rt
from creaseline.plans import analytics_jobs as aj
from creaseline.plans import refresh_jobs as rj
from tests.conftest import duck


def test_run_log_counts(spark, sf001):
    log = rj.run_log_append(spark, sf001).collect()
    assert len(log) == 1
    want = duck(sf001).execute(rj.RUN_LOG_COUNTS_SQL).fetchone()
    got = tuple(log[0][c] for c in ("delivery_count", "match_count", "player_count", "team_count", "season_count"))
    assert got == tuple(want)


def test_leaderboard_csv_files(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="exports-"), "out")
    boards = rj.leaderboard_export(spark, sf001, folder).collect()
    for board in ("batters", "bowlers", "teams", "toss"):
        files = glob.glob(os.path.join(folder, board, "part-*.csv"))
        assert len(files) == 1
        lines = open(files[0], encoding="utf-8").read().splitlines()
        assert lines[0] == "rank,name,value"
        ranks = [int(line.split(",")[0]) for line in lines[1:]]
        assert ranks == sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) == len([b for b in boards if b["board"] == board])
    assert max(b["rank"] for b in boards if b["board"] == "batters") <= 10


def _python_vector(text: str, dim: int) -> np.ndarray:
    toks = [t for t in re.sub(r"[^a-z0-9]+", " ", text.lower()).strip().split(" ") if t]
    v = np.zeros(dim)
    for t in toks:
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % dim] += 1
    n = np.linalg.norm(v)
    return v / n if n else v


def test_encoder_matches_its_rule(spark, sf001):
    docs = aj.GoldViews(spark, sf001)
    rows = rt.embed(rt.gold_documents({
        "player_form": docs.form, "team_performance": docs.teams_merged, "venue_strategy": docs.venues_merged,
        "toss_analysis": docs.toss, "phase_analysis": docs.phases,
    })).limit(40).collect()
    for r in rows:
        assert np.allclose(np.array(r["vector"], dtype=float), _python_vector(r["text"], rt.DEFAULT_DIM), atol=1e-6)
    empty = spark.createDataFrame([("?",), ("",)], "text string")
    assert all(sum(abs(x) for x in r["vector"]) == 0 for r in rt.embed(empty).collect())


def test_gold_tables_load_counts(spark, sf001):
    got = {r["table_name"]: r["rows"] for r in rj.gold_tables_load(spark, sf001).collect()}
    g = aj.GoldViews(spark, sf001)
    assert got["team_performance"] == g.teams_merged.count()
    assert got["venue_strategy"] == g.venues_merged.count()
    assert got["player_matchups"] == g.matchups.count()
    assert set(got) == {"player_matchups", "player_form", "team_performance", "venue_strategy", "toss_analysis",
                        "phase_analysis"}
