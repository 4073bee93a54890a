"""Chase model: features and scoring against DuckDB, the split's grouping, the model's fit and AUC."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.operators import chase as ch
from creaseline.plans import chase_jobs as cj
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (cj.chase_targets, cj.CHASE_TARGETS_SQL),
    (cj.chase_states, cj.CHASE_STATES_SQL),
    (cj.group_split, cj.GROUP_SPLIT_SQL),
    (cj.scale_features, cj.SCALE_FEATURES_SQL),
    (cj.class_weights, cj.CLASS_WEIGHTS_SQL),
    (cj.chase_batch_scoring, cj.CHASE_BATCH_SCORING_SQL),
    (cj.roc_auc, cj.ROC_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, digits=7)


def test_split_groups_and_share(spark, sf001):
    s = cj.group_split(spark, sf001)
    per_match = s.groupBy("match_id").agg(F.count_distinct("split").alias("k"), F.first("split").alias("split"))
    assert per_match.filter(F.col("k") > 1).count() == 0
    n = per_match.count()
    share = per_match.filter(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= max(0.02, 3 * math.sqrt(0.16 / n))


def test_fit_matches_newton_solution(spark, sf001):
    """The fitted coefficients minimise the weighted log-loss sum plus half the squared norm."""
    rows = cj.split_states(spark, sf001)
    train = rows.filter(F.col("split") == "train")
    model = ch.fit_chase_model(train)
    weighted = ch.class_weights(train).toPandas()
    X = np.column_stack([(weighted[f].astype(float) - m) / s for f, m, s in zip(ch.FEATURES, model.means, model.scales)])
    X = np.column_stack([np.ones(len(X)), X])
    y = weighted["won"].to_numpy(float)
    w = weighted["weight"].to_numpy(float)
    beta = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + np.r_[0, beta[1:]]
        hess = (X * (w * p * (1 - p))[:, None]).T @ X + np.diag(np.r_[0, np.ones(len(beta) - 1)])
        beta -= np.linalg.solve(hess, grad)
    got = np.r_[model.intercept, model.coefficients]
    assert np.allclose(got, beta, atol=2e-3), (got, beta)


def test_training_reaches_quality_bar(spark, sf001):
    row = cj.chase_model_training(spark, sf001).first()
    assert row["test_auc"] >= 0.80 and row["train_rows"] > 0 and row["test_rows"] > 0


def test_calibration_bar(spark, sf001):
    """The bar is checked on the largest tables: three test seasons of sf0.01 hold too few matches for stable deciles."""
    bins = cj.chase_model_calibration(spark, sf001.replace("sf0.01", "sf0.1")).collect()
    total = sum(b["rows"] for b in bins)
    err = sum(b["rows"] * abs(b["mean_predicted"] - b["observed_rate"]) for b in bins) / total
    assert err <= 0.10


def test_missing_feature_fails(spark, sf001, tmp_path):
    broken = ch.ChaseModel(["runs_required"], 0.0, [1.0])
    path = str(tmp_path / "m")
    ch.save_model(spark, broken, path)
    with pytest.raises(ValueError):
        ch.load_model(spark, path)
    nulls = spark.createDataFrame([(None, 1, 1, 1.0, 1.0)], "runs_required double, balls_remaining long, "
                                  "wickets_remaining long, current_run_rate double, required_run_rate double")
    assert nulls.select(ch.win_probability(cj.FIXED_MODEL)).first()[0] is None


def test_range_partitioned_running_sums_equal_window(spark, sf001):
    """Splitting matches across range partitions gives the same states as one window per match."""
    from creaseline.sources.tables import League
    from tests.compare import rows_of

    t = League(spark, sf001)
    plain = ch.chase_states(t.balls, t.matches)
    split = ch.chase_states(t.balls, t.matches, pieces=37)
    assert rows_of(split, 9) == rows_of(plain, 9)
    one_match = t.balls.filter(F.col("ID") == t.balls.select(F.min("ID")).first()[0])
    hot = ch.chase_states(one_match, t.matches, pieces=16)
    assert rows_of(hot, 9) == rows_of(ch.chase_states(one_match, t.matches), 9)


def test_question_model_is_fitted_on_stored_states(spark, sf0001, monkeypatch):
    read = []
    monkeypatch.setattr(cj.ch, "fit_chase_model", lambda rows: read.extend(rows.inputFiles()) or cj.FIXED_MODEL)
    cj.question_model(spark, sf0001)
    assert read and not any("ball_by_ball" in file for file in read)
