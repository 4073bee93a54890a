"""Chase model jobs: targets, states, split, scaling, weights, scoring, AUC, training and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import chase as ch
from creaseline.operators.deliveries import parse_date
from creaseline.plans import sqltext as q
from creaseline.session import fresh_folder, stored, work_root
from creaseline.sources.tables import League

TEST_FRACTION = 0.2
SEED = 42

# Fixed scoring model: intercept and one coefficient per raw (unscaled) feature, in feature order.
FIXED_MODEL = ch.ChaseModel(
    features=list(ch.FEATURES),
    intercept=0.1,
    coefficients=[-0.05, 0.02, 0.3, 0.1, -0.25],
)


def states(spark: SparkSession, root: str) -> DataFrame:
    t = League(spark, root)
    return ch.chase_states(t.balls, t.matches)


def split_states(spark: SparkSession, root: str) -> DataFrame:
    """Chase states with their match-grouped split, materialised once for repeated passes."""
    work_root(spark)
    return ch.group_split(states(spark, root), "match_id", TEST_FRACTION, SEED).checkpoint()


def chase_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per match: chase target, chasing side and whether it won."""
    t = League(spark, root)
    return ch.chase_targets(t.balls, t.matches)


_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ch.BALL_ORDER + ch.TIE_BREAK)

CHASE_TARGETS_SQL = f"""
WITH {q.DELIVERIES},
m AS (SELECT ID, coalesce(sum(TotalRun) FILTER (WHERE Innings = 1), 0) AS ft,
             count(*) FILTER (WHERE Innings = 1) AS n1, count(*) FILTER (WHERE Innings = 2) AS n2 FROM d GROUP BY ID),
f AS (SELECT ID, coalesce({q.strip_ws('BattingTeam')}, '') AS chasing_team,
             row_number() OVER (PARTITION BY ID ORDER BY {_ORDER}) AS rn FROM d WHERE Innings = 2),
j AS (SELECT m.ID, m.ft, f.chasing_team, coalesce({q.strip_ws('mi.winner')}, '') AS winner
      FROM m JOIN f ON f.ID = m.ID AND f.rn = 1 JOIN match_info mi ON mi.match_number = m.ID
      WHERE m.n1 > 0 AND m.n2 > 0)
SELECT CAST(ID AS VARCHAR) AS match_id, CAST(ft + 1 AS BIGINT) AS target, chasing_team,
       CAST(winner = chasing_team AS BIGINT) AS won
FROM j WHERE winner <> '' AND chasing_team <> ''
"""


def chase_states(spark: SparkSession, root: str) -> DataFrame:
    """Running second-innings state after every ball of every chase."""
    return states(spark, root)


CHASE_STATES_SQL = f"""
WITH t AS ({CHASE_TARGETS_SQL}),
s AS (SELECT DISTINCT * FROM ball_by_ball WHERE Innings = 2),
r AS (SELECT CAST(s.ID AS VARCHAR) AS match_id, t.target, t.won,
             row_number() OVER w AS ball_seq,
             sum(TotalRun) OVER w AS score, sum(IsWicketDelivery) OVER w AS wkts,
             sum(CAST({q.LEGAL_MODEL} AS INTEGER)) OVER w AS legal
      FROM s JOIN t ON t.match_id = CAST(s.ID AS VARCHAR)
      WINDOW w AS (PARTITION BY s.ID ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
x AS (SELECT match_id, ball_seq, CAST(greatest(target - score, 0) AS DOUBLE) AS runs_required,
             CAST(greatest(120 - legal, 0) AS BIGINT) AS balls_remaining,
             CAST(greatest(10 - wkts, 0) AS BIGINT) AS wickets_remaining,
             CASE WHEN legal > 0 THEN score * 6.0 / legal ELSE 0.0 END AS current_run_rate, won FROM r)
SELECT match_id, CAST(ball_seq AS INTEGER) AS ball_seq, runs_required, balls_remaining, wickets_remaining,
       CAST(current_run_rate AS DOUBLE) AS current_run_rate,
       CAST(CASE WHEN balls_remaining > 0 THEN runs_required * 6.0 / balls_remaining ELSE 0.0 END AS DOUBLE)
         AS required_run_rate, won
FROM x
"""

_DRAW = f"CAST(('0x' || substr(md5('{SEED}:' || match_id), 1, 8)) AS BIGINT) / 4294967296.0"

SPLIT_STATES_SQL = f"""
SELECT *, CASE WHEN {_DRAW} < {TEST_FRACTION} THEN 'test' ELSE 'train' END AS split FROM ({CHASE_STATES_SQL})
"""


def group_split(spark: SparkSession, root: str) -> DataFrame:
    """Match-grouped holdout of about a fifth of matches."""
    return ch.group_split(states(spark, root), "match_id", TEST_FRACTION, SEED).select("match_id", "ball_seq", "split")


GROUP_SPLIT_SQL = f"SELECT match_id, ball_seq, split FROM ({SPLIT_STATES_SQL})"


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Chase features standardised with training means and population deviations."""
    rows = split_states(spark, root)
    means, scales = ch.feature_stats(rows.filter(F.col("split") == "train"))
    return ch.scale_features(rows, means, scales)


def _scaled_sql() -> str:
    stats = ", ".join(
        f"avg({f}) AS m_{f}, CASE WHEN coalesce(stddev_pop({f}), 0) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}"
        for f in ch.FEATURES
    )
    cols = ", ".join(f"(x.{f} - st.m_{f}) / st.s_{f} AS {f}" for f in ch.FEATURES)
    return (
        f"WITH x AS ({SPLIT_STATES_SQL}), st AS (SELECT {stats} FROM x WHERE split = 'train') "
        f"SELECT x.match_id, x.ball_seq, {cols} FROM x, st"
    )


SCALE_FEATURES_SQL = _scaled_sql()


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights over the training rows."""
    train = split_states(spark, root).filter(F.col("split") == "train")
    return ch.class_weights(train).select("match_id", "ball_seq", "won", "weight")


CLASS_WEIGHTS_SQL = f"""
WITH x AS (SELECT * FROM ({SPLIT_STATES_SQL}) WHERE split = 'train'),
c AS (SELECT won, count(*) AS nc FROM x GROUP BY won)
SELECT x.match_id, x.ball_seq, x.won, (SELECT count(*) FROM x) / (2.0 * c.nc) AS weight FROM x JOIN c USING (won)
"""


def fixed_model_path(spark: SparkSession) -> str:
    path = fresh_folder(spark, "chase-model")
    ch.save_model(spark, FIXED_MODEL, path)
    return path


def score(states_df: DataFrame, model: ch.ChaseModel) -> DataFrame:
    return states_df.withColumn("win_probability", ch.win_probability(model))


def chase_batch_scoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Win probability of every chase state from a saved model (the fixed model by default)."""
    model = ch.load_model(spark, model_path or fixed_model_path(spark))
    return score(states(spark, root), model).select("match_id", "ball_seq", "win_probability")


_LINEAR = "0.1 + -0.05 * runs_required + 0.02 * balls_remaining + 0.3 * wickets_remaining + 0.1 * current_run_rate " \
          "+ -0.25 * required_run_rate"

CHASE_BATCH_SCORING_SQL = f"""
SELECT match_id, ball_seq, 1.0 / (1.0 + exp(-({_LINEAR}))) AS win_probability FROM ({CHASE_STATES_SQL})
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of the fixed model's win probability on the held-out matches."""
    test = split_states(spark, root).filter(F.col("split") == "test")
    return ch.roc_auc(score(test, FIXED_MODEL))


ROC_AUC_SQL = f"""
WITH s AS (SELECT won, 1.0 / (1.0 + exp(-({_LINEAR}))) AS p FROM ({SPLIT_STATES_SQL}) WHERE split = 'test'),
g AS (SELECT p, sum(won) AS pos, sum(1 - won) AS neg FROM s GROUP BY p),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM c
"""


def train(spark: SparkSession, rows: DataFrame, model_path: str | None = None) -> tuple[ch.ChaseModel, str]:
    """Fit on rows with split 'train' and save the model (features, scaler statistics, coefficients)."""
    model = ch.fit_chase_model(rows.filter(F.col("split") == "train"))
    path = model_path or fresh_folder(spark, "chase-model")
    ch.save_model(spark, model, path)
    return model, path


def question_model(spark: SparkSession, root: str) -> str:
    """Train the chase model on every recorded chase and save it; returns its folder."""
    path = fresh_folder(spark, "chase-model")
    # The fit reads the states several times.
    ch.save_model(spark, ch.fit_chase_model(stored(states(spark, root), "chase-states")), path)
    return path


def chase_model_training(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on a match-grouped split; report held-out ROC-AUC and the row counts of each side."""
    rows = split_states(spark, root)
    _, path = train(spark, rows, model_path)
    model = ch.load_model(spark, path)
    test = rows.filter(F.col("split") == "test")
    auc = ch.roc_auc(score(test, model)).first()["auc"]
    counts = rows.groupBy("split").count().collect()
    by = {r["split"]: r["count"] for r in counts}
    return spark.createDataFrame(
        [(auc, int(by.get("train", 0)), int(by.get("test", 0)))], "test_auc double, train_rows bigint, test_rows bigint"
    )


CALIBRATION_FIRST_TEST_YEAR = 2024


def chase_model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibration by probability decile of a model trained on seasons before 2024, tested on later ones."""
    work_root(spark)
    t = League(spark, root)
    years = t.matches.select(
        F.col("match_number").cast("string").alias("match_id"), F.year(parse_date("match_date")).alias("year")
    ).filter(F.col("year").isNotNull())
    rows = ch.chase_states(t.balls, t.matches).join(years, "match_id", "inner").withColumn(
        "split", F.when(F.col("year") >= CALIBRATION_FIRST_TEST_YEAR, "test").otherwise("train")
    ).checkpoint()
    model, _ = train(spark, rows)
    return ch.calibration_bins(score(rows.filter(F.col("split") == "test"), model))
