"""Chase win-probability model: targets, running innings state, split, scaling, weights, fit, scoring, AUC.

The running state is a running sum per match over second-innings deliveries
in (over, ball, feed time) order, with the remaining columns as a tie-break so
the order is total and repeatable. By default one window per match does it; a
range-partitioned form splits an oversized match across tasks. Model statistics (feature means, deviations,
class counts, coefficients) are a handful of numbers; they live on the driver
like any fitted Spark ML model's parameters, and scoring is a native column
expression, so it stays in whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.cricket import INNINGS_BALLS, INNINGS_WICKETS, legal_model
from creaseline.functions.text import strip_ws
from creaseline.operators.deliveries import distinct_balls

FEATURES = ("runs_required", "balls_remaining", "wickets_remaining", "current_run_rate", "required_run_rate")

# Order of second-innings deliveries; the remaining feed columns break ties.
BALL_ORDER = ("Overs", "BallNumber", "FeedTime")
TIE_BREAK = ("Batter", "Bowler", "NonStriker", "ExtraType", "BatsmanRun", "ExtrasRun", "TotalRun",
             "IsWicketDelivery", "PlayerOut", "Kind", "FieldersInvolved", "BattingTeam")


def _innings_sums() -> dict[str, Column]:
    """First-innings runs, deliveries of both innings and the side on strike when the chase began, over a match's rows."""
    second = F.col("Innings") == 2
    first_ball = F.struct(*[F.col(c) for c in BALL_ORDER + TIE_BREAK])
    return {
        "first_total": F.sum(F.when(F.col("Innings") == 1, F.col("TotalRun")).otherwise(0)),
        "n1": F.count_if(F.col("Innings") == 1),
        "n2": F.count_if(second),
        "chasing_team": F.min_by(F.when(second, F.coalesce(strip_ws("BattingTeam"), F.lit(""))), F.when(second, first_ball)),
    }


def _decided(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows of matches with both innings, a known chasing side and a winner, with ``target`` and ``won``."""
    winners = matches.select(F.col("match_number").alias("ID"), F.coalesce(strip_ws("winner"), F.lit("")).alias("winner"))
    known = rows.join(winners, "ID").filter("n1 > 0 and n2 > 0 and winner != '' and chasing_team != ''")
    return known.withColumns({"target": (F.col("first_total") + 1).cast("long"), "won": (F.col("winner") == F.col("chasing_team")).cast("long")})


def chase_targets(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: target (first-innings total + 1), chasing side and whether it won."""
    per_match = distinct_balls(balls).groupBy("ID").agg(*[c.alias(n) for n, c in _innings_sums().items()])
    return _decided(per_match, matches).select(F.col("ID").cast("string").alias("match_id"), "target", "chasing_team", "won")


def running_totals(rows: DataFrame, key: str, order: Sequence[Column], sums: dict[str, Column],
                   pieces: int | None = None) -> DataFrame:
    """Per row: its 1-based position within ``key`` in ``order`` and running sums up to and including it.

    With ``pieces`` the rows are range-partitioned on (key, order), so a key
    holding a large share of the rows spans many partitions: running sums are
    computed inside each (partition, key) piece, and each piece adds the
    totals of the key's earlier pieces from a small table of piece totals.
    Without it, one window per key does the work.
    """
    names = list(sums)
    if pieces is None:
        w = Window.partitionBy(key).orderBy(*order)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select("*", F.row_number().over(w).alias("_seq"), *[c.over(upto).alias(n) for n, c in sums.items()])
    from creaseline.session import work_root

    work_root(rows.sparkSession)
    # Range boundaries are sampled, so the pieces are fixed once (checkpointed) before both uses below.
    ranged = rows.repartitionByRange(pieces, F.col(key), *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_piece", key).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", F.row_number().over(w).alias("_lseq"), *[c.over(upto).alias(f"_l_{n}") for n, c in sums.items()])
    totals = local.groupBy("_piece", key).agg(F.max("_lseq").alias("_cnt"), *[F.max_by(f"_l_{n}", "_lseq").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_piece", key, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_o_seq"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    j = local.join(offsets, ["_piece", key], "inner")
    return j.select(
        *rows.columns, (F.col("_lseq") + F.col("_o_seq")).alias("_seq"),
        *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in names],
    )


def chase_states(balls: DataFrame, matches: DataFrame, pieces: int | None = None) -> DataFrame:
    """Running state after every second-innings ball of every chase, with the outcome label.

    ``pieces`` switches the running sums to the range-partitioned form that
    splits a very large match across tasks (see :func:`running_totals`).
    """
    if pieces is None:
        # Everything is worked out within the match, so the feed is dealt out by match once.
        match = Window.partitionBy("ID")
        whole = distinct_balls(balls).withColumns({n: c.over(match) for n, c in _innings_sums().items()})
        rows = _decided(whole.filter("Innings = 2"), matches)
    else:
        second = distinct_balls(balls.filter(F.col("Innings") == 2))
        targets = chase_targets(balls, matches).select(F.col("match_id").cast("long").alias("ID"), "target", "won")
        rows = second.join(targets, "ID")
    order = [F.col(c).asc_nulls_first() for c in BALL_ORDER + TIE_BREAK]
    sums = {
        "score": F.sum("TotalRun"),
        "wickets": F.sum("IsWicketDelivery"),
        "legal": F.sum(legal_model().cast("int")),
    }
    state = running_totals(rows, "ID", order, sums, pieces).select(
        F.col("ID").cast("string").alias("match_id"), "target", "won", F.col("_seq").alias("ball_seq"), "score", "wickets", "legal"
    )
    runs_required = F.greatest(F.col("target") - F.col("score"), F.lit(0)).cast("double")
    balls_remaining = F.greatest(F.lit(INNINGS_BALLS) - F.col("legal"), F.lit(0)).cast("long")
    return state.select(
        "match_id",
        F.col("ball_seq").cast("int"),
        runs_required.alias("runs_required"),
        balls_remaining.alias("balls_remaining"),
        F.greatest(F.lit(INNINGS_WICKETS) - F.col("wickets"), F.lit(0)).cast("long").alias("wickets_remaining"),
        F.when(F.col("legal") > 0, F.col("score") * 6.0 / F.col("legal")).otherwise(0.0).alias("current_run_rate"),
        F.when(balls_remaining > 0, runs_required * 6.0 / balls_remaining).otherwise(0.0).alias("required_run_rate"),
        "won",
    )


def split_draw(group: str, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on (seed, group value)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(group).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def group_split(df: DataFrame, group: str = "match_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' or 'train' per group, so no group lands on both sides."""
    return df.withColumn("split", F.when(split_draw(group, seed) < test_fraction, "test").otherwise("train"))


@dataclass
class ChaseModel:
    """A fitted chase model: feature order, scaler statistics and logistic coefficients."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    means: list[float] = field(default_factory=list)
    scales: list[float] = field(default_factory=list)

    def __post_init__(self):
        if not self.means:
            self.means = [0.0] * len(self.features)
        if not self.scales:
            self.scales = [1.0] * len(self.features)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> ChaseModel:
        return ChaseModel(**json.loads(text))


def save_model(spark: SparkSession, model: ChaseModel, path: str) -> None:
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str, required: Sequence[str] = FEATURES) -> ChaseModel:
    """Load a saved model once and check it names every required feature."""
    model = ChaseModel.from_json(spark.read.parquet(path).first()["model"])
    missing = [f for f in required if f not in model.features]
    if missing:
        raise ValueError(f"model lacks features: {', '.join(missing)}")
    return model


def scaled(model: ChaseModel, feature: str) -> Column:
    i = model.features.index(feature)
    return (F.col(feature).cast("double") - F.lit(model.means[i])) / F.lit(model.scales[i])


def win_probability(model: ChaseModel, features: Sequence[str] = FEATURES) -> Column:
    """Positive-class probability; null when any feature is null (never imputed)."""
    for f in features:
        if f not in model.features:
            raise ValueError(f"model lacks feature {f}")
    linear = F.lit(model.intercept)
    for f in features:
        linear = linear + F.lit(model.coefficients[model.features.index(f)]) * scaled(model, f)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))


def feature_stats(train: DataFrame, features: Sequence[str] = FEATURES) -> tuple[list[float], list[float]]:
    """Training means and population deviations (0 replaced by 1)."""
    row = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features],
    ).first()
    means = [float(row[f"m_{f}"]) for f in features]
    scales = []
    for f in features:
        s = row[f"s_{f}"]
        scales.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
    return means, scales


def scale_features(df: DataFrame, means: Sequence[float], scales: Sequence[float],
                   features: Sequence[str] = FEATURES) -> DataFrame:
    cols = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(features, means, scales)]
    return df.select("match_id", "ball_seq", *cols)


class SingleClassError(ValueError):
    pass


def class_counts(train: DataFrame, label: str = "won") -> dict[int, int]:
    return {r[label]: r["count"] for r in train.groupBy(label).count().collect()}


def class_weights(train: DataFrame, label: str = "won") -> DataFrame:
    """Balanced weights n / (2 n_c); fewer than two classes is an error."""
    counts = class_counts(train, label)
    if len([c for c in counts if c is not None]) < 2:
        raise SingleClassError("training rows hold fewer than two classes")
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for c, k in counts.items():
        weight = F.when(F.col(label) == F.lit(c), F.lit(n / (2.0 * k))).otherwise(weight)
    return train.withColumn("weight", weight)


def fit_chase_model(train: DataFrame, features: Sequence[str] = FEATURES, label: str = "won",
                    max_iter: int = 1000) -> ChaseModel:
    """Weighted L2 logistic regression on standardised features (inverse strength 1).

    Spark minimises ``(1/sum w) * weighted log-loss + (reg/2) |b|^2``; with
    ``reg = 1 / sum w`` that is the weighted log-loss sum plus half the squared
    norm, the objective of an inverse-strength-1 penalty.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    means, scales = feature_stats(train, features)
    weighted = class_weights(train, label)
    total_weight = float(weighted.agg(F.sum("weight")).first()[0])
    rows = weighted.select(
        *[((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(features, means, scales)],
        F.col(label).cast("double").alias("label"), "weight",
    )
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / total_weight,
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-9,
    )
    fitted = lr.fit(assembled)
    return ChaseModel(list(features), float(fitted.intercept), [float(x) for x in fitted.coefficients], means, scales)


def roc_auc(scored: DataFrame, score: str = "win_probability", label: str = "won") -> DataFrame:
    """Exact ROC-AUC (ties count one half) with the class counts; null when a class is absent."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spark = scored.sparkSession
    rows = scored.filter(F.col(score).isNotNull())
    counts = rows.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    p, n = int(counts["p"] or 0), int(counts["n"] or 0)
    auc = None
    if p > 0 and n > 0:
        ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_label", metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(rows.select(F.col(score).cast("double"), F.col(label).cast("double").alias("_label"))))
    return spark.createDataFrame([(auc, p, n)], "auc double, positives bigint, negatives bigint")


def calibration_bins(scored: DataFrame, score: str = "win_probability", label: str = "won", bins: int = 10) -> DataFrame:
    """Rows, mean prediction and observed rate per probability decile (1.0 falls in the last bin)."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.count("*").alias("rows"), F.avg(score).alias("mean_predicted"), F.avg(F.col(label).cast("double")).alias("observed_rate"))
    )
