"""What to expect when a batter meets a bowler, also where they have met for a few balls only.

A pair's own strike rate says little after six balls and a lot after sixty. How
much it says is estimated from all pairs: from how widely runs vary from ball to
ball within a pair, and how far pairs lie apart beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import legal_gold
from creaseline.operators.deliveries import fact_deliveries

PAIR = ["batter", "bowler"]


def pair_totals(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """``(batter, bowler, balls_faced, runs, squares)`` per pair; ``squares`` sums the squared runs of each ball."""
    return fact_deliveries(balls, matches).groupBy(F.col("Batter").alias("batter"), F.col("Bowler").alias("bowler")).agg(
        F.count_if(legal_gold()).alias("balls_faced"),
        F.sum("BatsmanRun").alias("runs"),
        F.sum(F.col("BatsmanRun") * F.col("BatsmanRun")).alias("squares"),
    )


def steadying_balls(pairs: DataFrame) -> tuple[float, float | None]:
    """The runs per ball of all pairs, and after how many balls a pair's own rate counts as much as that.

    Where pairs differ hardly more than chance explains, they are taken to differ
    by the standard error of that estimate, the most that it can't rule out. The
    second figure is null where no pair has met for more than one ball, or there
    is one pair only: nothing then says how much an own rate means.
    """
    n, rate = F.col("balls_faced"), F.col("runs") / F.col("balls_faced")
    t = pairs.agg(
        F.count("*").alias("pairs"), F.sum(n).cast("double").alias("balls"), F.sum("runs").cast("double").alias("runs"), F.sum(n * n).cast("double").alias("sizes"),
        F.sum(F.col("squares") - F.col("runs") * rate).alias("within"), F.sum(F.col("runs") * rate).alias("between"),
    ).first()
    if not t.pairs:
        return 0.0, None
    mean = t.runs / t.balls
    if t.balls == t.pairs or t.pairs == 1:
        return mean, None
    chance, spread = t.within / (t.balls - t.pairs), t.balls - t.sizes / t.balls
    apart = (t.between - mean * t.runs - (t.pairs - 1) * chance) / spread
    apart = max(apart, chance * (2 * (t.pairs - 1)) ** 0.5 / spread)
    return mean, chance / apart if apart > 0 else None


def matchup_estimates(pairs: DataFrame) -> DataFrame:
    """``(batter, bowler, balls_faced, runs, expected_strike_rate)`` per row of :func:`pair_totals` with a legal ball."""
    pairs = pairs.filter("balls_faced > 0")
    mean, steadying = steadying_balls(pairs)
    expected = F.lit(mean) if steadying is None else (F.col("runs") + mean * steadying) / (F.col("balls_faced") + steadying)
    return pairs.select(*PAIR, "balls_faced", "runs", (expected * 100).alias("expected_strike_rate"))


def estimate_errors(estimates: DataFrame, later: DataFrame) -> DataFrame:
    """How far three forecasts lie from the pairs' later strike rates: mean squared errors, weighted by later balls.

    One row: ``pairs`` that met again, and the errors of the ``estimate``, of the
    pair's ``own_rate`` and of ``one_rate`` for all. ``later`` has the columns of
    :func:`pair_totals`.
    """
    overall = estimates.agg(F.sum("runs") * 100 / F.sum("balls_faced")).first()[0]
    met = estimates.join(later.filter("balls_faced > 0").select(*PAIR, F.col("balls_faced").alias("weight"), (F.col("runs") * 100 / F.col("balls_faced")).alias("actual")), PAIR)
    forecasts = {"estimate": F.col("expected_strike_rate"), "own_rate": F.col("runs") * 100 / F.col("balls_faced"), "one_rate": F.lit(overall)}
    errors = [(F.sum(F.col("weight") * (f - F.col("actual")) ** 2) / F.sum("weight")).alias(name) for name, f in forecasts.items()]
    return met.agg(F.count("*").alias("pairs"), *errors)
