"""Low, par and high scores of an innings phase at each ground.

Each season's scores are stored as one quantile sketch per ground and phase.
Sketches merge, so any range of seasons is answered without the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.seasons import phase_innings

#: Size of a sketch. Up to this many scores are kept as they are; beyond it, a rank is off by about 0.2%.
SKETCH_SIZE = 2000
SHARES = {"low_score": 0.1, "par_score": 0.5, "high_score": 0.9}


def score_summaries(balls: DataFrame, matches: DataFrame, aliases: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``(season, venue, phase, innings, scores)``: how many innings had the phase, and the sketch of their runs in it."""
    scores = phase_innings(balls, matches, aliases).join(matches.select(F.col("match_number").alias("ID"), "season"), "ID")
    return scores.groupBy("season", "venue", "phase").agg(
        F.count("*").alias("innings"), F.kll_sketch_agg_bigint(F.col("runs").cast("long"), F.lit(size)).alias("scores")
    )


def par_scores(summaries: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """``(venue, phase, innings, low_score, par_score, high_score)`` over the seasons from ``first`` to ``last``.

    The scores that 10%, 50% and 90% of the innings don't exceed.
    """
    if first is not None:
        summaries = summaries.filter(F.col("season") >= first)
    if last is not None:
        summaries = summaries.filter(F.col("season") <= last)
    merged = summaries.groupBy("venue", "phase").agg(F.sum("innings").alias("innings"), F.kll_merge_agg_bigint("scores").alias("scores"))
    return merged.select("venue", "phase", "innings", *[F.kll_sketch_get_quantile_bigint("scores", F.lit(q)).cast("double").alias(n) for n, q in SHARES.items()])
