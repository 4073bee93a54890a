"""Low, par and high scores from merged summaries, against the scores themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.operators import par_scores as ps
from creaseline.plans.league_jobs import venue_phase_par_scores


def fits(scores: np.ndarray, row) -> bool:
    """Whether each returned value has about the right share of the scores below it."""
    return all((scores < row[n]).mean() <= q + 0.01 and (scores <= row[n]).mean() >= q - 0.01 for n, q in ps.SHARES.items())


def test_error_stays_small_after_merging_many_scores(spark):
    # Made-up scores: 40 seasons of 20,000 innings each, far more than a sketch keeps, and higher every season.
    scores = spark.range(800_000).select((F.col("id") % 40).cast("string").alias("season"), (F.pmod(F.xxhash64("id"), F.lit(1000)) + F.col("id") % 40 * 20).alias("runs"))
    sketches = scores.groupBy("season").agg(F.count("*").alias("innings"), F.kll_sketch_agg_bigint("runs", F.lit(ps.SKETCH_SIZE)).alias("scores"))
    row = ps.par_scores(sketches.withColumns({"venue": F.lit("V"), "phase": F.lit("Death")})).first()
    assert row.innings == 800_000 and fits(scores.toPandas()["runs"].to_numpy(), row)
