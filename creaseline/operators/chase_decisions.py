"""Whether to chase or bat first: a side's own record of both at a ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.aliases import canonical_column, canonical_names
from creaseline.operators.chase import chase_targets
from creaseline.operators.linking import distinct_questions

#: Questions about what to do after winning the toss.
DECISION = r"(?is)\bshould\b.*\b(chase|bat|field)\b"
COUNTS = ("chased", "chases_won", "defended", "defences_won")


def chase_records(balls: DataFrame, matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """How often each team chased and defended at each ground, and won; null stands for every team or every match."""
    chases = chase_targets(balls, matches).select(F.col("match_id").cast("long").alias("match_number"), "chasing_team")
    played = canonical_names(matches, aliases).join(canonical_column(chases, "chasing_team", aliases, "team"), "match_number")
    known = played.filter("(chasing_team = team1) != (chasing_team = team2)")
    sides = known.select("venue", "winner", "chasing_team", F.explode(F.array("team1", "team2")).alias("team"))
    chasing, won = F.col("chasing_team") == F.col("team"), F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    records = sides.select("team", "venue", chasing.alias("chasing"), won.alias("won")).cube("team", "venue").agg(
        F.count_if("chasing").alias("chased"), F.count_if(F.col("chasing") & F.col("won")).alias("chases_won"),
        F.count_if(~F.col("chasing")).alias("defended"), F.count_if(~F.col("chasing") & F.col("won")).alias("defences_won"),
        F.grouping("venue").alias("everywhere"),
    )
    return records.filter("venue is not null or everywhere = 1").drop("everywhere")


def chase_decision_answers(questions: DataFrame, teams: DataFrame, venues: DataFrame, records: DataFrame) -> DataFrame:
    """``(question_id, team, venue, chased, chases_won, defended, defences_won, answer)`` per question whether to chase.

    ``teams`` and ``venues`` link questions to at most one of each; where nobody
    or no ground is named, the record of all teams or all matches answers.
    """
    asked = distinct_questions(questions).filter(F.col("text").rlike(DECISION)).select("question_id")
    linked = asked.join(teams.select("question_id", "team"), "question_id", "left").join(venues.select("question_id", "venue"), "question_id", "left")
    own = records.withColumnsRenamed({"team": "_team", "venue": "_venue"})
    found = linked.join(own, F.col("team").eqNullSafe(F.col("_team")) & F.col("venue").eqNullSafe(F.col("_venue")), "left")
    counted = found.select("question_id", "team", "venue", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
    answer = F.format_string(
        "%s won %d of %d matches chasing and %d of %d batting first%s.", F.coalesce("team", F.lit("All teams together")),
        "chases_won", "chased", "defences_won", "defended", F.coalesce(F.concat(F.lit(" at "), "venue"), F.lit(" over all grounds")),
    )
    return counted.withColumn("answer", answer)
