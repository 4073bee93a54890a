"""Questions that name nobody, resolved by what the same user asked just before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _last_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds the last value that isn't null among the user's earlier questions.

    Each day of a user is ordered alone, and a small table carries the last
    values from day to day, so a very busy user spans many tasks.
    """
    rows = rows.withColumn("_value", value)
    day = Window.partitionBy("user", "day").orderBy("asked_at", "question_id").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user", "day").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("asked_at", "question_id"))).alias("_last"))
    earlier = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user", "day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = rows.withColumn("_within", F.last("_value", ignorenulls=True).over(day))
    return within.join(carried.hint("merge"), ["user", "day"]).withColumn(name, F.coalesce("_within", "_carried")).drop("_value", "_within", "_carried")


def resolve_followups(questions: DataFrame, minutes: int = 30) -> DataFrame:
    """``(question_id, session_start, batter, bowler, team, carried_from)`` per question.

    ``questions`` has ``question_id`` (unique), ``user``, ``asked_at`` and the
    names that each question gives itself: ``batter``, ``bowler``, ``team``. A
    session is a user's questions with at most ``minutes`` between neighbours. A
    question without names takes those of the latest one in its session that has
    some, whose id is then ``carried_from``.
    """
    rows = questions.withColumn("day", F.to_date("asked_at"))
    rows = _last_before(rows, F.col("asked_at"), "previous")
    opens = F.col("previous").isNull() | (F.col("asked_at") > F.col("previous") + F.make_interval(mins=F.lit(minutes)))
    rows = _last_before(rows.withColumn("opened", F.when(opens, F.col("asked_at"))), F.col("opened"), "session")
    rows = rows.withColumn("session_start", F.coalesce("opened", "session"))
    names = F.coalesce("batter", "bowler", "team").isNotNull()
    rows = _last_before(rows, F.when(names, F.struct("asked_at", "question_id", "batter", "bowler", "team")), "named")
    carried = F.when(~names & (F.col("named.asked_at") >= F.col("session_start")), F.col("named"))
    own = [F.when(names, F.col(c)).otherwise(carried[c]).alias(c) for c in ("batter", "bowler", "team")]
    return rows.select("question_id", "session_start", *own, carried["question_id"].alias("carried_from"))
