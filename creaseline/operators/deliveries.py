"""Delivery-level operators: the distinct fact, typing, keys, flags and phases.

Every Gold aggregate reads *distinct* deliveries (a feed chunk sent twice counts
once) of matches that have a match row. Deduplication is one shuffle by match,
which later steps on the match id use again. Aggregates then pre-aggregate to
``(ID, key)`` grain before the match filter, so only small partial rows reach
the join with the match ids. Those are shuffled to the deliveries: Spark judges
them by their compressed files and would broadcast even millions of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import bowler_wicket, legal_gold, legal_model, matchup_dismissal, phase_of
from creaseline.functions.hashing import row_digest

# Raw delivery feed columns, in feed order.
BALL_COLUMNS = (
    "ID", "Innings", "Overs", "BallNumber", "Batter", "Bowler", "NonStriker", "ExtraType", "BatsmanRun",
    "ExtrasRun", "TotalRun", "IsWicketDelivery", "PlayerOut", "Kind", "FieldersInvolved", "BattingTeam",
    "FeedTime",
)

# Integer fields of the feed and their working names.
INT_FIELDS = {
    "Innings": "innings",
    "Overs": "over",
    "BallNumber": "ball_number",
    "BatsmanRun": "batsman_runs",
    "ExtrasRun": "extras_runs",
    "TotalRun": "total_runs",
    "IsWicketDelivery": "is_wicket",
}

# Silver fact column order.
SILVER_COLUMNS = (
    "delivery_key", "match_id", "match_date", "team1", "team2", "toss_winner", "toss_decision", "winner",
    "player_of_match", "venue", "city", "innings", "over", "ball_number", "batter", "bowler", "non_striker",
    "extra_type", "batsman_runs", "extras_runs", "total_runs", "is_wicket", "player_out", "dismissal_kind",
    "batting_team",
)

MATCH_META = ("team1", "team2", "toss_winner", "toss_decision", "winner", "player_of_match", "venue", "city")

DATE_FORMAT = "yyyy-MM-dd"


def match_ids(matches: DataFrame) -> DataFrame:
    """The match ids of the match table, named like the feed's ``ID``."""
    return matches.select(F.col("match_number").alias("ID"))


def of_known_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows whose ``ID`` has a match row (semi-join; never duplicates rows)."""
    return df.join(match_ids(matches).hint("shuffle_hash"), "ID", "left_semi")


def distinct_balls(balls: DataFrame) -> DataFrame:
    """Distinct feed rows: an exact repeat counts once.

    Dealing the rows out by match first lets later joins and groupings on the
    match id use the same shuffle.
    """
    return balls.repartition("ID").dropDuplicates()


def fact_deliveries(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct feed rows of matches that have a match row."""
    return of_known_matches(distinct_balls(balls), matches)


def matches_with_deliveries(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Match rows whose ``match_number`` occurs as a feed ``ID``."""
    ids = balls.select(F.col("ID").alias("match_number")).distinct()
    return matches.join(ids, "match_number", "left_semi")


def parse_date(c, fmt: str = DATE_FORMAT) -> Column:
    """Strict date parse; unparseable text gives null instead of failing."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, fmt)


def parse_date_lenient(c) -> Column:
    """``yyyy-MM-dd``, else ``dd/MM/yyyy``, else null."""
    return F.coalesce(parse_date(c), parse_date(c, "dd/MM/yyyy"))


def with_delivery_key(balls: DataFrame, name: str = "delivery_key") -> DataFrame:
    """Add a whole-row SHA-256 key over every feed column in name order (column order does not matter)."""
    return balls.withColumn(name, row_digest(balls.columns))


def silver_deliveries(balls: DataFrame, matches: DataFrame, deal: Callable[[DataFrame], DataFrame] | None = None, marks: Sequence[str] = ()) -> DataFrame:
    """The typed delivery fact: every feed row of a known match with its match metadata.

    Exact repeats stay as separate rows (they share a ``delivery_key``), which
    is what the uniqueness check inspects before anything is published.
    ``deal`` may deal the rows out for a write, by ``ID``; keys are worked out
    afterwards, since they take more room than the rest of a row. ``marks`` are
    columns that are no part of the feed, from ``balls`` or ``deal``, and are returned as they are.
    """
    feed = [c for c in balls.columns if c not in marks]
    m = matches.select(
        F.col("match_number").alias("ID"),
        parse_date("match_date").alias("match_date"),
        *[F.col(c) for c in MATCH_META],
    )
    key = row_digest(feed).alias("delivery_key")
    if deal:
        joined = deal(balls.join(m, "ID", "inner"))
    else:
        # Spark takes very long to plan joins on top of renamed columns from which a key is made in the same step.
        joined, key = balls.select("*", key).join(m, "ID", "inner"), "delivery_key"
    return joined.select(
        key,
        F.col("ID").cast("string").alias("match_id"),
        "match_date",
        *MATCH_META,
        F.col("Innings").cast("int").alias("innings"),
        F.col("Overs").cast("int").alias("over"),
        F.col("BallNumber").cast("int").alias("ball_number"),
        F.col("Batter").alias("batter"),
        F.col("Bowler").alias("bowler"),
        F.col("NonStriker").alias("non_striker"),
        F.col("ExtraType").alias("extra_type"),
        F.col("BatsmanRun").cast("int").alias("batsman_runs"),
        F.col("ExtrasRun").cast("int").alias("extras_runs"),
        F.col("TotalRun").cast("int").alias("total_runs"),
        F.col("IsWicketDelivery").cast("int").alias("is_wicket"),
        F.col("PlayerOut").alias("player_out"),
        F.col("Kind").alias("dismissal_kind"),
        F.col("BattingTeam").alias("batting_team"),
        *marks,
    )


def standardize_types(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Working types for every feed row; values that do not fit become null, nothing fails."""
    m = matches.select(F.col("match_number").alias("ID"), parse_date("match_date").alias("match_date"))
    joined = balls.join(m, "ID", "left")
    return joined.select(
        F.col("ID").cast("string").alias("match_id"),
        "match_date",
        *[F.col(src).try_cast("int").alias(dst) for src, dst in INT_FIELDS.items()],
    )


def lenient_coerce(balls: DataFrame) -> DataFrame:
    """The model's lenient cleaning: bad or missing numbers become 0, missing team becomes ''."""
    from creaseline.functions.text import strip_ws

    return balls.select(
        F.col("ID").cast("string").alias("match_id"),
        *[F.coalesce(F.col(src).try_cast("long"), F.lit(0).cast("long")).alias(dst) for src, dst in INT_FIELDS.items()],
        F.coalesce(strip_ws("BattingTeam"), F.lit("")).alias("batting_team"),
        F.col("ExtraType").alias("extra_type"),
    )


def delivery_flags(balls: DataFrame) -> DataFrame:
    """Legal-ball, wicket and boundary flags of every feed row under each rule."""
    return balls.select(
        "ID", "Innings", "Overs", "BallNumber",
        legal_gold().alias("legal_gold"),
        legal_model().alias("legal_model"),
        bowler_wicket().alias("wicket_bowler"),
        matchup_dismissal().alias("wicket_matchup"),
        F.coalesce(F.col("IsWicketDelivery") == 1, F.lit(False)).alias("wicket_any"),
        F.coalesce(F.col("BatsmanRun") == 4, F.lit(False)).alias("is_four"),
        F.coalesce(F.col("BatsmanRun") == 6, F.lit(False)).alias("is_six"),
    )


def lowest_over(df: DataFrame, over: str = "Overs") -> Column:
    """Table-wide minimum over number as a scalar subquery (computed once, broadcast as a value)."""
    return df.select(F.min(over)).scalar()


def phase_assign(balls: DataFrame) -> DataFrame:
    """Label every feed row with its innings phase; the cuts depend on the table-wide lowest over."""
    low = lowest_over(balls)
    return balls.select("ID", "Innings", "Overs", "BallNumber", phase_of("Overs", low).alias("phase"))
