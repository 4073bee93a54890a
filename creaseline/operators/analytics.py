"""Analytics over Gold tables: rates, profiles, headline figures, rankings and lookups.

Requests (player lists, names to look up) are DataFrames joined to Gold, so a
request table of any size is served by one join instead of a driver loop.
Rankings use ``orderBy(...).limit(k)``, which Spark runs as a distributed
top-k (each partition keeps its k best, one task merges them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.numbers import r2
from creaseline.operators.aliases import canonical_column


def phase_rates(phases: DataFrame) -> DataFrame:
    """Run rate per six deliveries and boundary percentage per phase (all deliveries divide)."""
    return phases.withColumn("run_rate", r2(F.col("runs") * 6, "deliveries")).withColumn(
        "boundary_rate", r2((F.col("fours") + F.col("sixes")) * 100, "deliveries")
    )


def matchup_profile(matchups: DataFrame, form: DataFrame) -> DataFrame:
    """Every head-to-head pair with the batter's career runs."""
    career = form.select("batter", F.col("total_runs").alias("career_runs"))
    return matchups.join(career, "batter", "left")


def overview_kpis(venues: DataFrame, teams: DataFrame, form: DataFrame, phases: DataFrame) -> DataFrame:
    """One headline row from merged venues, merged teams, player form and phases.

    The four one-row aggregates are unioned and folded with one global
    aggregate, so the result is a single job without joins.
    """
    both = F.col("chasing_win_percentage").isNotNull() & F.col("matches").isNotNull()
    v = venues.agg(
        F.sum("matches").alias("matches"),
        F.sum(F.when(both, F.col("chasing_win_percentage") * F.col("matches"))).alias("_num"),
        F.sum(F.when(both, F.col("matches"))).alias("_den"),
    )
    parts = [
        v.select("matches", "_num", "_den", *[F.lit(None).cast("long").alias(c) for c in ("teams", "players", "deliveries")]),
        teams.agg(F.count("*").alias("teams")),
        form.agg(F.count("*").alias("players")),
        phases.agg(F.sum("deliveries").alias("deliveries")),
    ]
    cols = ("matches", "_num", "_den", "teams", "players", "deliveries")
    aligned = [p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast("double" if c == "_num" else "long").alias(c) for c in cols]) for p in parts]
    u = aligned[0]
    for p in aligned[1:]:
        u = u.unionByName(p)
    out = u.agg(*[F.max(c).alias(c) for c in cols])
    rate = F.when(F.coalesce(F.col("_den"), F.lit(0)) > 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    return out.select(
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("teams", F.lit(0)).cast("long").alias("teams"),
        F.coalesce("players", F.lit(0)).cast("long").alias("players"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        rate.cast("double").alias("chase_win_rate"),
    )


def top_k(df: DataFrame, name: str, value: str, k: int | None) -> DataFrame:
    """The k best rows by ``value`` descending, ties by ``name`` ascending, with rank 1..k.

    ``k=None`` ranks every row (a full sort, for small Gold tables only).
    """
    best = df.select(F.col(name).alias("name"), F.col(value).cast("double").alias("value"))
    best = best.orderBy(F.col("value").desc_nulls_last(), F.col("name").asc())
    if k is not None:
        best = best.limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("value").desc_nulls_last(), F.col("name").asc())))
    return ranked.select(F.col("rank").cast("int"), "name", "value")


def boards(specs: Sequence[tuple[str, DataFrame, str, str, int | None]]) -> DataFrame:
    """Union of ranked boards: (board, source, key column, measure column, k)."""
    out = None
    for board, df, key, measure, k in specs:
        b = top_k(df, key, measure, k).select(F.lit(board).alias("board"), "rank", "name", "value")
        out = b if out is None else out.unionByName(b)
    return out


def best_row(specs: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Per category the single best row by a measure (nulls never win), ties by name."""
    out = None
    for category, df, key, measure in specs:
        b = (
            df.filter(F.col(measure).isNotNull())
            .select(F.col(key).alias("name"), F.col(measure).cast("double").alias("value"))
            .orderBy(F.col("value").desc(), F.col("name").asc())
            .limit(1)
            .select(F.lit(category).alias("category"), "name", "value")
        )
        out = b if out is None else out.unionByName(b)
    return out


def entity_dictionary(matchups: DataFrame, venues: DataFrame, teams: DataFrame) -> DataFrame:
    """Every distinct (kind, name) of batters, bowlers, venues and teams."""
    parts = [
        matchups.select(F.lit("batter").alias("kind"), F.col("batter").alias("name")),
        matchups.select(F.lit("bowler").alias("kind"), F.col("bowler").alias("name")),
        venues.select(F.lit("venue").alias("kind"), F.col("venue").alias("name")),
        teams.select(F.lit("team").alias("kind"), F.col("team").alias("name")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.filter(F.col("name").isNotNull()).distinct()


def player_lookup(form: DataFrame, requests: DataFrame) -> DataFrame:
    """Form rows of requested batters (column ``name``), exact names; each batter once."""
    wanted = requests.select(F.col("name").alias("batter"))
    return form.join(wanted, "batter", "left_semi")


COMPARE_METRICS = (
    ("Total Runs", "total_runs"),
    ("Avg Runs Per Match", "avg_runs_per_match"),
    ("Fours", "fours"),
    ("Sixes", "sixes"),
)


def compare_players(form: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested batters' runs, average, fours and sixes in long form with readable labels."""
    rows = player_lookup(form, requests).select(
        "batter", *[F.col(c).cast("double").alias(label) for label, c in COMPARE_METRICS]
    )
    return rows.unpivot("batter", [label for label, _ in COMPARE_METRICS], "metric", "value")


def matchup_lookup(matchups: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs for requests of (batter, bowler); a null bowler asks for every bowler of that batter."""
    r = requests.select(F.col("batter").alias("_rb"), F.col("bowler").alias("_rw"))
    cond = (F.col("batter") == F.col("_rb")) & (F.col("_rw").isNull() | (F.col("bowler") == F.col("_rw")))
    return matchups.join(r, cond, "left_semi")


def venue_lookup(venues_merged: DataFrame, requests: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merged venue rows for requested names (column ``name``) in any known form."""
    canon = canonical_column(requests.select("name"), "name", aliases, "venue").select(F.col("name").alias("venue"))
    return venues_merged.join(canon, "venue", "left_semi")


def team_lookup(teams_merged: DataFrame, requests: DataFrame | None, aliases: DataFrame) -> DataFrame:
    """Merged team rows for requested names in any known form; no request returns every team."""
    if requests is None:
        return teams_merged
    canon = canonical_column(requests.select("name"), "name", aliases, "team").select(F.col("name").alias("team"))
    return teams_merged.join(canon, "team", "left_semi")


def lookup_or_top(linked: DataFrame, teams: DataFrame, k: int = 5) -> DataFrame:
    """Per question: its resolved team's record, or the k best teams by win rate when none resolved.

    The k best teams are one bounded array (a scalar subquery) exploded onto
    each unresolved question, so no join fans out.
    """
    cols = ("team", "matches_played", "wins", "win_percentage")
    resolved = linked.filter(F.col("team").isNotNull()).join(teams.select(*cols), "team", "inner").select(
        "question_id", "team", F.lit(True).alias("resolved"), *cols[1:]
    )
    top = teams.select(*cols).orderBy(F.col("win_percentage").desc_nulls_last(), F.col("team").asc()).limit(k)
    best = top.select(F.collect_list(F.struct(*[F.col(c) for c in cols])).alias("_rows")).scalar()
    unresolved = linked.filter(F.col("team").isNull()).select("question_id", F.explode(best).alias("_r"))
    fallback = unresolved.select("question_id", F.col("_r.team").alias("team"), F.lit(False).alias("resolved"),
                                 *[F.col(f"_r.{c}").alias(c) for c in cols[1:]])
    return resolved.unionByName(fallback)
