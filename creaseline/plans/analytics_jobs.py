"""Analytics jobs over Gold: rates, profiles, headline figures, rankings, lookups and comparisons.

Lookups take their requests as parameters; when none are given they serve
the most natural request from the data itself (for example the leading run
scorers plus a name nobody has), so the job always runs over the full tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import aliases as al
from creaseline.operators import analytics as an
from creaseline.operators import gold
from creaseline.plans import gold_jobs as gj
from creaseline.plans import sqltext as q
from creaseline.session import stored
from creaseline.sources.tables import League


class GoldViews:
    """The Gold tables of one league folder, built lazily from the raw tables.

    With ``materialize=True`` each table is built once per instance and
    checkpointed to the work folder: jobs that read several Gold tables many
    times (question answering, retrieval) then pay for each build once.
    """

    def __init__(self, spark: SparkSession, root: str, materialize: bool = False):
        self.t = League(spark, root)
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if not self.materialize:
            return build()
        if name not in self._built:
            self._built[name] = stored(build(), name)
        return self._built[name]

    def _fact(self) -> tuple[DataFrame, bool]:
        """Deliveries for the aggregates: the raw feed (lazy), or the deduplicated fact built once."""
        if not self.materialize:
            return self.t.balls, False
        from creaseline.operators.deliveries import fact_deliveries

        return self._get("fact", lambda: fact_deliveries(self.t.balls, self.t.matches)), True

    @property
    def form(self) -> DataFrame:
        return self._get("form", lambda: gold.player_form(*self._with_matches()))

    @property
    def batsmen(self) -> DataFrame:
        return self._get("batsmen", lambda: gold.top_batsmen(*self._with_matches()))

    @property
    def bowlers(self) -> DataFrame:
        return self._get("bowlers", lambda: gold.top_bowlers(*self._with_matches()))

    @property
    def matchups(self) -> DataFrame:
        return self._get("matchups", lambda: gold.player_matchups(*self._with_matches()))

    def _with_matches(self) -> tuple[DataFrame, DataFrame, bool]:
        balls, prepared = self._fact()
        return balls, self.t.matches, prepared

    @property
    def teams(self) -> DataFrame:
        return self._get("teams", lambda: gold.team_performance(self.t.balls, self.t.matches, self.t.aliases))

    @property
    def teams_merged(self) -> DataFrame:
        return self._get(
            "teams_merged",
            lambda: al.team_alias_merge(gold.team_performance_raw(self.t.balls, self.t.matches), self.t.aliases),
        )

    @property
    def venues(self) -> DataFrame:
        return self._get("venues", lambda: gold.venue_strategy(*self._with_matches()))

    @property
    def venues_merged(self) -> DataFrame:
        return self._get("venues_merged", lambda: al.venue_alias_merge(self.venues, self.t.aliases))

    @property
    def toss(self) -> DataFrame:
        return self._get("toss", lambda: gold.toss_analysis(self.t.balls, self.t.matches))

    @property
    def phases(self) -> DataFrame:
        return self._get("phases", lambda: gold.phase_analysis(*self._with_matches()))


def _names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "name string")


def phase_rates(spark: SparkSession, root: str) -> DataFrame:
    """Run rate and boundary percentage per innings phase."""
    return an.phase_rates(GoldViews(spark, root).phases)


PHASE_RATES_SQL = f"""
SELECT phase, deliveries, runs, fours, sixes, wickets, {q.r2('6 * runs', 'deliveries')} AS run_rate,
       {q.r2('100 * (fours + sixes)', 'deliveries')} AS boundary_rate
FROM ({gj.PHASE_ANALYSIS_SQL})
"""


def matchup_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every head-to-head pair with the batter's career runs."""
    g = GoldViews(spark, root)
    return an.matchup_profile(g.matchups, g.form)


MATCHUP_PROFILE_SQL = f"""
SELECT m.*, f.total_runs AS career_runs
FROM ({gj.PLAYER_MATCHUPS_SQL}) m LEFT JOIN ({gj.TOP_BATSMEN_SQL}) f ON f.batter = m.batter
"""


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One headline row of venue matches, teams, players, deliveries and chase win rate."""
    g = GoldViews(spark, root)
    return an.overview_kpis(g.venues_merged, g.teams_merged, g.form, g.phases)


OVERVIEW_KPIS_SQL = f"""
WITH v AS ({gj.VENUE_ALIAS_MERGE_SQL})
SELECT CAST(coalesce((SELECT sum(matches) FROM v), 0) AS BIGINT) AS matches,
       CAST((SELECT count(*) FROM ({gj.TEAM_ALIAS_MERGE_SQL})) AS BIGINT) AS teams,
       CAST((SELECT count(*) FROM ({gj.TOP_BATSMEN_SQL})) AS BIGINT) AS players,
       CAST(coalesce((SELECT sum(deliveries) FROM ({gj.PHASE_ANALYSIS_SQL})), 0) AS BIGINT) AS deliveries,
       coalesce((SELECT sum(chasing_win_percentage * matches) / sum(matches) FROM v
                 WHERE chasing_win_percentage IS NOT NULL AND matches IS NOT NULL HAVING sum(matches) > 0), 0.0)
         AS chase_win_rate
"""


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard boards: batters by runs, bowlers by wickets, teams by win rate, venues by chase rate."""
    g = GoldViews(spark, root)
    return an.boards(
        [
            ("batters", g.form, "batter", "total_runs", 10),
            ("bowlers", g.bowlers, "bowler", "wickets", 7),
            ("teams", g.teams_merged, "team", "win_percentage", 10),
            ("venues", g.venues_merged, "venue", "chasing_win_percentage", 9),
        ]
    )


def _board_sql(board: str, src: str, key: str, measure: str, k: int | None) -> str:
    lim = f"WHERE rank <= {k}" if k is not None else ""
    return (
        f"SELECT '{board}' AS board, CAST(rank AS INTEGER) AS rank, name, value FROM ("
        f"SELECT {key} AS name, CAST({measure} AS DOUBLE) AS value, "
        f"row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {key} ASC) AS rank FROM ({src})) {lim}"
    )


LEADERBOARD_SQL = " UNION ALL ".join(
    [
        _board_sql("batters", gj.TOP_BATSMEN_SQL, "batter", "total_runs", 10),
        _board_sql("bowlers", gj.TOP_BOWLERS_SQL, "bowler", "wickets", 7),
        _board_sql("teams", gj.TEAM_ALIAS_MERGE_SQL, "team", "win_percentage", 10),
        _board_sql("venues", gj.VENUE_ALIAS_MERGE_SQL, "venue", "chasing_win_percentage", 9),
    ]
)


def best_row(spark: SparkSession, root: str) -> DataFrame:
    """The best chasing venue, best team, fastest-scoring phase and better toss decision."""
    g = GoldViews(spark, root)
    return an.best_row(
        [
            ("venue", g.venues_merged, "venue", "chasing_win_percentage"),
            ("team", g.teams_merged, "team", "win_percentage"),
            ("phase", an.phase_rates(g.phases), "phase", "run_rate"),
            ("toss", g.toss, "toss_decision", "win_percentage"),
        ]
    )


def _best_sql(category: str, src: str, key: str, measure: str) -> str:
    return (
        f"SELECT * FROM (SELECT '{category}' AS category, {key} AS name, CAST({measure} AS DOUBLE) AS value "
        f"FROM ({src}) WHERE {measure} IS NOT NULL ORDER BY {measure} DESC, {key} ASC LIMIT 1)"
    )


BEST_ROW_SQL = " UNION ALL ".join(
    [
        _best_sql("venue", gj.VENUE_ALIAS_MERGE_SQL, "venue", "chasing_win_percentage"),
        _best_sql("team", gj.TEAM_ALIAS_MERGE_SQL, "team", "win_percentage"),
        _best_sql("phase", PHASE_RATES_SQL, "phase", "run_rate"),
        _best_sql("toss", gj.TOSS_ANALYSIS_SQL, "toss_decision", "win_percentage"),
    ]
)


def entity_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every known batter, bowler, venue and team name: the vocabulary for entity linking."""
    g = GoldViews(spark, root)
    return an.entity_dictionary(g.matchups, g.venues_merged, g.teams_merged)


ENTITY_DICTIONARY_SQL = f"""
WITH m AS ({gj.PLAYER_MATCHUPS_SQL})
SELECT DISTINCT * FROM (
  SELECT 'batter' AS kind, batter AS name FROM m UNION ALL SELECT 'bowler', bowler FROM m
  UNION ALL SELECT 'venue', venue FROM ({gj.VENUE_ALIAS_MERGE_SQL})
  UNION ALL SELECT 'team', team FROM ({gj.TEAM_ALIAS_MERGE_SQL})) WHERE name IS NOT NULL
"""


def _leading_batters(form: DataFrame, n: int) -> DataFrame:
    return form.orderBy(F.col("total_runs").desc(), F.col("batter").asc()).limit(n).select(F.col("batter").alias("name"))


# A name no scorecard uses; lookups must return nothing for it.
UNKNOWN_PLAYER = "Nobody Atall"


def player_lookup(spark: SparkSession, root: str, players: Sequence[str] | None = None) -> DataFrame:
    """Career form rows of requested batters (exact names).

    Without ``players`` the request is the three leading run scorers, one of
    them asked twice, plus an unknown name.
    """
    g = GoldViews(spark, root)
    form = g.form
    if players is not None:
        req = _names(spark, players)
    else:
        top = _leading_batters(form, 3)
        req = top.unionByName(top.limit(1)).unionByName(_names(spark, [UNKNOWN_PLAYER]))
    return an.player_lookup(form, req)


def compare_players(spark: SparkSession, root: str, players: Sequence[str] | None = None) -> DataFrame:
    """Requested batters side by side in long form; by default the two leading run scorers."""
    g = GoldViews(spark, root)
    form = g.form
    req = _names(spark, players) if players is not None else _leading_batters(form, 2).unionByName(
        _names(spark, [UNKNOWN_PLAYER])
    )
    return an.compare_players(form, req)


def matchup_lookup(spark: SparkSession, root: str, batter: str | None = None, bowler: str | None = None) -> DataFrame:
    """Head-to-head rows of one batter against one bowler, or against every bowler.

    Without a batter, the request is the leading run scorer against every bowler.
    """
    g = GoldViews(spark, root)
    if batter is not None:
        req = spark.createDataFrame([(batter, bowler)], "batter string, bowler string")
    else:
        req = _leading_batters(g.form, 1).select(F.col("name").alias("batter"), F.lit(None).cast("string").alias("bowler"))
    return an.matchup_lookup(g.matchups, req)


# A venue label in its "ground, city" form, resolved through the alias dictionary.
DEFAULT_VENUE_REQUEST = "Ashvale Bowl, Ashvale"


def venue_lookup(spark: SparkSession, root: str, name: str = DEFAULT_VENUE_REQUEST) -> DataFrame:
    """Merged venue record for a venue named in any known form."""
    g = GoldViews(spark, root)
    return an.venue_lookup(g.venues_merged, _names(spark, [name]), g.t.aliases)


def team_lookup(spark: SparkSession, root: str, names: Sequence[str] = ()) -> DataFrame:
    """Merged team records for requested teams in any known form; every team when none is named."""
    g = GoldViews(spark, root)
    req = _names(spark, names) if names else None
    return an.team_lookup(g.teams_merged, req, g.t.aliases)


TEAM_LOOKUP_SQL = gj.TEAM_ALIAS_MERGE_SQL
