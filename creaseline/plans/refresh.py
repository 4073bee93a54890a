"""The refresh job: validate raw sources, rebuild only changed matches, publish Gold and the run record.

Order of work, all checks before any write:

1. schema, null, uniqueness, orphan, roster and season-gap checks (the gate),
   and source counts against the latest run record (drift);
2. per-match fingerprints against the stored manifest; a match that vanished
   from the source fails the run;
3. the candidate delivery fact: stored rows of unchanged matches plus rebuilt
   rows of changed ones; Gold tables; reconciliation and Gold key checks;
4. publish: delivery fact (only the rows of changed matches), Gold snapshots
   that differ, leaderboard exports, the run record, the manifest, and last
   the store's state, which the next refresh starts from. A run stopped
   half-way is simply redone.

Nothing is overwritten or deleted: every publish writes new folders and the
:class:`StoreState` points at them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import aliases as al
from creaseline.operators import analytics as an
from creaseline.operators import deliveries as dv
from creaseline.operators import gold
from creaseline.operators import incremental as inc
from creaseline.operators import quality as qc
from creaseline.plans.quality_jobs import reconcile
from creaseline.session import stored, work_root
from creaseline.sources import published, versioned

GOLD_KEYS = {
    "top_batsmen": ("batter",),
    "top_bowlers": ("bowler",),
    "team_performance": ("team",),
    "toss_analysis": ("toss_decision",),
    "player_matchups": ("batter", "bowler"),
    "player_form": ("batter",),
    "venue_strategy": ("venue",),
    "phase_analysis": ("phase",),
}
GOLD_TABLES = tuple(GOLD_KEYS)


@dataclass(frozen=True)
class Sources:
    balls: DataFrame
    matches: DataFrame
    roster: DataFrame
    teams: DataFrame
    aliases: DataFrame


@dataclass(frozen=True)
class StoreState:
    """Where the current published tables live; a refresh returns a new state."""

    root: str
    silver: str | None = None
    gold: dict[str, str] = field(default_factory=dict)
    manifest: str | None = None
    run_log: str | None = None
    exports: str | None = None

    def folder(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])


def load_state(spark: SparkSession, root: str) -> StoreState:
    """The state that the last completed refresh left in the store; an empty one for a new store."""
    saved = published.current(spark, root)
    return StoreState(**json.loads(saved)) if saved else StoreState(root)


@dataclass
class RefreshResult:
    passed: bool
    report: list[tuple[str, bool]]
    state: StoreState
    record: DataFrame
    changed: int = 0  # new matches included
    new: int = 0


def build_gold(balls: DataFrame, matches: DataFrame, aliases: DataFrame) -> dict[str, DataFrame]:
    """The eight Gold tables from one deduplicated fact.

    The distinct deliveries of known matches are computed and written
    once, so the feed is shuffled for deduplication once per run
    rather than once per table; every table then aggregates the fact.
    """
    fact = stored(dv.fact_deliveries(balls, matches), "fact")
    return {
        "top_batsmen": gold.top_batsmen(fact, matches, prepared=True),
        "top_bowlers": gold.top_bowlers(fact, matches, prepared=True),
        "team_performance": gold.team_performance(balls, matches, aliases),
        "toss_analysis": gold.toss_analysis(balls, matches),
        "player_matchups": gold.player_matchups(fact, matches, prepared=True),
        "player_form": gold.player_form(fact, matches, prepared=True),
        "venue_strategy": gold.venue_strategy(fact, matches, prepared=True),
        "phase_analysis": gold.phase_analysis(fact, matches, prepared=True),
    }


def gold_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per Gold table: keys that are null or repeated (one job over all tables)."""
    frames = []
    for name, df in tables.items():
        keys = GOLD_KEYS[name]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        bad = df.groupBy(*keys).agg(F.count("*").alias("n"), F.max(any_null).alias("has_null"))
        frames.append(
            bad.agg(F.count_if((F.col("n") > 1) | F.col("has_null")).alias("violations")).select(
                F.lit(f"gold_keys_{name}").alias("check"), "violations"
            )
        )
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    return u


def leaderboard_boards(tables: dict[str, DataFrame]) -> DataFrame:
    """Top ten batters and bowlers, every team and every toss decision by win rate."""
    return an.boards(
        [
            ("batters", tables["top_batsmen"], "batter", "total_runs", 10),
            ("bowlers", tables["top_bowlers"], "bowler", "wickets", 10),
            ("teams", tables["team_performance"], "team", "win_percentage", None),
            ("toss", tables["toss_analysis"], "toss_decision", "win_percentage", None),
        ]
    )


def export_boards(boards: DataFrame, folder: str) -> dict[str, str]:
    """One headered CSV per board, in rank order; returns the folder of each board."""
    out = {}
    for board in ("batters", "bowlers", "teams", "toss"):
        path = f"{folder}/{board}"
        (
            boards.filter(F.col("board") == board)
            .select("rank", "name", "value")
            .coalesce(1)
            .orderBy("rank")
            .write.option("header", "true")
            .csv(path)
        )
        out[board] = path
    return out


def _read(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _empty_record(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "run_timestamp timestamp, delivery_count bigint, match_count bigint, player_count bigint, "
        "team_count bigint, season_count bigint"
    )


def run_checks(spark: SparkSession, src: Sources, state: StoreState, drift_limit: float) -> list[tuple[str, bool]]:
    """Schema, gate and drift checks; returns (check, passed) rows, stopping at the first failing stage."""
    schema = qc.check_schema(spark, src.matches, src.balls, src.roster).collect()
    report = [("schema", all(r["status"] == "ok" for r in schema))]
    if not report[0][1]:
        return report
    gate = qc.run_gate(qc.validation_checks(src.matches, src.balls, src.roster))
    report += [r for r in gate.rows if r[0] != "gate"]
    if not gate.passed:
        return report
    log = _read(spark, state.run_log)
    previous = inc.latest_run(log) if log is not None else None
    drift = inc.count_drift(inc.source_counts(src.balls, src.matches, src.roster, src.teams), previous, drift_limit)
    report += [(f"drift_{r['source']}", bool(r["passed"])) for r in drift.collect()]
    return report


def refresh(
    spark: SparkSession,
    src: Sources,
    state: StoreState,
    now: dt.datetime | None = None,
    skip_gate: bool = False,
    drift_limit: float = 0.75,
) -> RefreshResult:
    """Run one refresh against the store described by ``state``."""
    work_root(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    run_id = uuid.uuid4().hex[:12]
    report: list[tuple[str, bool]] = []
    if not skip_gate:
        report = run_checks(spark, src, state, drift_limit)
        if not all(ok for _, ok in report):
            return RefreshResult(False, report, state, _empty_record(spark))

    current = inc.match_manifest(src.balls, src.matches)
    prior_manifest = _read(spark, state.manifest)
    inc.ensure_nothing_vanished(current, prior_manifest)
    if state.silver is None:
        prior_manifest = None
    changed = inc.changed_matches(current, prior_manifest).checkpoint()
    n_changed, n_new = changed.agg(F.count("*"), F.count_if(F.col("change") == "new")).first()

    if state.silver is None:
        rebuilt = candidate = dv.silver_deliveries(src.balls, src.matches)
    else:
        rebuilt = dv.silver_deliveries(
            inc.changed_scope(src.balls, changed, "ID"), inc.changed_scope(src.matches, changed, "match_number")
        )
        candidate = inc.silver_candidate(versioned.read_version(spark, state.silver), rebuilt, changed)

    # Checks, comparisons and exports read the tables several times.
    tables = {name: stored(df, name) for name, df in build_gold(src.balls, src.matches, src.aliases).items()}
    if not skip_gate:
        recon = reconcile(src.balls, src.matches, candidate, tables).collect()
        report += [(r["check"], bool(r["passed"])) for r in recon]
        keys = gold_key_violations(tables).collect()
        report += [(r["check"], r["violations"] == 0) for r in keys]
        if not all(ok for _, ok in report):
            return RefreshResult(False, report, state, _empty_record(spark), n_changed, n_new)

    new_state = state
    if state.silver is None:
        new_state = replace(new_state, silver=versioned.write_full(candidate, state.folder("silver")))
    elif n_changed:
        new_state = replace(new_state, silver=versioned.write_incremental(rebuilt, state.silver, changed))

    gold_paths = dict(state.gold)
    any_gold_change = False
    for name, df in tables.items():
        prior_path = state.gold.get(name)
        if prior_path is not None:
            diff = inc.snapshot_diff(spark.read.parquet(prior_path), df, GOLD_KEYS[name])
            if diff.isEmpty():
                continue
        path = state.folder("gold", name, f"s-{run_id}")
        df.write.parquet(path)
        gold_paths[name] = path
        any_gold_change = True
    new_state = replace(new_state, gold=gold_paths)

    if any_gold_change:
        folder = state.folder("exports", f"e-{run_id}")
        export_boards(leaderboard_boards(tables), folder)
        new_state = replace(new_state, exports=folder)

    counts = inc.source_counts(src.balls, src.matches, src.roster, src.teams).first()
    record = spark.createDataFrame(
        [(now, *[counts[c] for c in inc.RUN_LOG_COLUMNS[1:]])],
        "run_timestamp timestamp, delivery_count bigint, match_count bigint, player_count bigint, "
        "team_count bigint, season_count bigint",
    )
    log_path = state.run_log or state.folder("run_log")
    record.write.mode("append").parquet(log_path)
    new_state = replace(new_state, run_log=log_path)

    if n_changed or state.manifest is None:
        stored_manifest = _read(spark, state.manifest)
        merged = inc.manifest_upsert(stored_manifest, changed, F.lit(now).cast("timestamp"))
        path = state.folder("manifest", f"m-{run_id}")
        merged.write.parquet(path)
        new_state = replace(new_state, manifest=path)

    published.publish(spark, state.root, json.dumps(asdict(new_state)))
    report.append(("published", True))
    return RefreshResult(True, report, new_state, record, n_changed, n_new)


def join_layers(spark: SparkSession, root: str) -> StoreState:
    """Join the layers that refreshes of the store under ``root`` have added to its delivery fact; a job to run now and then."""
    state = load_state(spark, root)
    if state.silver:
        state = replace(state, silver=versioned.join_layers(spark, state.silver))
        published.publish(spark, root, json.dumps(asdict(state)))
    return state


def gold_tables(spark: SparkSession, state: StoreState) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(p) for n, p in state.gold.items()}


# Tables the question layer needs, and how each is prepared on load.
QUESTION_TABLES = ("player_matchups", "player_form", "team_performance", "venue_strategy", "toss_analysis", "phase_analysis")


class MissingTablesError(RuntimeError):
    pass


def load_question_tables(spark: SparkSession, state: StoreState, aliases: DataFrame) -> dict[str, DataFrame]:
    """Load the six Gold tables, merging team and venue aliases, and register each as a view.

    Every missing table is named in one error.
    """
    missing = [n for n in QUESTION_TABLES if n not in state.gold]
    found: dict[str, DataFrame] = {}
    for n in QUESTION_TABLES:
        if n in missing:
            continue
        try:
            found[n] = spark.read.parquet(state.gold[n])
        except Exception:
            missing.append(n)
    if missing:
        raise MissingTablesError(f"missing Gold tables: {', '.join(sorted(missing))}")
    found["team_performance"] = al.team_alias_merge(found["team_performance"], aliases)
    found["venue_strategy"] = al.venue_alias_merge(found["venue_strategy"], aliases)
    for n, df in found.items():
        df.createOrReplaceTempView(n)
    return found


def table_health(spark: SparkSession, state: StoreState, names: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    """Per expected Gold table: 'ready' with its row count, 'missing' or 'unreadable'.

    Each table is counted on its own, so one unreadable table (bad files are
    often found only when read) cannot fail the report of the others.
    """
    rows = []
    for n in names:
        path = state.gold.get(n)
        if path is None:
            rows.append((n, "missing", None))
            continue
        try:
            rows.append((n, "ready", spark.read.parquet(path).count()))
        except Exception:
            rows.append((n, "unreadable", None))
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint")
