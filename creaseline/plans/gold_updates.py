"""Gold tables kept up to date from the shares of new and changed matches alone.

The store holds a ledger of shares, the totals over it, the eight Gold tables
and the matches' fingerprints. A refresh adds entries to the ledger: for a new
match its share, for a changed one the difference to what the ledger already
holds. Entries are never changed or deleted, so the sum of a match's entries is
always its current share, and the new totals are the old ones plus the new
entries.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.operators import incremental as inc
from creaseline.operators import match_sums as ms
from creaseline.operators.deliveries import fact_deliveries
from creaseline.plans.refresh import GOLD_KEYS
from creaseline.session import stored, work_root
from creaseline.sources import published
from creaseline.sources.store import match_bucket

#: top_batsmen has the figures of player_form.
LISTED = tuple(name for name in GOLD_KEYS if name != "top_batsmen")
FIGURES = "source string, key string, bowler string, measure string, before double, after double"


def current_gold(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The Gold tables published under ``base``; none before the first refresh."""
    state = json.loads(published.current(spark, base) or "{}")
    return {name: spark.read.parquet(f"{state['newest']}/gold/{name}") for name in GOLD_KEYS} if state else {}


def _entries(spark: SparkSession, base: str, refreshes: list[str], kind: str, schema: StructType) -> DataFrame:
    """The ledger's rows of one kind that the given refreshes added, with their match bucket."""
    stored_as = StructType([*schema.fields]).add("refresh", "string").add("match_bucket", "integer")
    top = f"{base}/shares/{kind}"
    return spark.read.schema(stored_as).option("basePath", top).parquet(*[f"{top}/refresh={r}" for r in refreshes]).drop("refresh")


def refresh_gold(balls: DataFrame, matches: DataFrame, aliases: DataFrame, base: str) -> DataFrame:
    """Bring the Gold tables stored under ``base`` up to date; returns every figure that moved.

    The rows are ``(source, key, bowler, measure, before, after)``; ``bowler`` is
    empty except for head-to-head records. The first refresh builds everything.
    Without new or changed matches nothing is written. A match that is gone from
    ``matches`` is an error. The new state is published last, so a refresh that
    stops half-way leaves the old tables in place and can be run again.
    """
    spark = balls.sparkSession
    work_root(spark)
    state = json.loads(published.current(spark, base) or "{}")
    prior = spark.read.parquet(f"{state['newest']}/manifest") if state else None
    manifest = inc.match_manifest(balls, matches).checkpoint()
    inc.ensure_nothing_vanished(manifest, prior)
    changed = inc.changed_matches(manifest, prior).checkpoint()
    if state and changed.isEmpty():
        return spark.createDataFrame([], FIGURES)

    base, refresh = base.rstrip("/"), uuid.uuid4().hex[:12]
    folder = f"{base}/r-{refresh}"
    scope = inc.changed_scope(matches, changed, "match_number")
    fact = stored(fact_deliveries(inc.changed_scope(balls, changed, "ID"), scope), "changed-deliveries")
    known = changed.filter("change = 'changed'").select("match_id")
    buckets = [row[0] for row in known.select(match_bucket()).distinct().collect()]  # 64 at most
    totals = {}
    for kind, share in ms.match_shares(fact, scope).items():
        schema = share.schema
        if buckets:
            held = _entries(spark, base, state["ledger"], kind, schema).filter(F.col("match_bucket").isin(buckets)).join(known, "match_id", "left_semi")
            share = share.unionByName(ms.taken_back(held.drop("match_bucket"), kind))
        entries = ms.added_up(share, kind, "match_id").withColumn("match_bucket", match_bucket())
        entries.hint("rebalance", "match_bucket").write.partitionBy("match_bucket").parquet(f"{base}/shares/{kind}/refresh={refresh}")
        new = _entries(spark, base, [refresh], kind, schema).drop("match_id", "match_bucket")
        if state:
            new = new.unionByName(spark.read.parquet(f"{state['newest']}/totals/{kind}"))
        ms.added_up(new, kind).write.parquet(f"{folder}/totals/{kind}")
        totals[kind] = spark.read.parquet(f"{folder}/totals/{kind}")
    before = current_gold(spark, base)
    for name, table in ms.gold_tables(totals, aliases).items():
        table.write.parquet(f"{folder}/gold/{name}")
    manifest.write.parquet(f"{folder}/manifest")
    moved = [ms.changed_figures(before.get(name), spark.read.parquet(f"{folder}/gold/{name}"), name, GOLD_KEYS[name]) for name in LISTED]
    published.publish(spark, base, json.dumps({"newest": folder, "ledger": [*state.get("ledger", []), refresh]}))
    listed = moved[0]
    for part in moved[1:]:
        listed = listed.unionByName(part)
    return listed
