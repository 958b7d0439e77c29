"""Order-history jobs: replay the daily order feed into a stored type-2 history."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import history as h
from marketmart.plans.storage import store_table
from marketmart.session import work_dir
from marketmart.sources.history_store import HistoryStore
from marketmart.sources.tables import read_table

AS_OF_DEFAULT = "2023-11-15 12:00:00"


def replay_feed(store: HistoryStore, feed: DataFrame, runs_per_commit: int | None = None,
                compact_after: int = 16) -> DataFrame:
    """Apply every extract of ``feed`` that the store has not taken in, in time order.

    Extracts already recorded in the ledger are skipped, so a stopped job
    resumes where it left off and a rerun adds nothing. An unknown extract older
    than the last applied one is an error: its orders would be missed. Each commit applies
    ``runs_per_commit`` extracts (all pending ones by default) in one window
    pass, then stores the changed versions and records the last applied
    extract time. Once ``compact_after`` delta segments have piled up since
    the last base, they are folded into a new base so reads stay one scan.
    """
    staged = h.stage_feed(feed)
    last, known = store.last_run_ts(), store.applied_runs()
    # One value per extract: bounded by the number of extracts, not rows.
    runs = sorted(r[0] for r in feed.where("extract_ts is not null").select("extract_ts").distinct().collect())
    runs = [r for r in runs if r not in known]
    if last is not None:
        if runs and runs[0] <= last:
            raise h.HistoryError(f"the extract at {runs[0]} arrived after the one at {last} was applied")
        staged = staged.where(F.col("run_ts") > F.lit(last).cast("timestamp_ntz"))
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        h.assert_one_row_per_key(staged)
        step = runs_per_commit or max(len(runs), 1)
        for i in range(0, len(runs), step):
            batch = runs[i:i + step]
            part = staged.where(F.col("run_ts").between(batch[0], batch[-1]))
            current = store.read()
            h.assert_runs_after(current, part)
            changes, _ = h.apply_runs(current, part)
            store.commit(changes, batch[-1], runs=batch)
            if store.deltas_since_base() >= compact_after:
                store.compact()
    finally:
        staged.unpersist()
    return store.table()


def repair_late_extract(store: HistoryStore, feed: DataFrame, late_ts: dt.datetime) -> DataFrame:
    """Take in the extract at ``late_ts`` that arrived after later ones, and return the log of changed versions.

    ``feed`` holds the late extract and those applied before. Only orders of the
    late extract are worked out anew. The changes become one more segment, which
    readers see once the ledger names it. So a stopped repair is simply run
    again; after a finished one nothing changes and the same log comes back.
    """
    known, last = store.applied_runs(), store.last_run_ts()
    if late_ts not in known:
        if last is None or late_ts > last:
            raise h.HistoryError(f"the extract at {late_ts} is not late: replay the feed instead")
        at = F.lit(late_ts).cast("timestamp_ntz")
        late = h.stage_feed(feed.where(F.col("extract_ts") == at))
        h.assert_one_row_per_key(late)
        orders = store_table(late.select("order_id").distinct(), work_dir(store.spark, "late-orders"))
        if not orders.isEmpty():
            # One value per extract: bounded by the number of extracts, not rows.
            applied = [F.lit(t).cast("timestamp_ntz") for t in sorted(known) if t > late_ts]
            rows = h.stage_feed(feed.where(F.col("extract_ts").isin(at, *applied)).join(orders, "order_id", "left_semi"))
            store.commit(h.repair_changes(store.read(orders), rows, late_ts), last, runs=[late_ts])
    return store.repair_log(late_ts)


def _extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_extracts")


def orders_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole order feed replayed into a new stored history."""
    store = HistoryStore(spark, work_dir(spark, "orders_history"))
    return replay_feed(store, _extracts(spark, base_dir))


def orders_snapshot_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    """First snapshot run: the earliest extract opens one version per order."""
    feed = _extracts(spark, base_dir)
    first = feed.agg(F.min("extract_ts").alias("_first"))
    earliest = feed.join(first, feed["extract_ts"] == first["_first"], "left_semi")
    store = HistoryStore(spark, work_dir(spark, "orders_snapshot"))
    return replay_feed(store, earliest)


def orders_snapshot_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """One later run: the newest extract applied to the history of all earlier ones."""
    feed = _extracts(spark, base_dir)
    newest = feed.agg(F.max("extract_ts").alias("_last"))
    store = HistoryStore(spark, work_dir(spark, "orders_snapshot"))
    replay_feed(store, feed.join(newest, feed["extract_ts"] < newest["_last"], "left_semi"))
    return replay_feed(store, feed)


def orders_as_of(spark: SparkSession, base_dir: str, t: str = AS_OF_DEFAULT) -> DataFrame:
    """Each order as it stood at time ``t``, from the replayed history."""
    return h.as_of(orders_history_run(spark, base_dir), t)


def status_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long closed versions stayed in each status."""
    return h.dwell_times(orders_history_run(spark, base_dir))
