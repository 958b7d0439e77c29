"""The daily batch: load the extracts, check them, build what passed, version orders.

``build_models`` is the transformation task and ``daily_batch`` the whole
scheduled run (load, then build). Both report one row per output. Checks
gate the build through the fixed lineage: an output is skipped when any
check on one of its raw inputs failed, and everything else is built.
Independent mart writes are submitted from a small thread pool, so several
Spark jobs share the cluster at once.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketmart.operators import history as h
from marketmart.operators import quality
from marketmart.operators.staging import STAGING_MODELS
from marketmart.plans import publish
from marketmart.plans.loads import raw_reload, raw_store
from marketmart.session import work_dir
from marketmart.sources.history_store import HistoryStore
from marketmart.sources.tables import RAW_TABLES

OUTPUT_SCHEMA = StructType([
    StructField("name", StringType()), StructField("layer", StringType()),
    StructField("status", StringType()), StructField("row_count", LongType()),
])
BUILD_THREADS = 4
COMPACT_AFTER = 16    # daily runs between two compactions of the order history


def _publish_mart(args):
    df, name, root = args
    return name, publish.publish_table(df, "marts", name, root).count()


def build_models(spark: SparkSession, root: str, run_ts, history_root: str,
                 missing: frozenset[str] = frozenset()) -> list[tuple]:
    """Checks, staging views, marts and the orders snapshot over the published raw layer.

    Outputs fed by a table that failed a check, or by one of the ``missing``
    tables (no extract came, so they hold older rows), are skipped. Returns ``(name, layer, status, row_count)`` for the 15 outputs.
    """
    tables = {t: spark.table(f"raw.{t}") for t in RAW_TABLES}
    checks = quality.run_checks(tables)
    publish.ensure_layer(spark, "quality", root)
    stored = publish.publish_table(checks, "quality", "source_checks", root)
    status = {r["model"]: r["status"] for r in quality.gate(stored).collect()}
    ok = {m for m, s in status.items()
          if s == "build" and missing.isdisjoint(quality.MODEL_LINEAGE[m])}
    out: list[tuple] = []
    staged = publish.publish_staging(spark, root, [m for m in STAGING_MODELS if m in ok])
    for m in STAGING_MODELS:
        out.append((m, "staging", "built" if m in staged else "skipped",
                    spark.table(f"staging.{m}").count() if m in staged else None))
    publish.ensure_layer(spark, "marts", root)
    frames = {n: df for n, df in publish.build_mart_frames(spark).items() if n in ok}
    with ThreadPoolExecutor(max_workers=BUILD_THREADS) as pool:
        counts = dict(pool.map(_publish_mart, [(df, n, root) for n, df in frames.items()]))
    for n in publish.MART_NAMES:
        out.append((n, "marts", "built" if n in counts else "skipped", counts.get(n)))
    if "orders_snapshot" in ok:
        n = apply_orders_snapshot(spark, history_root, spark.table("staging.stg_orders"), run_ts)
        publish.ensure_layer(spark, "snapshots", root)
        out.append(("orders_snapshot", "snapshots", "built", n))
    else:
        out.append(("orders_snapshot", "snapshots", "skipped", None))
    return out


def apply_orders_snapshot(spark: SparkSession, history_root: str, stg_orders: DataFrame,
                          run_ts) -> int:
    """One snapshot run of the staged orders at ``run_ts``; returns the history's rows."""
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    store = HistoryStore(spark, history_root)
    current = store.read()
    feed = stg_orders.withColumn("extract_ts", F.lit(run_ts).cast("timestamp_ntz"))
    staged = h.stage_feed(feed)
    h.assert_one_row_per_key(staged)
    h.assert_runs_after(current, staged)
    changes, _ = h.apply_runs(current, staged)
    store.commit(changes, run_ts)
    if store.deltas_since_base() >= COMPACT_AFTER:
        store.compact()
    return store.read().count()


def model_build(spark: SparkSession, base_dir: str, run_ts: str = "2024-01-01 06:00:00",
                root: str | None = None, history_root: str | None = None) -> DataFrame:
    """The transformation task over the raw tables stored under ``base_dir``."""
    root = root or work_dir(spark, "layers")
    publish.publish_raw_files(spark, base_dir, root)
    rows = build_models(spark, root, run_ts, history_root or f"{root}/history/orders_snapshot")
    return spark.createDataFrame(rows, OUTPUT_SCHEMA)


def daily_batch(spark: SparkSession, landing_uri: str, warehouse: str, run_ts,
                root: str | None = None) -> DataFrame:
    """The scheduled run: reload the eight raw tables from CSV, then build the models.

    One row per output (8 raw tables, 8 staging views, 6 marts, the orders
    snapshot): ``layer, name, status, row_count``.
    """
    root = root or f"{warehouse.rstrip('/')}/layers"
    loads = {r["table_name"]: r for r in raw_reload(spark, landing_uri, warehouse).collect()}
    publish.ensure_layer(spark, "raw", root)
    rows = []
    for t in RAW_TABLES:
        store = raw_store(spark, warehouse, t)
        publish.publish_file_view(spark, "raw", t,
                                  f"{store.root}/{store.generation()}/rows",
                                  where="_status = 'ok'", columns=store.schema.fieldNames())
        r = loads.get(t)
        built = r is not None
        rows.append(("raw", t, "built" if built else "skipped",
                     int(r["rows_loaded"]) if built else None))
    built = build_models(spark, root, run_ts, f"{root}/history/orders_snapshot",
                         frozenset(t for t in RAW_TABLES if t not in loads))
    rows += [(layer, name, status, n) for name, layer, status, n in built]
    schema = StructType([StructField("layer", StringType()), StructField("name", StringType()),
                         StructField("status", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)


def publish_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish staging views and mart tables twice; report what the second run left."""
    root = work_dir(spark, "layers")
    report = None
    for _ in range(2):
        publish.publish_raw_files(spark, base_dir, root)
        staged = publish.publish_staging(spark, root)
        publish.ensure_layer(spark, "marts", root)
        frames = publish.build_mart_frames(spark)
        with ThreadPoolExecutor(max_workers=BUILD_THREADS) as pool:
            counts = dict(pool.map(_publish_mart, [(df, n, root) for n, df in frames.items()]))
        report = [("staging", m, "view", spark.table(f"staging.{m}").count()) for m in staged]
        report += [("marts", n, "table", counts[n]) for n in publish.MART_NAMES]
    schema = StructType([StructField("layer", StringType()), StructField("name", StringType()),
                         StructField("kind", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(report, schema)

