"""Daily upkeep of the order fact and the monthly revenue report from the order feed.

Each extract is one refresh. It adds the facts of its orders to the stored
order fact and moves the figures of exactly the months these orders belong to:
what an order contributed before is taken off, what it contributes now is
added. All figures are sums of whole numbers or decimals, so any number of
refreshes gives the same report as a rebuild from nothing.

Layout under the store's folder::

    facts/<seq>/         changed facts of one refresh; a "base" holds all orders
    months/<seq>/        figures of the months that the refresh changed
    _ledger/<seq>.json   one record per finished refresh, written last
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketmart.functions.cleaning import month_start_ts
from marketmart.operators.history import HistoryError, assert_one_row_per_key, stage_feed
from marketmart.operators.marts import fct_orders
from marketmart.operators.staging import stg_order_payments, stg_order_reviews
from marketmart.plans.storage import store_table
from marketmart.session import work_dir
from marketmart.sources.fs import exists, write_json_records
from marketmart.sources.tables import read_table

REPORTED_STATUS = "delivered"
_LEDGER = StructType([StructField(c, LongType()) for c in ("seq", "base", "extract_us")])
_EPOCH = dt.datetime(1970, 1, 1)
# Figures per month that add up: name, type, and what one delivered order contributes.
FIGURES = {
    "order_count": ("bigint", "1"),
    "total_revenue": ("decimal(38,2)", "total_payment_value"),
    "days": ("bigint", "coalesce(delivery_days, 0)"),
    "days_known": ("bigint", "if(delivery_days is null, 0, 1)"),
    "score": ("decimal(38,15)", "coalesce(cast(avg_review_score as decimal(20,15)), 0)"),
    "score_known": ("bigint", "if(avg_review_score is null, 0, 1)"),
}


class RefreshedMarts:
    """The stored order fact and monthly report, as of the last finished refresh."""

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 16):
        self.spark, self.root, self.compact_after = spark, root.rstrip("/"), compact_after
        folder = f"{self.root}/_ledger"
        rows = spark.read.schema(_LEDGER).json(folder).collect() if exists(spark, folder) else []
        self.ledger = sorted((r["seq"], r["base"], r["extract_us"]) for r in rows)

    def _read(self, table: str, since: int) -> DataFrame | None:
        paths = [f"{self.root}/{table}/{seq:09d}" for seq, _, _ in self.ledger if seq >= since]
        return self.spark.read.parquet(*paths) if paths else None

    def applied(self) -> list[dt.datetime]:
        """Times of all extracts that refreshes have taken in."""
        return [_EPOCH + dt.timedelta(microseconds=us) for _, _, us in self.ledger]

    def orders(self) -> DataFrame | None:
        """The order fact: the newest row of every order, with the time of its extract in ``run_ts``."""
        facts = self._read("facts", max((base for _, base, _ in self.ledger), default=0))
        if facts is None:
            return None
        others = [c for c in facts.columns if c not in ("order_id", "run_ts")]
        return (facts.groupBy("order_id").agg(F.max(F.struct("run_ts", *others)).alias("newest"))
                .select("order_id", *(F.col(f"newest.{c}").alias(c) for c in (*others, "run_ts"))))

    def restated(self) -> DataFrame | None:
        """Every change of a month's figures, with the figures as they stood afterwards."""
        return self._read("months", 0)

    def months(self) -> DataFrame | None:
        """The newest figures of every month."""
        changes = self.restated()
        if changes is None:
            return None
        return (changes.groupBy("order_month").agg(F.max(F.struct("extract_ts", *FIGURES)).alias("newest"))
                .select("order_month", *(F.col(f"newest.{c}").alias(c) for c in FIGURES)))

    def revenue_by_month(self) -> DataFrame:
        """The monthly report of delivered orders, from the stored figures."""
        def mean(total: str, count: str) -> F.Column:
            return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))

        return self.months().where("order_count > 0").select(
            "order_month", F.lit(REPORTED_STATUS).alias("order_status"), "order_count", "total_revenue",
            mean("total_revenue", "order_count").alias("avg_order_value"), mean("days", "days_known").alias("avg_delivery_days"),
            mean("score", "score_known").alias("avg_review_score")).orderBy(F.col("order_month").asc_nulls_last())

    def refresh(self, facts: DataFrame, extract_ts: dt.datetime) -> None:
        """Take in the facts of one extract (one row per order, with ``run_ts``).

        The ledger record comes last: a refresh that stops before it is
        repeated as a whole and overwrites what it left.
        """
        seq = len(self.ledger)
        before, months = self.orders(), self.months()
        since = max((base for _, base, _ in self.ledger), default=0)
        if before is not None and seq - since >= self.compact_after:
            since, changed = seq, before.join(facts, "order_id", "left_anti").unionByName(facts)
        else:
            changed = facts
        changed.write.mode("overwrite").parquet(f"{self.root}/facts/{seq:09d}")

        moves = _contributions(facts, 1)
        if before is not None:
            moves = moves.unionByName(_contributions(before.join(facts.select("order_id"), "order_id", "left_semi"), -1))
        moves = moves.groupBy("order_month").agg(*(F.sum(c).cast(kind).alias(f"{c}_move") for c, (kind, _) in FIGURES.items()))
        moves = moves.where(" or ".join(f"{c}_move <> 0" for c in FIGURES))
        if months is not None:
            moves = moves.join(months.withColumnRenamed("order_month", "known_month"), F.col("order_month").eqNullSafe(F.col("known_month")), "left")
        moves.select(
            F.lit(extract_ts).cast("timestamp_ntz").alias("extract_ts"), "order_month",
            *((F.col(f"{c}_move") + (F.coalesce(c, F.lit(0)) if months is not None else F.lit(0))).cast(kind).alias(c) for c, (kind, _) in FIGURES.items()),
            ((F.col("order_count_move") != 0) | (F.col("total_revenue_move") != 0)).alias("restated"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/months/{seq:09d}")
        record = (seq, since, (extract_ts - _EPOCH) // dt.timedelta(microseconds=1))
        write_json_records(self.spark, f"{self.root}/_ledger", f"{seq:09d}.json", [dict(zip(_LEDGER.names, record))])
        self.ledger.append(record)


def _contributions(facts: DataFrame, sign: int) -> DataFrame:
    """What each reported order adds to (1) or takes off (-1) its month's figures."""
    return facts.where(F.col("order_status") == REPORTED_STATUS).select(
        month_start_ts(F.col("order_purchase_timestamp")).alias("order_month"),
        *((F.expr(value) * sign).cast(kind).alias(c) for c, (kind, value) in FIGURES.items()))


def refresh_marts(store: RefreshedMarts, feed: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply every extract of ``feed`` that the store has not taken in, in time order; return the restatement log.

    Different rows for one order in one extract, and an extract older than one
    already applied, are errors. Payments and reviews are aggregated for the
    orders of the new extracts only.
    """
    known = store.applied()
    staged = stage_feed(feed)
    times = sorted(r[0] for r in feed.where("extract_ts is not null").select("extract_ts").distinct().collect())
    new = [t for t in times if t not in set(known)]
    if new and known and new[0] < max(known):
        raise HistoryError(f"the extract at {new[0]} arrived after the one at {max(known)} was applied")
    if new:
        staged = staged.where(F.col("run_ts") >= F.lit(new[0]).cast("timestamp_ntz"))
        assert_one_row_per_key(staged)
        ids = staged.select("order_id").distinct()
        facts = fct_orders(staged, stg_order_payments(payments).join(ids, "order_id", "left_semi"),
                           stg_order_reviews(reviews).join(ids, "order_id", "left_semi"))
        facts = store_table(facts.repartitionByRange("run_ts").sortWithinPartitions("run_ts"), work_dir(store.spark, "new-order-facts"))
        for extract_ts in new:
            store.refresh(facts.where(F.col("run_ts") == F.lit(extract_ts).cast("timestamp_ntz")), extract_ts)
    log = store.restated()
    if log is None:
        log = store.spark.createDataFrame([], "extract_ts timestamp_ntz, order_month timestamp_ntz, order_count bigint, "
                                              "total_revenue decimal(38,2), restated boolean")
    return log.where("restated").select("extract_ts", "order_month", "order_count", "total_revenue")


def daily_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole feed applied to new marts, one refresh per extract: every month whose figures changed, and when."""
    store = RefreshedMarts(spark, work_dir(spark, "refreshed-marts"))
    return refresh_marts(store, *(read_table(spark, base_dir, t) for t in ("order_extracts", "raw_order_payments", "raw_order_reviews")))


DAILY_MARTS_REFRESH_SQL = """
WITH s AS (SELECT DISTINCT extract_ts, order_id, lower(trim(order_status, ' ')) AS order_status,
                  CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month
           FROM order_extracts WHERE order_id IS NOT NULL),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM raw_order_payments GROUP BY 1),
v AS (SELECT s.*, coalesce(paid, 0) AS paid, lead(extract_ts) OVER (PARTITION BY order_id ORDER BY extract_ts) AS next_ts
      FROM s LEFT JOIN p USING (order_id)),
m AS (SELECT extract_ts AS ts, order_month, 1 AS n, paid FROM v WHERE order_status = 'delivered'
      UNION ALL SELECT next_ts, order_month, -1, -paid FROM v WHERE order_status = 'delivered' AND next_ts IS NOT NULL),
d AS (SELECT ts, order_month, sum(n) AS n, sum(paid) AS paid FROM m GROUP BY 1, 2),
c AS (SELECT ts, order_month, n, paid, sum(n) OVER w AS order_count, sum(paid) OVER w AS total_revenue
      FROM d WINDOW w AS (PARTITION BY order_month ORDER BY ts))
SELECT ts AS extract_ts, order_month, CAST(order_count AS BIGINT) AS order_count,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue
FROM c WHERE n <> 0 OR paid <> 0
"""
