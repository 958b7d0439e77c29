"""Analyses of the daily order feed (one row per new or changed order per extract)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.cleaning import hours_between
from marketmart.operators.history import TRACKED, assert_one_row_per_key, stage_feed


def order_change_feed(feed: DataFrame, check: bool = True) -> DataFrame:
    """Classify each order row of each extract as insert, update or unchanged.

    Compared with the order's row in its latest earlier extract, NULL-safely
    on the tracked columns. One window partitioned by ``order_id``: an
    order's rows are one per extract, so no partition grows with the data.
    """
    staged = stage_feed(feed)
    if check:
        assert_one_row_per_key(staged)
    w = Window.partitionBy("order_id").orderBy("run_ts")
    prev = {c: F.lag(c).over(w) for c in TRACKED}
    is_first = F.lag("run_ts").over(w).isNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in TRACKED]))
    out = staged.select(
        F.col("run_ts").alias("extract_ts"), "order_id", "order_status",
        F.when(is_first, F.array().cast("array<string>")).otherwise(changed)
        .alias("changed_columns"),
        is_first.alias("_first"))
    return out.select(
        "extract_ts", "order_id",
        F.when(F.col("_first"), "insert")
        .when(F.size("changed_columns") > 0, "update").otherwise("unchanged").alias("change"),
        "changed_columns", "order_status")


def late_order_arrivals(feed: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Orders first seen in the feed more than ``threshold_hours`` after purchase.

    Orders purchased more than a day before the feed's first extract predate
    the feed and are left out. The first sighting is a grouped ``min`` over
    ``(extract_ts, purchase)`` pairs, so ties at one extract take the
    smallest purchase time.
    """
    # The feed's first extract time: one scalar, read back to the driver.
    start = feed.agg(F.min("extract_ts")).first()[0]
    rows = feed.where(F.col("order_id").isNotNull()
                      & F.col("order_purchase_timestamp").isNotNull())
    first = (rows.groupBy("order_id")
             .agg(F.min(F.struct("extract_ts", "order_purchase_timestamp")).alias("_f"))
             .select("order_id", F.col("_f.order_purchase_timestamp").alias("purchase_ts"),
                     F.col("_f.extract_ts").alias("first_extract_ts")))
    late = first.withColumn("lateness_hours",
                            hours_between(F.col("purchase_ts"), F.col("first_extract_ts")))
    if start is None:
        return late.limit(0).select("order_id", "purchase_ts", "first_extract_ts",
                                    "lateness_hours")
    earliest = F.lit(start).cast("timestamp_ntz") - F.expr("INTERVAL 1 DAY")
    return (late.where((F.col("lateness_hours") > threshold_hours)
                       & (F.col("purchase_ts") >= earliest))
            .select("order_id", "purchase_ts", "first_extract_ts", "lateness_hours"))
