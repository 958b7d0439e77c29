"""Type-2 version history of orders (snapshot with a column-check strategy).

A version opens when an order first appears, or when one of the tracked
columns differs (NULL-safely) from its open version; the open version is then
closed at the run time. Untracked changes and absent keys change nothing.

Applying a batch of extracts in time order is the same as one window pass:
in each order's rows sorted by run time, a row opens a version exactly when
its tracked values differ from the previous row's, because the previous row
always carries the tracked values of the open version. Each version's
``valid_to`` is the next version's ``valid_from``. So a whole feed, or a day,
is one shuffle on ``order_id`` instead of one job per extract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.staging import ORDER_COLUMNS, stage_order_columns

TRACKED = ("order_status", "order_delivered_carrier_date", "order_delivered_customer_date")
VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")
HISTORY_COLUMNS = ORDER_COLUMNS + VERSION_COLUMNS


class HistoryError(ValueError):
    """A feed that cannot be applied: conflicting rows or a run time not after the history."""


def stage_feed(feed: DataFrame, ts_col: str = "extract_ts") -> DataFrame:
    """Staged feed rows: status cleaned, NULL ids left out, identical rows once."""
    staged = stage_order_columns(feed, ts_col).withColumnRenamed(ts_col, "run_ts")
    return staged.where(F.col("order_id").isNotNull()).dropDuplicates()


def assert_one_row_per_key(staged: DataFrame) -> None:
    """Raise when one run holds two different rows for one order."""
    clash = (staged.groupBy("run_ts", "order_id").count().where(F.col("count") > 1)
             .limit(1).collect())
    if clash:
        raise HistoryError(f"different rows for order {clash[0]['order_id']} "
                           f"in the run at {clash[0]['run_ts']}")


def assert_runs_after(history: DataFrame | None, staged: DataFrame) -> None:
    """Raise when a run time is not after every stored version."""
    if history is None:
        return
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to")).alias("m")).first()["m"]
    first = staged.agg(F.min("run_ts").alias("m")).first()["m"]
    if latest is not None and first is not None and first <= latest:
        raise HistoryError(f"run time {first} is not after the latest version {latest}")


def _differs(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def apply_runs(history: DataFrame | None, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every run in ``staged`` (from :func:`stage_feed`) to ``history``.

    Returns ``(changes, full)``: ``changes`` holds only the versions this
    batch opened or closed (what a store must write); ``full`` is the whole
    new history. Closed versions of the old history never enter the shuffle.
    """
    rows = staged.select(*ORDER_COLUMNS, "run_ts", F.lit(False).alias("_stored"))
    if history is not None:
        open_now = history.where(F.col("valid_to").isNull())
        # Only open versions of orders that the batch mentions can change.
        keys = staged.select("order_id").distinct()
        touched = open_now.join(keys, "order_id", "left_semi")
        rows = rows.unionByName(touched.select(*ORDER_COLUMNS, F.col("valid_from").alias("run_ts"),
                                               F.lit(True).alias("_stored")))
    by_order = Window.partitionBy("order_id").orderBy("run_ts")
    for c in TRACKED:
        rows = rows.withColumn(f"_prev_{c}", F.lag(c).over(by_order))
    first = F.lag("run_ts").over(by_order).isNull()
    opens = first | reduce(lambda a, b: a | b, [_differs(c, f"_prev_{c}") for c in TRACKED])
    versions = (rows.withColumn("_opens", opens).where(F.col("_opens") | F.col("_stored"))
                .withColumn("valid_to", F.lead("run_ts").over(by_order)))
    changes = (versions.where(~F.col("_stored") | F.col("valid_to").isNotNull())
               .select(*ORDER_COLUMNS, "run_ts", "valid_to"))
    changes = _version_columns(changes)
    if history is None:
        return changes, changes
    kept = history.join(changes.select("order_id", "valid_from"), ["order_id", "valid_from"],
                        "left_anti")
    return changes, kept.select(*HISTORY_COLUMNS).unionByName(changes)


def repair_changes(history: DataFrame, staged: DataFrame, late_ts) -> DataFrame:
    """The versions to store so that ``history`` is as if the run at ``late_ts`` had come in time.

    ``history`` holds the orders of that run, ``staged`` their feed rows from
    ``late_ts`` on: an unchanged order sent again later may now open a version,
    and only the feed still has its row. Versions that no longer exist come
    back with ``valid_to`` equal to ``valid_from``.
    """
    at = F.lit(late_ts).cast("timestamp_ntz")
    before = (history.where(F.col("valid_from") < at)
              .withColumn("valid_to", F.when(F.col("valid_to") < at, F.col("valid_to"))))
    new = apply_runs(before, staged)[1]
    key = ["order_id", "valid_from"]
    gone = history.join(new, key, "left_anti").withColumn("valid_to", F.col("valid_from"))
    old = history.select(*key, F.col("valid_to").alias("_old_to"), F.lit(True).alias("_existed"))
    changed = new.join(old, key, "left").where(F.col("_existed").isNull() | _differs("valid_to", "_old_to"))
    return changed.select(*HISTORY_COLUMNS).unionByName(gone.select(*HISTORY_COLUMNS))


def _version_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *ORDER_COLUMNS,
        F.md5(F.concat_ws("|", F.col("order_id"),
                          F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))).alias("scd_id"),
        F.col("run_ts").alias("updated_at"),
        F.col("run_ts").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
    )


def snapshot(history: DataFrame | None, current: DataFrame, run_ts) -> DataFrame:
    """One snapshot run: apply the staged-order table ``current`` at ``run_ts``.

    ``current`` has the eight order columns (raw or staged); ``history`` is a
    stored history or ``None`` for the first run. Returns the whole new history.
    """
    feed = current.withColumn("extract_ts", F.lit(run_ts).cast("timestamp_ntz"))
    staged = stage_feed(feed)
    assert_one_row_per_key(staged)
    assert_runs_after(history, staged)
    return apply_runs(history, staged)[1]


def as_of(history: DataFrame, t) -> DataFrame:
    """Each order's version in force at time ``t``."""
    ts = F.lit(t).cast("timestamp_ntz")
    live = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    return history.where(live).select(*ORDER_COLUMNS, "valid_from")


def dwell_times(history: DataFrame) -> DataFrame:
    """Count, mean and longest stay (hours) per status, over closed versions."""
    hours = (F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to"))
             .cast("double") / F.lit(3_600_000_000.0))
    return (history.where(F.col("valid_to").isNotNull())
            .groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("versions"), F.avg(hours).alias("mean_hours"),
                 F.max(hours).alias("max_hours")))
