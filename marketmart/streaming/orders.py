"""Streaming jobs over the daily order feed (one file per extract, in time order).

* :func:`run_current_orders` keeps the current state of every order.
* :func:`run_status_board` keeps live counts of orders per current status,
  retracting each order's previous status.
* :func:`run_daily_purchases` counts new orders per purchase day, dropping
  rows that arrive too late and closing each day's window by watermark.

Each job checkpoints its progress and writes micro-batches idempotently, so a
stop and restart resumes from the last committed extract and a replayed
extract changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from marketmart.operators.history import HistoryError
from marketmart.operators.staging import ORDER_COLUMNS, stage_order_columns
from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA
from marketmart.streaming.sinks import (
    batch_folder, file_stream, read_batches, read_compacted, run_available, write_batch,
)

def staged_feed(stream: DataFrame) -> DataFrame:
    """Staged feed rows (status trimmed and lower-cased), NULL ids left out."""
    return (stage_order_columns(stream, "extract_ts")
            .where(F.col("order_id").isNotNull()))


def check_one_row_per_order(batch: DataFrame) -> None:
    """Raise when one extract holds two different staged rows for one order."""
    clash = (batch.groupBy("extract_ts", "order_id").count().where(F.col("count") > 1)
             .limit(1).collect())
    if clash:
        raise HistoryError(f"different rows for order {clash[0]['order_id']} "
                           f"in the extract at {clash[0]['extract_ts']}")


# -- current state of every order -----------------------------------------------------
def latest_per_order(rows: DataFrame) -> DataFrame:
    """Per order, its row with the greatest extract time (a grouped ``max`` of a struct)."""
    best = rows.groupBy("order_id").agg(
        F.max(F.struct("extract_ts", *[F.col(c) for c in ORDER_COLUMNS[1:]])).alias("_r"))
    return best.select("order_id", *[F.col(f"_r.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
                       F.col("_r.extract_ts").alias("last_extract_ts"))


def run_current_orders(spark: SparkSession, feed_dir: str, target: str, checkpoint: str,
                       compact_after: int = 32) -> DataFrame:
    """Merge each extract into the current-orders table; return the table.

    Each micro-batch (one extract) is checked, deduplicated and stored as a
    change set; the table is every order's newest change. Reading resolves
    with a grouped ``max`` that keeps one candidate per order and task, so a
    replayed or repeated extract changes nothing. Every ``compact_after``
    batches the resolved table is stored as a base that later reads start from.

    An extract may come in several files. Rows that differ from those stored
    for the same order and extract stop the stream; they are looked up only if
    a batch is not newer than all before it.
    """
    batches = f"{target.rstrip('/')}/batches"
    newest = read_batches(spark, batches, CHANGE_SCHEMA, checkpoint).agg(F.max("extract_ts")).first()[0]

    def merge(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest
        rows = batch.dropDuplicates()
        # The conflict check rides along with the write: the largest number of
        # different rows per order and extract is observed while writing. A
        # failing batch is never committed, so readers never see its folder.
        per_key = Window.partitionBy("extract_ts", "order_id")
        obs = Observation()
        checked = (rows.withColumn("_n", F.count(F.lit(1)).over(per_key))
                   .observe(obs, F.max("_n").alias("n"), F.min("extract_ts").alias("first"), F.max("extract_ts").alias("last"))
                   .drop("_n"))
        write_batch(checked, batches, batch_id)
        seen = obs.get
        if (seen.get("n") or 0) > 1:
            check_one_row_per_order(rows)
        if newest is not None and seen.get("first") is not None and seen["first"] <= newest:
            stored = read_batches(spark, batches, CHANGE_SCHEMA, checkpoint).where(F.col("batch_id") < batch_id)
            again = stored.join(rows.select("extract_ts", "order_id").distinct(), ["extract_ts", "order_id"], "left_semi")
            check_one_row_per_order(rows.unionByName(again.select(*rows.columns)).distinct())
        newest = max((t for t in (newest, seen.get("last")) if t is not None), default=None)

    stream = staged_feed(file_stream(spark, feed_dir, ORDER_EXTRACTS_SCHEMA))
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return read_current_orders(spark, target, checkpoint, compact_after)


CHANGE_SCHEMA = StructType([StructField("extract_ts", TimestampNTZType())]
                           + [f for f in ORDER_EXTRACTS_SCHEMA.fields if f.name != "extract_ts"])


def _newest_change(changes: DataFrame) -> DataFrame:
    """Per order, its newest change row (same shape as the change sets)."""
    latest = latest_per_order(changes)
    return latest.select(F.col("last_extract_ts").alias("extract_ts"), *ORDER_COLUMNS)


def read_current_orders(spark: SparkSession, target: str, checkpoint: str,
                        compact_after: int = 32) -> DataFrame:
    """The current-orders table from the committed change sets (and the newest base)."""
    newest = read_compacted(spark, target, checkpoint, CHANGE_SCHEMA, _newest_change,
                            compact_after)
    return newest.select(*ORDER_COLUMNS, F.col("extract_ts").alias("last_extract_ts"))


def current_orders(changes: DataFrame) -> DataFrame:
    return latest_per_order(changes)


# -- live status board ------------------------------------------------------------------
BOARD_DELTA = StructType([StructField("order_status", StringType()),
                          StructField("delta", LongType())])
# ``row`` is a hash of the whole order row, to notice a different one for the same extract.
BOARD_ROWS = StructType([StructField("order_id", StringType()), StructField("extract_ts", TimestampNTZType()),
                         StructField("order_status", StringType()), StructField("row", LongType())])


def _newest_rows(rows: DataFrame) -> DataFrame:
    """Per order, its row of the newest extract."""
    best = rows.groupBy("order_id").agg(F.max(F.struct("extract_ts", "order_status", "row")).alias("_r"))
    return best.select("order_id", "_r.*")


def status_moves(before: DataFrame, rows: DataFrame, clashes: Observation) -> DataFrame:
    """How a batch's ``rows`` change the number of orders per status.

    Each order of the batch leaves the status it had in ``before`` (one row per
    order) and enters that of its newest row. ``clashes`` gets the ``first``
    order that has different rows in one extract.
    """
    known = before.join(rows.select("order_id").distinct(), "order_id", "left_semi")
    seen = known.withColumn("old", F.lit(True)).unionByName(rows.withColumn("old", F.lit(False))).repartition("order_id")
    state = F.struct("extract_ts", "order_status")
    per_extract = seen.groupBy("order_id", "extract_ts").agg(
        F.max("order_status").alias("order_status"), F.max("old").alias("old"), (F.min("row") != F.max("row")).alias("clash"))
    clash = F.when(F.col("clash"), F.format_string("order %s in the extract at %s", "order_id", F.col("extract_ts").cast("string")))
    orders = (per_extract.observe(clashes, F.min(clash).alias("first")).groupBy("order_id")
              .agg(F.max(state).alias("now"), F.max(F.when(F.col("old"), state)).alias("was")))
    enters = F.struct(F.col("now.order_status").alias("order_status"), F.lit(1).alias("delta"))
    leaves = F.when(F.col("was").isNotNull(), F.struct(F.col("was.order_status").alias("order_status"), F.lit(-1).alias("delta")))
    return _sum_moves(orders.select(F.inline(F.array_compact(F.array(enters, leaves)))))


def run_status_board(spark: SparkSession, feed_dir: str, target: str, checkpoint: str,
                     files_per_batch: int = 1, compact_after: int = 32) -> DataFrame:
    """Orders per current status after every extract so far.

    Each batch stores its orders' rows, looks up the status that these orders
    had before, and emits +1/-1 moves between statuses; the board is the sum of
    all moves.
    """
    target = target.rstrip("/")
    stream = staged_feed(file_stream(spark, feed_dir, ORDER_EXTRACTS_SCHEMA,
                                     files_per_batch=files_per_batch))
    row = F.xxhash64(*ORDER_COLUMNS, *[F.col(c).isNull() for c in ORDER_COLUMNS]).alias("row")

    def store(batch: DataFrame, batch_id: int) -> None:
        before = read_compacted(spark, f"{target}/orders", checkpoint, BOARD_ROWS, _newest_rows, compact_after)
        write_batch(batch.distinct(), f"{target}/orders/batches", batch_id)
        rows = spark.read.schema(BOARD_ROWS).parquet(batch_folder(f"{target}/orders/batches", batch_id))
        clashes = Observation()
        write_batch(status_moves(before, rows, clashes), f"{target}/batches", batch_id)
        if clashes.get.get("first"):
            raise HistoryError(f"different rows for {clashes.get['first']}")

    run_available(stream.select("order_id", "extract_ts", "order_status", row).writeStream.foreachBatch(store), checkpoint)
    return status_board(read_compacted(spark, target, checkpoint, BOARD_DELTA, _sum_moves,
                                       compact_after))


def _sum_moves(moves: DataFrame) -> DataFrame:
    return moves.groupBy("order_status").agg(F.sum("delta").cast("long").alias("delta"))


def status_board(moves: DataFrame) -> DataFrame:
    return (moves.groupBy("order_status").agg(F.sum("delta").cast("long").alias("orders"))
            .where(F.col("orders") > 0))


# -- new orders per purchase day ----------------------------------------------------------
DAY_EVENTS = StructType([
    StructField("purchase_date", DateType()), StructField("kind", StringType()),
    StructField("n", LongType()),
])
DAY_STATE = StructType([StructField("orders", StringType())])
ALLOWED_DELAY = dt.timedelta(days=10)
# Each day's order ids are spread over this many state keys, so a very busy
# day never gathers all its ids in one task.
DAY_SALT = 64


def _day_counts(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
                ) -> Iterator[pd.DataFrame]:
    """For one purchase day and salt: count new orders while the window is open,
    and late rows.

    The state is the set of order ids seen for the key; it is dropped once
    the watermark passes the window's end, so state stays bounded.
    """
    day = key[0]
    window_end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) + ALLOWED_DELAY
    if state.hasTimedOut:
        n = len(state.get[0].split("\n")) if state.get[0] else 0
        state.remove()
        yield pd.DataFrame([(day, "closed", n)], columns=["purchase_date", "kind", "n"])
        return
    rows = pd.concat(list(pdfs))
    late = rows["extract_ts"] > pd.Timestamp(window_end)
    out = []
    if late.any():
        out.append((day, "late", int(late.sum())))
    kept = rows.loc[~late, "order_id"]
    if len(kept):
        seen = set(state.get[0].split("\n")) if state.exists and state.get[0] else set()
        new = set(kept) - seen
        if new:
            out.append((day, "new", len(new)))
            state.update(("\n".join(sorted(seen | new)),))
        elif not state.exists:
            state.update(("",))
        end_ms = int((window_end - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        state.setTimeoutTimestamp(max(end_ms, state.getCurrentWatermarkMs() + 1))
    if out:
        yield pd.DataFrame(out, columns=["purchase_date", "kind", "n"])


def run_daily_purchases(spark: SparkSession, feed_dir: str, target: str, checkpoint: str,
                        files_per_batch: int = 1, compact_after: int = 32) -> DataFrame:
    """New orders per purchase day, rows too late for their day's window dropped and counted.

    A row is too late when its extract time is more than 10 days after the
    end of its purchase day. The watermark follows the extract time, so a
    day's window closes (and its state is dropped) once the feed has moved
    past it; counts are emitted incrementally, so the result does not depend
    on how extracts are grouped into batches.
    """
    events_dir = f"{target.rstrip('/')}/batches"
    # The watermark needs a TIMESTAMP: the zone-less extract time read as UTC,
    # independent of the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event_ts = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("extract_ts")))
    stream = (file_stream(spark, feed_dir, ORDER_EXTRACTS_SCHEMA,
                          files_per_batch=files_per_batch)
              .where(F.col("order_id").isNotNull()
                     & F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "extract_ts", event_ts.alias("event_ts"),
                      F.to_date("order_purchase_timestamp").alias("purchase_date"),
                      F.pmod(F.xxhash64("order_id"), F.lit(DAY_SALT)).alias("salt"))
              # Lateness is judged by each row's own extract time. The delay keeps the
              # watermark from dropping rows when one extract comes in several batches.
              .withWatermark("event_ts", f"{ALLOWED_DELAY.days} days"))
    events = stream.groupBy("purchase_date", "salt").applyInPandasWithState(
        _day_counts, DAY_EVENTS, DAY_STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, events_dir, batch_id)

    run_available(events.writeStream.foreachBatch(store), checkpoint)
    return daily_purchases(read_compacted(spark, target, checkpoint, DAY_EVENTS, _sum_events,
                                          compact_after))


def _sum_events(events: DataFrame) -> DataFrame:
    return events.groupBy("purchase_date", "kind").agg(F.sum("n").cast("long").alias("n"))


def daily_purchases(events: DataFrame) -> DataFrame:
    return (events.groupBy("purchase_date").agg(
        F.sum(F.when(F.col("kind") == "new", F.col("n")).otherwise(0)).cast("long")
        .alias("orders"),
        F.sum(F.when(F.col("kind") == "late", F.col("n")).otherwise(0)).cast("long")
        .alias("late_rows"))
        .where(F.col("orders") > 0))
