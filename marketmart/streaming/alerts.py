"""Alerts for orders that pass their estimated delivery date undelivered.

The order feed is read as a stream. Between batches only orders under way are
kept, one row each: when the order falls due, and since when it is overdue. A
batch joins them with its new rows, so an order is looked at again both when it
changes and when a day passes without news of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.operators.history import HistoryError
from marketmart.operators.staging import ORDER_COLUMNS, stage_order_columns
from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA
from marketmart.streaming.sinks import file_stream, read_compacted, run_available, write_batch

ENDED = ("delivered", "canceled", "unavailable")
ALERTS = "order_id string, estimated_date date, alert_ts timestamp_ntz, cleared_ts timestamp_ntz"
# One row per order under way; the row without an order holds the time of the newest extract.
WATCHED = "order_id string, extract_ts timestamp_ntz, content long, due date, overdue_since timestamp_ntz"


def watched_rows(extracts: DataFrame) -> DataFrame:
    """Distinct order rows with ``due``, their estimated date, if they are still under way."""
    rows = stage_order_columns(extracts, "extract_ts").where("order_id is not null")
    under_way = F.col("order_delivered_customer_date").isNull() & ~F.coalesce(F.col("order_status").isin(*ENDED), F.lit(False))
    return rows.select("order_id", "extract_ts", F.xxhash64(*ORDER_COLUMNS).alias("content"),
                       F.when(under_way, F.to_date("order_estimated_delivery_date")).alias("due"),
                       F.lit(None).cast("timestamp_ntz").alias("overdue_since")).distinct()


def watch(before: DataFrame, rows: DataFrame, times: list) -> DataFrame:
    """All rows of the watched orders and of a batch, with what the batch's extract ``times`` (ascending) say about them.

    ``overdue_at`` is the first of these times at which the row is overdue: past
    its due date, and before the order's next row. ``next_ts`` is that row's time.
    """
    known = F.array(*(F.lit(t) for t in times)).cast("array<timestamp_ntz>")
    both = before.withColumn("is_new", F.lit(False)).unionByName(rows.withColumn("is_new", F.lit(True)))
    both = both.withColumn("next_ts", F.lead("extract_ts").over(Window.partitionBy("order_id").orderBy("extract_ts", "is_new")))
    return both.withColumn("overdue_at", F.get(F.filter(known, lambda t: (t >= F.col("extract_ts")) & (F.to_date(t) > F.col("due"))
                                                        & F.coalesce(t < F.col("next_ts"), F.lit(True))), F.lit(0)))


def alerts_of(seen: DataFrame) -> DataFrame:
    """One row per order that became overdue or stopped being so in a batch.

    An order that was overdue before the batch has no ``alert_ts``. What stands
    in earlier batches counts first, so later alerts of the same order don't matter.
    """
    order = Window.partitionBy("order_id")
    since = F.coalesce(F.max("overdue_since").over(order), F.min("overdue_at").over(order))
    ended = F.col("is_new") & (F.col("extract_ts") > F.col("since")) & ~F.col("overdue_at").eqNullSafe(F.col("extract_ts"))
    return (seen.where("order_id is not null").withColumn("since", since).where("since is not null")
            .withColumn("known", F.max("overdue_since").over(order).isNotNull())
            .groupBy("order_id", "known")
            .agg(F.min(F.when(F.col("overdue_at").isNotNull(), F.struct("overdue_at", "due"))).alias("first"),
                 F.min(F.when(ended, F.col("extract_ts"))).alias("cleared_ts"))
            .select("order_id", F.when(~F.col("known"), F.col("first.due")).alias("estimated_date"),
                    F.when(~F.col("known"), F.col("first.overdue_at")).alias("alert_ts"), "cleared_ts")
            .where("alert_ts is not null or cleared_ts is not null"))


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """The first alert of every order, and when it first ended."""
    first = F.min(F.when(F.col("alert_ts").isNotNull(), F.struct("alert_ts", "estimated_date")))
    return (alerts.groupBy("order_id").agg(first.alias("first"), F.min("cleared_ts").alias("cleared_ts"))
            .select("order_id", F.col("first.estimated_date").alias("estimated_date"), F.col("first.alert_ts").alias("alert_ts"), "cleared_ts"))


def run_overdue_alerts(spark: SparkSession, feed_dir: str, target: str, checkpoint: str, files_per_batch: int = 1,
                       compact_after: int = 32) -> DataFrame:
    """Follow the feed and return one row per order ever overdue: ``alert_ts``, ``cleared_ts``, ``estimated_date``.

    Each extract's time counts for every order seen so far, so an extract must
    arrive as one file. Different rows for
    one order in one extract are an error, also if they arrive in different
    batches, and so is an extract older than one already read. Results don't
    depend on batches. A batch reads the watched orders that the one before it
    left and writes its own beside them; two folders take turns, so a repeated
    batch finds its input unchanged.
    """
    target = target.rstrip("/")
    schema = spark.createDataFrame([], WATCHED).schema

    def store(batch: DataFrame, batch_id: int) -> None:
        times = sorted(r[0] for r in batch.where("extract_ts is not null").select("extract_ts").distinct().collect())
        before = spark.createDataFrame([], schema)
        if batch_id:
            before = spark.read.schema(schema).parquet(f"{target}/watched/{(batch_id - 1) % 2}")
        newest = before.where("order_id is null").agg(F.max("extract_ts")).first()[0]
        if times and newest and times[0] < newest:
            raise HistoryError(f"the extract at {times[0]} arrived after the one at {newest}")
        # A row of an extract that an earlier batch had in part is no news if it is the same.
        rows = watched_rows(batch).join(before.select("order_id", "extract_ts", "content"), ["order_id", "extract_ts", "content"], "left_anti")
        seen = watch(before, rows, times).persist()
        try:
            clash = seen.where("order_id is not null and next_ts = extract_ts").limit(1).collect()
            if clash:
                raise HistoryError(f"different rows for order {clash[0]['order_id']} in the extract at {clash[0]['extract_ts']}")
            write_batch(alerts_of(seen), f"{target}/batches", batch_id)
            last = max([*times, *([newest] if newest else [])], default=None)
            still = F.coalesce("overdue_since", "overdue_at")
            kept = seen.where("order_id is not null and next_ts is null").where(F.col("due").isNotNull() | (F.col("extract_ts") == F.lit(last).cast("timestamp_ntz")))
            (kept.select("order_id", "extract_ts", "content", "due", still.alias("overdue_since"))
             .unionByName(spark.createDataFrame([(None, last, None, None, None)], schema))
             .write.mode("overwrite").parquet(f"{target}/watched/{batch_id % 2}"))
        finally:
            seen.unpersist()

    stream = file_stream(spark, feed_dir, ORDER_EXTRACTS_SCHEMA, files_per_batch=files_per_batch)
    run_available(stream.writeStream.foreachBatch(store), checkpoint)
    return read_compacted(spark, target, checkpoint, spark.createDataFrame([], ALERTS).schema, merge_alerts, compact_after)
