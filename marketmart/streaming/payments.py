"""Running payment totals per order from the payments table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DecimalType, LongType, StringType, StructField, StructType,
)

from marketmart.operators.staging import stg_order_payments
from marketmart.sources.tables import RAW_SCHEMAS
from marketmart.streaming.sinks import file_stream, read_compacted, run_available, write_batch

PARTIAL_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("paid", DecimalType(38, 2)),
    StructField("max_seq", LongType()), StructField("types", ArrayType(StringType())),
    StructField("max_inst", LongType()),
])


def run_payment_totals(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       files_per_batch: int | None = 1, compact_after: int = 32) -> DataFrame:
    """Order payment totals maintained across micro-batches; returns the current totals.

    Each batch is reduced to one partial row per order (sum, maxima and the
    set of payment types — mergeable, so batch boundaries and row order do
    not matter) and stored under its batch id. The totals merge the partials
    of all committed batches with one grouped aggregate; every
    ``compact_after`` batches the merged partials are stored as a base.
    """
    partials = f"{target.rstrip('/')}/batches"
    stream = stg_order_payments(file_stream(spark, source_dir, RAW_SCHEMAS["raw_order_payments"],
                                            files_per_batch=files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("order_id").agg(
            F.sum("payment_value").cast("decimal(38,2)").alias("paid"),
            F.max("payment_sequential").alias("max_seq"),
            F.collect_set("payment_type").alias("types"),
            F.max("payment_installments").alias("max_inst"))
        write_batch(part, partials, batch_id)

    run_available(stream.writeStream.foreachBatch(store), checkpoint)
    merged = read_compacted(spark, target, checkpoint, PARTIAL_SCHEMA, combine_partials,
                            compact_after)
    return merge_partials(merged)


def combine_partials(parts: DataFrame) -> DataFrame:
    """Partials of many batches folded into one partial per order (same shape)."""
    return parts.groupBy("order_id").agg(
        F.sum("paid").cast("decimal(38,2)").alias("paid"),
        F.max("max_seq").alias("max_seq"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort("types")))))
        .alias("types"),
        F.max("max_inst").alias("max_inst"))


def merge_partials(parts: DataFrame) -> DataFrame:
    """Merge per-batch partials into per-order totals.

    The per-batch type sets are gathered as a set of sets: its size is bounded
    by the combinations of the few payment types, however many batches an
    order's payments span.
    """
    return parts.groupBy("order_id").agg(
        F.sum("paid").cast("decimal(38,2)").alias("total_payment_value"),
        F.max("max_seq").cast("long").alias("payment_count"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.array_sort("types"))))).cast("long")
        .alias("distinct_payment_types"),
        F.max("max_inst").cast("long").alias("max_installments"))
