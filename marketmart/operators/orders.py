"""Order-level cleaning: one current row per order from an appended orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.operators.staging import ORDER_COLUMNS

PROGRESS_COLUMNS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def progress_time(*columns: str) -> F.Column:
    """The latest non-NULL life-cycle time of a row (NULL when it has none)."""
    return F.greatest(*[F.col(c) for c in columns])


def dedup_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per non-NULL ``order_id``: its most advanced row, and its raw row count.

    A grouped ``max`` over a struct whose first fields rank progress (a row
    with no time ranks lowest): partial aggregation keeps one candidate per
    order per task, so an order with many repeated rows costs nothing extra,
    and the remaining fields break ties deterministically.
    """
    progress = progress_time(*PROGRESS_COLUMNS)
    ranked = F.struct(progress.isNotNull().alias("_has"), progress.alias("_at"),
                      *[F.col(c) for c in ORDER_COLUMNS[1:]])
    best = (stg_orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max(ranked).alias("_best"), F.count(F.lit(1)).alias("n_rows")))
    return best.select("order_id", *[F.col(f"_best.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
                       F.col("n_rows").cast("long").alias("n_rows"))
