"""Marts: four dimensions and two facts built from the staging models.

Plan notes for large inputs:

* Payments and reviews are aggregated to one row per order *before* they
  are joined to orders, so the join is one-to-at-most-one and reviews never
  multiply payments. Both aggregates come out hash-partitioned on
  ``order_id``, so the joins that follow reuse that partitioning and only the
  orders side is exchanged.
* No broadcast is forced: every side here grows with the data. AQE turns a
  join into a broadcast at run time when a side proves small, and splits
  skewed partitions (a hot ``order_id`` or ``NULL`` key) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.cleaning import calendar_days


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """All staged customers, no deduplication."""
    return stg_customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """All staged sellers."""
    return stg_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Staged products plus their volume; a 64-bit product keeps large volumes exact."""
    return stg_products.withColumn(
        "product_volume_cm3",
        F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))


def dim_geolocation(stg_geolocation: DataFrame) -> DataFrame:
    """Plain mean coordinate per exact zip prefix; repeated samples count each time.

    Partial aggregation runs map-side, so a prefix with a third of all samples
    reaches the shuffle as one row per task.
    """
    return stg_geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
    )


def fct_order_items(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each line with its order's customer, status and purchase time, and its total.

    A left join: lines without an order keep NULL order columns; a repeated
    ``order_id`` in orders repeats its lines.
    """
    orders = stg_orders.select(
        F.col("order_id").alias("_order_id"), "customer_id", "order_status",
        "order_purchase_timestamp")
    lines = stg_order_items.alias("i")
    joined = lines.join(orders, lines["order_id"] == orders["_order_id"], "left")
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "order_status",
        "order_purchase_timestamp", "shipping_limit_date", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def order_payment_totals(stg_order_payments: DataFrame) -> DataFrame:
    """Four payment measures per order.

    ``payment_count`` is the highest sequence number, not a row count.
    Distinct payment types are counted from a per-order set: the set is
    bounded by the handful of payment types, however many rows an order
    has, and it keeps the whole aggregate in one shuffle instead of the two a
    distinct aggregate needs.
    """
    return stg_order_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(38,2)").alias("total_payment_value"),
        F.max("payment_sequential").cast("long").alias("payment_count"),
        F.size(F.collect_set("payment_type")).cast("long").alias("distinct_payment_types"),
        F.max("payment_installments").cast("long").alias("max_installments"),
    )


def order_review_totals(stg_order_reviews: DataFrame) -> DataFrame:
    """Mean score and count of reviews (non-NULL ``review_id``, repeats included) per order."""
    return stg_order_reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("review_id").alias("review_count"),
    )


def fct_orders(stg_orders: DataFrame, stg_order_payments: DataFrame,
               stg_order_reviews: DataFrame) -> DataFrame:
    """Every staged order with payment, review and delivery measures.

    Aggregates before joining (a NULL ``order_id`` matches nothing, as in
    SQL equality), so each order row appears exactly once.
    """
    pay = order_payment_totals(stg_order_payments).withColumnRenamed("order_id", "_pay_id")
    rev = order_review_totals(stg_order_reviews).withColumnRenamed("order_id", "_rev_id")
    o = stg_orders
    joined = (o.join(pay, o["order_id"] == pay["_pay_id"], "left")
               .join(rev, o["order_id"] == rev["_rev_id"], "left"))
    return joined.select(
        *[o[c] for c in stg_orders.columns],
        F.coalesce(F.col("total_payment_value"), F.lit(0).cast("decimal(38,2)"))
        .alias("total_payment_value"),
        F.coalesce(F.col("payment_count"), F.lit(0).cast("long")).alias("payment_count"),
        F.col("distinct_payment_types"),
        F.col("max_installments"),
        F.col("avg_review_score"),
        F.coalesce(F.col("review_count"), F.lit(0).cast("long")).alias("review_count"),
        calendar_days(o["order_purchase_timestamp"], o["order_delivered_customer_date"])
        .alias("delivery_days"),
        calendar_days(o["order_estimated_delivery_date"], o["order_delivered_customer_date"])
        .alias("delivery_delay_days"),
    )


# Each mart: the staging models it reads, in argument order, and its builder.
MART_BUILDERS = {
    "dim_customers": (("stg_customers",), dim_customers),
    "dim_geolocation": (("stg_geolocation",), dim_geolocation),
    "dim_products": (("stg_products",), dim_products),
    "dim_sellers": (("stg_sellers",), dim_sellers),
    "fct_order_items": (("stg_order_items", "stg_orders"), fct_order_items),
    "fct_orders": (("stg_orders", "stg_order_payments", "stg_order_reviews"), fct_orders),
}


def build_marts(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every mart whose staging inputs are all in ``stg``, lazily."""
    return {name: build(*[stg[d] for d in deps]) for name, (deps, build) in MART_BUILDERS.items()
            if all(d in stg for d in deps)}
