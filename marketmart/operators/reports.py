"""The three on-demand reports over the marts.

Means are the exact decimal sum cast to double over the count, so they do
not depend on partitioning. NULL sorts as the largest value, ties break on
the group key, so every report has one fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.cleaning import exact_mean, month_start_ts


def revenue_by_month(fct_orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Count, payment revenue, mean order value, delivery days and review score of
    orders in ``status``, per purchase month.

    The status filter sits on a stored, cleaned column, so it is pushed into
    the Parquet scan when the fact is read back from storage.
    """
    return (
        fct_orders.where(F.col("order_status") == status)
        .groupBy(month_start_ts(F.col("order_purchase_timestamp")).alias("order_month"),
                 "order_status")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_payment_value").cast("decimal(38,2)").alias("total_revenue"),
            exact_mean(F.col("total_payment_value")).alias("avg_order_value"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
        .orderBy(F.col("order_month").asc_nulls_last(), F.col("order_status").asc_nulls_last())
    )


def category_sales(dim_products: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Sales, weight and volume per staged category, over every line sold (no status filter).

    Weight and volume are averaged per joined line, not per product. The two
    distinct counts are planned by Catalyst with one ``Expand`` and partial
    aggregation, so only pre-aggregated rows are shuffled.
    """
    p = dim_products.select(
        F.col("product_id").alias("_product_id"), "product_category_name", "product_weight_g",
        "product_volume_cm3")
    lines = fct_order_items.select("order_id", "product_id", "price")
    joined = lines.join(p, lines["product_id"] == p["_product_id"], "inner")
    return (
        joined.groupBy("product_category_name")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("price").cast("decimal(38,2)").alias("total_sales"),
            exact_mean(F.col("price")).alias("avg_price"),
            F.avg("product_weight_g").alias("avg_weight_g"),
            F.avg("product_volume_cm3").alias("avg_volume_cm3"),
        )
        .orderBy(F.col("total_sales").desc_nulls_first(),
                 F.col("product_category_name").asc_nulls_last())
    )


def top_sellers(dim_sellers: DataFrame, fct_order_items: DataFrame, status: str = "delivered",
                n: int = 100) -> DataFrame:
    """The ``n`` sellers with the most revenue (price plus freight) from lines in ``status``.

    The limit is the feature: sort and limit plan as one
    ``TakeOrderedAndProject``, which keeps only ``n`` rows per task.
    """
    s = dim_sellers.select(F.col("seller_id").alias("_seller_id"), "seller_city", "seller_state")
    lines = (fct_order_items.where(F.col("order_status") == status)
             .select("order_id", "product_id", "seller_id", "price", "freight_value"))
    joined = lines.join(s, lines["seller_id"] == s["_seller_id"], "inner")
    return (
        joined.groupBy("seller_id", "seller_city", "seller_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("product_id").alias("unique_products_sold"),
            F.sum("price").alias("total_sales"),
            F.sum("freight_value").alias("total_freight"),
            exact_mean(F.col("price")).alias("avg_item_price"),
            F.sum(F.col("price") + F.col("freight_value")).alias("total_revenue"),
        )
        .withColumn("avg_order_value",
                    F.col("total_revenue").cast("double") / F.col("total_orders"))
        .withColumn("total_sales", F.col("total_sales").cast("decimal(38,2)"))
        .withColumn("total_freight", F.col("total_freight").cast("decimal(38,2)"))
        .withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,2)"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("seller_id").asc_nulls_last(),
                 F.col("seller_city").asc_nulls_last(), F.col("seller_state").asc_nulls_last())
        .limit(n)
    )
