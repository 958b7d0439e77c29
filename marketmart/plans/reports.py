"""Report jobs: raw tables -> staging -> marts -> report, as one lazy plan.

The marts are not stored first: Catalyst inlines them, prunes every column
the report does not read and turns outer joins into inner joins where the
report's filter allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import marts, reports
from marketmart.plans import models
from marketmart.plans.models import (
    DIM_PRODUCTS_SQL, DIM_SELLERS_SQL, FCT_ORDER_ITEMS_SQL, FCT_ORDERS_SQL,
)


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders per purchase month: count, revenue, order value, delivery and review."""
    fct = marts.fct_orders(models.stg_orders(spark, base_dir),
                           models.stg_order_payments(spark, base_dir),
                           models.stg_order_reviews(spark, base_dir))
    return reports.revenue_by_month(fct)


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, weight and volume per product category over every line sold."""
    fct = marts.fct_order_items(models.stg_order_items(spark, base_dir),
                                models.stg_orders(spark, base_dir))
    return reports.category_sales(marts.dim_products(models.stg_products(spark, base_dir)), fct)


def top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 sellers with the most delivered revenue (price plus freight)."""
    fct = marts.fct_order_items(models.stg_order_items(spark, base_dir),
                                models.stg_orders(spark, base_dir))
    return reports.top_sellers(marts.dim_sellers(models.stg_sellers(spark, base_dir)), fct)


# Reference statements over the raw tables (DuckDB dialect).
REVENUE_BY_MONTH_SQL = f"""
WITH f AS ({FCT_ORDERS_SQL})
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month,
       order_status,
       count(order_id) AS order_count,
       CAST(sum(total_payment_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_payment_value) AS DOUBLE) / count(total_payment_value) AS avg_order_value,
       avg(delivery_days) AS avg_delivery_days,
       avg(avg_review_score) AS avg_review_score
FROM f
WHERE order_status = 'delivered'
GROUP BY 1, 2
ORDER BY 1 NULLS LAST
"""

CATEGORY_SALES_SQL = f"""
WITH p AS ({DIM_PRODUCTS_SQL}), i AS ({FCT_ORDER_ITEMS_SQL})
SELECT p.product_category_name,
       count(DISTINCT i.product_id) AS product_count,
       count(DISTINCT i.order_id) AS order_count,
       CAST(sum(i.price) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_price,
       avg(p.product_weight_g) AS avg_weight_g,
       avg(p.product_volume_cm3) AS avg_volume_cm3
FROM i JOIN p ON i.product_id = p.product_id
GROUP BY 1
ORDER BY total_sales DESC NULLS FIRST, 1 NULLS LAST
"""

TOP_SELLERS_SQL = f"""
WITH s AS ({DIM_SELLERS_SQL}), i AS ({FCT_ORDER_ITEMS_SQL})
SELECT i.seller_id, s.seller_city, s.seller_state,
       count(DISTINCT i.order_id) AS total_orders,
       count(DISTINCT i.product_id) AS unique_products_sold,
       CAST(sum(i.price) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS total_freight,
       CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_item_price,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(i.price + i.freight_value) AS DOUBLE) / count(DISTINCT i.order_id)
           AS avg_order_value
FROM i JOIN s ON i.seller_id = s.seller_id
WHERE i.order_status = 'delivered'
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS FIRST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
LIMIT 100
"""
