"""Jobs that build each staging model and mart from a folder of raw tables.

Each job takes ``(spark, base_dir)``: ``base_dir`` holds the raw tables as
``<name>.parquet``. Staging models are returned as lazy views; marts are
written as stored tables under the session's checkpoint folder and read back.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import marts, staging
from marketmart.plans.storage import store_table
from marketmart.session import work_dir
from marketmart.sources.tables import read_table


def _staged(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    raw_name, fn = staging.STAGING_MODELS[model]
    return fn(read_table(spark, base_dir, raw_name))


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_customers")


def stg_geolocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_geolocation")


def stg_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_order_items")


def stg_order_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_order_payments")


def stg_order_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_order_reviews")


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_orders")


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_products")


def stg_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir, "stg_sellers")


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return store_table(df, work_dir(spark, name))


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_customers", marts.dim_customers(stg_customers(spark, base_dir)))


def dim_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_sellers", marts.dim_sellers(stg_sellers(spark, base_dir)))


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_products", marts.dim_products(stg_products(spark, base_dir)))


def dim_geolocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored(spark, "dim_geolocation",
                   marts.dim_geolocation(stg_geolocation(spark, base_dir)))


def fct_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    df = marts.fct_order_items(stg_order_items(spark, base_dir), stg_orders(spark, base_dir))
    return _stored(spark, "fct_order_items", df)


def fct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    df = marts.fct_orders(stg_orders(spark, base_dir), stg_order_payments(spark, base_dir),
                          stg_order_reviews(spark, base_dir))
    return _stored(spark, "fct_orders", df)


def order_payment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.order_payment_totals(stg_order_payments(spark, base_dir))


def order_review_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.order_review_totals(stg_order_reviews(spark, base_dir))


# Reference statements over the raw tables (DuckDB dialect). trim(x, ' ')
# strips U+0020 only, as the staging models do.
STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       trim(customer_city, ' ') AS customer_city, trim(customer_state, ' ') AS customer_state
FROM raw_customers
"""

STG_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       trim(geolocation_city, ' ') AS geolocation_city,
       trim(geolocation_state, ' ') AS geolocation_state
FROM raw_geolocation
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(freight_value AS DECIMAL(10,2)) AS freight_value
FROM raw_order_items
"""

STG_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
       payment_installments, CAST(payment_value AS DECIMAL(10,2)) AS payment_value
FROM raw_order_payments
"""

STG_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM raw_order_reviews
"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date
FROM raw_orders
"""

STG_PRODUCTS_SQL = """
SELECT product_id, trim(product_category_name, ' ') AS product_category_name,
       product_name_length, product_description_length, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM raw_products
"""

STG_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, trim(seller_city, ' ') AS seller_city,
       trim(seller_state, ' ') AS seller_state
FROM raw_sellers
"""

DIM_CUSTOMERS_SQL = STG_CUSTOMERS_SQL
DIM_SELLERS_SQL = STG_SELLERS_SQL

DIM_PRODUCTS_SQL = """
SELECT product_id, trim(product_category_name, ' ') AS product_category_name,
       product_name_length, product_description_length, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm,
       product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
FROM raw_products
"""

DIM_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM raw_geolocation
GROUP BY geolocation_zip_code_prefix
"""

FCT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       lower(trim(o.order_status, ' ')) AS order_status, o.order_purchase_timestamp,
       i.shipping_limit_date, CAST(i.price AS DECIMAL(10,2)) AS price,
       CAST(i.freight_value AS DECIMAL(10,2)) AS freight_value,
       CAST(i.price AS DECIMAL(10,2)) + CAST(i.freight_value AS DECIMAL(10,2)) AS total_item_value
FROM raw_order_items i LEFT JOIN raw_orders o ON i.order_id = o.order_id
"""

ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id,
       CAST(sum(CAST(payment_value AS DECIMAL(10,2))) AS DECIMAL(38,2)) AS total_payment_value,
       max(payment_sequential) AS payment_count,
       count(DISTINCT lower(trim(payment_type, ' '))) AS distinct_payment_types,
       max(payment_installments) AS max_installments
FROM raw_order_payments
GROUP BY order_id
"""

ORDER_REVIEW_TOTALS_SQL = """
SELECT order_id, avg(review_score) AS avg_review_score, count(review_id) AS review_count
FROM raw_order_reviews
GROUP BY order_id
"""

FCT_ORDERS_SQL = f"""
WITH pay AS ({ORDER_PAYMENT_TOTALS_SQL}), rev AS ({ORDER_REVIEW_TOTALS_SQL})
SELECT o.order_id, o.customer_id, lower(trim(o.order_status, ' ')) AS order_status,
       o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       coalesce(p.total_payment_value, 0) AS total_payment_value,
       coalesce(p.payment_count, 0) AS payment_count,
       p.distinct_payment_types, p.max_installments,
       r.avg_review_score, coalesce(r.review_count, 0) AS review_count,
       date_diff('day', o.order_purchase_timestamp, o.order_delivered_customer_date)
           AS delivery_days,
       date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date)
           AS delivery_delay_days
FROM raw_orders o
LEFT JOIN pay p ON o.order_id = p.order_id
LEFT JOIN rev r ON o.order_id = r.order_id
"""
