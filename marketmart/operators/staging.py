"""Staging: row-preserving cleaning of each raw table.

Every staging model keeps every raw row (repeats and NULLs included) and every
column under its name and in its position. Only text is trimmed or
lower-cased and money is rounded to cents. These are pure projections, so
they fuse into the scan's whole-stage codegen and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.cleaning import clean_label, strip_spaces, to_cents


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("customer_unique_id").cast("string").alias("customer_unique_id"),
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        strip_spaces(F.col("customer_city")).alias("customer_city"),
        strip_spaces(F.col("customer_state")).alias("customer_state"),
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("geolocation_zip_code_prefix").cast("string").alias("geolocation_zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("double").alias("geolocation_lng"),
        strip_spaces(F.col("geolocation_city")).alias("geolocation_city"),
        strip_spaces(F.col("geolocation_state")).alias("geolocation_state"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("order_item_id").cast("long").alias("order_item_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_date"),
        to_cents(F.col("price")).alias("price"),
        to_cents(F.col("freight_value")).alias("freight_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("payment_sequential").cast("long").alias("payment_sequential"),
        clean_label(F.col("payment_type")).alias("payment_type"),
        F.col("payment_installments").cast("long").alias("payment_installments"),
        to_cents(F.col("payment_value")).alias("payment_value"),
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    # Titles and messages are deliberately left untrimmed.
    return raw.select(
        F.col("review_id").cast("string").alias("review_id"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("review_score").cast("long").alias("review_score"),
        F.col("review_comment_title").cast("string").alias("review_comment_title"),
        F.col("review_comment_message").cast("string").alias("review_comment_message"),
        F.col("review_creation_date").cast("timestamp_ntz").alias("review_creation_date"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answer_timestamp"),
    )


ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)


def stage_order_columns(df: DataFrame, *leading: str) -> DataFrame:
    """Project the eight order columns with the status cleaned, keeping ``leading`` columns first."""
    cols = [F.col(c) for c in leading]
    cols += [
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        clean_label(F.col("order_status")).alias("order_status"),
    ]
    cols += [F.col(c).cast("timestamp_ntz").alias(c) for c in ORDER_COLUMNS[3:]]
    return df.select(*cols)


def stg_orders(raw: DataFrame) -> DataFrame:
    return stage_order_columns(raw)


PRODUCT_MEASURES = (
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def stg_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("product_id").cast("string").alias("product_id"),
        strip_spaces(F.col("product_category_name")).alias("product_category_name"),
        *[F.col(c).cast("long").alias(c) for c in PRODUCT_MEASURES],
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_code_prefix"),
        strip_spaces(F.col("seller_city")).alias("seller_city"),
        strip_spaces(F.col("seller_state")).alias("seller_state"),
    )


# Each staging model and the raw table it reads.
STAGING_MODELS = {
    "stg_customers": ("raw_customers", stg_customers),
    "stg_geolocation": ("raw_geolocation", stg_geolocation),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_order_payments": ("raw_order_payments", stg_order_payments),
    "stg_order_reviews": ("raw_order_reviews", stg_order_reviews),
    "stg_orders": ("raw_orders", stg_orders),
    "stg_products": ("raw_products", stg_products),
    "stg_sellers": ("raw_sellers", stg_sellers),
}


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage every raw table present in ``raw``."""
    return {name: fn(raw[src]) for name, (src, fn) in STAGING_MODELS.items() if src in raw}


# The same staging models as Spark SQL over a source relation, for publishing
# them as persistent views (a view is SQL text over catalog objects).
STAGING_VIEW_SQL = {
    "stg_customers": """SELECT CAST(customer_id AS STRING) AS customer_id,
        CAST(customer_unique_id AS STRING) AS customer_unique_id,
        CAST(customer_zip_code_prefix AS STRING) AS customer_zip_code_prefix,
        trim(customer_city) AS customer_city, trim(customer_state) AS customer_state
        FROM {source}""",
    "stg_geolocation": """SELECT CAST(geolocation_zip_code_prefix AS STRING)
            AS geolocation_zip_code_prefix,
        CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
        CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
        trim(geolocation_city) AS geolocation_city, trim(geolocation_state) AS geolocation_state
        FROM {source}""",
    "stg_order_items": """SELECT CAST(order_id AS STRING) AS order_id,
        CAST(order_item_id AS BIGINT) AS order_item_id, CAST(product_id AS STRING) AS product_id,
        CAST(seller_id AS STRING) AS seller_id,
        CAST(shipping_limit_date AS TIMESTAMP_NTZ) AS shipping_limit_date,
        CAST(price AS DECIMAL(10,2)) AS price,
        CAST(freight_value AS DECIMAL(10,2)) AS freight_value
        FROM {source}""",
    "stg_order_payments": """SELECT CAST(order_id AS STRING) AS order_id,
        CAST(payment_sequential AS BIGINT) AS payment_sequential,
        lower(trim(payment_type)) AS payment_type,
        CAST(payment_installments AS BIGINT) AS payment_installments,
        CAST(payment_value AS DECIMAL(10,2)) AS payment_value
        FROM {source}""",
    "stg_order_reviews": """SELECT CAST(review_id AS STRING) AS review_id,
        CAST(order_id AS STRING) AS order_id, CAST(review_score AS BIGINT) AS review_score,
        CAST(review_comment_title AS STRING) AS review_comment_title,
        CAST(review_comment_message AS STRING) AS review_comment_message,
        CAST(review_creation_date AS TIMESTAMP_NTZ) AS review_creation_date,
        CAST(review_answer_timestamp AS TIMESTAMP_NTZ) AS review_answer_timestamp
        FROM {source}""",
    "stg_orders": """SELECT CAST(order_id AS STRING) AS order_id,
        CAST(customer_id AS STRING) AS customer_id, lower(trim(order_status)) AS order_status,
        CAST(order_purchase_timestamp AS TIMESTAMP_NTZ) AS order_purchase_timestamp,
        CAST(order_approved_at AS TIMESTAMP_NTZ) AS order_approved_at,
        CAST(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS order_delivered_carrier_date,
        CAST(order_delivered_customer_date AS TIMESTAMP_NTZ) AS order_delivered_customer_date,
        CAST(order_estimated_delivery_date AS TIMESTAMP_NTZ) AS order_estimated_delivery_date
        FROM {source}""",
    "stg_products": """SELECT CAST(product_id AS STRING) AS product_id,
        trim(product_category_name) AS product_category_name,
        CAST(product_name_length AS BIGINT) AS product_name_length,
        CAST(product_description_length AS BIGINT) AS product_description_length,
        CAST(product_photos_qty AS BIGINT) AS product_photos_qty,
        CAST(product_weight_g AS BIGINT) AS product_weight_g,
        CAST(product_length_cm AS BIGINT) AS product_length_cm,
        CAST(product_height_cm AS BIGINT) AS product_height_cm,
        CAST(product_width_cm AS BIGINT) AS product_width_cm
        FROM {source}""",
    "stg_sellers": """SELECT CAST(seller_id AS STRING) AS seller_id,
        CAST(seller_zip_code_prefix AS STRING) AS seller_zip_code_prefix,
        trim(seller_city) AS seller_city, trim(seller_state) AS seller_state
        FROM {source}""",
}
