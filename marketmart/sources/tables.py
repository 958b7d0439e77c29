"""The eight raw tables: fixed schemas, load order and Parquet access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

# Raw table schemas in file column order; fields of a CSV extract bind by position.
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D)),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", T), ("review_answer_timestamp", T)),
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", T),
        ("order_approved_at", T), ("order_delivered_carrier_date", T),
        ("order_delivered_customer_date", T), ("order_estimated_delivery_date", T)),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L)),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
}

# The daily order feed: the orders columns preceded by the extract time.
ORDER_EXTRACTS_SCHEMA = StructType(
    [StructField("extract_ts", T, True)] + list(RAW_SCHEMAS["raw_orders"].fields))

RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


KNOWN_SCHEMAS: dict[str, StructType] = {**RAW_SCHEMAS, "order_extracts": ORDER_EXTRACTS_SCHEMA}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from ``base_dir``.

    Tables with a fixed schema are read with it, so no file footer has to be
    opened on the driver to infer one.
    """
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All eight raw tables, lazily, keyed by table name."""
    return {name: read_table(spark, base_dir, name) for name in RAW_TABLES}
