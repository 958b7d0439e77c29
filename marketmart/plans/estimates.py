"""Approximate-aggregate jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import approx
from marketmart.sources.tables import read_table


def approx_distinct_buyers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct persons buying in each purchase month."""
    return approx.distinct_buyers_by_month(read_table(spark, base_dir, "raw_orders"),
                                           read_table(spark, base_dir, "raw_customers"))


def approx_heavy_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all order lines."""
    return approx.heavy_sellers(read_table(spark, base_dir, "raw_order_items"))


def approx_price_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price quartiles per product category."""
    return approx.price_quartiles_by_category(read_table(spark, base_dir, "raw_order_items"),
                                              read_table(spark, base_dir, "raw_products"))
