"""Order-feed analysis jobs over the daily extracts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import feed
from marketmart.sources.tables import read_table


def order_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order row of each extract classified as insert, update or unchanged."""
    return feed.order_change_feed(read_table(spark, base_dir, "order_extracts"))


def late_order_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders first seen in the feed more than two days after purchase."""
    return feed.late_order_arrivals(read_table(spark, base_dir, "order_extracts"))


# Reference statements over the extracts table (DuckDB dialect).
ORDER_CHANGE_FEED_SQL = """
WITH s AS (
  SELECT DISTINCT extract_ts, order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM order_extracts WHERE order_id IS NOT NULL),
l AS (
  SELECT *, lag(extract_ts) OVER w AS p_ts, lag(order_status) OVER w AS p_status,
         lag(order_delivered_carrier_date) OVER w AS p_car,
         lag(order_delivered_customer_date) OVER w AS p_cus
  FROM s WINDOW w AS (PARTITION BY order_id ORDER BY extract_ts)),
c AS (
  SELECT *, CASE WHEN p_ts IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      CASE WHEN order_status IS DISTINCT FROM p_status THEN 'order_status' END,
      CASE WHEN order_delivered_carrier_date IS DISTINCT FROM p_car
           THEN 'order_delivered_carrier_date' END,
      CASE WHEN order_delivered_customer_date IS DISTINCT FROM p_cus
           THEN 'order_delivered_customer_date' END], lambda x: x IS NOT NULL) END AS cc
  FROM l)
SELECT extract_ts, order_id,
       CASE WHEN p_ts IS NULL THEN 'insert' WHEN len(cc) > 0 THEN 'update' ELSE 'unchanged' END
           AS change,
       cc AS changed_columns, order_status
FROM c
"""

LATE_ORDER_ARRIVALS_SQL = """
WITH r AS (SELECT * FROM order_extracts
           WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT order_id, min(extract_ts) AS first_extract_ts FROM r GROUP BY 1),
p AS (SELECT f.order_id, min(r.order_purchase_timestamp) AS purchase_ts, f.first_extract_ts
      FROM f JOIN r ON f.order_id = r.order_id AND r.extract_ts = f.first_extract_ts
      GROUP BY 1, 3)
SELECT order_id, purchase_ts, first_extract_ts,
       (epoch_us(first_extract_ts) - epoch_us(purchase_ts)) / 3600000000.0 AS lateness_hours
FROM p
WHERE (epoch_us(first_extract_ts) - epoch_us(purchase_ts)) / 3600000000.0 > 48
  AND purchase_ts >= (SELECT min(extract_ts) FROM order_extracts) - INTERVAL 1 DAY
"""
