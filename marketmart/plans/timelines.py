"""Jobs on how prices and deliveries develop over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import timelines
from marketmart.plans import models
from marketmart.plans.models import FCT_ORDER_ITEMS_SQL
from marketmart.sources.tables import read_table

FEED_END = dt.date(2024, 1, 1)


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period of one price per product and seller, with the price before it and the orders it brought."""
    return timelines.price_history(models.fct_order_items(spark, base_dir))


PRICE_HISTORY_SQL = f"""
WITH f AS ({FCT_ORDER_ITEMS_SQL}),
s AS (SELECT product_id, seller_id, order_purchase_timestamp AS ts, price, order_id FROM f
      WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
p AS (SELECT product_id, seller_id, ts, min(price) AS price FROM s GROUP BY ALL),
c AS (SELECT *, lag(price) OVER w AS previous_price FROM p WINDOW w AS (PARTITION BY product_id, seller_id ORDER BY ts)),
r AS (SELECT product_id, seller_id, ts AS valid_from, lead(ts) OVER (PARTITION BY product_id, seller_id ORDER BY ts) AS valid_to,
             price, previous_price FROM c WHERE price IS DISTINCT FROM previous_price)
SELECT r.*, count(DISTINCT order_id) AS orders FROM r JOIN s
ON s.product_id = r.product_id AND s.seller_id = r.seller_id AND ts >= valid_from AND (valid_to IS NULL OR ts < valid_to)
GROUP BY ALL
"""


def delivery_time_curves(spark: SparkSession, base_dir: str, as_of: dt.date = FEED_END) -> DataFrame:
    """How long customers of each state wait for their orders, those still under way included."""
    return timelines.delivery_time_curves(read_table(spark, base_dir, "raw_orders"), read_table(spark, base_dir, "raw_customers"), as_of)


DELIVERY_TIME_CURVES_SQL = """
WITH o AS (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS first_day,
                  CAST(max(order_delivered_customer_date) AS DATE) AS arrived,
                  bool_or(coalesce(lower(trim(order_status, ' ')) IN ('delivered', 'canceled', 'unavailable'), false)) AS ended
           FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1),
w AS (SELECT order_id, date_diff('day', first_day, coalesce(arrived, DATE '2024-01-01')) AS wait, arrived IS NOT NULL AS done
      FROM o WHERE arrived IS NOT NULL OR NOT ended),
k AS (SELECT DISTINCT order_id, upper(trim(customer_state, ' ')) AS customer_state FROM raw_orders JOIN raw_customers USING (customer_id)),
a AS (SELECT w.*, customer_state FROM w LEFT JOIN k USING (order_id) WHERE wait >= 0),
d AS (SELECT customer_state, wait AS day, count(*) AS delivered FROM a WHERE done GROUP BY ALL),
n AS (SELECT d.*, (SELECT count(*) FROM a WHERE a.customer_state IS NOT DISTINCT FROM d.customer_state AND wait >= day) AS waiting FROM d)
SELECT customer_state, day, waiting, delivered,
       product(1 - delivered / waiting) OVER (PARTITION BY customer_state ORDER BY day) AS undelivered_share FROM n
"""
