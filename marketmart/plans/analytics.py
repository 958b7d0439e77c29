"""Analytical report jobs over a folder of raw tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import analytics as a
from marketmart.operators import marts
from marketmart.operators.staging import stg_geolocation, stg_order_items, stg_orders, stg_products
from marketmart.sources.tables import read_raw


def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_raw(spark, base_dir)


def _fct_items(raw: dict[str, DataFrame]) -> DataFrame:
    return marts.fct_order_items(stg_order_items(raw["raw_order_items"]), stg_orders(raw["raw_orders"]))


def payment_item_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their lines' price plus freight."""
    r = _raw(spark, base_dir)
    return a.payment_item_reconciliation(r["raw_order_items"], r["raw_order_payments"])


def delivery_performance_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery speed and lateness of delivered orders per customer state."""
    r = _raw(spark, base_dir)
    return a.delivery_performance_by_state(r["raw_orders"], r["raw_customers"])


def seller_late_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller, lines that reached the carrier after the shipping deadline."""
    r = _raw(spark, base_dir)
    return a.seller_late_shipping(r["raw_order_items"], r["raw_orders"])


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many buy again in later months."""
    r = _raw(spark, base_dir)
    return a.customer_cohort_retention(r["raw_orders"], r["raw_customers"])


def rfm_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    r = _raw(spark, base_dir)
    return a.rfm_table(r["raw_orders"], r["raw_customers"], r["raw_order_payments"])


def monthly_top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three sellers with the most delivered revenue in each month."""
    return a.monthly_top_sellers(_fct_items(_raw(spark, base_dir)))


def freight_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight as a share of the price of delivered lines, per customer state and month."""
    r = _raw(spark, base_dir)
    return a.freight_share_by_state(_fct_items(r), r["raw_customers"])


def payment_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment count, value and value share per payment type and month."""
    r = _raw(spark, base_dir)
    return a.payment_mix_by_month(r["raw_order_payments"], r["raw_orders"])


def review_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review score: reviews, share with a message, and answer times."""
    return a.review_response_times(_raw(spark, base_dir)["raw_order_reviews"])


def category_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per product category beside the previous month's."""
    r = _raw(spark, base_dir)
    return a.category_monthly_trend(_fct_items(r),
                                    marts.dim_products(stg_products(r["raw_products"])))


def seller_customer_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance between seller and customer of each order line."""
    r = _raw(spark, base_dir)
    centroids = marts.dim_geolocation(stg_geolocation(r["raw_geolocation"]))
    return a.seller_customer_distance(r["raw_order_items"], r["raw_orders"], r["raw_customers"],
                                      r["raw_sellers"], centroids)


def repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer accounts rolled up to persons."""
    r = _raw(spark, base_dir)
    return a.repeat_buyers(r["raw_customers"], r["raw_orders"])


def order_funnel_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of each purchase month reaching each life-cycle stage."""
    return a.order_funnel_by_month(_raw(spark, base_dir)["raw_orders"])


# Reference statements over the raw tables (DuckDB dialect).
PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH it AS (
  SELECT order_id, CAST(coalesce(sum(CAST(price AS DECIMAL(10,2))
                                     + CAST(freight_value AS DECIMAL(10,2))), 0)
                        AS DECIMAL(38,2)) AS items_total
  FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY 1),
pt AS (
  SELECT order_id, CAST(coalesce(sum(CAST(payment_value AS DECIMAL(10,2))), 0)
                        AS DECIMAL(38,2)) AS paid_total
  FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(it.order_id, pt.order_id) AS order_id,
       coalesce(items_total, 0) AS items_total, coalesce(paid_total, 0) AS paid_total,
       CAST(coalesce(paid_total, 0) - coalesce(items_total, 0) AS DECIMAL(38,2)) AS difference
FROM it FULL OUTER JOIN pt ON it.order_id = pt.order_id
WHERE coalesce(items_total, 0) <> coalesce(paid_total, 0)
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM raw_orders),
d AS (SELECT * FROM o WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL),
c AS (SELECT DISTINCT customer_id, upper(trim(customer_state, ' ')) AS customer_state
      FROM raw_customers)
SELECT c.customer_state, count(DISTINCT d.order_id) AS delivered_orders,
       avg(date_diff('day', d.order_purchase_timestamp, d.order_delivered_customer_date))
           AS avg_delivery_days,
       avg(CASE WHEN d.order_delivered_customer_date > d.order_estimated_delivery_date
                THEN 1.0 ELSE 0.0 END) AS late_share
FROM d LEFT JOIN c ON d.customer_id = c.customer_id
GROUP BY 1
"""

SELLER_LATE_SHIPPING_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders WHERE order_delivered_carrier_date IS NOT NULL),
p AS (
  SELECT i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date AS carrier
  FROM raw_order_items i JOIN o ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL)
SELECT seller_id, count(*) AS shipped_lines,
       count(*) FILTER (WHERE carrier > shipping_limit_date) AS late_lines,
       CAST(count(*) FILTER (WHERE carrier > shipping_limit_date) AS DOUBLE) / count(*)
           AS late_share,
       max(epoch_us(carrier) - epoch_us(shipping_limit_date))
           FILTER (WHERE carrier > shipping_limit_date) / 3600000000.0 AS max_late_hours
FROM p GROUP BY 1
"""

_PERSON_ORDERS = """
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
         lower(trim(o.order_status, ' ')) AS order_status
  FROM raw_orders o
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
        WHERE customer_unique_id IS NOT NULL) c ON o.customer_id = c.customer_id
  WHERE o.customer_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH po AS ({_PERSON_ORDERS}),
act AS (SELECT DISTINCT customer_unique_id,
                        CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM po),
fst AS (SELECT customer_unique_id, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM fst GROUP BY 1)
SELECT f.cohort_month,
       CAST((year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month)
            AS BIGINT) AS months_since,
       count(*) AS customers, any_value(sz.cohort_size) AS cohort_size
FROM act a JOIN fst f USING (customer_unique_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2
"""

RFM_TABLE_SQL = f"""
WITH po AS ({_PERSON_ORDERS}),
kept AS (SELECT * FROM po WHERE order_status IS NULL
         OR order_status NOT IN ('canceled', 'unavailable')),
per_order AS (SELECT customer_unique_id, order_id, max(order_purchase_timestamp) AS last_ts
              FROM kept GROUP BY 1, 2),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(10,2))) AS paid
         FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY 1)
SELECT p.customer_unique_id, max(p.last_ts) AS last_purchase_ts,
       CAST(date_diff('day', CAST(max(p.last_ts) AS DATE), DATE '2024-01-01') AS BIGINT)
           AS recency_days,
       count(DISTINCT p.order_id) AS frequency,
       CAST(coalesce(sum(y.paid), 0) AS DECIMAL(38,2)) AS monetary
FROM per_order p LEFT JOIN paid y ON p.order_id = y.order_id
GROUP BY 1
"""

_FCT_ITEMS = """
  SELECT i.order_id, i.product_id, i.seller_id, CAST(i.price AS DECIMAL(10,2)) AS price,
         CAST(i.freight_value AS DECIMAL(10,2)) AS freight_value,
         lower(trim(o.order_status, ' ')) AS order_status, o.order_purchase_timestamp,
         o.customer_id
  FROM raw_order_items i LEFT JOIN raw_orders o ON i.order_id = o.order_id
"""

MONTHLY_TOP_SELLERS_SQL = f"""
WITH f AS ({_FCT_ITEMS}),
r AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
             seller_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS revenue
      FROM f WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND price IS NOT NULL
        AND freight_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, seller_id)
               AS rank FROM r)
SELECT order_month, CAST(rank AS BIGINT) AS rank, seller_id, revenue FROM k WHERE rank <= 3
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH f AS ({_FCT_ITEMS}),
c AS (SELECT DISTINCT customer_id, upper(trim(customer_state, ' ')) AS customer_state FROM raw_customers)
SELECT c.customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
       CAST(sum(price) AS DECIMAL(38,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS total_freight,
       CASE WHEN sum(price) <> 0 THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) AS DOUBLE) END
           AS freight_share
FROM f LEFT JOIN c ON f.customer_id = c.customer_id
WHERE order_status = 'delivered' AND price IS NOT NULL AND freight_value IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_MIX_BY_MONTH_SQL = """
WITH m AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM raw_orders
           WHERE order_purchase_timestamp IS NOT NULL),
j AS (SELECT CAST(date_trunc('month', m.order_purchase_timestamp) AS DATE) AS order_month,
             lower(trim(p.payment_type, ' ')) AS payment_type,
             CAST(p.payment_value AS DECIMAL(10,2)) AS payment_value
      FROM raw_order_payments p JOIN m ON p.order_id = m.order_id),
g AS (SELECT order_month, payment_type, count(*) AS payments,
             CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN sum(total_value) OVER (PARTITION BY order_month) <> 0
               THEN CAST(total_value AS DOUBLE)
                    / CAST(sum(total_value) OVER (PARTITION BY order_month) AS DOUBLE) END
          AS value_share
FROM g
"""

REVIEW_RESPONSE_TIMES_SQL = """
SELECT review_score, count(*) AS reviews,
       avg(CASE WHEN regexp_matches(review_comment_message, '[^\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]')
                THEN 1.0 ELSE 0.0 END) AS with_message,
       count(*) FILTER (WHERE review_creation_date IS NOT NULL
                         AND review_answer_timestamp IS NOT NULL) AS answered,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
           AS mean_answer_hours,
       max((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0)
           AS max_answer_hours
FROM raw_order_reviews GROUP BY 1
"""

CATEGORY_MONTHLY_TREND_SQL = f"""
WITH f AS ({_FCT_ITEMS}),
p AS (SELECT product_id, trim(product_category_name, ' ') AS product_category_name
      FROM raw_products),
g AS (SELECT p.product_category_name,
             CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS order_month,
             count(*) AS lines, CAST(sum(f.price) AS DECIMAL(38,2)) AS sales,
             count(DISTINCT f.order_id) AS orders
      FROM f JOIN p ON f.product_id = p.product_id
      WHERE f.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT g.*, prev.sales AS prev_month_sales
FROM g LEFT JOIN g prev
  ON g.product_category_name IS NOT DISTINCT FROM prev.product_category_name
 AND prev.order_month = CAST(g.order_month - INTERVAL 1 MONTH AS DATE)
"""

SELLER_CUSTOMER_DISTANCE_SQL = """
WITH cent AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
                     avg(geolocation_lng) AS lng
              FROM raw_geolocation GROUP BY 1),
c2 AS (SELECT * FROM cent WHERE lat IS NOT NULL AND lng IS NOT NULL),
oc AS (SELECT DISTINCT order_id, customer_id FROM raw_orders WHERE customer_id IS NOT NULL),
cz AS (SELECT DISTINCT customer_id, customer_zip_code_prefix AS zip FROM raw_customers
       WHERE customer_zip_code_prefix IS NOT NULL),
sz AS (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip FROM raw_sellers
       WHERE seller_zip_code_prefix IS NOT NULL)
SELECT i.order_id, i.order_item_id, i.seller_id, oc.customer_id, cz.zip AS customer_zip,
       sz.zip AS seller_zip,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
         + cos(radians(c.lat)) * cos(radians(s.lat))
           * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2))) AS distance_km
FROM raw_order_items i
JOIN oc ON i.order_id = oc.order_id
JOIN cz ON oc.customer_id = cz.customer_id
JOIN c2 c ON cz.zip = c.zip
JOIN sz ON i.seller_id = sz.seller_id
JOIN c2 s ON sz.zip = s.zip
"""

REPEAT_BUYERS_SQL = """
WITH a AS (SELECT DISTINCT customer_unique_id, customer_id FROM raw_customers
           WHERE customer_unique_id IS NOT NULL)
SELECT a.customer_unique_id, count(DISTINCT a.customer_id) AS accounts,
       count(DISTINCT o.order_id) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase_ts,
       max(o.order_purchase_timestamp) AS last_purchase_ts
FROM a LEFT JOIN raw_orders o ON o.customer_id = a.customer_id
GROUP BY 1
"""

ORDER_FUNNEL_BY_MONTH_SQL = """
WITH o AS (SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
           FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
SELECT m AS order_month, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_approved_at IS NOT NULL) AS approved,
       count(DISTINCT order_id) FILTER (WHERE order_delivered_carrier_date IS NOT NULL)
           AS carried,
       count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date IS NOT NULL)
           AS delivered,
       count(DISTINCT order_id) FILTER (WHERE lower(trim(order_status, ' ')) = 'canceled')
           AS canceled
FROM o GROUP BY 1
"""


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller and month: delivered orders, revenue, late deliveries, review score."""
    r = _raw(spark, base_dir)
    return a.seller_scorecard(r["raw_order_items"], r["raw_orders"], r["raw_order_reviews"])


SELLER_SCORECARD_SQL = """
WITH o AS (SELECT order_id, lower(trim(order_status, ' ')) AS order_status,
                  order_purchase_timestamp,
                  order_delivered_customer_date > order_estimated_delivery_date AS late
           FROM raw_orders),
j AS (SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
             i.order_id,
             CAST(i.price AS DECIMAL(10,2)) + CAST(i.freight_value AS DECIMAL(10,2)) AS v,
             coalesce(o.late, false) AS late
      FROM raw_order_items i JOIN o ON i.order_id = o.order_id
      WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL
        AND o.order_purchase_timestamp IS NOT NULL),
po AS (SELECT seller_id, m, order_id, sum(v) AS v, max(CAST(late AS INTEGER)) AS late
       FROM j GROUP BY 1, 2, 3),
r AS (SELECT order_id, avg(review_score) AS s FROM raw_order_reviews GROUP BY 1)
SELECT po.seller_id, po.m AS order_month, count(*) AS orders,
       CAST(sum(po.v) AS DECIMAL(38,2)) AS revenue, CAST(sum(po.late) AS BIGINT) AS late_orders,
       avg(r.s) AS avg_review_score
FROM po LEFT JOIN r ON po.order_id = r.order_id
GROUP BY 1, 2
"""


def category_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed orders, mean review score and low-review share per product category."""
    r = _raw(spark, base_dir)
    return a.category_review_scores(r["raw_order_items"], r["raw_products"],
                                    r["raw_order_reviews"])


CATEGORY_REVIEW_SCORES_SQL = """
WITH pairs AS (
  SELECT DISTINCT trim(p.product_category_name, ' ') AS product_category_name, i.order_id
  FROM raw_order_items i JOIN raw_products p ON i.product_id = p.product_id
  WHERE i.order_id IS NOT NULL),
s AS (SELECT order_id, avg(review_score) AS score FROM raw_order_reviews
      WHERE review_score IS NOT NULL GROUP BY 1)
SELECT pairs.product_category_name, count(*) AS reviewed_orders,
       avg(s.score) AS avg_review_score,
       avg(CASE WHEN s.score <= 2 THEN 1.0 ELSE 0.0 END) AS low_review_share
FROM pairs JOIN s ON pairs.order_id = s.order_id
GROUP BY 1
"""
