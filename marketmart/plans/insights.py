"""Jobs for recommendations, complaints, addresses, stock planning and audits, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import bundles, insights, marts, staging
from marketmart.session import work_dir
from marketmart.sources.tables import read_raw, read_table


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products found in the same order, how often, and how much more often than chance."""
    return insights.products_bought_together(read_table(spark, base_dir, "raw_order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM raw_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b)
         / (CAST(any_value(pa.n) AS DOUBLE) * any_value(pb.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN p pa ON pa.product_id = x.product_id JOIN p pb ON pb.product_id = y.product_id
GROUP BY 1, 2
"""


def product_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of three or more products that several orders hold together, to offer as ready-made bundles."""
    return bundles.product_bundles(read_table(spark, base_dir, "raw_order_items"))


PRODUCT_BUNDLES_SQL = """
WITH RECURSIVE b AS (SELECT order_id, list_sort(list(DISTINCT product_id)) AS p FROM raw_order_items
                     WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_id) >= 3),
s AS (SELECT p FROM b UNION
      SELECT list_sort(list_intersect(s.p, b.p)) FROM s JOIN b ON len(list_intersect(s.p, b.p)) >= 3)
SELECT s.p AS products, count(*) AS orders FROM s JOIN b ON list_has_all(b.p, s.p) GROUP BY 1 HAVING count(*) >= 2
"""


def review_complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of review titles and messages with how often they go with low scores."""
    return insights.review_complaint_words(read_table(spark, base_dir, "raw_order_reviews"))


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH w AS (
  SELECT CAST(review_score <= 2 AS INTEGER) AS low, list_distinct(list_concat(
    regexp_extract_all(lower(coalesce(review_comment_title, '')), '[\p{L}\p{M}]+'),
    regexp_extract_all(lower(coalesce(review_comment_message, '')), '[\p{L}\p{M}]+'))) AS words
  FROM raw_order_reviews WHERE review_score IS NOT NULL),
k AS (SELECT * FROM w WHERE len(words) > 0),
e AS (SELECT low, unnest(words) AS word FROM k)
SELECT word, count(*) AS reviews, CAST(sum(low) AS BIGINT) AS low_reviews, avg(low) AS low_share,
       avg(low) / nullif((SELECT avg(low) FROM k), 0) AS lift
FROM e GROUP BY 1
"""


def address_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and seller addresses with full zips and one spelling for each place."""
    r = read_raw(spark, base_dir)
    return insights.address_repair(r["raw_customers"], r["raw_sellers"], r["raw_geolocation"])


def _clean_sql(party: str, party_id: str, prefix: str, table: str) -> str:
    return f"""SELECT '{party}' AS party, {party_id} AS party_id,
  CASE WHEN length({prefix}_zip_code_prefix) BETWEEN 1 AND 4 THEN lpad({prefix}_zip_code_prefix, 5, '0')
       ELSE {prefix}_zip_code_prefix END AS zip,
  nullif(strip_accents(lower(trim({prefix}_city, ' '))), '') AS city,
  nullif(upper(trim({prefix}_state, ' ')), '') AS state FROM {table}"""


ADDRESS_REPAIR_SQL = f"""
WITH g AS ({_clean_sql("sample", "NULL", "geolocation", "raw_geolocation")}),
c AS (SELECT zip, city FROM (SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) AS r
      FROM g WHERE zip IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) WHERE r = 1),
s AS (SELECT zip, state FROM (SELECT zip, state, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state) AS r
      FROM g WHERE zip IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2) WHERE r = 1),
p AS ({_clean_sql("customer", "customer_id", "customer", "raw_customers")}
  UNION ALL {_clean_sql("seller", "seller_id", "seller", "raw_sellers")})
SELECT p.party, p.party_id, p.zip AS zip_code_prefix, coalesce(c.city, p.city) AS city,
       coalesce(s.state, p.state) AS state
FROM p LEFT JOIN c ON p.zip = c.zip LEFT JOIN s ON p.zip = s.zip
"""


def sales_forecast(spark: SparkSession, base_dir: str, start: str = "2023-12-04") -> DataFrame:
    """Order lines per product category in the four weeks from ``start``: forecast beside sold."""
    r = read_raw(spark, base_dir)
    lines = marts.fct_order_items(staging.stg_order_items(r["raw_order_items"]), staging.stg_orders(r["raw_orders"]))
    return insights.sales_forecast(lines, marts.dim_products(staging.stg_products(r["raw_products"])), start)


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders missing from the raw orders table or the daily feed, or that disagree between them."""
    feed = staging.stage_order_columns(read_table(spark, base_dir, "order_extracts"), "extract_ts")
    return insights.feed_reconciliation(staging.stg_orders(read_table(spark, base_dir, "raw_orders")), feed)


_ORDER_ROW = ", ".join(["order_id", "customer_id", "lower(trim(order_status, ' ')) AS order_status",
                        *staging.ORDER_COLUMNS[3:]])
_SAME_ROW = " AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in staging.ORDER_COLUMNS)
_DIFFERING = ", ".join(
    f"CASE WHEN NOT bool_or(r.{c} IS NOT DISTINCT FROM f.{c}) THEN '{c}' END" for c in staging.ORDER_COLUMNS)

FEED_RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT {_ORDER_ROW} FROM raw_orders WHERE order_id IS NOT NULL),
e AS (SELECT DISTINCT extract_ts, {_ORDER_ROW} FROM order_extracts WHERE order_id IS NOT NULL),
f AS (SELECT * FROM e QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY order_id)),
j AS (SELECT f.order_id, max(f.extract_ts) AS last_extract_ts, bool_or({_SAME_ROW}) AS same,
             list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS differing
      FROM f JOIN r ON r.order_id = f.order_id GROUP BY 1)
SELECT order_id, 'differs' AS finding, differing AS differing_columns, last_extract_ts FROM j WHERE NOT same
UNION ALL
SELECT order_id, 'missing_in_raw', CAST([] AS VARCHAR[]), max(extract_ts) FROM f
WHERE order_id NOT IN (SELECT order_id FROM r) GROUP BY 1
UNION ALL
SELECT DISTINCT order_id, 'missing_in_feed', CAST([] AS VARCHAR[]), CAST(NULL AS TIMESTAMP) FROM r
WHERE order_id NOT IN (SELECT order_id FROM f)
  AND order_purchase_timestamp >= (SELECT min(extract_ts) FROM e)
  AND order_purchase_timestamp < (SELECT max(extract_ts) FROM e)
"""


def order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order as one JSON document with its lines, payments and reviews; returns the stored documents."""
    r = read_raw(spark, base_dir)
    documents = insights.order_documents(
        staging.stg_orders(r["raw_orders"]), staging.stg_order_items(r["raw_order_items"]),
        staging.stg_order_payments(r["raw_order_payments"]), staging.stg_order_reviews(r["raw_order_reviews"]))
    folder = work_dir(spark, "order_documents")
    times = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    documents.write.options(ignoreNullFields=False, **times).json(folder)
    return spark.read.schema(documents.schema).options(**times).json(folder)
