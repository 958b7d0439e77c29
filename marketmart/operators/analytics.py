"""Analytical reports over the raw tables.

All are joins, grouped aggregates and windows over built-in expressions.
Plan choices that matter at scale:

* Aggregate before joining wherever a side is summarised per key
  (payments per order, lines per order), so joins are one-to-at-most-one.
* Top-k per group uses ``row_number`` with a ``<= k`` filter, which Catalyst
  plans with a partial ``WindowGroupLimit`` before the shuffle, so only k
  rows per group and task are exchanged.
* Windows only run over already aggregated rows (months per category,
  sellers per month), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.cleaning import (
    calendar_days, clean_label, hours_between, month_start, strip_spaces, to_cents,
)
from marketmart.operators.staging import stg_orders

MONEY_SUM = "decimal(38,2)"


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def payment_item_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight (both in cents)."""
    line_total = to_cents(F.col("price")) + to_cents(F.col("freight_value"))
    it = (items.where(F.col("order_id").isNotNull())
          .groupBy("order_id")
          .agg(F.coalesce(F.sum(line_total), F.lit(0)).cast(MONEY_SUM).alias("items_total")))
    pt = (payments.where(F.col("order_id").isNotNull())
          .groupBy("order_id")
          .agg(F.coalesce(F.sum(to_cents(F.col("payment_value"))), F.lit(0)).cast(MONEY_SUM)
               .alias("paid_total")))
    both = it.join(pt, "order_id", "full_outer")
    zero = F.lit(0).cast(MONEY_SUM)
    out = both.select(
        "order_id",
        F.coalesce("items_total", zero).alias("items_total"),
        F.coalesce("paid_total", zero).alias("paid_total"))
    return (out.where(F.col("items_total") != F.col("paid_total"))
            .withColumn("difference",
                        (F.col("paid_total") - F.col("items_total")).cast(MONEY_SUM)))


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late share per customer state."""
    delivered = (stg_orders(orders).dropDuplicates()
                 .where((F.col("order_status") == "delivered")
                        & F.col("order_purchase_timestamp").isNotNull()
                        & F.col("order_delivered_customer_date").isNotNull()))
    states = (customers.select(F.col("customer_id").alias("_cid"),
                               F.upper(strip_spaces(F.col("customer_state")))
                               .alias("customer_state"))
              .dropDuplicates())
    joined = delivered.join(states, delivered["customer_id"] == states["_cid"], "left")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.avg(calendar_days(F.col("order_purchase_timestamp"),
                            F.col("order_delivered_customer_date"))).alias("avg_delivery_days"),
        (F.count_if(F.coalesce(late, F.lit(False))) / F.count(F.lit(1))).alias("late_share"),
    )


def seller_late_shipping(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines handed to the carrier after their shipping deadline, per seller."""
    lines = items.where(F.col("seller_id").isNotNull()
                        & F.col("shipping_limit_date").isNotNull()) \
        .select("order_id", "seller_id", "shipping_limit_date")
    carried = (orders.dropDuplicates()
               .where(F.col("order_delivered_carrier_date").isNotNull())
               .select(F.col("order_id").alias("_oid"), "order_delivered_carrier_date"))
    pairs = lines.join(carried, lines["order_id"] == carried["_oid"], "inner")
    is_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    late_hours = hours_between(F.col("shipping_limit_date"), F.col("order_delivered_carrier_date"))
    return (pairs.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("shipped_lines"),
                 F.count_if(is_late).alias("late_lines"),
                 F.max(F.when(is_late, late_hours)).alias("max_late_hours"))
            .select("seller_id", "shipped_lines", "late_lines",
                    (F.col("late_lines") / F.col("shipped_lines")).alias("late_share"),
                    "max_late_hours"))


def _person_links(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, person) pairs; a person is a non-NULL customer_unique_id."""
    return (customers.where(F.col("customer_unique_id").isNotNull()
                            & F.col("customer_id").isNotNull())
            .select(F.col("customer_id").alias("_cid"), "customer_unique_id").dropDuplicates())


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("long")


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People per first-purchase month cohort still buying n months later."""
    o = orders.where(F.col("customer_id").isNotNull()
                     & F.col("order_purchase_timestamp").isNotNull())
    links = _person_links(customers)
    active = (o.join(links, o["customer_id"] == links["_cid"], "inner")
              .select("customer_unique_id",
                      month_start(F.col("order_purchase_timestamp")).alias("month"))
              .dropDuplicates())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(first, "customer_unique_id")
           .groupBy("cohort_month",
                    _months_between(F.col("month"), F.col("cohort_month")).alias("months_since"))
           .agg(F.count(F.lit(1)).alias("customers")))
    return per.join(sized, "cohort_month").select(
        "cohort_month", "months_since", "customers", F.col("cohort_size").cast("long"))


def rfm_table(orders: DataFrame, customers: DataFrame, payments: DataFrame,
              reference_date: str = "2024-01-01") -> DataFrame:
    """Recency, frequency and monetary value per person over non-cancelled orders."""
    o = stg_orders(orders)
    o = o.where(~F.coalesce(F.col("order_status").isin("canceled", "unavailable"),
                            F.lit(False))
                & F.col("order_purchase_timestamp").isNotNull())
    links = _person_links(customers)
    person_orders = o.join(links, o["customer_id"] == links["_cid"], "inner")
    per_order = (person_orders.groupBy("customer_unique_id", "order_id")
                 .agg(F.max("order_purchase_timestamp").alias("_last")))
    paid = (payments.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("_pid"))
            .agg(F.sum(to_cents(F.col("payment_value"))).alias("_paid")))
    with_paid = per_order.join(paid, per_order["order_id"] == paid["_pid"], "left")
    last = F.max("_last")
    return (with_paid.groupBy("customer_unique_id")
            .agg(last.alias("last_purchase_ts"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY_SUM).alias("monetary"))
            .select("customer_unique_id", "last_purchase_ts",
                    calendar_days(F.col("last_purchase_ts"),
                                  F.lit(reference_date).cast("date")).alias("recency_days"),
                    "frequency", "monetary"))


def monthly_top_sellers(fct_order_items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the most delivered revenue in each purchase month."""
    lines = fct_order_items.where(
        (F.col("order_status") == "delivered") & F.col("seller_id").isNotNull()
        & F.col("price").isNotNull() & F.col("freight_value").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull())
    revenue = (lines.groupBy(month_start(F.col("order_purchase_timestamp")).alias("order_month"),
                             "seller_id")
               .agg(F.sum(F.col("price") + F.col("freight_value")).cast(MONEY_SUM)
                    .alias("revenue")))
    by_month = Window.partitionBy("order_month").orderBy(F.col("revenue").desc(), "seller_id")
    return (revenue.withColumn("rank", F.row_number().over(by_month).cast("long"))
            .where(F.col("rank") <= k)
            .select("order_month", "rank", "seller_id", "revenue"))


def freight_share_by_state(fct_order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """Price and freight of delivered lines, and their ratio, per customer state and purchase month.

    Lines are totalled per customer and month before they meet the states.
    """
    lines = fct_order_items.where(
        (F.col("order_status") == "delivered") & F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    totals = (lines.groupBy("customer_id", month_start(F.col("order_purchase_timestamp")).alias("order_month"))
              .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight")))
    states = (customers.select(F.col("customer_id").alias("_cid"),
                               F.upper(strip_spaces(F.col("customer_state"))).alias("customer_state"))
              .dropDuplicates())
    return (totals.join(states, totals["customer_id"] == states["_cid"], "left")
            .groupBy("customer_state", "order_month")
            .agg(F.sum("price").cast(MONEY_SUM).alias("total_price"),
                 F.sum("freight").cast(MONEY_SUM).alias("total_freight"))
            .withColumn("freight_share", _share(F.col("total_freight"), F.col("total_price"))))


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, value and value share per payment type and purchase month."""
    p = payments.select("order_id", clean_label(F.col("payment_type")).alias("payment_type"),
                        to_cents(F.col("payment_value")).alias("payment_value"))
    months = (orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select(F.col("order_id").alias("_oid"), "order_purchase_timestamp")
              .dropDuplicates())
    joined = p.join(months, p["order_id"] == months["_oid"], "inner")
    mix = (joined.groupBy(month_start(F.col("order_purchase_timestamp")).alias("order_month"),
                          "payment_type")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum("payment_value").cast(MONEY_SUM).alias("total_value")))
    month_total = F.sum("total_value").over(Window.partitionBy("order_month"))
    return mix.withColumn("value_share", _share(F.col("total_value"), month_total))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Reviews, share with a written message, and answer times per review score."""
    has_text = F.coalesce(F.col("review_comment_message").rlike("[^\\p{IsWhite_Space}]"),
                          F.lit(False))
    both = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    hours = hours_between(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(has_text) / F.count(F.lit(1))).alias("with_message"),
        F.count_if(both).alias("answered"),
        F.avg(F.when(both, hours)).alias("mean_answer_hours"),
        F.max(F.when(both, hours)).alias("max_answer_hours"),
    )


def category_monthly_trend(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly sales per category, with the previous calendar month's sales beside them."""
    lines = fct_order_items.where(F.col("order_purchase_timestamp").isNotNull()) \
        .select("order_id", "product_id", "price", "order_purchase_timestamp")
    p = dim_products.select(F.col("product_id").alias("_pid"), "product_category_name")
    joined = lines.join(p, lines["product_id"] == p["_pid"], "inner")
    monthly = (joined.groupBy("product_category_name",
                              month_start(F.col("order_purchase_timestamp")).alias("order_month"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("price").cast(MONEY_SUM).alias("sales"),
                    F.count_distinct("order_id").alias("orders")))
    w = Window.partitionBy("product_category_name").orderBy("order_month")
    prev_is_adjacent = F.lag("order_month").over(w) == F.add_months(F.col("order_month"), -1)
    return monthly.withColumn(
        "prev_month_sales", F.when(prev_is_adjacent, F.lag("sales").over(w)))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def seller_customer_distance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Distance between seller and customer zip centroids for each order line."""
    lat, lng = "geolocation_lat", "geolocation_lng"
    cent = centroids.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
    cc = cent.select(F.col("geolocation_zip_code_prefix").alias("customer_zip"),
                     F.col(lat).alias("_clat"), F.col(lng).alias("_clng"))
    sc = cent.select(F.col("geolocation_zip_code_prefix").alias("seller_zip"),
                     F.col(lat).alias("_slat"), F.col(lng).alias("_slng"))
    order_cust = (orders.select(F.col("order_id").alias("_oid"), "customer_id")
                  .where(F.col("customer_id").isNotNull()).dropDuplicates())
    cust_zip = (customers.select(F.col("customer_id").alias("_cid"),
                                 F.col("customer_zip_code_prefix").alias("customer_zip"))
                .where(F.col("customer_zip").isNotNull()).dropDuplicates()
                .join(cc, "customer_zip"))
    seller_zip = (sellers.select(F.col("seller_id").alias("_sid"),
                                 F.col("seller_zip_code_prefix").alias("seller_zip"))
                  .where(F.col("seller_zip").isNotNull()).dropDuplicates()
                  .join(sc, "seller_zip"))
    li = items.select("order_id", "order_item_id", "seller_id")
    out = (li.join(order_cust, li["order_id"] == order_cust["_oid"], "inner")
           .join(cust_zip, F.col("customer_id") == cust_zip["_cid"], "inner")
           .join(seller_zip, F.col("seller_id") == seller_zip["_sid"], "inner"))
    return out.select("order_id", "order_item_id", "seller_id", "customer_id", "customer_zip",
                      "seller_zip",
                      haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"),
                                   F.col("_slng")).alias("distance_km"))


def repeat_buyers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts, orders and first and last purchase per person."""
    accounts = (customers.where(F.col("customer_unique_id").isNotNull())
                .select("customer_unique_id", F.col("customer_id").alias("_cid")).dropDuplicates())
    per_account = (orders.where(F.col("customer_id").isNotNull())
                   .select(F.col("customer_id").alias("_ocid"), "order_id",
                           "order_purchase_timestamp"))
    joined = accounts.join(per_account, accounts["_cid"] == per_account["_ocid"], "left")
    return joined.groupBy("customer_unique_id").agg(
        F.count_distinct("_cid").alias("accounts"),
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase_ts"),
        F.max("order_purchase_timestamp").alias("last_purchase_ts"),
    )


def order_funnel_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month reaching approval, carrier, delivery; and cancelled.

    Rows are first reduced to one row per (month, order) with a flag per
    stage, so the monthly counts are plain sums; five distinct counts would
    otherwise replicate every row five times through an ``Expand``.
    """
    o = orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    stages = {
        "approved": F.col("order_approved_at").isNotNull(),
        "carried": F.col("order_delivered_carrier_date").isNotNull(),
        "delivered": F.col("order_delivered_customer_date").isNotNull(),
        "canceled": F.coalesce(clean_label(F.col("order_status")) == "canceled", F.lit(False)),
    }
    per_order = (o.groupBy(month_start(F.col("order_purchase_timestamp")).alias("order_month"),
                           "order_id")
                 .agg(*[F.max(cond.cast("int")).alias(name) for name, cond in stages.items()]))
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(name).cast("long").alias(name) for name in stages])


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered orders, revenue, late deliveries and
    the mean review score of those orders.

    Lines join their staged orders (a repeated order row repeats its lines,
    as in the order-line fact) and are first reduced to one row per seller,
    month and order, so the review join is one-to-at-most-one and the final
    counts need no distinct aggregate.
    """
    o = stg_orders(orders).select(
        F.col("order_id").alias("_oid"), "order_status", "order_purchase_timestamp",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .alias("_late"))
    lines = items.select("order_id", "seller_id",
                         (to_cents(F.col("price")) + to_cents(F.col("freight_value")))
                         .alias("_value"))
    delivered = (lines.join(o, lines["order_id"] == o["_oid"], "inner")
                 .where((F.col("order_status") == "delivered") & F.col("seller_id").isNotNull()
                        & F.col("order_purchase_timestamp").isNotNull()))
    per_order = (delivered.groupBy(
        "seller_id", month_start(F.col("order_purchase_timestamp")).alias("order_month"),
        "order_id")
        .agg(F.sum("_value").alias("_value"),
             F.max(F.coalesce(F.col("_late"), F.lit(False)).cast("int")).alias("_late")))
    scores = (reviews.groupBy(F.col("order_id").alias("_rid"))
              .agg(F.avg("review_score").alias("_score")))
    rated = per_order.join(scores, per_order["order_id"] == scores["_rid"], "left")
    return rated.groupBy("seller_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_value").cast(MONEY_SUM).alias("revenue"),
        F.sum("_late").cast("long").alias("late_orders"),
        F.avg("_score").alias("avg_review_score"))


def category_review_scores(items: DataFrame, products: DataFrame, reviews: DataFrame
                           ) -> DataFrame:
    """Per staged product category: reviewed orders, their mean review score and the
    share of them reviewed low (mean score of 2 or less).

    Each order counts once per category it bought from; its score is the mean
    of its reviews. Lines are reduced to distinct (category, order) pairs and
    reviews to one row per order before the two meet.
    """
    cats = products.select(F.col("product_id").alias("_pid"),
                           strip_spaces(F.col("product_category_name"))
                           .alias("product_category_name"))
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
    pairs = (lines.join(cats, lines["product_id"] == cats["_pid"], "inner")
             .select("product_category_name", "order_id").dropDuplicates())
    scores = (reviews.where(F.col("review_score").isNotNull())
              .groupBy(F.col("order_id").alias("_rid"))
              .agg(F.avg("review_score").alias("_score")))
    rated = pairs.join(scores, pairs["order_id"] == scores["_rid"], "inner")
    return rated.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.avg("_score").alias("avg_review_score"),
        F.avg((F.col("_score") <= 2).cast("double")).alias("low_review_share"))
