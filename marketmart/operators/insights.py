"""Basket, review-text, address, forecast and document jobs over orders."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketmart.functions.cleaning import clean_zip, strip_spaces
from marketmart.operators.orders import dedup_orders
from marketmart.operators.staging import ORDER_COLUMNS

WORD = r"[\p{L}\p{M}]+"


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products found in one order, with their lift over chance.

    Repeated lines count once. Pairs are made within an order only, so their
    number follows basket sizes, not the popularity of a product.
    """
    baskets = items.select("order_id", "product_id").dropna().distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    n_orders = baskets.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n_orders"))
    one = baskets.select("order_id", F.col("product_id").alias("product_a"))
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (one.join(other, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * n_orders.scalar() / expected).alias("lift")))


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word of titles and messages: reviews that hold it, and how many of them score 1 or 2."""
    def words(column: str) -> Column:
        text = F.lower(F.coalesce(F.col(column), F.lit("")))
        return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    worded = (reviews.where(F.col("review_score").isNotNull())
              .select((F.col("review_score") <= 2).cast("long").alias("_low"),
                      F.array_union(words("review_comment_title"), words("review_comment_message"))
                      .alias("_words"))
              .where(F.size("_words") > 0))
    overall = worded.agg(F.avg("_low").alias("share"))
    per_word = (worded.select("_low", F.explode("_words").alias("word")).groupBy("word")
                .agg(F.count(F.lit(1)).alias("reviews"), F.sum("_low").alias("low_reviews"))
                .withColumn("low_share", F.col("low_reviews") / F.col("reviews")))
    return per_word.withColumn("lift", F.try_divide(F.col("low_share"), overall.scalar()))


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts in canonical decomposition, without the combining marks."""
    def plain(text):
        if text is None or text.isascii():
            return text
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return texts.map(plain)


def _clean_places(df: DataFrame, zip_code: str, city: str, state: str, *keep: Column) -> DataFrame:
    return df.select(*keep, clean_zip(F.col(zip_code)).alias("zip_code_prefix"),
                     F.nullif(without_accents(F.lower(strip_spaces(F.col(city)))), F.lit("")).alias("city"),
                     F.nullif(F.upper(strip_spaces(F.col(state))), F.lit("")).alias("state"))


def _most_frequent(samples: DataFrame, column: str) -> DataFrame:
    """Each zip's most frequent value of ``column``; of equally frequent ones the smallest."""
    counts = (samples.where(F.col("zip_code_prefix").isNotNull() & F.col(column).isNotNull())
              .groupBy("zip_code_prefix", column).agg((-F.count(F.lit(1))).alias("_rank")))
    return (counts.groupBy("zip_code_prefix").agg(F.min(F.struct("_rank", column)).alias("_best"))
            .select("zip_code_prefix", F.col(f"_best.{column}").alias(f"known_{column}")))


def address_repair(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customer and seller addresses with five-digit zips and one spelling for each place.

    City and state come from the most frequent spelling among the zip's
    coordinate samples; places without samples keep their own, cleaned.
    """
    samples = _clean_places(geolocation, "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
    parties = (_clean_places(customers, "customer_zip_code_prefix", "customer_city", "customer_state",
                             F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"))
               .unionByName(_clean_places(sellers, "seller_zip_code_prefix", "seller_city", "seller_state",
                                          F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"))))
    return (parties.join(_most_frequent(samples, "city"), "zip_code_prefix", "left")
            .join(_most_frequent(samples, "state"), "zip_code_prefix", "left")
            .select("party", "party_id", "zip_code_prefix", F.coalesce("known_city", "city").alias("city"),
                    F.coalesce("known_state", "state").alias("state")))


def sales_forecast(lines: DataFrame, products: DataFrame, start: str, history_weeks: int = 8) -> DataFrame:
    """Order lines per category in each of the four weeks from ``start``: forecast and sold.

    The forecast is the median of the last ``history_weeks`` weekly counts, so a
    single sale week does not carry over. Weeks without a sale count as zero.
    """
    first_day = F.lit(start).cast("date")
    week = F.floor(F.datediff(F.col("order_purchase_timestamp").cast("date"), first_day) / 7).cast("int")
    sold = (lines.where(F.col("order_purchase_timestamp").isNotNull())
            .select("product_id", week.alias("_week")).groupBy("product_id", "_week")
            .agg(F.count(F.lit(1)).alias("_lines"))
            .join(products.select("product_id", strip_spaces(F.col("product_category_name"))
                                  .alias("product_category_name")), "product_id"))

    def lines_in(week_number: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_week") == week_number, F.col("_lines"))), F.lit(0))

    past = F.array_sort(F.array(*[lines_in(-n) for n in range(1, history_weeks + 1)]))
    coming = F.array(*[F.struct(F.date_add(first_day, 7 * n).alias("week_start"),
                                lines_in(n).cast("long").alias("actual_lines")) for n in range(4)])
    per_category = (sold.groupBy("product_category_name")
                    .agg(F.min("_week").alias("_first"), past.alias("_past"), coming.alias("_coming"))
                    .where(F.col("_first") < 0))
    middle = (F.col("_past")[(history_weeks - 1) // 2] + F.col("_past")[history_weeks // 2]) / 2.0
    return (per_category.select("product_category_name", middle.alias("forecast_lines"), F.inline("_coming"))
            .select("product_category_name", "week_start", "forecast_lines", "actual_lines"))


def feed_reconciliation(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders that are missing from the raw table or the feed, or whose latest state differs.

    Both inputs are staged. Repeated rows are dropped before rows are gathered
    per order. An order absent from the feed counts only if it was bought while
    the feed ran.
    """
    row = F.struct(*ORDER_COLUMNS)
    feed = feed.where(F.col("order_id").isNotNull()).select("extract_ts", *ORDER_COLUMNS)
    opened = feed.agg(F.min("extract_ts").alias("t")).scalar()
    closed = feed.agg(F.max("extract_ts").alias("t")).scalar()
    latest = feed.groupBy("order_id").agg(F.max("extract_ts").alias("extract_ts"))
    in_feed = (feed.distinct().join(latest, ["order_id", "extract_ts"]).groupBy("order_id")
               .agg(F.max("extract_ts").alias("last_extract_ts"), F.collect_set(row).alias("_feed")))
    in_raw = (orders.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS).distinct()
              .groupBy("order_id").agg(F.collect_set(row).alias("_raw"),
                                       F.collect_set("order_purchase_timestamp").alias("_bought")))
    both = in_raw.join(in_feed, "order_id", "full").withColumn("_opened", opened).withColumn("_closed", closed)
    bought_meanwhile = F.exists("_bought", lambda t: (t >= F.col("_opened")) & (t < F.col("_closed")))

    def shared(*columns: str) -> Column:
        def pick(rows: str) -> Column:
            return F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in columns]))
        return F.size(F.array_intersect(pick("_raw"), pick("_feed"))) > 0

    differing = F.array_compact(F.array(*[F.when(~shared(c), F.lit(c)) for c in ORDER_COLUMNS]))
    finding = (F.when(F.col("_raw").isNull(), "missing_in_raw")
               .when(F.col("_feed").isNull(), F.when(bought_meanwhile, "missing_in_feed"))
               .when(~shared(*ORDER_COLUMNS), "differs"))
    return (both.withColumn("finding", finding).where(F.col("finding").isNotNull())
            .select("order_id", "finding",
                    F.when(F.col("finding") == "differs", differing).otherwise(F.array().cast("array<string>"))
                    .alias("differing_columns"), "last_extract_ts"))


def order_documents(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One nested document per order, from staged tables: its current row, lines, payments and reviews.

    Each list is gathered on its own before the join, so lists do not multiply each other.
    """
    def listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name)))

    parts = [listed(items, "lines", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
             listed(payments, "payments", "payment_sequential", "payment_type", "payment_installments",
                    "payment_value"),
             listed(reviews, "reviews", "review_id", "review_score", "review_comment_title",
                    "review_comment_message")]
    documents = dedup_orders(orders).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    for part in parts:
        name = part.columns[1]
        documents = (documents.join(part, "order_id", "left")
                     .withColumn(name, F.coalesce(name, F.array().cast(part.schema[name].dataType))))
    return documents
