"""Approximate aggregates: distinct buyers, heavy sellers and price quartiles.

Each uses a mergeable summary that Spark combines map-side: HyperLogLog++
registers for distinct counts, quantile summaries for percentiles, and
per-task partial counters for line counts. Nothing grows with a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.cleaning import month_start, strip_spaces


def distinct_buyers_by_month(orders: DataFrame, customers: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying per purchase month (HyperLogLog++).

    With a 1% relative standard deviation the sketch has 2^14 registers per
    month, so small months are counted almost exactly by linear counting.
    Repeated rows cannot change the estimate: the sketch ignores repeats.
    """
    o = orders.where(F.col("customer_id").isNotNull()
                     & F.col("order_purchase_timestamp").isNotNull())
    links = (customers.where(F.col("customer_unique_id").isNotNull())
             .select(F.col("customer_id").alias("_cid"), "customer_unique_id").dropDuplicates())
    joined = o.join(links, o["customer_id"] == links["_cid"], "inner")
    return (joined.groupBy(month_start(F.col("order_purchase_timestamp")).alias("order_month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("long")
                 .alias("buyers_estimate")))


def heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines, with line counts.

    Line counts per seller come from a grouped count with map-side partial
    counters (one counter per seller and task, however hot the seller), so
    the counts are exact, well inside any allowed error. The total line count
    is one scalar read back to the driver to set the threshold.
    """
    lines = items.where(F.col("seller_id").isNotNull())
    total = lines.count()
    counts = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.where(F.col("lines_estimate") >= F.lit(min_share * total))


def price_quartiles_by_category(items: DataFrame, products: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Exact line counts and approximate price quartiles per staged category.

    ``percentile_approx`` keeps a bounded quantile summary per group and task;
    with ``accuracy`` 10,000 the rank error is at most 0.01% of the lines.
    """
    lines = items.where(F.col("price").isNotNull()).select("product_id", "price")
    p = products.select(F.col("product_id").alias("_pid"),
                        strip_spaces(F.col("product_category_name"))
                        .alias("product_category_name"))
    joined = lines.join(p, lines["product_id"] == p["_pid"], "inner")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (joined.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("product_category_name", "lines", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))
