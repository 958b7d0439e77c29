"""Products that several orders hold together, as sets of three or more."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.joins import spread_lookup

SMALLEST = 3


def closed_sets(baskets: list[tuple[frozenset, int]], least: int) -> Iterator[tuple[frozenset, int]]:
    """Every product set that ``least`` orders or more share and that no product can join without losing one of them.

    ``baskets`` holds each basket with its number of orders. A set is grown by
    one product at a time, then by all that its orders also share. It is dropped
    if that adds a product smaller than the one it grew by: the same set is then
    reached from that product, so none comes twice.
    """
    def shared(rows: list) -> frozenset:
        return frozenset.intersection(*(basket for basket, _ in rows))

    growing = [(baskets, shared(baskets), None)] if sum(n for _, n in baskets) >= least else []
    while growing:
        rows, common, last = growing.pop()
        yield common, sum(n for _, n in rows)
        orders = Counter()
        for basket, n in rows:
            orders.update(dict.fromkeys(basket - common, n))
        for product, n in orders.items():
            if n >= least and (last is None or product > last):
                having = [row for row in rows if product in row[0]]
                wider = shared(having)
                if min(wider - common) == product:
                    growing.append((having, wider, product))


def product_bundles(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Sets of three or more products held by ``min_orders`` orders or more, and how many hold them.

    A set is left out if a larger one is in the same orders. Lines without
    order or product are ignored and repeated lines count once.

    Each basket is listed with its best-sold products first. A set is searched
    for under its least-sold product, among the products listed before that one.
    So best-sellers, which are in many orders, have few products to combine
    with, and their baskets merge into few different rows before the shuffle.
    """
    baskets = items.select("order_id", "product_id").dropna().distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold")).where(F.col("sold") >= min_orders)
    listed = (spread_lookup(baskets, sold, "product_id", "product_id").where("sold is not null")
              .groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("sold")).alias("rank"), "product_id"))).alias("listed"))
              .select(F.col("listed.product_id").alias("products")).where(F.size("products") >= SMALLEST))
    heads = (listed.select("products", F.explode(F.sequence(F.lit(SMALLEST), F.size("products"))).alias("length"))
             .groupBy(F.element_at("products", F.col("length")).alias("rarest"),
                      F.slice("products", F.lit(1), F.col("length") - 1).alias("others"))
             .agg(F.count(F.lit(1)).alias("orders")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rarest, lists = rows["rarest"].iloc[0], [tuple(p) for p in rows["others"]]
        found = []
        for products, orders in closed_sets([(frozenset(p), int(n)) for p, n in zip(lists, rows["orders"])], min_orders):
            if len(products) + 1 >= SMALLEST:
                order = next(p for p in lists if products.issubset(p))
                found.append(([p for p in order if p in products] + [rarest], orders))
        return pd.DataFrame(found, columns=["products", "orders"])

    found = heads.groupBy("rarest").applyInPandas(search, "products array<string>, orders long")
    # A set in the same orders as a larger one is how that one's list begins.
    length = F.explode(F.sequence(F.lit(SMALLEST), F.size("products")))
    whole = F.col("length") == F.col("size")
    return (found.select("products", "orders", F.size("products").alias("size"), length.alias("length"))
            .groupBy(F.slice("products", F.lit(1), F.col("length")).alias("products"))
            .agg(F.max(F.when(whole, F.col("orders"))).alias("orders"), F.max(F.when(~whole, F.col("orders"))).alias("in_larger"))
            .where("orders > coalesce(in_larger, 0)")
            .select(F.sort_array("products").alias("products"), "orders"))
