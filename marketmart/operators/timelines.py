"""What happened to prices and deliveries over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.cleaning import calendar_days, strip_spaces

OFFER = ("product_id", "seller_id")
ENDED = ("delivered", "canceled", "unavailable")


def price_history(fct_order_items: DataFrame) -> DataFrame:
    """Periods of one price for every product at every seller, rebuilt from its sales.

    The price at a purchase time is the lowest one paid then; a price that
    returns later starts a new period. ``orders`` counts the distinct orders of
    a period, whatever they paid. Sales without product, seller, price or
    purchase time are left out. Sales are reduced to one row per offer and time
    before periods are found, so repeated lines cost nothing there.
    """
    sales = fct_order_items.select(*OFFER, F.col("order_purchase_timestamp").alias("at"), "price", "order_id").dropna(
        subset=[*OFFER, "at", "price"])
    in_time = Window.partitionBy(*OFFER).orderBy("at")
    prices = sales.groupBy(*OFFER, "at").agg(F.min("price").alias("price"))
    prices = prices.withColumn("starts", ~F.col("price").eqNullSafe(F.lag("price").over(in_time)))
    prices = prices.withColumn("valid_from", F.max(F.when(F.col("starts"), F.col("at"))).over(in_time))
    orders = (sales.select(*OFFER, "at", "order_id").join(prices.select(*OFFER, "at", "valid_from"), [*OFFER, "at"])
              .groupBy(*OFFER, "valid_from").agg(F.countDistinct("order_id").alias("orders")))
    periods = Window.partitionBy(*OFFER).orderBy("valid_from")
    return (prices.where("starts").select(*OFFER, "valid_from", "price")
            .withColumns({"valid_to": F.lead("valid_from").over(periods), "previous_price": F.lag("price").over(periods)})
            .join(orders, [*OFFER, "valid_from"])
            .select(*OFFER, "valid_from", "valid_to", "price", "previous_price", "orders"))


def delivery_time_curves(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of orders still undelivered after each day, per customer state (a Kaplan-Meier estimate).

    Orders under way count as waiting for as long as they are known to wait, up
    to ``as_of``: leaving them out would make deliveries look faster than they
    are. One row per state and day on which a delivery came. Orders that ended
    without a delivery, and waits below zero, are left out. Only one row per
    state and day reaches the running totals.
    """
    ended = F.coalesce(F.lower(strip_spaces(F.col("order_status"))).isin(*ENDED), F.lit(False))
    waits = orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("start"), F.max("order_delivered_customer_date").alias("arrived"), F.max(ended).alias("ended"))
    end = F.coalesce("arrived", F.lit(as_of).cast("timestamp_ntz"))
    waits = (waits.where("arrived is not null or not ended")
             .select("order_id", calendar_days(F.col("start"), end).alias("day"), F.col("arrived").isNotNull().cast("int").alias("is_delivered"))
             .where("day >= 0"))
    states = customers.select(F.col("customer_id").alias("account"), F.upper(strip_spaces(F.col("customer_state"))).alias("customer_state")).distinct()
    places = (orders.select("order_id", "customer_id").distinct().join(states, F.col("customer_id") == F.col("account"))
              .select("order_id", "customer_state").distinct())
    days = (waits.join(places, "order_id", "left").groupBy("customer_state", "day")
            .agg(F.count(F.lit(1)).alias("ended"), F.sum("is_delivered").alias("delivered")))
    by_state = Window.partitionBy("customer_state")
    share = F.product(1 - F.col("delivered") / F.col("waiting")).over(by_state.orderBy("day"))
    return (days.withColumn("waiting", F.sum("ended").over(by_state.orderBy(F.desc("day")))).where("delivered > 0")
            .select("customer_state", F.col("day").cast("long").alias("day"), "waiting", "delivered", share.alias("undelivered_share")))
