"""Removing persons, and what they wrote, from the raw tables; sales figures stay as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON, ACCOUNT, ORDER = "customer_unique_id", "customer_id", "order_id"
WRITTEN = ("review_comment_title", "review_comment_message")


def accounts_of(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct ids of all accounts that belong to the ``persons`` (column ``customer_unique_id``)."""
    return customers.join(persons, PERSON, "left_semi").where(F.col(ACCOUNT).isNotNull()).select(ACCOUNT).distinct()


def orders_of(accounts: DataFrame, *tables: DataFrame) -> DataFrame:
    """Distinct ids of all orders that any of ``tables`` (with ``order_id`` and ``customer_id``) gives to the ``accounts``."""
    rows = tables[0].select(ORDER, ACCOUNT)
    for table in tables[1:]:
        rows = rows.union(table.select(ORDER, ACCOUNT))
    return rows.join(accounts, ACCOUNT, "left_semi").where(F.col(ORDER).isNotNull()).select(ORDER).distinct()


def marked(table: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """``table`` with column ``name``: whether its ``key`` is one of ``keys`` (distinct)."""
    flags = keys.select(F.col(key).alias(f"{name}_key"), F.lit(True).alias(name))
    return (table.join(flags, F.col(key) == F.col(f"{name}_key"), "left").drop(f"{name}_key")
            .withColumn(name, F.coalesce(name, F.lit(False))))


def erasure_plan(tables: dict[str, DataFrame], persons: DataFrame) -> dict[str, tuple[DataFrame, Column, tuple[str, ...]]]:
    """Per table: its rows with what to do to them.

    Returns the rows with a flag ``hit``; whether a hit row goes as a whole; and
    the columns that become NULL in hit rows otherwise. Persons lose their
    customer rows; their accounts disappear from orders, whose rows stay for
    the sales figures; reviews of their orders lose title and message.
    """
    persons = persons.where(F.col(PERSON).isNotNull()).select(PERSON).distinct()
    accounts = accounts_of(tables["raw_customers"], persons)
    orders = orders_of(accounts, tables["raw_orders"], tables["order_extracts"])
    customers = marked(marked(tables["raw_customers"], persons, PERSON, "person"), accounts, ACCOUNT, "hit")
    return {
        "raw_customers": (customers.withColumn("hit", F.col("hit") | F.col("person")).drop("person"), F.lit(True), ()),
        "raw_orders": (marked(tables["raw_orders"], accounts, ACCOUNT, "hit"), F.lit(False), (ACCOUNT,)),
        "order_extracts": (marked(tables["order_extracts"], accounts, ACCOUNT, "hit"), F.lit(False), (ACCOUNT,)),
        "raw_order_reviews": (marked(tables["raw_order_reviews"], orders, ORDER, "hit"), F.lit(False), WRITTEN),
    }
