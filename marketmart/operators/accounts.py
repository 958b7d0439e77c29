"""Accounts of one person, found by contact data with slips in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.components import components

SHORTEST_MISSPELLED = 12


def link_accounts(accounts: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id``, equal for accounts whose contacts are the same but for slips.

    ``accounts`` has ``customer_id`` and ``contact``. Two contacts are linked if
    they become equal once at most one character is left out of each; those of
    fewer than 12 characters must be equal, as short ones resemble each other by
    chance. Links are transitive. An account without a contact is a person of
    its own.

    Every contact is listed under itself and under each form with one character
    left out, so linked ones meet at a shared form and no others are compared.
    Contacts are made distinct first: one used by many accounts costs no more.
    """
    contacts = accounts.select("contact").where("contact <> ''").distinct()
    slips = F.transform(F.sequence(F.lit(1), F.length("contact")),
                        lambda i: F.concat(F.left(F.col("contact"), i - 1), F.substr(F.col("contact"), i + 1)))
    forms = F.when(F.length("contact") >= SHORTEST_MISSPELLED, slips).otherwise(F.array().cast("array<string>"))
    alike = contacts.select("contact", F.explode(F.array_distinct(F.array_append(forms, F.col("contact")))).alias("form"))
    links = (alike.withColumn("first", F.min("contact").over(Window.partitionBy("form"))).where("first < contact")
             .select(F.col("first").alias("a"), F.col("contact").alias("b")).distinct())
    groups = components(links).withColumnsRenamed({"node": "contact", "component": "group"})
    label = F.coalesce(F.col("group"), F.when(F.col("contact") != "", F.col("contact")), F.concat(F.lit("account "), F.col("customer_id")))
    return (accounts.select("customer_id", "contact").distinct().join(groups, "contact", "left")
            .select("customer_id", F.md5(label).alias("person_id")))
