"""The privacy job: write tables without the persons who asked to be forgotten, and report what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketmart.operators import erasure
from marketmart.plans.storage import store_table
from marketmart.session import work_dir
from marketmart.sources.tables import table_path

TABLES = ("raw_customers", "raw_orders", "order_extracts", "raw_order_reviews")
REPORT = "table_name string, rows_before long, rows_removed long, rows_blanked long"


def erase_customers(tables: dict[str, DataFrame], persons: DataFrame, target: str) -> DataFrame:
    """Write the four cleaned tables into the new folder ``target`` and return one report row per table.

    ``persons`` names them by ``customer_unique_id``. The given tables are not
    touched: publish ``target`` once this returns, then expire the old files.
    Each table is written in one pass that also counts its changes. The job
    fails if a person or one of their accounts is still found afterwards.
    Running it again on its own result changes nothing.
    """
    spark = persons.sparkSession
    # The accounts are looked up in every table, so the requests are stored once.
    persons = store_table(persons.select(erasure.PERSON).distinct(), work_dir(spark, "erasure-requests"))
    report = []
    for name, (rows, goes, blanked) in erasure.erasure_plan({t: tables[t] for t in TABLES}, persons).items():
        held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in blanked], F.lit(False))
        counts = Observation()
        (rows.observe(counts, F.count(F.lit(1)).alias("before"), F.coalesce(F.sum((F.col("hit") & goes).cast("long")), F.lit(0)).alias("removed"),
                      F.coalesce(F.sum((F.col("hit") & ~goes & held).cast("long")), F.lit(0)).alias("blanked"))
         .where(~(F.col("hit") & goes))
         .select(*(F.when(~F.col("hit"), F.col(c)).alias(c) if c in blanked else c for c in tables[name].columns))
         .write.parquet(table_path(target, name)))
        report.append((name, *(counts.get[c] for c in ("before", "removed", "blanked"))))
    verify_erasure({t: spark.read.parquet(table_path(target, t)) for t in TABLES}, persons,
                   erasure.accounts_of(tables["raw_customers"], persons))
    return spark.createDataFrame(report, REPORT)


def verify_erasure(tables: dict[str, DataFrame], persons: DataFrame, accounts: DataFrame) -> None:
    """Raise if any table still holds one of the persons or accounts."""
    checks = [("raw_customers", persons, erasure.PERSON)]
    checks += [(t, accounts, erasure.ACCOUNT) for t in ("raw_customers", "raw_orders", "order_extracts")]
    for name, keys, key in checks:
        if not tables[name].join(keys, key, "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds a {key} that was to be erased")
