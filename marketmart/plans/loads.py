"""Load jobs: landing files into typed raw tables, with per-file outcomes.

Each job takes the landing folder's URI and a warehouse folder for the raw
tables; both are arguments, so the same code runs on any file system Spark
can read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sources.csv_load import list_stage
from marketmart.sources.raw_store import RawTableStore
from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA, RAW_SCHEMAS, RAW_TABLES


def table_file_regex(table: str) -> str:
    """Landing file names of a raw table: ``<table>.csv`` plus any compression suffix."""
    return rf"^{table}\.csv(\.[A-Za-z0-9]+)?$"


def stage_file_listing(spark: SparkSession, landing_uri: str) -> DataFrame:
    """Files waiting in the landing folder, with size and modification time."""
    return list_stage(spark, landing_uri)


def raw_store(spark: SparkSession, warehouse: str, table: str) -> RawTableStore:
    schema = ORDER_EXTRACTS_SCHEMA if table == "order_extracts" else RAW_SCHEMAS[table]
    return RawTableStore(spark, warehouse, table, schema)


def load_raw_table(spark: SparkSession, landing_uri: str, warehouse: str, table: str,
                   mode: str = "append", name_regex: str | None = None,
                   multiline: bool = True) -> tuple[RawTableStore, DataFrame]:
    """Load one raw table from its landing files; returns the store and the run's report.

    ``multiline=False`` reads large files once instead of twice, for extracts that
    are known to hold no quoted line break.
    """
    store = raw_store(spark, warehouse, table)
    report = store.load(landing_uri, name_regex or table_file_regex(table), mode, multiline)
    return store, report


def raw_reload(spark: SparkSession, landing_uri: str, warehouse: str) -> DataFrame:
    """Reload all eight raw tables from their landing files (replace mode); one row per file."""
    reports = [load_raw_table(spark, landing_uri, warehouse, t, mode="replace")[1]
               for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, reports)


def extract_load_outcomes(store: RawTableStore) -> DataFrame:
    """Per extract file: the extract day it carries, its status and row counts."""
    days = (store.read_batches().where(F.col("_status") == "ok")
            .groupBy("_batch").agg(F.min("extract_ts").alias("extract_ts")))
    ledger = store.ledger()
    return (ledger.join(days, ledger["batch"] == days["_batch"], "left")
            .select("file", "extract_ts", "status", "rows_parsed", "rows_loaded",
                    "rows_rejected"))
