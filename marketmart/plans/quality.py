"""Data-quality jobs over a folder of raw tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import orders, quality, staging
from marketmart.plans.storage import store_table
from marketmart.session import work_dir
from marketmart.sources.tables import RAW_SCHEMAS, read_raw, read_table

ORDER_NOT_NULL = [c for t, c, k in quality.SOURCE_CHECKS if t == "raw_orders" and k == "not_null"]


def source_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the 29 declared checks and store their results."""
    results = quality.run_checks(read_raw(spark, base_dir))
    return store_table(results, work_dir(spark, "source_checks"))


def not_null_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order rows failing any of the orders table's not-null checks."""
    return quality.not_null_failures(read_table(spark, base_dir, "raw_orders"), ORDER_NOT_NULL)


def unique_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated values of the four columns declared unique."""
    return quality.unique_failures(read_raw(spark, base_dir))


def gated_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the 15 outputs to build, given the check results."""
    return quality.gate(quality.run_checks(read_raw(spark, base_dir)))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """References between raw tables that point to no existing row."""
    return quality.orphan_references(read_raw(spark, base_dir))


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split raw order lines into clean and quarantined tables; return both, flagged."""
    raw = read_raw(spark, base_dir)
    flagged = quality.quarantine_order_items(raw["raw_order_items"], raw["raw_orders"],
                                             raw["raw_products"], raw["raw_sellers"])
    root = work_dir(spark, "order_items_split")
    # One pass writes both tables: the flag is the partition column, so clean
    # and quarantined rows land in separate folders.
    flagged.write.mode("overwrite").partitionBy("quarantined").parquet(root)
    return spark.read.schema(flagged.schema).parquet(root)


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, min and max of every raw column."""
    return quality.profile_tables(read_raw(spark, base_dir))


def dedup_raw_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order, keeping its most advanced state."""
    return orders.dedup_orders(staging.stg_orders(read_table(spark, base_dir, "raw_orders")))


def _source_checks_sql() -> str:
    parts = []
    for table, column, check in quality.SOURCE_CHECKS:
        if check == "not_null":
            expr = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
        else:
            expr = (f"(SELECT count(*) FROM (SELECT {column} FROM {table} "
                    f"WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                     f"'{check}' AS check_name, {expr} AS failures")
    return "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


# Reference statements over the raw tables (DuckDB dialect).
SOURCE_CHECKS_SQL = _source_checks_sql()

NOT_NULL_FAILURES_SQL = (
    "SELECT *, list_filter([" + ", ".join(
        f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ORDER_NOT_NULL)
    + "], lambda x: x IS NOT NULL) AS failed_columns FROM raw_orders WHERE "
    + " OR ".join(f"{c} IS NULL" for c in ORDER_NOT_NULL))

UNIQUE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n_records "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c, k in quality.SOURCE_CHECKS if k == "unique")

GATED_BUILD_SQL = f"""
WITH checks AS ({SOURCE_CHECKS_SQL}),
lineage(model, table_name) AS (VALUES {", ".join(
    f"('{m}', '{t}')" for m, ts in quality.MODEL_LINEAGE.items() for t in ts)})
SELECT l.model, CAST(count(c.table_name) AS BIGINT) AS failed_checks,
       CASE WHEN count(c.table_name) = 0 THEN 'build' ELSE 'skip' END AS status
FROM lineage l LEFT JOIN checks c ON c.table_name = l.table_name AND NOT c.passed
GROUP BY l.model
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table,
       count(*) FILTER (WHERE c.{cc} IS NOT NULL AND p._k IS NULL) AS orphan_rows,
       count(DISTINCT c.{cc}) FILTER (WHERE c.{cc} IS NOT NULL AND p._k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.{cc} IS NULL) AS null_rows
FROM {ct} c LEFT JOIN (SELECT DISTINCT {pc} AS _k FROM {pt}) p ON c.{cc} = p._k"""
    for ct, cc, pt, pc in quality.REFERENCES)

_ITEM_COLS = [f.name for f in RAW_SCHEMAS["raw_order_items"].fields]

QUARANTINE_BAD_ROWS_SQL = f"""
WITH i AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_ITEM_COLS)}) AS _copy FROM raw_order_items
),
flagged AS (
  SELECT {", ".join("i." + c for c in _ITEM_COLS)},
    list_filter([
      CASE WHEN {" OR ".join("i." + c + " IS NULL" for c in _ITEM_COLS)} THEN 'null_field' END,
      CASE WHEN i.order_id IS NOT NULL AND i.order_id NOT IN
        (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) THEN 'unknown_order' END,
      CASE WHEN i.product_id IS NOT NULL AND i.product_id NOT IN
        (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
        THEN 'unknown_product' END,
      CASE WHEN i.seller_id IS NOT NULL AND i.seller_id NOT IN
        (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL) THEN 'unknown_seller' END,
      CASE WHEN i._copy > 1 THEN 'repeated_row' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM i
)
SELECT *, len(reasons) > 0 AS quarantined FROM flagged
"""


def _profile_text(expr: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        return (f"strftime({expr}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({expr}) % 1000000 "
                f"<> 0 THEN '.' || lpad(CAST(epoch_us({expr}) % 1000000 AS VARCHAR), 6, '0') "
                f"ELSE '' END")
    return f"CAST({expr} AS VARCHAR)"


def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            c, kind = f.name, f.dataType.typeName()
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                f"{_profile_text(f'min({c})', kind)} AS min_value, "
                f"{_profile_text(f'max({c})', kind)} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()
