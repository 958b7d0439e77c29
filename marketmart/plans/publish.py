"""Publishing models into catalog layers: raw, staging, marts and snapshots.

* Raw tables are views over their stored files (``parquet.`<path>```).
* Staging models are persistent SQL views over the raw layer, so a staging
  view always reflects its raw table when read.
* Marts are external tables. A republish writes a new version folder and
  repoints the table to it; earlier versions stay readable until then and
  no earlier files are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import marts
from marketmart.operators.staging import STAGING_MODELS, STAGING_VIEW_SQL
from marketmart.sources.tables import RAW_TABLES, table_path

LAYERS = ("raw", "staging", "marts", "snapshots")
MART_NAMES = ("dim_customers", "dim_sellers", "dim_products", "dim_geolocation",
              "fct_order_items", "fct_orders")


def ensure_layer(spark: SparkSession, layer: str, root: str) -> None:
    """Create the layer's database if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")


def publish_file_view(spark: SparkSession, layer: str, name: str, path: str,
                      where: str | None = None, columns: list[str] | None = None) -> None:
    """Publish the Parquet data at ``path`` as a view ``layer.name``."""
    cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    cond = f" WHERE {where}" if where else ""
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS "
              f"SELECT {cols} FROM parquet.`{path}`{cond}")


def publish_view(spark: SparkSession, layer: str, name: str, select_sql: str) -> None:
    """Publish (or replace) a view from its SQL text."""
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {select_sql}")


def publish_table(df: DataFrame, layer: str, name: str, root: str) -> DataFrame:
    """Write ``df`` as a new version of table ``layer.name`` and point the table at it."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{layer}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    qualified = f"{layer}.{name}"
    if spark.catalog.tableExists(qualified):
        # Repoint the external table in one catalog step: readers see the old
        # version until then, and the old version's files are kept.
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return spark.table(qualified)


def publish_raw_files(spark: SparkSession, base_dir: str, root: str) -> None:
    """The raw layer: one view per raw table over its Parquet file."""
    ensure_layer(spark, "raw", root)
    for t in RAW_TABLES:
        publish_file_view(spark, "raw", t, table_path(base_dir, t))


def publish_staging(spark: SparkSession, root: str, models: list[str] | None = None) -> list[str]:
    """Staging views over the raw layer; returns the models published."""
    ensure_layer(spark, "staging", root)
    chosen = list(models) if models is not None else list(STAGING_MODELS)
    for m in chosen:
        source = STAGING_MODELS[m][0]
        publish_view(spark, "staging", m, STAGING_VIEW_SQL[m].format(source=f"raw.{source}"))
    return chosen


def build_mart_frames(spark: SparkSession) -> dict[str, DataFrame]:
    """The marts whose staging views are published, lazily, from those views."""
    stg = {m: spark.table(f"staging.{m}") for m in STAGING_MODELS
           if spark.catalog.tableExists(f"staging.{m}")}
    return marts.build_marts(stg)
