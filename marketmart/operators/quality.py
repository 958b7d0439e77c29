"""Data checks on the raw tables and the decisions that follow from them.

Each table is scanned once for all of its NULL counts (one aggregate with a
``count_if`` per checked column). Uniqueness is a ``groupBy`` on the column
with map-side partial counts, so a value held by a third of the rows still
reaches the shuffle as one row per task. Lookups against parent tables join
*distinct* child values to *distinct* parent keys, so a hot key never lands
whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketmart.functions.joins import spread_lookup

# The declared checks: (raw table, column, check), 4 unique and 25 not_null.
SOURCE_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("raw_customers", "customer_id", "unique"),
    ("raw_customers", "customer_id", "not_null"),
    ("raw_customers", "customer_unique_id", "not_null"),
    ("raw_geolocation", "geolocation_zip_code_prefix", "not_null"),
    ("raw_orders", "order_id", "unique"),
    ("raw_orders", "order_id", "not_null"),
    ("raw_orders", "customer_id", "not_null"),
    ("raw_orders", "order_status", "not_null"),
    ("raw_orders", "order_purchase_timestamp", "not_null"),
    ("raw_orders", "order_estimated_delivery_date", "not_null"),
    ("raw_order_items", "order_id", "not_null"),
    ("raw_order_items", "order_item_id", "not_null"),
    ("raw_order_items", "product_id", "not_null"),
    ("raw_order_items", "seller_id", "not_null"),
    ("raw_order_items", "shipping_limit_date", "not_null"),
    ("raw_order_items", "price", "not_null"),
    ("raw_order_items", "freight_value", "not_null"),
    ("raw_order_payments", "order_id", "not_null"),
    ("raw_order_payments", "payment_sequential", "not_null"),
    ("raw_order_payments", "payment_type", "not_null"),
    ("raw_order_payments", "payment_installments", "not_null"),
    ("raw_order_payments", "payment_value", "not_null"),
    ("raw_order_reviews", "review_id", "not_null"),
    ("raw_order_reviews", "order_id", "not_null"),
    ("raw_order_reviews", "review_score", "not_null"),
    ("raw_products", "product_id", "unique"),
    ("raw_products", "product_id", "not_null"),
    ("raw_sellers", "seller_id", "unique"),
    ("raw_sellers", "seller_id", "not_null"),
)

# Which raw tables feed each output: the lineage used to hold back outputs.
MODEL_LINEAGE: dict[str, tuple[str, ...]] = {
    "stg_customers": ("raw_customers",),
    "stg_geolocation": ("raw_geolocation",),
    "stg_order_items": ("raw_order_items",),
    "stg_order_payments": ("raw_order_payments",),
    "stg_order_reviews": ("raw_order_reviews",),
    "stg_orders": ("raw_orders",),
    "stg_products": ("raw_products",),
    "stg_sellers": ("raw_sellers",),
    "dim_customers": ("raw_customers",),
    "dim_geolocation": ("raw_geolocation",),
    "dim_products": ("raw_products",),
    "dim_sellers": ("raw_sellers",),
    "fct_order_items": ("raw_order_items", "raw_orders"),
    "fct_orders": ("raw_orders", "raw_order_payments", "raw_order_reviews"),
    "orders_snapshot": ("raw_orders",),
}

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def _null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One scan, one row per checked column: NULL counts of ``columns``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], columns, "column_name", "failures")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.lit("not_null").alias("check_name"),
                    F.col("failures").cast("long").alias("failures")))


def _unique_counts(table: str, df: DataFrame, column: str) -> DataFrame:
    return (unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("unique").alias("check_name"),
                    F.col("failures").cast("long").alias("failures")))


def run_checks(tables: dict[str, DataFrame],
               checks: tuple[tuple[str, str, str], ...] = SOURCE_CHECKS) -> DataFrame:
    """Failures and pass/fail of every check, one row per check."""
    parts: list[DataFrame] = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        df = tables[table]
        nn = [c for t, c, k in checks if t == table and k == "not_null"]
        if nn:
            parts.append(_null_counts(table, df, nn))
        parts += [_unique_counts(table, df, c) for t, c, k in checks
                  if t == table and k == "unique"]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def unique_failures(tables: dict[str, DataFrame],
                    checks: tuple[tuple[str, str, str], ...] = SOURCE_CHECKS) -> DataFrame:
    """Every repeated value of every column declared unique."""
    parts = [unique(tables[t], c).select(F.lit(t).alias("table_name"),
                                         F.lit(c).alias("column_name"), "value",
                                         F.col("n_records").cast("long").alias("n_records"))
             for t, c, k in checks if k == "unique"]
    return reduce(DataFrame.unionByName, parts)


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with at least one of ``columns`` NULL, naming the NULL ones in schema order."""
    flagged = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
            .withColumn("failed_columns", flagged))


def lineage_frame(spark: SparkSession, lineage: dict[str, tuple[str, ...]] = MODEL_LINEAGE
                  ) -> DataFrame:
    """The fixed model-to-raw-table lineage as a small DataFrame."""
    schema = StructType([StructField("model", StringType()), StructField("table_name",
                                                                         StringType())])
    rows = [(m, t) for m, ts in lineage.items() for t in dict.fromkeys(ts)]
    return spark.createDataFrame(rows, schema)


def gate(check_results: DataFrame, lineage: dict[str, tuple[str, ...]] = MODEL_LINEAGE
         ) -> DataFrame:
    """Build or skip each model: skip when any check on one of its raw inputs failed."""
    spark = check_results.sparkSession
    failed = (check_results.groupBy("table_name")
              .agg(F.count_if(~F.col("passed")).cast("long").alias("failed")))
    joined = lineage_frame(spark, lineage).join(failed, "table_name", "left")
    return (joined.groupBy("model")
            .agg(F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed_checks"))
            .withColumn("status", F.when(F.col("failed_checks") == 0, "build").otherwise("skip")))


# References between raw tables: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
)


def _parent_keys(parent: DataFrame, column: str) -> DataFrame:
    return (parent.where(F.col(column).isNotNull()).select(F.col(column).alias("_key"))
            .distinct().withColumn("_found", F.lit(True)))


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str
                  ) -> DataFrame:
    """Rows, distinct values and NULLs of ``child.column`` that match no parent key.

    Child rows are first counted per distinct value (partial aggregation), so
    the join pairs distinct values with distinct keys and a hot value is one row.
    """
    per_value = child.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    keys = _parent_keys(parent, parent_column)
    joined = per_value.join(keys, per_value["_value"] == keys["_key"], "left")
    orphan = F.col("_value").isNotNull() & F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_values"),
        F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_rows"),
    )


def orphan_references(tables: dict[str, DataFrame],
                      references: tuple[tuple[str, str, str, str], ...] = REFERENCES
                      ) -> DataFrame:
    parts = [orphan_counts(tables[ct], cc, tables[pt], pc)
             .select(F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
                     F.lit(pt).alias("parent_table"), "orphan_rows", "orphan_values", "null_rows")
             for ct, cc, pt, pc in references]
    return reduce(DataFrame.unionByName, parts)


# Identical rows are written back out in pieces of this many copies.
COPIES_PER_PIECE = 10_000


def _unknown_ids(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Distinct values of ``column`` without a row in ``parent``."""
    values = child.where(F.col(column).isNotNull()).select(column).distinct()
    return (values.join(parent.select(column), column, "left_anti")
            .select(F.col(column).alias("_id")))


def quarantine_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                           sellers: DataFrame) -> DataFrame:
    """Every order line with the reasons it may not reach the facts.

    Reasons, in order: null_field, unknown_order, unknown_product,
    unknown_seller, repeated_row. Identical lines are counted first and judged
    once; all copies but one are then marked as repeated. Unknown ids come from
    the distinct ids of one column at a time; lines meet them in a spread
    lookup, because one seller or product may have a large share of all lines.
    """
    cols = items.columns
    lines = items.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    for column, parent, reason in (("order_id", orders, "unknown_order"),
                                   ("product_id", products, "unknown_product"),
                                   ("seller_id", sellers, "unknown_seller")):
        unknown = _unknown_ids(items, column, parent).withColumn(f"_{reason}", F.lit(reason))
        lines = spread_lookup(lines, unknown, column, "_id", counted=items)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    reasons = F.array_compact(F.array(F.when(any_null, F.lit("null_field")), F.col("_unknown_order"),
                                      F.col("_unknown_product"), F.col("_unknown_seller")))
    # Pieces are dealt out before their copies are made: one line may repeat without bound.
    pieces = (lines.select(*cols, "_copies", reasons.alias("_reasons"),
                           F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"),
                                                F.lit(COPIES_PER_PIECE).cast("long"))).alias("_from"))
              .repartition("order_id", "order_item_id", "_from"))
    last = F.least(F.col("_copies"), F.col("_from") + (COPIES_PER_PIECE - 1))
    copies = pieces.select(*cols, "_reasons", F.explode(F.sequence(F.col("_from"), last)).alias("_copy"))
    repeated = F.when(F.col("_copy") > 1, F.array(F.lit("repeated_row"))).otherwise(
        F.array().cast("array<string>"))
    return (copies.select(*cols, F.concat("_reasons", repeated).alias("reasons"))
            .withColumn("quarantined", F.size("reasons") > 0))


def _as_text(field) -> F.Column:
    """Render a value as text: integers in decimal, doubles in shortest form, times
    as ``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when fractional."""
    c = F.col(field.name)
    kind = field.dataType.typeName()
    if kind in ("timestamp_ntz", "timestamp"):
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), c)
        frac = F.pmod(micros, F.lit(1_000_000))
        return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6,
                                                                       "0")))
                        .otherwise(F.lit("")))
    return c.cast("string")


def _distinct_key(field) -> F.Column:
    """A text key with one value per distinct value of the column (0.0 and -0.0 alike)."""
    c = F.col(field.name)
    if field.dataType.typeName() in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_profile(table: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values, min and max (as text) of every column of ``df``.

    Distinct values are counted from one long stream of (column, value)
    cells, deduplicated map-side and counted per column: one shuffle for all
    columns instead of a distinct aggregate per column. NULLs, minimum and
    maximum come from one plain aggregate; the two small results meet on the
    column's position.
    """
    fields = df.schema.fields
    cells = (df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), _distinct_key(f).alias("v"))
        for i, f in enumerate(fields)])).alias("e"))
        .select("e.k", "e.v").where(F.col("v").isNotNull()))
    distinct = (cells.dropDuplicates(["k", "v"]).groupBy("k")
                .agg(F.count(F.lit(1)).alias("distinct_values")))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n_{f.name}"), F.min(c).alias(f"lo_{f.name}"),
                 F.max(c).alias(f"hi_{f.name}")]
    per_column = [
        F.struct(F.lit(i).alias("k"), F.lit(f.name).alias("column_name"),
                 F.col(f"n_{f.name}").cast("long").alias("nulls"),
                 _as_text(f.__class__(f"lo_{f.name}", f.dataType)).alias("min_value"),
                 _as_text(f.__class__(f"hi_{f.name}", f.dataType)).alias("max_value"))
        for i, f in enumerate(fields)]
    summary = (df.agg(*aggs)
               .select(F.col("_rows").cast("long").alias("rows"),
                       F.explode(F.array(*per_column)).alias("p"))
               .select("rows", "p.*"))
    return (summary.join(distinct, "k", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    "min_value", "max_value"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(t, df) for t, df in tables.items()])
