"""Tolerant CSV loading: list the landing folder, read by position, null tokens, coerce.

The dialect: comma-separated, one header line skipped, optional double-quote
quoting with doubled inner quotes (a backslash is an ordinary character),
spaces kept. Fields bind to the target schema by position: a short record
gets NULLs, surplus fields are dropped. Compression is chosen from the file
extension (``.gz``, ``.bz2``, ...), so a compressed file must carry one.

Typing is done after reading, with ``try_cast`` per field: a record is
rejected when a non-NULL field does not convert, and the rest of the file
still loads. Spark's own CSV modes cannot do this: they either drop or flag
ragged and badly typed records alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampNTZType,
)

from marketmart.sources.csv_records import line_end, read_records, source_columns
from marketmart.sources.fs import list_files

# Field texts loaded as SQL NULL: an empty field, \N and NULL.
NULL_TOKENS = ("", "\\N", "NULL")

LISTING_SCHEMA = StructType([StructField("path", StringType()), StructField("size", LongType()),
                             StructField("modified", TimestampNTZType())])


def list_stage(spark: SparkSession, uri: str) -> DataFrame:
    """Every regular file under ``uri`` (sub-folders included): path, size, modified (UTC).

    A metadata listing through the Hadoop FileSystem API, the same listing
    Spark's own file index makes; contents are never opened, and empty
    and hidden files are listed too (Spark's file sources skip those).
    """
    return spark.createDataFrame(list_files(spark, uri), LISTING_SCHEMA)


def string_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_csv(spark: SparkSession, paths: list[str] | str, schema: StructType,
             multiline: bool = True) -> DataFrame:
    """Read CSV records as strings, bound by position to ``schema``'s column names.

    Adds the source file's path, size and modification time (microseconds since
    1970) as ``_file``, ``_size`` and ``_modified_us``, and ``_pos``, which rises
    by one from record to record of a file.

    ``multiline`` allows quoted line breaks. Files larger than a scan's split are
    then searched for the records' ends first, so that many tasks can read them;
    compressed ones are read by one task, which deals the records out. Without
    it ``_pos`` is NULL.
    """
    options = {"quote": '"', "escape": '"', "multiLine": multiline, "mode": "PERMISSIVE"}
    reader = (spark.read.schema(string_schema(schema)).options(**options)
              .option("header", True).option("enforceSchema", True))
    names = schema.fieldNames()
    if not multiline:
        return reader.csv(paths).select(*names, *source_columns(), F.lit(None).cast("long").alias("_pos"))

    def whole(files: list[str] | str) -> DataFrame:
        return reader.csv(files).select(*names, *source_columns(), F.monotonically_increasing_id().alias("_pos"))

    large = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    small, split = [], {}
    files = [f for path in ([paths] if isinstance(paths, str) else paths) for f in list_files(spark, path)]
    if all(size <= large for _, size, _ in files):
        return whole(paths)
    for file, size, _ in files:
        if file.rsplit("/", 1)[-1][0] in "_.":
            continue
        if size <= large:
            small.append(file)
        else:
            split.setdefault(line_end(spark, file), []).append(file)
    parts = [whole(small)] if small else []
    for end, files in split.items():
        if end is None:
            parts.append(whole(files).repartition("_pos"))
            continue
        fields = ", ".join(f"`{c}` string" for c in names)
        record = F.from_csv("record", fields, {**{k: str(v) for k, v in options.items()}, "lineSep": "\n"})
        parts.append(read_records(spark, files, end).withColumn("_r", record)
                     .select("_r.*", "_file", "_size", "_modified_us", "_pos"))
    return reduce(DataFrame.unionByName, parts)


def nullify(df: DataFrame, columns: list[str], tokens: tuple[str, ...] = NULL_TOKENS
            ) -> DataFrame:
    """Turn every null token into SQL NULL (the CSV reader takes only one)."""
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c in columns
                       else F.col(c) for c in df.columns])


def convert(c: Column, dtype) -> Column:
    """Convert text to ``dtype``, NULL when it does not convert.

    Integers go through a decimal, so a fractional part is accepted and
    rounded half away from zero (``1.5`` -> 2, ``-1.5`` -> -2).
    """
    kind = dtype.typeName()
    if kind in ("long", "integer", "short", "byte"):
        return c.try_cast("decimal(38,0)").try_cast(dtype)
    if kind == "string":
        return c
    return c.try_cast(dtype)


def mark_rejected(strings: DataFrame, schema: StructType) -> DataFrame:
    """Typed fields, the original text as ``_raw_<name>``, and a ``_rejected`` flag.

    A record is rejected when any non-NULL field fails to convert. Extra
    columns of ``strings`` (such as ``_file``) are kept.
    """
    extra = [c for c in strings.columns if c not in schema.fieldNames()]
    typed = strings.select(
        *extra, *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields],
        *[convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    failed = reduce(lambda a, b: a | b, [
        F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull() for f in schema.fields])
    return typed.withColumn("_rejected", failed)


def coerce(strings: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split string records into typed rows and rejected records (see :func:`mark_rejected`)."""
    extra = [c for c in strings.columns if c not in schema.fieldNames()]
    marked = mark_rejected(strings, schema)
    good = marked.where(~F.col("_rejected")).select(*schema.fieldNames(), *extra)
    bad = marked.where(F.col("_rejected")).select(
        *[F.col(f"_raw_{f.name}").alias(f.name) for f in schema.fields], *extra)
    return good, bad


def load_csv(spark: SparkSession, paths: list[str] | str, schema: StructType,
             multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read, null the tokens and coerce: ``(loaded rows, rejected records)``."""
    strings = nullify(read_csv(spark, paths, schema, multiline), schema.fieldNames())
    return coerce(strings, schema)
