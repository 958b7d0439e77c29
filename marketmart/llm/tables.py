"""Shared steps of the training-data operators: reading and sampling tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (any path Spark can read)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: Column) -> Column:
    """Whether a row belongs to the fifth of all rows that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def sample_texts(docs: DataFrame, classes: DataFrame, value: str, per_class: int,
                 max_bytes: int) -> dict[object, list[str]]:
    """Up to ``per_class`` training texts for each value of ``classes[value]``.

    ``classes`` holds ``doc_id`` and the class column; held-out rows never take
    part. Rows are chosen by the hash of their id, so the choice is random but
    repeatable, and only ids are sorted. Texts over ``max_bytes`` are passed
    over: the driver receives at most ``classes * per_class * max_bytes``.
    """
    rows = (classes.where(F.col("doc_id").isNotNull() & F.col(value).isNotNull() & ~held_out(F.col("doc_id")))
            .select("doc_id", value))
    found = [r[0] for r in rows.select(value).distinct().orderBy(value).collect()]
    chosen: dict[object, list] = {}
    for each in found:
        ids = (rows.where(F.col(value) == F.lit(each)).select("doc_id")
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen[each] = [r[0] for r in ids.collect()]
    wanted = [i for ids in chosen.values() for i in ids]
    texts = dict(docs.where(F.col("doc_id").isin(wanted) & (F.octet_length("text") <= max_bytes))
                 .select("doc_id", "text").collect()) if wanted else {}
    return {each: [texts[i] for i in ids if i in texts] for each, ids in chosen.items()}
