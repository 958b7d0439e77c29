"""Writing results as stored tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table.

    Reading back cuts the lineage, so later steps start from the stored
    files, with pushdown and pruning on them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
