"""Idempotent micro-batch sinks and file-stream sources.

Every streaming job here writes each micro-batch with ``foreachBatch`` into
a folder named by its batch id, with overwrite. Structured Streaming records
a batch in its checkpoint only after the sink returns, and replays an
unrecorded batch with the same id and the same input after a stop, so the
replay overwrites the partial folder: each batch lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketmart.sources.fs import exists, list_dirs, list_files


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                files_per_batch: int | None = 1) -> DataFrame:
    """Files arriving in ``folder`` (sub-folders included), oldest first, as a stream."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:09d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (a replay overwrites it)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The highest batch id recorded in the checkpoint's commit log (-1 if none)."""
    ids = [int(p.rsplit("/", 1)[-1]) for p, _, _ in list_files(spark, f"{checkpoint}/commits")
           if p.rsplit("/", 1)[-1].isdigit()]
    return max(ids, default=-1)


def read_batches(spark: SparkSession, root: str, schema: StructType, checkpoint: str
                 ) -> DataFrame:
    """The micro-batch folders under ``root`` that the checkpoint has committed.

    A folder written by a batch that stopped before its commit is ignored
    (its replay will overwrite it).
    """
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    if not exists(spark, root):
        return spark.createDataFrame([], full)
    last = last_committed_batch(spark, checkpoint)
    return spark.read.schema(full).parquet(root).where(F.col("batch_id") <= last)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def read_compacted(spark: SparkSession, target: str, checkpoint: str, schema: StructType,
                   merge, compact_after: int) -> DataFrame:
    """Committed batches folded by ``merge``, starting from the newest complete base.

    ``target/batches`` holds one folder per micro-batch; ``target/base``
    holds ``upto=<batch>`` folders, each the ``merge`` of everything up to
    that batch, in the same schema. Reading takes the newest base plus the
    batches committed after it. When ``compact_after`` batches have piled up
    since that base, the merged result is written as a new base (nothing is
    ever deleted). ``merge`` must be associative: merging a merged base with
    later batches equals merging all batches.
    """
    root = target.rstrip("/")
    last = last_committed_batch(spark, checkpoint)
    bases = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{root}/base")
             if d.startswith("upto=") and exists(spark, f"{root}/base/{d}/_SUCCESS")]
    bases = sorted(b for b in bases if b <= last)
    since = bases[-1] if bases else -1
    parts = (read_batches(spark, f"{root}/batches", schema, checkpoint)
             .where(F.col("batch_id") > since).select(*schema.fieldNames()))
    if bases:
        parts = parts.unionByName(
            spark.read.schema(schema).parquet(f"{root}/base/upto={since:09d}"))
    merged = merge(parts)
    if last - since >= compact_after:
        merged.write.mode("overwrite").parquet(f"{root}/base/upto={last:09d}")
        merged = spark.read.schema(schema).parquet(f"{root}/base/upto={last:09d}")
    return merged
