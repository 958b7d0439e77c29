"""Deal documents into shards of equal bytes by a histogram sort.

Rows are ordered by a hash of their text, then of their id, so equal texts lie
together and no key is hot. To cut that order into equal parts, the exact bytes
between probe keys are counted across all partitions, and the probes around
each cut are refined until it is close enough. Only counts reach the driver,
and the rows themselves are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.session import stored

SHARDS = 8
TOLERANCE = 0.0005        # of a shard's bytes, for each cut
DIGITS = 3                # hexadecimal digits by which probes are refined each time
KEY_DIGITS = 32
LANES = 64                # parts of a shard that are numbered side by side


def text_bytes() -> Column:
    """UTF-8 bytes of ``text`` (NULL: none) plus one."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _digits(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def order_key() -> Column:
    """32 hexadecimal digits: hash of the text, then of the id and text."""
    return F.concat(_digits(F.xxhash64("text")), _digits(F.xxhash64("doc_id", "text")))


def splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """Keys at which each shard but the first begins; ``keys`` holds ``key`` and ``size``.

    Rows equal in id and text share a key and stay together; otherwise each cut
    misses its place by at most ``tolerance`` of a shard or by one row.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    cuts: dict[int, str] = {}
    open_bins = {"": (0, list(range(1, shards)))}  # prefix: bytes below it, cuts that fall into it
    depth = 0
    while open_bins and total:
        rows = keys.where(F.substring("key", 1, depth).isin(list(open_bins))) if depth else keys
        depth += DIGITS
        counted = rows.groupBy(F.substring("key", 1, depth).alias("prefix")).agg(F.sum("size"), F.count("*")).collect()
        further: dict[str, tuple[int, list[int]]] = {}
        for parent, (below, wanted) in open_bins.items():
            bins = sorted(r for r in counted if r[0].startswith(parent))
            for cut in wanted:
                start = below
                for place, (prefix, size, count) in enumerate(bins):
                    if start + size >= total * cut / shards:
                        break
                    start += size
                if size > allowed and count > 1 and depth < KEY_DIGITS:
                    further.setdefault(prefix, (start, []))[1].append(cut)
                elif total * cut / shards - start <= size / 2:
                    cuts[cut] = prefix
                else:
                    cuts[cut] = bins[place + 1][0] if place + 1 < len(bins) else prefix + "g"
        open_bins = further
    return [cuts[c] for c in sorted(cuts)]


def deal_into_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, the row's gapless number within its shard.

    Shards hold nearly equal bytes. ``docs`` needs ``doc_id`` and ``text``,
    either may be NULL; columns already named like the new ones are replaced.
    """
    keys = stored(docs.select(order_key().alias("key"), text_bytes().alias("size")), "shard-keys")
    cuts = splitters(keys, shards)
    shard = sum([(F.col("_key") >= F.lit(c)).cast("int") for c in cuts], F.lit(0))
    lane = F.pmod(F.conv(F.substring("_key", 25, 8), 16, 10).cast("long"), F.lit(LANES)).cast("int")
    counts = (keys.select(F.col("key").alias("_key")).select(shard.alias("shard"), lane.alias("_lane"))
              .groupBy("shard", "_lane").count())
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    placed = (docs.withColumn("size", text_bytes()).withColumn("_key", order_key())
              .withColumn("shard", shard).withColumn("_lane", lane))
    within = F.row_number().over(Window.partitionBy("shard", "_lane").orderBy("_key"))
    return (placed.withColumn("_number", within).join(offsets, ["shard", "_lane"])
            .withColumn("slot", F.col("_offset") + F.col("_number") - 1).drop("_key", "_lane", "_number", "_offset"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write dealt rows as Parquet files, one folder per shard."""
    dealt.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    return deal_into_shards(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
