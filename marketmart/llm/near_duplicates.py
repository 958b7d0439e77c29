"""Groups of near-duplicate documents, by HyperMinHash and an exact check.

A document is the set of its shingles (two words each unless told otherwise). Each of 160 hash functions
keeps its least value over the set, stored as the number of leading zeros and
ten bits that follow: 16 bits instead of 64. Five registers make a band, and
documents that share a band are compared by the share of equal registers,
corrected for chance collisions. What stays close enough is gathered into
candidate groups, in which the full sets decide.

At a similarity of 0.8 a pair shares no band with a probability of 3 in a
million. Documents with equal sets are one member throughout, so a text copied
a million times costs as much as one copied twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators.components import components
from marketmart.llm.tables import read_table
from marketmart.session import stored

SHINGLE_WORDS = 2
LINK_PERCENT = 80
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
LEAST_ESTIMATE = 0.64     # five standard errors of the estimate below 0.8
BUCKET_ROWS = 2_000       # members of one bucket that are compared at once
BLOCK_SHINGLES = 2_000_000  # shingles of one candidate group that are compared at once
REMEMBERED_WORDS = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240101)
_FACTORS = _RANDOM.integers(0, 1 << 63, REGISTERS, dtype="uint64") * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, REGISTERS, dtype="uint64")


class Shingler(dict):
    """Turns texts into sets of 64-bit shingle hashes, remembering the hashes of recent words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
        """Sorted distinct shingles; a text with fewer words than ``size`` is one shingle as a whole."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), "uint64", len(words))
        size = min(size, len(words))
        total = np.zeros(max(len(words) - size + 1, 0) if size else 0, "uint64")
        for i in range(size):
            total = (total ^ hashes[i:i + len(total)]) * _MIX
            total ^= total >> np.uint64(32)
        return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per hash function: leading zeros of the least value, then the bits after its first one."""
    least = np.full(REGISTERS, ~np.uint64(0))
    for i in range(0, len(shingles), 512):
        least = np.minimum(least, (shingles[i:i + 512, None] * _FACTORS + _OFFSETS).min(axis=0))
    zeros = (64 - np.frexp(least.astype("float64"))[1]).clip(0, 63).astype("uint64")
    after = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | after).astype("<u2")


def estimate(ours: np.ndarray, theirs: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated similarity: the share of equal registers, less those that are equal by chance.

    Two least values of unrelated sets fall into one cell of relative width
    ``2 ** -MANTISSA_BITS / (2 ln 2)`` with the probability computed here.
    """
    equal = (ours == theirs).mean(axis=-1)
    chance = 2.0 ** -MANTISSA_BITS / (2 * np.log(2)) * n * m / (n + m) ** 2
    return (equal - chance) / (1 - chance)


_SIGNATURE = "doc_id long, n_shingles long, set_id binary, registers binary"


def _signatures(shingle_words: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingler.shingles(text.as_py(), shingle_words)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), registers(found).tobytes() if len(found) else None))
            sizes, sets, marks = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(marks, pa.binary())], ["doc_id", "n_shingles", "set_id", "registers"])
    return signed


def linked(close, count: int) -> list[tuple[int, int]]:
    """Pairs that join the members 0 to ``count - 1`` into groups.

    ``close(i, others)`` says which of ``others`` are linked with ``i``. Every
    member is compared with all members that no group has reached yet, so no
    link between two groups is missed, while members of one group are seldom
    compared with each other.
    """
    pairs, left = [], np.arange(count)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = close(i, left)
            pairs += [(int(i), int(j)) for j in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return pairs


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links within each band value; rows come sorted by band.

    A band value whose rows may continue in another task or that exceeds one
    comparison is not compared: all its members are linked with its first one.
    ``band`` is set on the first member of what may continue elsewhere.
    """
    def links(rows: pd.DataFrame, whole: bool) -> list[tuple]:
        ids = rows["id"].to_numpy()
        if not whole:
            return [(ids[0], i, None) for i in ids[1:]] + [(ids[0], ids[0], rows["band"].iloc[0])]
        marks = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(-1, REGISTERS)
        n = rows["n_shingles"].to_numpy("float64")
        pairs = linked(lambda i, others: estimate(marks[i], marks[others], n[i], n[others]) >= LEAST_ESTIMATE, len(ids))
        return [(ids[i], ids[j], None) for i, j in pairs]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        a, b, band = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, band)], ["a", "b", "band"])

    held, first = pd.DataFrame(), True
    for batch in batches:
        held = pd.concat([held, batch.to_pandas()], ignore_index=True)
        starts = np.flatnonzero(np.diff(held["band"], prepend=held["band"].iloc[0] - 1)) if len(held) else []
        found = []
        for start, end in zip(starts, starts[1:]):
            found += links(held.iloc[start:end], whole=not first and end - start <= BUCKET_ROWS)
            first = False
        if len(starts):
            held = held.iloc[starts[-1]:]
        if len(held) > BUCKET_ROWS:
            found, held, first = found + links(held, whole=False), held.iloc[:1], True
        yield packed(found)
    if len(held):
        yield packed(links(held, whole=False))


def candidate_groups(members: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all members (id, n_shingles, registers) that may have a near duplicate."""
    keys = [F.xxhash64(F.lit(i), F.substring("registers", 2 * BAND_REGISTERS * i + 1, 2 * BAND_REGISTERS)) for i in range(BANDS)]
    bands = members.select("id", F.explode(F.array(*keys)).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    rows = stored(bands.join(shared.select("band"), "band", "left_semi").join(members, "id"), "shared-bands")
    links = stored(rows.repartitionByRange("band", "id").sortWithinPartitions("band", "id")
                   .mapInArrow(_bucket_links, "a long, b long, band long"), "candidate-links")
    split = links.where("band is not null")
    joined = split.join(split.groupBy("band").agg(F.min("a").alias("first")), "band").select("a", F.col("first").alias("b"))
    return components(links.select("a", "b").where("a <> b").union(joined.where("a <> b")))


def _verified(rows: pa.Table, shingle_words: int) -> pa.Table:
    """Links within one block of a candidate group whose full sets are similar enough."""
    shingler, ids = Shingler(), rows.column("id").to_numpy()
    sets = [shingler.shingles(t.as_py(), shingle_words) for t in rows.column("text")]
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flags = np.zeros(len(values), bool)
    cached: list = [None, None, None]

    def close(i: int, others: np.ndarray) -> np.ndarray:
        if cached[0] is not others:
            cached[:] = others, np.concatenate([places[starts[k]:starts[k + 1]] for k in others]), np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        own = places[starts[i]:starts[i + 1]]
        flags[own] = True
        common = np.add.reduceat(flags[cached[1]], cached[2], dtype="int64")
        flags[own] = False
        return 100 * common >= LINK_PERCENT * (sizes[i] + sizes[others] - common)

    pairs = linked(close, len(ids))
    return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})


def verified_links(docs: DataFrame, members: DataFrame, groups: DataFrame, shingle_words: int) -> DataFrame:
    """Links (``a``, ``b``) that join all members of a group whose sets are similar enough.

    A group with more shingles than one comparison takes is dealt into blocks,
    and every pair of blocks is compared in a task of its own.
    """
    sized = groups.join(members.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = stored(groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")),
                   "candidate-blocks")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(dealt, F.col("id") == F.col("node"))
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (pairs.select("id", "text", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
            .groupBy("component", "x", "y").applyInArrow(lambda rows: _verified(rows, shingle_words), "a long, b long"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space, A-Z in lower case. Documents are
    linked if at least 80 % of all their shingles (runs of ``shingle_words``
    words) are common to both;
    ``component_id`` is the smallest id that links lead to. A document without
    words has no shingles and stays alone, as does a row without an id, whose
    ``component_id`` is NULL. Rows with the same id count as one document.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures")
    members = stored(
        signed.where("doc_id is not null and n_shingles > 0").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("m"), F.max("doc_id").alias("last"))
        .select("set_id", F.col("m.doc_id").alias("id"), "m.n_shingles", "m.registers", "last"), "distinct-sets")
    found = candidate_groups(members.select("id", "n_shingles", "registers"))
    merged = components(verified_links(docs, members, found, shingle_words))
    named = stored(members.join(merged, F.col("id") == F.col("node"), "left").where("component is not null or last > id")
                   .select("set_id", F.coalesce("component", "id").alias("component_id")), "near-duplicate-groups")
    return (signed.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows without an id stay; columns are unchanged.
    """
    extra = group_near_duplicates(docs, shingle_words).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return group_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
