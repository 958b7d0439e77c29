"""Exact search for the vectors with the largest inner products.

Vectors are stored in blocks by descending length, so a block's first length
bounds every score in it. Inside a block, vectors are rotated onto the main
directions of a sample: the first few coordinates then hold most of a product,
and by Cauchy-Schwarz the rest is at most the product of the two remaining
lengths. Only candidates whose bound reaches the best scores so far get their
product computed in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.session import stored

BLOCK_ROWS = 4_096
QUERY_BLOCK_ROWS = 1_024
STEP_ROWS = 512
LEADING_COORDINATES = 24
SAMPLE_ROWS = 10_000
SCALE = 256
QUERY_EVERY = 50
_NONE = np.iinfo("int64").min
_BLOCK = "ids binary, vectors binary, least binary, length double, reach double"


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id``, components as ``floor(256 * x)``, and length; rows with a missing or non-finite component go.

    Repeated rows count once.

    The most frequent number of components counts; vectors of another size
    can't be multiplied with the rest and go too.
    """
    x = F.col("embedding").cast("array<double>")
    fine = vectors.where(F.col("vec_id").isNotNull() & F.forall(
        x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & (F.size(x) > 0))
    usual = fine.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = fine.where(F.size(x) == (usual["size"] if usual else 0))
    rows = rows.select("vec_id", F.transform(x, lambda v: F.floor(v * SCALE).cast("long")).alias("vector"))
    rows = rows.distinct()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    return rows.withColumn("length", F.sqrt(squares))


def directions(rows: DataFrame) -> np.ndarray:
    """An orthogonal basis, strongest direction first, from a sample of at most ``SAMPLE_ROWS`` vectors."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    sample = np.array([r[0] for r in chosen], "float64")
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def _blocks(size: int):
    """Packs rows, as they come, into blocks of ``size``."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = part.column("vector").flatten().to_numpy().astype("<i8")
                yield pa.RecordBatch.from_pylist([{
                    "ids": part.column("vec_id").to_numpy().astype("<i8").tobytes(), "vectors": vectors.tobytes(),
                    "least": np.full(part.num_rows, _NONE, "<i8").tobytes(),
                    "length": max(part.column("length").to_pylist()), "reach": float("-inf")}], schema=_block_schema)
    return packed


_block_schema = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("least", pa.binary()),
                           ("length", pa.float64()), ("reach", pa.float64())])


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  basis: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, candidate ids and scores of the ``k`` best per query that reach ``least``; ties go to smaller ids.

    An id that occurs more than once takes one place, with its best score.
    """
    rotated = [x.astype("float64") @ basis for x in (queries, vectors)]
    (head_q, rest_q), (head_v, rest_v) = ((r[:, :LEADING_COORDINATES], np.linalg.norm(r[:, LEADING_COORDINATES:], axis=1)) for r in rotated)
    slack = 1e-9 * (1 + np.linalg.norm(rotated[0], axis=1) * np.linalg.norm(rotated[1], axis=1).max(initial=0))
    least = least.copy()
    repeated = len(np.unique(ids)) < len(ids)
    found = [np.empty(0, "int64")] * 3
    for start in range(0, len(ids), STEP_ROWS):
        part = slice(start, start + STEP_ROWS)
        bound = head_q @ head_v[part].T + np.outer(rest_q, rest_v[part])
        q, v = np.nonzero((bound >= least[:, None] - slack[:, None]) & (query_ids[:, None] != ids[part]))
        v += start
        score = np.einsum("ij,ij->i", queries[q], vectors[v])
        q, v, score = (np.concatenate(x) for x in zip(found, (q, ids[v], score)))
        order = np.lexsort((v, -score, q))
        if repeated:
            order = order[np.sort(np.unique(np.stack([q[order], v[order]]), axis=1, return_index=True)[1])]
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = (place < k) & (score >= least[q])
        last = kept & (place == k - 1)
        least[q[last]] = np.maximum(least[q[last]], score[last])
        found = [q[kept], v[kept], score[kept]]
    return tuple(found)


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}ids"], "<i8")
    return ids, np.frombuffer(row[f"{side}vectors"], "<i8").reshape(len(ids), -1)


def _with_least(basis: np.ndarray, k: int):
    """Query blocks with the scores that each query already reaches among the longest vectors."""
    def raised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            (query_ids, queries), (ids, vectors) = _unpacked(row, ""), _unpacked(row, "top_")
            least = np.full(len(query_ids), _NONE)
            q, _, score = best_in_block(query_ids, queries, least, ids, vectors, basis, k)
            full = np.flatnonzero(np.bincount(q, minlength=len(query_ids)) == k)
            least[full] = score[np.searchsorted(q, full, side="right") - 1]
            length = np.maximum(np.linalg.norm(queries.astype("float64"), axis=1), 1e-300)
            yield pa.RecordBatch.from_pylist([{
                "ids": row["ids"], "vectors": row["vectors"], "least": least.astype("<i8").tobytes(), "length": row["length"],
                "reach": float((least / length * (1 - 1e-9)).min()) if (least > 0).all() else float("-inf")}], schema=_block_schema)
    return raised


def _best(basis: np.ndarray, k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            (query_ids, queries), (ids, vectors) = _unpacked(row, ""), _unpacked(row, "other_")
            q, v, score = best_in_block(query_ids, queries, np.frombuffer(row["least"], "<i8"), ids, vectors, basis, k)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query_ids[q], v, score)],
                                             ["query_id", "vec_id", "score"])
    return searched


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` largest inner products with other vectors: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``embedding``. Ties go to the smaller id; a
    vector is never its query's own result. Rows with the same id are one
    vector's versions: the best score counts. Queries with fewer than ``k``
    candidates return all of them. Query blocks meet candidate blocks only
    where the lengths allow a score that some query still needs.
    """
    rows = stored(whole_numbers(vectors), "whole-vectors")
    if rows.isEmpty():
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    basis = directions(rows)
    blocks = stored(rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
                    .mapInArrow(_blocks(BLOCK_ROWS), _BLOCK), "vector-blocks")
    longest = blocks.orderBy(F.desc("length")).limit(1).select(F.col("ids").alias("top_ids"), F.col("vectors").alias("top_vectors"))
    asked = stored(rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"), "query-vectors")
    asked = asked.repartition(-(-asked.count() // QUERY_BLOCK_ROWS) or 1).mapInArrow(_blocks(QUERY_BLOCK_ROWS), _BLOCK)
    asked = stored(asked.crossJoin(longest).mapInArrow(_with_least(basis, k), _BLOCK), "query-blocks")
    others = blocks.select(F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"), F.col("length").alias("other_length"))
    found = (asked.join(others, F.col("other_length") >= F.col("reach"))
             .mapInArrow(_best(basis, k), "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), 5)
