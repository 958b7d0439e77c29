"""Whitening of embeddings by their principal components, from an exact characteristic polynomial.

Vectors become whole numbers, so their scatter matrix is exact however the
rows are spread over tasks. Its characteristic polynomial is found modulo many
primes, each by Hessenberg reduction in a task of its own choice, and put
together by the Chinese remainder theorem. All roots are real, so the signs of
shifted coefficients count those above any number: that isolates each variance
to any precision and tells zero variances from small ones. Inverse iteration
on the null space of the matrix less a root then gives the component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.session import stored

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
ROOT_BITS = 80            # binary places of a root
STEP_ROWS = 4_096
PRIMES_PER_TASK = 16
_EXACT_DOUBLE, _EXACT_LONG = 1 << 53, 1 << 63


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, each component as ``floor(64 * c) + 1000000``; rows with a missing or non-finite one go."""
    c = F.col("embedding").cast("array<double>")
    fine = F.forall(c, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & (F.size(c) > 0)
    return vectors.where(fine).select("vec_id", F.transform(c, lambda v: F.floor(v * SCALE).cast("long") + OFFSET).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors, less the common offset, which keeps numbers small."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP_ROWS):
            part = batch.slice(start, STEP_ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1) - OFFSET


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` without rounding: in doubles if they hold every sum, else in whole numbers of any length."""
    if int(np.abs(y).max(initial=0)) ** 2 * len(y) < _EXACT_DOUBLE:
        d = y.astype("float64")
        return (d.T @ d).astype("int64").astype("object")
    return y.astype("object").T @ y.astype("object")


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of dimensions; dimension 0 is the constant 1."""
    total = None
    for part, y in _matrices(batches):
        found = exact_products(np.concatenate([np.ones((len(y), 1), "int64"), y], axis=1))
        total = found if total is None else total + found
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])


def scatter(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows ``n``, sums ``s`` and the matrix ``n * sum(y y') - s s'`` of whole numbers, for column ``x`` of ``fit``."""
    cells = fit.select("x").mapInArrow(_products, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total")).collect()
    whole = np.zeros([1 + max(r[0] for r in cells)] * 2, "object")
    for i, j, total in cells:
        whole[i, j] = whole[j, i] = int(total)
    n, sums = whole[0, 0], whole[0, 1:]
    return n, sums, n * whole[1:, 1:] - np.outer(sums, sums)


def primes_below(limit: int) -> Iterator[int]:
    """Primes in descending order, from an odd ``limit`` below 2 ** 32."""
    for p in range(limit, 2, -2):
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # Miller-Rabin with these bases is exact below 3.2 billion.
        if all((x := pow(base, odd, p)) in (1, p - 1) or any((x := x * x % p) == p - 1 for _ in range(twos - 1)) for base in (2, 3, 5, 7)):
            yield p


def polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients (constant first) of the characteristic polynomial of ``matrix`` modulo each prime."""
    size, every = len(matrix), np.arange(len(primes))
    p = np.array(primes, "int64")
    h = np.stack([(matrix % q).astype("int64") for q in primes])
    for k in range(size - 2):
        # Bring a non-zero entry below the diagonal, then clear the column beneath it by a similarity.
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        for axis in (0, 1):
            rows = h if axis == 0 else h.transpose(0, 2, 1)
            rows[every, pivot], rows[:, k + 1] = rows[:, k + 1].copy(), rows[every, pivot].copy()
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p[:, None]
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p[:, None, None]).sum(axis=2)) % p[:, None]
    found = [np.eye(1, size + 1, dtype="int64").repeat(len(primes), axis=0)]
    for k in range(size):
        last = found[-1]
        new = np.roll(last, 1, axis=1) - h[:, k, k, None] * last % p[:, None]
        below = np.ones(len(primes), "int64")
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= (h[:, i, k] * below % p)[:, None] * found[i] % p[:, None]
        found.append(new % p[:, None])
    return found[-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients (constant first) for a symmetric matrix of whole numbers without negative roots.

    The k-th coefficient from the top has the sign of ``(-1) ** k``, and all of
    them together are at most the product of ``1 + root``, which is largest if
    all roots are equal. That bounds how many primes are needed.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    bound, product, primes = (2 + trace // size) ** size, 1, []
    for p in primes_below((1 << 31) - 1):
        primes.append(p)
        product *= p
        if product > bound:
            break

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            if own:
                yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(polynomials(matrix, own).tolist(), pa.list_(pa.int64()))],
                                                 ["prime", "rests"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // PRIMES_PER_TASK))
    total = [0] * (size + 1)
    for prime, rests in table.mapInArrow(reduced, "prime long, rests array<long>").collect():
        others = product // prime
        weight = others * pow(others, -1, prime)
        total = [t + weight * (r if (size - k) % 2 == 0 else -r) for k, (t, r) in enumerate(zip(total, rests))]
    return [t % product * (-1) ** (size - k) for k, t in enumerate(total)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``: sign changes in the coefficients of the polynomial shifted by it, as all are real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += x * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The ``most`` largest positive roots in descending order, multiple ones repeated, times ``2 ** ROOT_BITS``."""
    size = len(polynomial) - 1
    polynomial = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]
    top = 1 << max(abs(polynomial[-2]).bit_length(), 1)      # no root exceeds the sum of all
    found, parts = [], [(0, top, roots_above(polynomial, 0), 0)]
    while parts and len(found) < most:
        low, high, above_low, above_high = parts.pop()
        inside = above_low - above_high
        while inside == 1 and high - low > 1:
            middle, value = (low + high) // 2, 0
            for c in reversed(polynomial):
                value = value * middle + c
            # Left of an odd number of roots the polynomial is negative.
            low, high = (low, middle) if value == 0 or (value > 0) == (above_high % 2 == 0) else (middle, high)
        if inside and high - low == 1:
            found += [high] * inside
        elif inside:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:most]


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each root, orthogonal to those before it, by inverse iteration."""
    scale, found = int(np.trace(matrix)), np.empty((0, len(matrix)))
    start = np.random.default_rng(2)
    for root in roots:
        # Exact differences first, then doubles; the last term only keeps the system solvable.
        near = np.array([[(v << ROOT_BITS) - (root if i == j else 0) for j, v in enumerate(row)] for i, row in enumerate(matrix.tolist())], "object")
        near = (near / (scale << ROOT_BITS)).astype("float64") + 1e-15 * np.eye(len(matrix))
        v = start.normal(size=len(matrix))
        for _ in range(4):
            v = np.linalg.solve(near, v)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= found.T @ (found @ v)
        found = np.vstack([found, v / np.linalg.norm(v)])
    return found


@dataclass
class Whitening:
    """Turns vectors of one size into uncorrelated components of variance 1."""

    n: int
    sums: np.ndarray          # per dimension, of the fitted vectors less the offset
    shares: list[float]       # of the whole variance, per component
    directions: np.ndarray    # dimension x component, over the standard deviation
    identity_error: float = 0.0

    def centred(self, y: np.ndarray) -> np.ndarray:
        """``n * y`` less the sums, exactly."""
        widest = self.n * int(np.abs(y).max(initial=0)) + int(np.abs(self.sums).max())
        return self.n * y.astype("int64" if widest ** 2 * y.shape[1] < _EXACT_LONG else "object") - self.sums.astype(
            "int64" if widest ** 2 * y.shape[1] < _EXACT_LONG else "object")

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype("float64") @ self.directions


def _moments(model: Whitening):
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, y in _matrices(batches):
            w = model.apply(model.centred(y))
            w = np.concatenate([np.ones((len(w), 1)), w], axis=1)
            total = total + w.T @ w
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])
    return moments


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from column ``x`` of ``fit``, vectors of one size; only components with some variance count.

    The driver receives one number per pair of dimensions and one per prime
    and dimension, however many vectors there are.
    """
    n, sums, matrix = scatter(fit)
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, matrix), components) if trace else []
    variances = [root / (n * n << ROOT_BITS) for root in roots]
    directions = null_vectors(matrix, roots).T / np.sqrt(variances)
    model = Whitening(n, sums, [root / (trace << ROOT_BITS) for root in roots], directions)
    found = np.zeros([len(roots) + 1] * 2)
    for i, j, total in (fit.select("x").mapInArrow(_moments(model), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect()):
        found[i, j] = total / n
    covariance = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
    model.identity_error = float(np.abs(covariance - np.eye(len(roots))).max(initial=0))
    return model


def _whitened(model: Whitening):
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, y in _matrices(batches):
            centred = model.centred(y)
            squares = (centred * centred).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array([Decimal(int(v)) for v in squares], pa.decimal128(38, 0)),
                 pa.array(model.apply(centred).tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])
    return whitened


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all ``vectors`` (``vec_id``, ``embedding``), one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (distinct fitted vectors), ``deviation`` (squared distance from the mean,
    times ``n`` squared, exact), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of
    the fitted vectors is from the identity). Each distinct vector is learned
    from once. Missing vectors and those with a missing or non-finite entry
    are left out, repeated rows stay. Vectors of different sizes are whitened
    apart. Without any variance there are no components, hence no rows.
    """
    rows = whole_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    whole = None
    for size in sorted(r[0] for r in fit.select(F.size("x")).distinct().collect()):
        alike = F.size("x") == size
        model = fit_whitening(fit.where(alike), components)
        found = rows.where(alike).mapInArrow(_whitened(model), "vec_id long, deviation decimal(38,0), whitened array<double>").select(
            "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        shares = F.array(*map(F.lit, model.shares)) if model.shares else F.array(F.lit(0.0))
        found = found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                             F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
        whole = found if whole is None else whole.unionByName(found)
    if whole is None:
        whole = vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                                         "explained double, identity_error double")
    return whole


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 main components; ``deviation`` is NULL where a long can't hold it."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
