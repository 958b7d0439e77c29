"""Whitening against a direct decomposition, and its exact parts against fractions."""

from fractions import Fraction

import numpy as np

from marketmart.llm import whitening


def plain_polynomial(matrix):
    """Coefficients, constant first, by the Faddeev-LeVerrier recursion in fractions."""
    size, found = len(matrix), [Fraction(1)]
    a = np.array([[Fraction(int(v)) for v in row] for row in matrix])
    m = np.zeros_like(a)
    for k in range(1, size + 1):
        m = a @ m + found[-1] * np.array([[Fraction(int(i == j)) for j in range(size)] for i in range(size)])
        found.append(-(a @ m).trace() / k)
    return [int(c) for c in reversed(found)]


def test_polynomial_is_exact(spark):
    pick = np.random.default_rng(3)
    for size, rank in ((1, 1), (2, 2), (6, 6), (7, 3)):
        b = pick.integers(-10 ** 6, 10 ** 6, (rank, size)).astype("object")
        assert whitening.characteristic_polynomial(spark, b.T @ b) == plain_polynomial(b.T @ b)
    diagonal = np.diag([5, 0, 5, 9]).astype("object")     # nothing to bring below the diagonal
    assert whitening.characteristic_polynomial(spark, diagonal) == plain_polynomial(diagonal)


def test_roots_with_repeats_and_zeros():
    # (x - 7)^2 (x - 2) x = x^4 - 16 x^3 + 77 x^2 - 98 x
    assert whitening.largest_roots([0, -98, 77, -16, 1], 9) == [r << whitening.ROOT_BITS for r in (7, 7, 2)]
    roots = whitening.largest_roots([2, -4, 1], 2)        # two plus and minus the square root of two
    assert len(roots) == 2 and all(abs((Fraction(r, 1 << whitening.ROOT_BITS) - 2) ** 2 - 2) < Fraction(1, 1 << 77) for r in roots)


def direct(vectors, components=16):
    x = np.floor(64 * vectors)
    fit = np.unique(x, axis=0)
    values, found = np.linalg.eigh(np.cov(fit.T, bias=True))
    kept = np.argsort(-values)[:components]
    return (x - fit.mean(axis=0)) @ found[:, kept] / np.sqrt(values[kept]), values[kept] / values.sum(), fit


def test_equals_a_direct_decomposition(spark):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(300, 20)) * np.linspace(1, 3, 20)
    vectors[200:] = vectors[7]                            # a third are copies of one vector
    bad = [(900, None), (901, [1.0, None] * 10), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad, "vec_id long, embedding array<double>")
    rows = whitening.whiten(table.selectExpr("*", "1 as n", "2 as x", "3 as component")).collect()
    expected, shares, fit = direct(vectors)
    found = np.zeros_like(expected)
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert abs(r["explained"] - shares[r["component"] - 1]) < 1e-12 and r["n"] == 200 and r["identity_error"] < 1e-9
    assert len(rows) == 300 * 16
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    deviation = {r["vec_id"]: int(r["deviation"]) for r in rows}
    whole = (200 * np.floor(64 * vectors) - fit.sum(axis=0)).astype("int64")
    assert deviation == {i: int((row * row).sum()) for i, row in enumerate(whole)}


def test_large_numbers_sizes_apart_and_no_variance(spark):
    rows = [(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [0.0, 5e11]), (4, [1.0]), (5, [3.0]), (6, [1.0, 2.0, 3.0]), (6, [1.0, 2.0, 3.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (5, 1)]
    expected = direct(np.array([r[1] for r in rows[:3]]))[0]
    for r in found:
        if r["vec_id"] < 4:
            assert abs(abs(r["whitened"]) - abs(expected[r["vec_id"] - 1, r["component"] - 1])) < 1e-8
        else:
            assert abs(abs(r["whitened"]) - 1) < 1e-12 and r["deviation"] == 128 ** 2


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).collect() == []
