"""Product bundles: all sets of small made-up baskets by brute force, and reference SQL on the given tables."""

import random
from itertools import combinations

import pytest

from marketmart.operators.bundles import product_bundles
from marketmart.plans import insights as jobs
from tests.helpers import assert_matches_sql

LINES = "order_id string, product_id string"


def brute_force(baskets, least):
    """Each set that some orders share in full, from the orders' side: intersect every choice of orders."""
    found = {}
    for size in range(least, len(baskets) + 1):
        for chosen in combinations(baskets, size):
            common = frozenset.intersection(*chosen)
            if len(common) >= 3:
                found[common] = max(found.get(common, 0), size)
    return {(tuple(sorted(products)), orders) for products, orders in found.items()}


@pytest.mark.parametrize("seed, least", [(1, 2), (2, 2), (3, 3)])
def test_equals_brute_force(spark, seed, least):
    pick = random.Random(seed)
    baskets = [frozenset(pick.sample("abcdefgh", pick.randint(1, 7))) for _ in range(11)]
    lines = [(str(i), p) for i, basket in enumerate(baskets) for p in basket]
    lines += lines[:9] + [(None, "a"), ("0", None)]
    found = product_bundles(spark.createDataFrame(lines, LINES), least).collect()
    assert len(found) == len({tuple(r.products) for r in found})
    assert {(tuple(r.products), r.orders) for r in found} == brute_force(baskets, least)


def test_two_orders_of_the_same_forty_products_are_one_bundle(spark):
    products = [f"p{n}" for n in range(40)]
    lines = spark.createDataFrame([(o, p) for o in "xy" for p in products] + [("z", "p1"), ("z", "p2")], LINES)
    assert [(r.products, r.orders) for r in product_bundles(lines).collect()] == [(sorted(products), 2)]
    assert product_bundles(lines.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_root, folder):
    assert_matches_sql(jobs.product_bundles(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", jobs.PRODUCT_BUNDLES_SQL)
