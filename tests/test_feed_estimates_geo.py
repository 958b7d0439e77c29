"""Feed analyses (reference SQL), approximate aggregates (error bounds against exact
counts) and geo jobs (against plain re-implementations)."""

import math

import numpy as np
import pytest

from marketmart.plans import estimates, feed, regions
from tests.helpers import assert_matches_sql, duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_order_arrivals(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(feed.late_order_arrivals(spark, base), base, feed.LATE_ORDER_ARRIVALS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_order_change_feed(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(feed.order_change_feed(spark, base), base, feed.ORDER_CHANGE_FEED_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.order_month: r.buyers_estimate
           for r in estimates.approx_distinct_buyers_by_month(spark, base).collect()}
    _, exact = duck_rows(base, """
        SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE),
               count(DISTINCT c.customer_unique_id)
        FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
        WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
        GROUP BY 1""")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        bound = 1 if n < 20 else 0.05 * n
        assert abs(got[month] - n) <= bound, (month, got[month], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_sellers_within_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.seller_id: r.lines_estimate
           for r in estimates.approx_heavy_sellers(spark, base).collect()}
    _, exact = duck_rows(base, "SELECT seller_id, count(*) FROM raw_order_items "
                               "WHERE seller_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in exact)
    for seller, n in exact:
        if n >= 0.01 * total:
            assert seller in got
            assert abs(got[seller] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert seller not in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quartiles_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.product_category_name: r for r in
           estimates.approx_price_quantiles_by_category(spark, base).collect()}
    _, rows = duck_rows(base, """
        SELECT trim(p.product_category_name, ' '), i.price
        FROM raw_order_items i JOIN raw_products p ON i.product_id = p.product_id
        WHERE i.price IS NOT NULL""")
    groups = {}
    for cat, price in rows:
        groups.setdefault(cat, []).append(price)
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[cat].lines == n
        for q, v in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def trimmed_reference(base):
    _, rows = duck_rows(base, """
        SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
        FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
          AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL""")
    groups = {}
    for z, la, ln in rows:
        groups.setdefault(z, []).append((la, ln))
    out = {}
    for z, pts in groups.items():
        a = np.array(pts)
        keep = np.ones(len(a), bool)
        rounds = 0
        while True:
            rounds += 1
            if keep.any():
                m = a[keep].mean(axis=0)
                far = keep & ((np.abs(a[:, 0] - m[0]) > 1.0) | (np.abs(a[:, 1] - m[1]) > 1.0))
            else:
                m, far = (None, None), np.zeros(len(a), bool)
            if not far.any():
                break
            keep &= ~far
        out[z] = (m[0], m[1], int(keep.sum()), int((~keep).sum()), rounds)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_zip_centroid_trimmed(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r[0]: tuple(r[1:]) for r in regions.zip_centroid_trimmed(spark, base).collect()}
    ref = trimmed_reference(base)
    assert set(got) == set(ref)
    for z, (la, ln, kept, dropped, rounds) in ref.items():
        g = got[z]
        assert (g[2], g[3], g[4]) == (kept, dropped, rounds), z
        if la is None:
            assert g[0] is None and g[1] is None
        else:
            assert math.isclose(g[0], la, abs_tol=1e-9) and math.isclose(g[1], ln, abs_tol=1e-9)


def kmeans_reference(base, k=20, max_rounds=100):
    _, rows = duck_rows(base, """
        WITH c AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS y,
                          avg(geolocation_lng) AS x, count(*) AS n
                   FROM raw_geolocation GROUP BY 1)
        SELECT z, x, y, n FROM c WHERE x IS NOT NULL AND y IS NOT NULL""")
    zips = [r[0] for r in rows]
    pts = np.array([(r[1], r[2]) for r in rows])
    order = sorted(range(len(rows)),
                   key=lambda i: (-rows[i][3], rows[i][0] is None, rows[i][0] or ""))[:k]
    centres = pts[order].copy()
    prev = None
    for _ in range(max_rounds):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        for c in range(len(centres)):
            if (assign == c).any():
                centres[c] = pts[assign == c].mean(axis=0)
        if prev is not None and (prev == assign).all():
            break
        prev = assign
    return {z: (int(a), centres[a][1], centres[a][0]) for z, a in zip(zips, assign)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_geo_region_clusters(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r[0]: tuple(r[1:]) for r in regions.geo_region_clusters(spark, base).collect()}
    ref = kmeans_reference(base)
    assert set(got) == set(ref)
    agree = sum(got[z][0] == ref[z][0] for z in ref)
    assert agree == len(ref)
    for z, (c, la, ln) in ref.items():
        assert math.isclose(got[z][1], la, abs_tol=1e-6)
        assert math.isclose(got[z][2], ln, abs_tol=1e-6)
