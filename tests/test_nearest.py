"""Nearest sellers against distances of all pairs."""

import math
import random

import pytest

from marketmart.operators import geo
from marketmart.operators.nearest import nearest_sellers
from marketmart.plans import regions
from marketmart.sources.tables import read_table

SPOT = "lat double, lng double"


def distance(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def all_pairs(places, sellers, count=5):
    best = {}
    for zip_code, spot in places.items():
        nearest = {}
        for seller, at in sellers:
            nearest[seller] = min(nearest.get(seller, math.inf), distance(spot, at))
        best[zip_code] = sorted((round(d, 6), s) for s, d in nearest.items())[:count]
    return best


def by_place(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.customer_zip, r["rank"])):
        out.setdefault(r.customer_zip, []).append((round(r.distance_km, 6), r.seller_id))
        assert r["rank"] == len(out[r.customer_zip])
    return out


@pytest.mark.parametrize("n_sellers", [3, 80])
def test_equals_all_pairs_everywhere_on_the_globe(spark, n_sellers):
    pick = random.Random(n_sellers)
    # Towns with many sellers, lone places, both sides of the date line, and a pole.
    centres = [(-23.5, -46.6), (-3.0, -60.0), (0.0, 179.99), (0.0, -179.99), (89.9, 10.0)]

    def spot():
        lat, lng = pick.choice(centres)
        return min(lat + pick.gauss(0, 0.2), 90.0), lng + pick.gauss(0, 0.2)

    places = {f"{n:05}": spot() for n in range(40)}
    sellers = [(f"s{n:02}", spot()) for n in range(n_sellers)] + [("s00", spot())]
    sellers += [(f"t{n}", places["00000"]) for n in range(7)] if n_sellers > 5 else []
    found = nearest_sellers(spark.createDataFrame([(z, *at) for z, at in places.items()], f"customer_zip string, {SPOT}"),
                            spark.createDataFrame([(s, *at) for s, at in sellers * 2], f"seller_id string, {SPOT}"))
    assert by_place(found) == all_pairs(places, sellers)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_all_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"

    def padded(zip_code):
        return zip_code.rjust(5, "0") if zip_code else zip_code

    samples = read_table(spark, base, "raw_geolocation").selectExpr(
        f"if(length({geo.ZIP}) between 1 and 4, lpad({geo.ZIP}, 5, '0'), {geo.ZIP}) {geo.ZIP}", geo.LAT, geo.LNG)
    spots = {r[0]: (r[1], r[2]) for r in geo.trimmed_centroids(samples).dropna().collect()}
    zips = {padded(r[0]) for r in read_table(spark, base, "raw_customers").select("customer_zip_code_prefix").collect()}
    sellers = {(r[0], padded(r[1])) for r in read_table(spark, base, "raw_sellers").select("seller_id", "seller_zip_code_prefix").collect()}
    expected = all_pairs({z: spots[z] for z in zips if z in spots}, [(s, spots[z]) for s, z in sellers if s and z in spots])
    assert expected and by_place(regions.nearest_sellers(spark, base)) == expected
