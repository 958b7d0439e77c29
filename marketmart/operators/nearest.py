"""The nearest sellers of every place, by a search in growing grid cells."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.analytics import haversine_km

EARTH_KM = 6371.0
FIRST_CELL_KM = 20.0
AXES = ("x", "y", "z")


def _cells(lat: Column, lng: Column, edge: float) -> list[Column]:
    """The cube of ``edge`` km that holds a point of the globe; cubes have no seam at 180 degrees or the poles."""
    lat, lng = F.radians(lat), F.radians(lng)
    point = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(c * (EARTH_KM / edge)).alias(axis) for c, axis in zip(point, AXES)]


def nearest_sellers(places: DataFrame, sellers: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest sellers per place, with their great-circle distance.

    ``places`` has one row per ``customer_zip``; ``sellers`` one per
    ``seller_id`` and place of business; both have ``lat`` and ``lng``. A seller
    counts at the nearest of their places. Equal distances go by ``seller_id``.

    Each round compares a place only with sellers in its own grid cell and those
    around it. A place is done once its last seller is nearer than a cell is
    wide, since nobody outside can be nearer. The others go on with cells four
    times as wide, so towns never meet all sellers of the country.
    """
    # Of sellers at one spot only the first ones by id can be among the nearest.
    at_spot = Window.partitionBy("s_lat", "s_lng").orderBy("seller_id")
    sellers = (sellers.select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")).distinct()
               .withColumn("n", F.row_number().over(at_spot)).where(F.col("n") <= count).drop("n").checkpoint())
    waiting, found, edge = places.select("customer_zip", "lat", "lng").checkpoint(), [], FIRST_CELL_KM
    by_distance = Window.partitionBy("customer_zip").orderBy("distance_km", "seller_id")
    while True:
        around = waiting.select("*", *_cells(F.col("lat"), F.col("lng"), edge))
        for axis in AXES:
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        near = (around.join(sellers.select("*", *_cells(F.col("s_lat"), F.col("s_lng"), edge)), list(AXES))
                .groupBy("customer_zip", "seller_id")
                .agg(F.min(haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))).alias("distance_km"))
                .withColumn("rank", F.row_number().over(by_distance).cast("long")).where(F.col("rank") <= count))
        if edge >= 2 * EARTH_KM:
            found.append(near)
            break
        # A straight line of one edge through the globe, as a way over its surface; a hair less against rounding.
        reach = 2 * EARTH_KM * math.asin(edge / (2 * EARTH_KM)) * (1 - 1e-9)
        done = near.where((F.col("rank") == count) & (F.col("distance_km") < reach)).select("customer_zip")
        near = near.join(done, "customer_zip", "left_semi").checkpoint()
        found.append(near)
        waiting = waiting.join(near.where("rank = 1"), "customer_zip", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        edge *= 4
    return reduce(DataFrame.unionByName, found).select("customer_zip", "rank", "seller_id", "distance_km")
