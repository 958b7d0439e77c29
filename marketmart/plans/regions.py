"""Geographic jobs: robust zip centroids, k-means delivery regions and the nearest sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions.cleaning import clean_zip
from marketmart.operators import geo, marts, nearest
from marketmart.operators.staging import stg_geolocation
from marketmart.session import checkpoint_root
from marketmart.sources.tables import read_table


def zip_centroid_trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip centroids after repeatedly dropping samples far from the running mean."""
    checkpoint_root(spark)
    return geo.trimmed_centroids(read_table(spark, base_dir, "raw_geolocation"))


def region_clusters(geolocation: DataFrame, k: int = 20, max_rounds: int = 100) -> DataFrame:
    """Zip centroids grouped into ``k`` regions by k-means on (longitude, latitude).

    The initial centres are the centroids of the ``k`` zip prefixes with the
    most raw samples (ties by prefix); only those ``k`` rows reach the driver.
    """
    cent = marts.dim_geolocation(stg_geolocation(geolocation))
    points = (cent.where(F.col(geo.LAT).isNotNull() & F.col(geo.LNG).isNotNull())
              .select(geo.ZIP, F.col(geo.LNG).alias("x"), F.col(geo.LAT).alias("y"))
              .checkpoint())
    samples = geolocation.groupBy(F.col(geo.ZIP).alias("_zip")).agg(F.count(F.lit(1)).alias("_n"))
    # The NULL prefix is one group and one point, so it is matched NULL-safely.
    seeds = (points.join(samples, points[geo.ZIP].eqNullSafe(samples["_zip"]))
             .orderBy(F.col("_n").desc(), F.col(geo.ZIP).asc_nulls_last()).limit(k).collect())
    init = [(r["x"], r["y"]) for r in seeds]
    assigned, centres, _ = geo.kmeans(points, init, max_rounds)
    lng_of = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    lat_of = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    return assigned.select(geo.ZIP, F.col("cluster").cast("long").alias("cluster"),
                           lat_of.alias("center_lat"), lng_of.alias("center_lng"))


def geo_region_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 delivery regions of every zip prefix centroid."""
    checkpoint_root(spark)
    return region_clusters(read_table(spark, base_dir, "raw_geolocation"))


def nearest_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest sellers of every zip where customers live, for offers with short and cheap shipping."""
    checkpoint_root(spark)

    samples = read_table(spark, base_dir, "raw_geolocation").withColumn(geo.ZIP, clean_zip(F.col(geo.ZIP)))
    centres = geo.trimmed_centroids(samples).select(geo.ZIP, geo.LAT, geo.LNG).dropna().checkpoint()

    def places(table: str, column: str, *keep: str) -> DataFrame:
        rows = read_table(spark, base_dir, table).select(*keep, clean_zip(F.col(column)).alias(geo.ZIP)).dropna().distinct()
        return rows.join(centres, geo.ZIP).withColumnsRenamed({geo.LAT: "lat", geo.LNG: "lng"})

    return nearest.nearest_sellers(
        places("raw_customers", "customer_zip_code_prefix").withColumnRenamed(geo.ZIP, "customer_zip"),
        places("raw_sellers", "seller_zip_code_prefix", "seller_id"))
