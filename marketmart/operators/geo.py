"""Geographic operators: trimmed zip centroids and k-means delivery regions.

Both are iterative. Each round is a grouped aggregate over the data plus a
tiny result; lineage is cut every round with a reliable ``checkpoint()``
into the session's checkpoint folder, so a lost executor recomputes one
round, not the whole loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

ZIP, LAT, LNG = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"


def trimmed_centroids(geolocation: DataFrame, max_gap: float = 1.0,
                      max_rounds: int = 10_000) -> DataFrame:
    """Per zip prefix, repeatedly drop samples more than ``max_gap`` degrees from the
    running mean (in latitude or longitude) until a round drops nothing.

    Exact repeats are first collapsed into one weighted point, and only zips
    that dropped something stay in the loop, so later rounds touch few rows.
    """
    pts = (geolocation.where(F.col(ZIP).isNotNull() & F.col(LAT).isNotNull()
                             & F.col(LNG).isNotNull())
           .groupBy(ZIP, LAT, LNG).agg(F.count(F.lit(1)).alias("w"))
           .withColumn("kept", F.lit(True)))
    active = pts.checkpoint()
    settled: list[DataFrame] = []
    for rnd in range(1, max_rounds + 1):
        kept = active.where("kept")
        means = kept.groupBy(ZIP).agg(
            (F.sum(F.col(LAT) * F.col("w")) / F.sum("w")).alias("_mlat"),
            (F.sum(F.col(LNG) * F.col("w")) / F.sum("w")).alias("_mlng"))
        far = ((F.abs(F.col(LAT) - F.col("_mlat")) > max_gap)
               | (F.abs(F.col(LNG) - F.col("_mlng")) > max_gap))
        step = (active.join(means, ZIP, "left")
                .withColumn("_drop", F.col("kept") & F.coalesce(far, F.lit(False)))
                .withColumn("kept", F.col("kept") & ~F.col("_drop"))
                .checkpoint())
        moving = step.where("_drop").select(ZIP).distinct()
        done = step.join(moving, ZIP, "left_anti").withColumn("rounds", F.lit(rnd))
        settled.append(done.checkpoint())
        active = step.join(moving, ZIP, "left_semi").drop("_mlat", "_mlng", "_drop").checkpoint()
        if active.isEmpty():
            break
    else:
        raise RuntimeError(f"trimming did not settle within {max_rounds} rounds")
    allp = settled[0]
    for part in settled[1:]:
        allp = allp.unionByName(part)
    return allp.groupBy(ZIP).agg(
        F.max("_mlat").alias(LAT), F.max("_mlng").alias(LNG),
        F.sum(F.when(F.col("kept"), F.col("w")).otherwise(0)).cast("long").alias("kept"),
        F.sum(F.when(~F.col("kept"), F.col("w")).otherwise(0)).cast("long").alias("dropped"),
        F.max("rounds").cast("long").alias("rounds"))


def nearest_centre(x: Column, y: Column, centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared distance, ties to the lower index,
    as one built-in expression (used for a single final assignment)."""
    cands = [F.struct(((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)))
                      .alias("d"), F.lit(i).alias("c"))
             for i, (cx, cy) in enumerate(centres)]
    return F.array_min(F.array(*cands))["c"]


def _assigner(centres: list[tuple[float, float]],
              previous: list[tuple[float, float]] | None):
    """A ``mapInPandas`` function adding the nearest centre (and the previous round's).

    Distances to the k centres are computed per Arrow batch with numpy, so
    the per-round centres need no new generated code.
    """
    cx, cy = (np.array([c[i] for c in centres], dtype="float64") for i in (0, 1))
    px = py = None
    if previous:
        px, py = (np.array([c[i] for c in previous], dtype="float64") for i in (0, 1))

    def nearest(x, y, ax, ay):
        d = (x[:, None] - ax[None, :]) ** 2 + (y[:, None] - ay[None, :]) ** 2
        return d.argmin(axis=1)  # the first minimum: ties go to the lower index

    def assign(batches):
        for pdf in batches:
            x, y = pdf["x"].to_numpy("float64"), pdf["y"].to_numpy("float64")
            new = nearest(x, y, cx, cy)
            old = nearest(x, y, px, py) if px is not None else np.full(len(pdf), -1)
            yield pd.DataFrame({"x": x, "y": y, "c": new.astype("int64"),
                                "old": old.astype("int64")})

    return assign


ASSIGNED = StructType([StructField("x", DoubleType()), StructField("y", DoubleType()),
                       StructField("c", LongType()), StructField("old", LongType())])


def kmeans(points: DataFrame, init: list[tuple[float, float]], max_rounds: int = 100
           ) -> tuple[DataFrame, list[tuple[float, float]], int]:
    """Lloyd's k-means on columns ``x`` and ``y`` from the given initial centres.

    Each round assigns points to the nearest centre and moves each centre to
    the mean of its points (a centre with none stays). Stops when no point
    changes centre, or after ``max_rounds``. Returns the points with their
    ``cluster``, the final centres and the rounds run. Points stay
    partitioned in Spark; only the k centre means reach the driver each round.
    """
    centres = list(init)
    previous: list[tuple[float, float]] | None = None
    rounds = 0
    xy = points.select("x", "y")
    for rounds in range(1, max_rounds + 1):
        assigned = xy.mapInPandas(_assigner(centres, previous), ASSIGNED)
        stats = (assigned.groupBy("c")
                 .agg(F.avg("x").alias("mx"), F.avg("y").alias("my"),
                      F.count_if(F.col("c") != F.col("old")).alias("moved"))
                 .collect())
        moved = sum(r["moved"] for r in stats)
        means = {r["c"]: (r["mx"], r["my"]) for r in stats}
        previous, centres = centres, [means.get(i, c) for i, c in enumerate(centres)]
        if moved == 0:
            break
    final = nearest_centre(F.col("x"), F.col("y"), previous)
    return points.withColumn("cluster", final), centres, rounds
