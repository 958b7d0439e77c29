"""Model-training jobs: features from the raw tables, a held-out evaluation, a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import learning, marts
from marketmart.operators.staging import stg_geolocation
from marketmart.plans.storage import store_table
from marketmart.session import work_dir
from marketmart.sources.tables import read_raw

# Orders from this day on are scored; earlier ones are learned from.
SCORED_FROM = "2023-10-01"


def review_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict whether an order's review will be low (score 1 or 2); returns held-out metrics."""
    r = read_raw(spark, base_dir)
    feats = learning.review_features(r["raw_orders"], r["raw_order_items"],
                                     r["raw_order_payments"], r["raw_order_reviews"])
    feats = store_table(feats, work_dir(spark, "review_features"))
    ev = learning.train_and_evaluate("review_score_low",
                                     feats, learning.logistic_pipeline(learning.REVIEW_NUMERIC))
    ev.model.write().overwrite().save(work_dir(spark, "review_score_model"))
    return ev.metrics


def late_delivery_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict at purchase whether an order will arrive after its estimate; held-out metrics."""
    r = read_raw(spark, base_dir)
    centroids = marts.dim_geolocation(stg_geolocation(r["raw_geolocation"]))
    feats = learning.late_delivery_features(r["raw_orders"], r["raw_order_items"],
                                            r["raw_customers"], r["raw_sellers"],
                                            r["raw_products"], centroids)
    feats = store_table(feats, work_dir(spark, "late_delivery_features"))
    pipe = learning.logistic_pipeline(learning.LATE_NUMERIC, learning.LATE_CATEGORICAL)
    ev = learning.train_and_evaluate("late_delivery", feats, pipe)
    ev.model.write().overwrite().save(work_dir(spark, "late_delivery_model"))
    return ev.metrics


def late_delivery_scores(spark: SparkSession, base_dir: str, start: str = SCORED_FROM) -> DataFrame:
    """Risk of a late arrival for every order bought from ``start`` on, from what is known at purchase."""
    r = read_raw(spark, base_dir)
    cases = learning.late_delivery_cases(r["raw_orders"], r["raw_order_items"], r["raw_customers"],
                                         r["raw_sellers"], r["raw_products"], start)
    return learning.risk_scores(store_table(cases, work_dir(spark, "late_delivery_cases")),
                                learning.logistic_pipeline(learning.LATE_NUMERIC, learning.LATE_CATEGORICAL),
                                "late_risk")


def low_review_scores(spark: SparkSession, base_dir: str, start: str = SCORED_FROM) -> DataFrame:
    """Risk of a low review (score 1 or 2) for every order delivered from ``start`` on."""
    r = read_raw(spark, base_dir)
    cases = learning.low_review_cases(r["raw_orders"], r["raw_order_items"], r["raw_order_payments"],
                                      r["raw_order_reviews"], start)
    return learning.risk_scores(store_table(cases, work_dir(spark, "low_review_cases")),
                                learning.logistic_pipeline(learning.REVIEW_NUMERIC), "low_risk")
