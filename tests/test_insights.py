"""Basket, word, address, forecast, audit and document jobs."""

import pytest
from pyspark.sql import functions as F

from marketmart.operators import staging
from marketmart.plans import insights, learning
from marketmart.sources.tables import RAW_SCHEMAS, read_raw
from tests.helpers import assert_matches_sql

CASES = [
    (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (insights.review_complaint_words, insights.REVIEW_COMPLAINT_WORDS_SQL),
    (insights.address_repair, insights.ADDRESS_REPAIR_SQL),
    (insights.feed_reconciliation, insights.FEED_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)


def test_documents_hold_every_row_of_their_order_once(spark, sf001):
    raw = read_raw(spark, sf001)
    docs = insights.order_documents(spark, sf001).cache()
    orders = raw["raw_orders"].select("order_id").dropna().distinct()
    assert docs.count() == orders.count()
    for name, table in (("lines", "raw_order_items"), ("payments", "raw_order_payments"),
                        ("reviews", "raw_order_reviews")):
        expected = raw[table].join(orders, "order_id", "left_semi").count()
        assert docs.agg(F.sum(F.size(name))).first()[0] == expected
    texts = docs.select(F.explode("reviews").alias("r")).select("r.review_id", "r.review_comment_message")
    source = staging.stg_order_reviews(raw["raw_order_reviews"]).join(orders, "order_id", "left_semi")
    assert texts.exceptAll(source.select("review_id", "review_comment_message")).isEmpty()


def test_forecast_beats_repeating_the_last_four_weeks_and_ignores_later_sales(spark, sf001):
    rows = insights.sales_forecast(spark, sf001).collect()
    assert len(rows) % 4 == 0 and all(r.forecast_lines >= 0 for r in rows)
    earlier = insights.sales_forecast(spark, sf001, "2023-11-06").collect()
    repeated = {(r.product_category_name, i % 4): r.actual_lines for i, r in enumerate(earlier)}
    error = sum(abs(r.forecast_lines - r.actual_lines) for r in rows)
    naive = sum(abs(repeated.get((r.product_category_name, i % 4), 0) - r.actual_lines)
                for i, r in enumerate(rows))
    assert error < naive


def _auc(scored, name):
    """Chance that a random positive order scores above a random negative one."""
    rows = sorted((r[name], r["hit"]) for r in scored.collect())
    ranks, i = {}, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        ranks[rows[i][0]] = (i + j + 1) / 2
        i = j
    hits = [ranks[s] for s, hit in rows if hit]
    n, m = len(hits), len(rows) - len(hits)
    return (sum(hits) - n * (n + 1) / 2) / (n * m)


def test_late_risk_ranks_late_orders_first(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = learning.late_delivery_scores(spark, base)
    assert scores.where("late_risk IS NULL OR late_risk NOT BETWEEN 0 AND 1").isEmpty()
    known = (read_raw(spark, base)["raw_orders"].dropna(subset=["order_id"]).groupBy("order_id").agg(
        (F.max(F.col("order_delivered_customer_date").cast("date"))
         > F.max(F.col("order_estimated_delivery_date").cast("date"))).alias("hit")).dropna())
    assert _auc(scores.join(known, "order_id"), "late_risk") >= 0.65


def test_low_review_risk_ranks_low_reviews_first(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = learning.low_review_scores(spark, base)
    known = (read_raw(spark, base)["raw_order_reviews"].dropna(subset=["order_id", "review_score"])
             .groupBy("order_id").agg((F.min("review_score") <= 2).alias("hit")))
    assert _auc(scores.join(known, "order_id"), "low_risk") >= 0.55


def test_scores_do_not_depend_on_what_happened_after_the_purchase(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001)
    recent = F.col("order_purchase_timestamp") >= F.lit(learning.SCORED_FROM).cast("timestamp_ntz")
    hidden = raw["raw_orders"].withColumns({
        c: F.when(recent, F.lit(None)).otherwise(F.col(c))
        for c in ("order_status", "order_approved_at", "order_delivered_carrier_date",
                  "order_delivered_customer_date")}).select(RAW_SCHEMAS["raw_orders"].names)
    for name, table in {**raw, "raw_orders": hidden}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before = {r.order_id: r.late_risk for r in learning.late_delivery_scores(spark, sf001).collect()}
    after = {r.order_id: r.late_risk for r in learning.late_delivery_scores(spark, str(tmp_path)).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-6 for k in before)
