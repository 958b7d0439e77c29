"""Analytical reports against their reference statements."""

import pytest

from marketmart.plans import analytics as a
from tests.helpers import assert_matches_sql

CASES = [
    ("payment_item_reconciliation", a.payment_item_reconciliation,
     a.PAYMENT_ITEM_RECONCILIATION_SQL),
    ("delivery_performance_by_state", a.delivery_performance_by_state,
     a.DELIVERY_PERFORMANCE_BY_STATE_SQL),
    ("seller_late_shipping", a.seller_late_shipping, a.SELLER_LATE_SHIPPING_SQL),
    ("customer_cohort_retention", a.customer_cohort_retention, a.CUSTOMER_COHORT_RETENTION_SQL),
    ("rfm_table", a.rfm_table, a.RFM_TABLE_SQL),
    ("monthly_top_sellers", a.monthly_top_sellers, a.MONTHLY_TOP_SELLERS_SQL),
    ("freight_share_by_state", a.freight_share_by_state, a.FREIGHT_SHARE_BY_STATE_SQL),
    ("payment_mix_by_month", a.payment_mix_by_month, a.PAYMENT_MIX_BY_MONTH_SQL),
    ("review_response_times", a.review_response_times, a.REVIEW_RESPONSE_TIMES_SQL),
    ("category_monthly_trend", a.category_monthly_trend, a.CATEGORY_MONTHLY_TREND_SQL),
    ("seller_customer_distance", a.seller_customer_distance, a.SELLER_CUSTOMER_DISTANCE_SQL),
    ("repeat_buyers", a.repeat_buyers, a.REPEAT_BUYERS_SQL),
    ("order_funnel_by_month", a.order_funnel_by_month, a.ORDER_FUNNEL_BY_MONTH_SQL),
    ("seller_scorecard", a.seller_scorecard, a.SELLER_SCORECARD_SQL),
    ("category_review_scores", a.category_review_scores, a.CATEGORY_REVIEW_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)
