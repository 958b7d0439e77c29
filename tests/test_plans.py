"""Physical plans: pruned scans, pushed filters, no Python in the hot path, top-k without
a global sort, and aggregation before joins."""

import contextlib
import io
import re

import pytest

from marketmart.plans import analytics, models, quality, reports


def plan(df, mode: str = "simple") -> str:
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    reports.revenue_by_month, reports.category_sales, reports.top_sellers, models.fct_orders,
    quality.source_checks, quality.orphan_references, analytics.rfm_table,
    analytics.customer_cohort_retention, analytics.seller_customer_distance,
])
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


def test_top_sellers_is_a_top_k_not_a_global_sort(spark, sf001):
    text = plan(reports.top_sellers(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert not re.search(r"\bSort \[", text.split("TakeOrderedAndProject")[0])


def test_monthly_top_sellers_limits_each_group_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(analytics.monthly_top_sellers(spark, sf001))


def test_revenue_report_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan(reports.revenue_by_month(spark, sf001))
    orders_scan = [ln for ln in text.splitlines() if "raw_orders" in ln and "FileScan" in ln][0]
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", orders_scan).group(1).split(",")
    assert len(cols) == 4  # of the eight order columns, only those the report needs
    pay_scan = [ln for ln in text.splitlines() if "raw_order_payments" in ln][0]
    assert "PushedFilters: [IsNotNull(order_id)]" in pay_scan


def test_payments_are_aggregated_before_the_join(spark, sf001):
    text = plan(reports.revenue_by_month(spark, sf001))
    # below the first join, each right side is a grouped aggregate per order
    below_join = text[text.index("Join"):]
    assert below_join.count("HashAggregate") >= 2
