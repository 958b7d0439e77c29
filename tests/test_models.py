"""Staging models, marts and reports against their reference statements."""

import pytest

from marketmart.plans import models, reports
from tests.helpers import assert_matches_sql

CASES = [
    ("stg_customers", models.stg_customers, models.STG_CUSTOMERS_SQL),
    ("stg_geolocation", models.stg_geolocation, models.STG_GEOLOCATION_SQL),
    ("stg_order_items", models.stg_order_items, models.STG_ORDER_ITEMS_SQL),
    ("stg_order_payments", models.stg_order_payments, models.STG_ORDER_PAYMENTS_SQL),
    ("stg_order_reviews", models.stg_order_reviews, models.STG_ORDER_REVIEWS_SQL),
    ("stg_orders", models.stg_orders, models.STG_ORDERS_SQL),
    ("stg_products", models.stg_products, models.STG_PRODUCTS_SQL),
    ("stg_sellers", models.stg_sellers, models.STG_SELLERS_SQL),
    ("dim_customers", models.dim_customers, models.DIM_CUSTOMERS_SQL),
    ("dim_sellers", models.dim_sellers, models.DIM_SELLERS_SQL),
    ("dim_products", models.dim_products, models.DIM_PRODUCTS_SQL),
    ("dim_geolocation", models.dim_geolocation, models.DIM_GEOLOCATION_SQL),
    ("fct_order_items", models.fct_order_items, models.FCT_ORDER_ITEMS_SQL),
    ("order_payment_totals", models.order_payment_totals, models.ORDER_PAYMENT_TOTALS_SQL),
    ("order_review_totals", models.order_review_totals, models.ORDER_REVIEW_TOTALS_SQL),
    ("fct_orders", models.fct_orders, models.FCT_ORDERS_SQL),
    ("revenue_by_month", reports.revenue_by_month, reports.REVENUE_BY_MONTH_SQL),
    ("category_sales", reports.category_sales, reports.CATEGORY_SALES_SQL),
    ("top_sellers", reports.top_sellers, reports.TOP_SELLERS_SQL),
]

ORDERED = {"revenue_by_month", "category_sales", "top_sellers"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql, ordered=name in ORDERED)
