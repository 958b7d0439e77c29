"""Price periods and delivery curves: hand-worked rows, and reference SQL on the given tables."""

import datetime as dt

import pytest

from marketmart.operators import timelines
from marketmart.plans import timelines as jobs
from tests.helpers import assert_matches_sql, assert_rows_equal


def day(n):
    return dt.datetime(2023, 12, n, 10)


def test_price_periods(spark):
    # Made-up sales of one offer: two prices at one time, a price that returns, and a repeated line.
    sales = [("p", "s", day(1), 5.0, "a"), ("p", "s", day(2), 5.0, "b"), ("p", "s", day(2), 9.0, "c"), ("p", "s", day(3), 7.0, "d"),
             ("p", "s", day(3), 7.0, "d"), ("p", "s", day(4), 5.0, "a"), ("p", "t", day(4), 1.0, "a"), ("p", None, day(4), 1.0, "a"),
             ("p", "s", None, 1.0, "a"), ("p", "s", day(5), None, "a")]
    found = timelines.price_history(spark.createDataFrame(
        sales, "product_id string, seller_id string, order_purchase_timestamp timestamp_ntz, price double, order_id string"))
    assert_rows_equal([tuple(r) for r in found.collect()], [
        ("p", "s", day(1), day(3), 5.0, None, 3), ("p", "s", day(3), day(4), 7.0, 5.0, 1), ("p", "s", day(4), None, 5.0, 7.0, 1),
        ("p", "t", day(4), None, 1.0, None, 1)])


def test_delivery_curve_counts_orders_under_way(spark):
    # Waits of 1, 2 and 2 days, one order open since 3 days, one canceled, one delivered before it was bought.
    orders = [("a", "x", "delivered", day(1), day(2)), ("b", "x", " Delivered", day(1), day(3)), ("c", "y", "shipped", day(1), day(3)),
              ("d", "x", None, day(7), None), ("e", "x", "canceled", day(1), None), ("f", "x", "delivered", day(5), day(4)),
              ("g", "z", "delivered", day(1), day(5)), (None, "x", "delivered", day(1), day(2))]
    found = timelines.delivery_time_curves(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                      "order_delivered_customer_date timestamp_ntz"),
        spark.createDataFrame([("x", "ba "), ("x", "BA"), ("y", "BA")], "customer_id string, customer_state string"), dt.date(2023, 12, 10))
    assert_rows_equal([tuple(r) for r in found.collect()], [("BA", 1, 4, 1, 0.75), ("BA", 2, 3, 2, 0.25), (None, 4, 1, 1, 0.0)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.price_history, jobs.PRICE_HISTORY_SQL), (jobs.delivery_time_curves, jobs.DELIVERY_TIME_CURVES_SQL)])
def test_equals_reference_sql(spark, data_root, folder, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
