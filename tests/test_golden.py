"""Known results on the small golden marketplace, and gating with planted faults."""

import datetime as dt
import decimal

import pytest

from marketmart.plans import models, pipeline, quality, reports
from tests.golden import GOLDEN, write_tables
from tests.helpers import assert_rows_equal

D = decimal.Decimal


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_dim_geolocation(spark, golden):
    got = models.dim_geolocation(spark, golden).collect()
    assert_rows_equal([tuple(r) for r in got], [("01001", -23.0, -46.0), ("20010", None, -43.25)])


def test_fct_orders_measures(spark, golden):
    cols = ["order_id", "total_payment_value", "payment_count", "distinct_payment_types",
            "max_installments", "avg_review_score", "review_count", "delivery_days",
            "delivery_delay_days"]
    got = [tuple(r) for r in models.fct_orders(spark, golden).select(cols).collect()]
    assert_rows_equal(got, [
        ("o1", D("30.50"), 3, 1, 4, 4.5, 2, 1, -3),
        ("o2", D("0.00"), 0, None, None, 3.0, 1, 10, 2),
        ("o3", D("7.00"), 1, 1, 1, None, 0, None, None),
        ("o4", D("40.00"), 2, 1, 2, None, 0, None, None),
    ])


def test_revenue_by_month(spark, golden):
    got = [tuple(r) for r in reports.revenue_by_month(spark, golden).collect()]
    assert_rows_equal(got, [
        (dt.datetime(2018, 1, 1), "delivered", 2, D("30.50"), 15.25, 5.5, 3.75),
        (dt.datetime(2018, 2, 1), "delivered", 1, D("40.00"), 40.0, None, None),
    ], ordered=True)


def test_category_sales(spark, golden):
    got = [tuple(r) for r in reports.category_sales(spark, golden).collect()]
    assert_rows_equal(got, [
        ("toys", 2, 2, D("50.00"), 50 / 3, 200.0, 1000.0),
        (None, 1, 2, D("13.00"), 6.5, 50.0, 8000000000.0),
    ], ordered=True)


def test_top_sellers(spark, golden):
    got = [tuple(r) for r in reports.top_sellers(spark, golden).collect()]
    assert_rows_equal(got, [
        ("s1", "sao paulo", "SP", 2, 2, D("50.00"), D("10.00"), 50 / 3, D("60.00"), 30.0),
        ("s2", "rio", "RJ", 1, 1, D("35.00"), D("5.00"), 35.0, D("40.00"), 40.0),
    ], ordered=True)


def test_clean_data_passes_all_checks_and_builds_everything(spark, golden):
    checks = quality.source_checks(spark, golden).collect()
    assert len(checks) == 29 and all(r.passed for r in checks)
    out = {r.name: r for r in pipeline.model_build(spark, golden).collect()}
    assert len(out) == 15 and all(r.status == "built" for r in out.values())
    assert out["fct_orders"].row_count == 4 and out["orders_snapshot"].row_count == 4


# Faults planted into the made-up golden tables.
FAULTS = [
    ("raw_orders", lambda rows: rows + [rows[0], rows[0]],
     {"stg_orders", "fct_order_items", "fct_orders", "orders_snapshot"},
     ("raw_orders", "order_id", "unique", 1)),
    ("raw_sellers", lambda rows: rows + [(None, "1", "x", "y"), (None, "2", "x", "y")],
     {"stg_sellers", "dim_sellers"}, ("raw_sellers", "seller_id", "not_null", 2)),
    ("raw_order_payments", lambda rows: [rows[0][:4] + (None,)] + rows[1:],
     {"stg_order_payments", "fct_orders"}, ("raw_order_payments", "payment_value", "not_null", 1)),
    ("raw_order_items", lambda rows: rows + [rows[0]], set(), None),
]


@pytest.mark.parametrize("table,change,held,failure", FAULTS, ids=[f[0] for f in FAULTS])
def test_planted_fault_holds_back_only_its_outputs(spark, tmp_path, table, change, held,
                                                   failure):
    tables = dict(GOLDEN)
    tables[table] = change(list(GOLDEN[table]))
    base = write_tables(spark, str(tmp_path), tables)
    checks = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in quality.source_checks(spark, base).collect()}
    failing = {k: v for k, v in checks.items() if v}
    assert failing == ({failure[:3]: failure[3]} if failure else {})
    gate = {r.model: r.status for r in quality.gated_build(spark, base).collect()}
    assert {m for m, s in gate.items() if s == "skip"} == held
