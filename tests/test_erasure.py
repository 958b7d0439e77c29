"""Erasing persons: nothing of them remains, sales figures stay, and a second run changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from marketmart.plans import erasure, reports
from marketmart.sources.tables import read_table
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def erased(request, spark, data_root, tmp_path_factory):
    folder = f"{data_root}/{request.param}"
    tables = {t: read_table(spark, folder, t) for t in erasure.TABLES}
    persons = tables["raw_customers"].where(F.col("customer_unique_id").rlike("^[0-3]")).select("customer_unique_id")
    target = str(tmp_path_factory.mktemp("erased") / "tables")
    return folder, target, persons, erasure.erase_customers(tables, persons, target).collect()


def test_report_counts_what_a_plain_loop_finds(spark, erased):
    folder, target, persons, report = erased
    wanted = {r[0] for r in persons.collect()}
    rows = {t: read_table(spark, folder, t).collect() for t in erasure.TABLES}
    accounts = {r.customer_id for r in rows["raw_customers"] if r.customer_unique_id in wanted} - {None}
    orders = {r.order_id for t in ("raw_orders", "order_extracts") for r in rows[t] if r.customer_id in accounts} - {None}
    removed = sum(r.customer_unique_id in wanted or r.customer_id in accounts for r in rows["raw_customers"])
    blanked = {t: sum(r.customer_id in accounts for r in rows[t]) for t in ("raw_orders", "order_extracts")}
    blanked["raw_order_reviews"] = sum(r.order_id in orders and (r.review_comment_title or r.review_comment_message) is not None
                                       for r in rows["raw_order_reviews"])
    assert removed and all(blanked.values())
    assert_rows_equal([tuple(r) for r in report], [(t, len(rows[t]), removed if t == "raw_customers" else 0, blanked.get(t, 0)) for t in rows])
    for t in erasure.TABLES[1:]:
        assert read_table(spark, target, t).count() == len(rows[t])


def test_erasing_again_changes_nothing(spark, erased, tmp_path):
    _, target, persons, _ = erased
    tables = {t: read_table(spark, target, t) for t in erasure.TABLES}
    again = erasure.erase_customers(tables, persons, str(tmp_path / "again")).collect()
    assert all(r.rows_removed == r.rows_blanked == 0 for r in again)


@pytest.mark.parametrize("report", [reports.revenue_by_month, reports.category_sales])
def test_sales_reports_stay_equal(spark, erased, report):
    folder, target, _, _ = erased
    for table in ("raw_order_payments", "raw_order_items", "raw_products"):
        if not os.path.exists(f"{target}/{table}.parquet"):
            os.symlink(f"{folder}/{table}.parquet", f"{target}/{table}.parquet")
    assert_rows_equal([tuple(r) for r in report(spark, target).collect()], [tuple(r) for r in report(spark, folder).collect()])


def test_what_remains_is_reported(spark, erased):
    folder, _, persons, _ = erased
    tables = {t: read_table(spark, folder, t) for t in erasure.TABLES}
    with pytest.raises(RuntimeError, match="still holds"):
        erasure.verify_erasure(tables, persons, tables["raw_customers"].select("customer_id"))
