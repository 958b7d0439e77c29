"""Daily upkeep of the marts: equal to a rebuild after every extract, and safe to stop."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketmart.operators import reports
from marketmart.operators.history import HistoryError
from marketmart.operators.marts import fct_orders
from marketmart.operators.staging import stg_order_payments, stg_order_reviews
from marketmart.plans import refresh
from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA, RAW_SCHEMAS
from tests.helpers import assert_matches_sql, assert_rows_equal

NOV, DEC = dt.datetime(2023, 11, 5), dt.datetime(2023, 12, 5)
DAYS = [dt.datetime(2023, 12, d, 6) for d in (10, 11, 12, 13)]


def row(day, order, status, bought, delivered=None):
    return (DAYS[day], order, "c", status, bought, None, None, delivered, None)


# Made-up feed: a is delivered, then canceled; b moves to another month; c has no purchase time; d never changes.
FEED = [
    row(0, "a", "delivered", NOV, DEC), row(0, "b", " Delivered", NOV), row(0, "d", "delivered", DEC), row(0, "d", "delivered", DEC),
    row(1, "a", "canceled", NOV), row(1, "c", "delivered", None), row(1, None, "delivered", DEC),
    row(2, "b", "delivered", DEC), row(2, "d", "delivered", DEC),
    row(3, "a", "delivered", NOV, DEC),
]
PAYMENTS = [("a", 1, "voucher", 1, 10.5), ("a", 2, "voucher", 1, 2.0), ("b", 1, "voucher", 1, 7.25), ("d", 1, "voucher", 1, 1.0)]
LOG = [(0, NOV, 2, 19.75), (0, DEC, 1, 1.0), (1, NOV, 1, 7.25), (1, None, 1, 0.0), (2, NOV, 0, 0.0), (2, DEC, 2, 8.25), (3, NOV, 1, 12.5)]


@pytest.fixture
def tables(spark):
    reviews = [(f"r{i}", o, s, None, None, None, None) for i, (o, s) in enumerate([("a", 5), ("a", 4), ("b", 1)])]
    names = ["review_id", "order_id", "review_score"]
    reviews = spark.createDataFrame([r[:3] for r in reviews], "review_id string, order_id string, review_score long").select(
        *(F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["raw_order_reviews"]))
    payments = spark.createDataFrame(PAYMENTS, "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value double")
    return payments, reviews


def feed_of(spark, days, extra=()):
    return spark.createDataFrame([r for r in [*FEED, *extra] if r[0] in [DAYS[d] for d in days]], ORDER_EXTRACTS_SCHEMA)


def test_months_are_restated_and_equal_a_rebuild_after_every_extract(spark, tmp_path, tables):
    for last in range(4):
        store = refresh.RefreshedMarts(spark, str(tmp_path), compact_after=2)     # a new process each day
        log = refresh.refresh_marts(store, feed_of(spark, range(last + 1)), *tables)
        expected = [(DAYS[d], m and m.replace(day=1), n, v) for d, m, n, v in LOG if d <= last]
        assert_rows_equal([tuple(r) for r in log.collect()], expected)
        current = store.orders().drop("run_ts", *[c for c in store.orders().columns if c not in ORDER_EXTRACTS_SCHEMA.names])
        rebuilt = reports.revenue_by_month(fct_orders(current, stg_order_payments(tables[0]), stg_order_reviews(tables[1])))
        assert_rows_equal([tuple(r) for r in store.revenue_by_month().collect()], [tuple(r) for r in rebuilt.collect()], ordered=True)


def test_a_stopped_refresh_is_repeated_once(spark, tmp_path, tables, monkeypatch):
    write = refresh.write_json_records
    monkeypatch.setattr(refresh, "write_json_records", lambda *a: write(*a) if a[2] != "000000002.json" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_marts(refresh.RefreshedMarts(spark, str(tmp_path)), feed_of(spark, range(4)), *tables)
    monkeypatch.setattr(refresh, "write_json_records", write)
    store = refresh.RefreshedMarts(spark, str(tmp_path))
    assert store.applied() == DAYS[:2]
    assert refresh.refresh_marts(store, feed_of(spark, range(4)), *tables).count() == len(LOG)
    assert store.applied() == DAYS


def test_late_and_conflicting_extracts_are_errors(spark, tmp_path, tables):
    store = refresh.RefreshedMarts(spark, str(tmp_path))
    refresh.refresh_marts(store, feed_of(spark, [0, 2]), *tables)
    with pytest.raises(HistoryError, match="arrived after"):
        refresh.refresh_marts(store, feed_of(spark, [0, 1, 2]), *tables)
    with pytest.raises(HistoryError, match="different rows"):
        refresh.refresh_marts(store, feed_of(spark, [0, 2, 3], [row(3, "a", "shipped", NOV)]), *tables)


def test_log_equals_reference_sql(spark, sf001, tmp_path):
    for table in ("raw_order_payments", "raw_order_reviews"):
        os.symlink(f"{sf001}/{table}.parquet", tmp_path / f"{table}.parquet")
    feed = pq.read_table(f"{sf001}/order_extracts.parquet")
    last = sorted(set(feed["extract_ts"].to_pylist()))[-5:]
    pq.write_table(feed.filter(pc.is_in(feed["extract_ts"], pa.array(last, feed["extract_ts"].type))), tmp_path / "order_extracts.parquet")
    assert_matches_sql(refresh.daily_marts_refresh(spark, str(tmp_path)), str(tmp_path), refresh.DAILY_MARTS_REFRESH_SQL)
