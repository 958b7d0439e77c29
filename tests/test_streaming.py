"""Streaming jobs on small feeds written here: restart, replay and batching laws."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA, RAW_SCHEMAS
from marketmart.streaming import orders, payments
from tests.helpers import normalize

P = dt.datetime(2023, 12, 1, 10)


def extract_rows(ts, rows):
    return [(ts, oid, oid and "c" + oid, status, purchase, None, None, None, None)
            for oid, status, purchase in rows]


# Made-up feed: three daily extracts; order b changes status, c arrives late
# for its purchase day, d repeats inside one extract.
FEED = {
    dt.datetime(2023, 12, 2, 6): [("a", "created", P), ("b", "created", P), ("d", "created", P),
                                  ("d", "created", P)],
    dt.datetime(2023, 12, 3, 6): [("b", " Shipped ", P), (None, "created", P)],
    dt.datetime(2023, 12, 20, 6): [("c", "created", P), ("b", "DELIVERED", P)],
}


def write_feed(spark, folder, extracts):
    for i, (ts, rows) in enumerate(sorted(extracts.items())):
        path = f"{folder}/e{i:03d}"
        spark.createDataFrame(extract_rows(ts, rows), ORDER_EXTRACTS_SCHEMA).coalesce(1) \
            .write.parquet(path)
        stamp = time.time() - 1000 + i
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (stamp, stamp))


def test_current_orders_resume_and_replay(spark, tmp_path):
    feed, target, ckpt = str(tmp_path / "feed"), str(tmp_path / "t"), str(tmp_path / "c")
    first = dict(list(sorted(FEED.items()))[:2])
    write_feed(spark, feed, first)
    orders.run_current_orders(spark, feed, target, ckpt)
    write_feed(spark, feed + "2", dict(list(sorted(FEED.items()))[2:]))
    os.rename(feed + "2/e000", feed + "/e002")
    got = orders.run_current_orders(spark, feed, target, ckpt)  # restart from the checkpoint
    rows = {r.order_id: (r.order_status, r.last_extract_ts) for r in got.collect()}
    assert rows == {"a": ("created", dt.datetime(2023, 12, 2, 6)),
                    "b": ("delivered", dt.datetime(2023, 12, 20, 6)),
                    "c": ("created", dt.datetime(2023, 12, 20, 6)),
                    "d": ("created", dt.datetime(2023, 12, 2, 6))}
    again = orders.run_current_orders(spark, feed, target, ckpt)  # nothing new
    assert normalize(map(tuple, again.collect())) == normalize(map(tuple, got.collect()))


@pytest.mark.parametrize("per_batch", [1, 3])
def test_status_board_retracts_previous_status(spark, tmp_path, per_batch):
    feed = str(tmp_path / "feed")
    write_feed(spark, feed, FEED)
    board = orders.run_status_board(spark, feed, str(tmp_path / "t"), str(tmp_path / "c"),
                                    files_per_batch=per_batch, compact_after=2)
    assert {r.order_status: r.orders for r in board.collect()} == {"created": 3, "delivered": 1}


def test_status_moves_count_each_order_of_a_batch_once(spark):
    days = [dt.datetime(2023, 12, d, 6) for d in range(1, 5)]
    before = spark.createDataFrame([("a", days[0], "created", 1), ("b", days[3], "shipped", 2),
                                    ("c", days[0], None, 3), ("z", days[0], "created", 4)], orders.BOARD_ROWS)
    # a goes on by two extracts, b's row is older than the known one, c gets a status, d is new.
    rows = spark.createDataFrame([("a", days[1], "shipped", 5), ("a", days[2], "delivered", 6),
                                  ("b", days[1], "created", 7), ("c", days[1], "created", 8),
                                  ("d", days[1], None, 9)], orders.BOARD_ROWS)
    moves = orders.status_moves(before, rows, Observation()).where("delta != 0")
    assert {tuple(r) for r in moves.collect()} == {("delivered", 1)}


@pytest.mark.parametrize("per_batch", [1, 3])
def test_daily_purchases_drop_late_rows(spark, tmp_path, per_batch):
    feed = str(tmp_path / "feed")
    write_feed(spark, feed, FEED)
    got = orders.run_daily_purchases(spark, feed, str(tmp_path / "t"), str(tmp_path / "c"),
                                     files_per_batch=per_batch, compact_after=2).collect()
    # purchase day 2023-12-01 ends at midnight; the 12-20 extract is > 10 days later
    assert [(r.purchase_date, r.orders, r.late_rows) for r in got] == \
        [(dt.date(2023, 12, 1), 3, 2)]


def test_payment_totals_independent_of_batches(spark, tmp_path):
    # Made-up payments: repeats, a NULL order id, and type spellings that stage alike.
    rows = [("o1", 1, " Voucher", 1, 10.0), ("o1", 3, "voucher", 4, 20.5),
            ("o1", 3, "voucher", 4, 20.5), (None, 1, "boleto", 1, 7.0),
            ("o2", 2, None, 2, None)]
    schema = RAW_SCHEMAS["raw_order_payments"]
    results = []
    for parts in (1, 3):
        src = str(tmp_path / f"src{parts}")
        spark.createDataFrame(rows, schema).repartition(parts).write.parquet(src)
        got = payments.run_payment_totals(spark, src, str(tmp_path / f"t{parts}"),
                                          str(tmp_path / f"c{parts}"), compact_after=2)
        results.append(normalize(map(tuple, got.collect())))
    assert results[0] == results[1]
    by_id = {r[0]: r[1:] for r in results[0]}
    assert by_id["o1"] == (51.0, 3, 1, 4)
    assert by_id["o2"] == (None, 2, 0, 2)
    assert by_id[None] == (7.0, 1, 1, 1)


def test_conflicting_rows_in_one_extract_stop_the_stream(spark, tmp_path):
    feed = str(tmp_path / "feed")
    # Made-up extract with two different rows for one order.
    write_feed(spark, feed, {dt.datetime(2023, 12, 2, 6): [("a", "created", P),
                                                           ("a", "shipped", P)]})
    with pytest.raises(Exception):
        orders.run_current_orders(spark, feed, str(tmp_path / "t"), str(tmp_path / "c"))


def test_status_board_rejects_conflicting_rows_in_any_extract(spark, tmp_path):
    feed = str(tmp_path / "feed")
    # Made-up feed: the older of two extracts holds two different rows for "a".
    write_feed(spark, feed, {dt.datetime(2023, 12, 2, 6): [("a", "created", P),
                                                           ("a", "shipped", P)],
                             dt.datetime(2023, 12, 3, 6): [("a", "delivered", P)]})
    with pytest.raises(Exception):
        orders.run_status_board(spark, feed, str(tmp_path / "t"), str(tmp_path / "c"),
                                files_per_batch=2)


def test_current_orders_base_compaction_keeps_the_table(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_feed(spark, feed, FEED)
    plain = orders.run_current_orders(spark, feed, str(tmp_path / "t1"), str(tmp_path / "c1"))
    compacted = orders.run_current_orders(spark, feed, str(tmp_path / "t2"), str(tmp_path / "c2"),
                                          compact_after=2)
    assert os.path.isdir(tmp_path / "t2" / "base")
    again = orders.read_current_orders(spark, str(tmp_path / "t2"), str(tmp_path / "c2"),
                                       compact_after=2)
    expected = normalize(map(tuple, plain.collect()))
    assert normalize(map(tuple, compacted.collect())) == expected
    assert normalize(map(tuple, again.collect())) == expected


@pytest.mark.parametrize("per_batch", [1, 2, 3])
def test_an_extract_of_several_files_loses_no_order(spark, tmp_path, per_batch):
    feed = str(tmp_path / "feed")
    # Made-up extract: three files of one order each, all with the same extract time.
    for order in ("a", "b", "c"):
        row = (dt.datetime(2023, 12, 2, 6), order, None, "created", P, None, None, None, None)
        spark.createDataFrame([row], ORDER_EXTRACTS_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    got = orders.run_daily_purchases(spark, feed, str(tmp_path / "t"), str(tmp_path / "c"),
                                     files_per_batch=per_batch).collect()
    assert [(r.orders, r.late_rows) for r in got] == [(3, 0)]


@pytest.mark.parametrize("job", [orders.run_current_orders, orders.run_status_board])
def test_conflicting_rows_in_two_files_stop_the_stream(spark, tmp_path, job):
    feed, places = str(tmp_path / "feed"), (str(tmp_path / "t"), str(tmp_path / "c"))
    ts = dt.datetime(2023, 12, 2, 6)
    write_feed(spark, feed, {ts: [("a", "created", P), ("b", "created", P)]})
    before = normalize(map(tuple, job(spark, feed, *places).collect()))
    # The same row again is no conflict; one with another purchase time is.
    for name, purchase in (("again", P), ("other", P + dt.timedelta(hours=1))):
        write_feed(spark, f"{feed}-{name}", {ts: [("a", "created", purchase)]})
        os.rename(f"{feed}-{name}/e000", f"{feed}/{name}")
        if purchase == P:
            assert normalize(map(tuple, job(spark, feed, *places).collect())) == before
    with pytest.raises(Exception, match="different rows for order a"):
        job(spark, feed, *places)
