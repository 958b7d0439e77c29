"""Repairing the order history after an extract came late: equal to a replay in time, and safe to repeat."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketmart.operators.history import HISTORY_COLUMNS, HistoryError
from marketmart.plans import history as jobs
from marketmart.session import work_dir
from marketmart.sources.history_store import HistoryStore
from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA
from tests.helpers import assert_rows_equal

DAYS = [dt.datetime(2024, 1, d, 6) for d in range(1, 8)]


def feed_of(spark, rows):
    return spark.createDataFrame([(ts, order, "c", status, ts, None, None, None, None) for ts, order, status in rows], ORDER_EXTRACTS_SCHEMA)


def replayed(spark, feed, **options):
    store = HistoryStore(spark, work_dir(spark, "late"))
    jobs.replay_feed(store, feed, **options)
    return store


def without(feed, ts):
    return feed.where(F.col("extract_ts") != F.lit(ts).cast("timestamp_ntz"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hand_worked_log(spark):
    # Made-up orders: one flips back on a day that was only a repeat, one starts earlier than known, one is untouched.
    a, late, c, d = DAYS[:4]
    feed = feed_of(spark, [(a, "x", "created"), (late, "x", "shipped"), (c, "x", "created"), (d, "x", "delivered"),
                           (late, "y", "created"), (c, "y", "created"), (a, "z", "created"), (d, "z", "shipped"), (late, None, "created")])
    log = jobs.repair_late_extract(replayed(spark, without(feed, late)), feed, late)
    assert_rows_equal(rows(log), [("x", a, "altered", "created", late), ("x", late, "added", "shipped", c), ("x", c, "added", "created", d),
                                  ("y", late, "added", "created", None), ("y", c, "removed", "created", None)])


@pytest.mark.parametrize("late", [DAYS[0], DAYS[3]])
@pytest.mark.parametrize("runs_per_commit", [None, 2])
def test_equals_a_replay_in_time(spark, late, runs_per_commit):
    pick = random.Random(7)
    feed = feed_of(spark, [(ts, str(o), pick.choice(["created", "shipped"])) for ts in DAYS for o in range(25) if pick.random() < 0.6])
    store = replayed(spark, without(feed, late).where(F.col("extract_ts") < F.lit(DAYS[6]).cast("timestamp_ntz")), runs_per_commit=runs_per_commit)
    log = rows(jobs.repair_late_extract(store, feed, late))
    assert log
    jobs.replay_feed(store, feed)
    expected = rows(replayed(spark, feed).table().select(*HISTORY_COLUMNS))
    assert_rows_equal(rows(store.table()), expected)
    commits = len(store.ledger())
    assert_rows_equal(rows(jobs.repair_late_extract(store, feed, late)), log)
    assert len(store.ledger()) == commits
    store.compact()
    assert_rows_equal(rows(store.table()), expected)


def test_a_stopped_repair_is_finished_by_the_next(spark, monkeypatch):
    feed = feed_of(spark, [(ts, "x", status) for ts, status in zip(DAYS, "abacada")])
    store = replayed(spark, without(feed, DAYS[1]))
    before = rows(store.table())

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr("marketmart.sources.history_store.write_json_records", stop)
        with pytest.raises(OSError):
            jobs.repair_late_extract(store, feed, DAYS[1])
    assert_rows_equal(rows(store.table()), before)
    jobs.repair_late_extract(store, feed, DAYS[1])
    assert_rows_equal(rows(store.table()), rows(replayed(spark, feed).table()))


def test_extracts_that_are_missing_or_not_late(spark):
    feed = feed_of(spark, [(DAYS[0], "x", "a"), (DAYS[2], "x", "b")])
    store = replayed(spark, feed)
    assert jobs.repair_late_extract(store, feed, DAYS[1]).count() == 0
    assert jobs.repair_late_extract(store, feed, DAYS[2]).count() == 0
    with pytest.raises(HistoryError):
        jobs.repair_late_extract(store, feed, DAYS[5])
