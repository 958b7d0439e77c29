"""Order history: scenario rows, a one-run-at-a-time simulator, and the store's laws."""

import datetime as dt

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmart.operators import history as h
from marketmart.plans import history as jobs
from marketmart.session import work_dir
from marketmart.sources.history_store import HistoryStore
from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA
from tests.helpers import normalize

T1, T2, T3 = (dt.datetime(2024, 1, d, 6) for d in (1, 2, 3))
P = dt.datetime(2023, 12, 1, 10)
CAR = dt.datetime(2023, 12, 2)
CUS = dt.datetime(2023, 12, 5)
EST = dt.datetime(2023, 12, 20)


def row(ts, oid, status, approved=None, carrier=None, customer=None):
    return (ts, oid, "c-" + oid, status, P, approved, carrier, customer, EST)


# Made-up orders for the test: a status that flips back, a carrier date that
# appears, an untracked change, a key that disappears, a key that appears
# late and loses its date, and case-only status changes.
SCENARIO = [
    row(T1, "a", "processing"), row(T2, "a", "shipped"), row(T3, "a", "processing"),
    row(T1, "b", "shipped"), row(T2, "b", "shipped", carrier=CAR), row(T3, "b", "shipped", carrier=CAR),
    row(T1, "c", "approved", approved=P), row(T2, "c", "approved", approved=CAR),
    row(T3, "c", "approved", approved=CAR),
    row(T1, "d", "created"),
    row(T2, "e", "delivered", customer=CUS), row(T3, "e", "delivered"),
    row(T1, "f", "shipped"), row(T2, "f", "SHIPPED"), row(T3, "f", " Shipped "),
    row(T1, "f", "shipped"),  # an identical repeat inside one extract counts once
]


def versions(df):
    return normalize([(r.order_id, r.valid_from, r.valid_to) for r in df.collect()])


def table(df, cols):
    return normalize([tuple(r) for r in df.select(cols).collect()])


def test_scenario_three_runs(spark):
    feed = spark.createDataFrame(SCENARIO, ORDER_EXTRACTS_SCHEMA)
    store = HistoryStore(spark, work_dir(spark, "scenario"))
    got = jobs.replay_feed(store, feed, runs_per_commit=1)
    assert versions(got) == normalize([
        ("a", T1, T2), ("a", T2, T3), ("a", T3, None), ("b", T1, T2), ("b", T2, None),
        ("c", T1, None), ("d", T1, None), ("e", T2, T3), ("e", T3, None), ("f", T1, None)])
    c = got.where("order_id = 'c'").first()
    assert c.order_approved_at == P  # untracked change keeps the stored value
    assert got.select("scd_id").distinct().count() == got.count()
    # rerunning the same feed adds nothing
    again = jobs.replay_feed(store, feed)
    assert versions(again) == versions(got)


def test_batching_does_not_change_the_history(spark):
    feed = spark.createDataFrame(SCENARIO, ORDER_EXTRACTS_SCHEMA)
    one = jobs.replay_feed(HistoryStore(spark, work_dir(spark, "one")), feed)
    each = jobs.replay_feed(HistoryStore(spark, work_dir(spark, "each")), feed, runs_per_commit=1)
    cols = [c for c in h.HISTORY_COLUMNS]
    assert table(one, cols) == table(each, cols)


def test_conflicting_rows_in_one_extract_stop_the_job(spark):
    rows = [row(T1, "a", "processing"), row(T1, "a", "shipped")]
    feed = spark.createDataFrame(rows, ORDER_EXTRACTS_SCHEMA)
    with pytest.raises(h.HistoryError):
        jobs.replay_feed(HistoryStore(spark, work_dir(spark, "clash")), feed)


def test_run_time_not_after_history_is_rejected(spark):
    feed = spark.createDataFrame([row(T2, "a", "processing")], ORDER_EXTRACTS_SCHEMA)
    hist = jobs.replay_feed(HistoryStore(spark, work_dir(spark, "late")), feed)
    older = spark.createDataFrame([row(T1, "b", "processing")],
                                  ORDER_EXTRACTS_SCHEMA).drop("extract_ts")
    with pytest.raises(h.HistoryError):
        h.snapshot(hist, older, T1)


def simulate(data_dir):
    """Apply each extract one at a time, in time order, in plain Python."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT DISTINCT extract_ts, order_id, customer_id, lower(trim(order_status, ' ')),
               order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date
        FROM read_parquet('{data_dir}/order_extracts.parquet') WHERE order_id IS NOT NULL
        ORDER BY extract_ts""").fetchall()
    open_v, closed = {}, []
    for r in rows:
        ts, oid, rest = r[0], r[1], r[1:]
        cur = open_v.get(oid)
        tracked = (rest[2], rest[5], rest[6])
        if cur is None:
            open_v[oid] = (rest, ts)
        elif (cur[0][2], cur[0][5], cur[0][6]) != tracked:
            closed.append(cur[0] + (cur[1], ts))
            open_v[oid] = (rest, ts)
    return sorted(closed + [v[0] + (v[1], None) for v in open_v.values()],
                  key=lambda x: (x[0], x[8]))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_feed_replay_equals_one_run_per_extract(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = jobs.orders_history_run(spark, base)
    cols = list(h.ORDER_COLUMNS) + ["valid_from", "valid_to"]
    assert table(got, cols) == normalize(simulate(base))
    assert got.where("valid_from <> updated_at").count() == 0
    assert got.where(F.col("valid_to").isNull()).groupBy("order_id").count() \
        .where("count > 1").count() == 0


def test_resume_after_stop(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/order_extracts.parquet")
    times = sorted(r[0] for r in feed.select("extract_ts").distinct().collect())
    cut = times[len(times) // 2]
    store = HistoryStore(spark, work_dir(spark, "resume"))
    jobs.replay_feed(store, feed.where(F.col("extract_ts") <= cut), runs_per_commit=7)
    assert store.last_run_ts() == cut
    resumed = jobs.replay_feed(store, feed, runs_per_commit=20)
    full = jobs.orders_history_run(spark, sf001)
    cols = list(h.HISTORY_COLUMNS)
    assert table(resumed, cols) == table(full, cols)


def test_as_of_last_extract_is_open_versions(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/order_extracts.parquet")
    last = feed.agg(F.max("extract_ts")).first()[0]
    hist = jobs.orders_history_run(spark, sf001)
    at_end = h.as_of(hist, last)
    open_v = hist.where(F.col("valid_to").isNull()).select(*h.ORDER_COLUMNS, "valid_from")
    assert table(at_end, at_end.columns) == table(open_v, open_v.columns)


def test_snapshot_update_only_adds_newest_run(spark, sf001):
    upd = jobs.orders_snapshot_update(spark, sf001)
    full = jobs.orders_history_run(spark, sf001)
    assert versions(upd) == versions(full)
    init = jobs.orders_snapshot_initial(spark, sf001)
    assert init.where(F.col("valid_to").isNotNull()).count() == 0
    assert init.select("valid_from").distinct().count() == 1


def test_compaction_keeps_the_history(spark):
    feed = spark.createDataFrame(SCENARIO, ORDER_EXTRACTS_SCHEMA)
    plain = jobs.replay_feed(HistoryStore(spark, work_dir(spark, "plain")), feed,
                             runs_per_commit=1)
    store = HistoryStore(spark, work_dir(spark, "compacted"))
    compacted = jobs.replay_feed(store, feed, runs_per_commit=1, compact_after=2)
    assert any(e["kind"] == "base" for e in store.ledger())
    cols = list(h.HISTORY_COLUMNS)
    assert table(compacted, cols) == table(plain, cols)


def simulate_rows(rows):
    """One snapshot run per extract, in time order, over already staged distinct rows."""
    open_v, closed = {}, []
    for r in sorted(rows, key=lambda x: x[0]):
        ts, rest = r[0], r[1:]
        cur = open_v.get(rest[0])
        if cur is None:
            open_v[rest[0]] = (rest, ts)
        elif (cur[0][2], cur[0][5], cur[0][6]) != (rest[2], rest[5], rest[6]):
            closed.append(cur[0] + (cur[1], ts))
            open_v[rest[0]] = (rest, ts)
    return closed + [v[0] + (v[1], None) for v in open_v.values()]


# Made-up feeds: a few orders over a few daily extracts, each extract holding a
# random subset of orders with a random status and optional dates.
FEED_STATUS = st.sampled_from(["created", "approved", "shipped", "delivered"])
FEED_DATE = st.one_of(st.none(), st.sampled_from([CAR, CUS]))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from("abcde"),
                                st.tuples(FEED_STATUS, FEED_DATE, FEED_DATE, st.booleans()),
                                max_size=5), min_size=1, max_size=5),
       st.integers(min_value=1, max_value=3))
def test_windowed_replay_equals_one_run_per_extract(spark, extracts, per_commit):
    rows = []
    for day, orders_today in enumerate(extracts):
        ts = dt.datetime(2024, 1, 1 + day, 6)
        for oid, (status, carrier, customer, approved) in sorted(orders_today.items()):
            rows.append((ts, oid, "c-" + oid, status, P, P if approved else None,
                         carrier, customer, EST))
    feed = spark.createDataFrame(rows, ORDER_EXTRACTS_SCHEMA)
    got = jobs.replay_feed(HistoryStore(spark, work_dir(spark, "prop")), feed,
                           runs_per_commit=per_commit)
    cols = list(h.ORDER_COLUMNS) + ["valid_from", "valid_to"]
    assert table(got, cols) == normalize(simulate_rows(rows))


def test_an_extract_that_arrives_late_is_an_error(spark):
    feed = spark.createDataFrame(SCENARIO, ORDER_EXTRACTS_SCHEMA)
    store = HistoryStore(spark, work_dir(spark, "late"))
    jobs.replay_feed(store, feed.where(F.col("extract_ts") != F.lit(T2)))
    with pytest.raises(h.HistoryError, match="arrived after"):
        jobs.replay_feed(store, feed)
    assert store.applied_runs() == {T1, T3}
