"""Alerts for overdue orders: against a plain loop over all extracts, however files fall into batches."""

import datetime as dt
import os
import random
import time

import pytest

from marketmart.sources.tables import ORDER_EXTRACTS_SCHEMA
from marketmart.streaming import alerts

START = dt.datetime(2023, 12, 1, 6)


def made_up_feed(days=9, orders=40, seed=5):
    """Orders that change at random; estimates lie around the days of the feed, and some are missing."""
    pick, feed = random.Random(seed), []
    estimates = {o: pick.choice([None, *(START.replace(hour=0) + dt.timedelta(days=d) for d in range(-2, days))]) for o in range(orders)}
    for day in range(days):
        rows = []
        for o in range(orders):
            if pick.random() < 0.3:
                if pick.random() < 0.2:
                    estimates[o] = START + dt.timedelta(days=pick.randrange(days))
                status = pick.choice(["created", " Shipped", "DELIVERED ", "canceled", None, "shipped"])
                arrived = START if pick.random() < 0.1 else None
                rows.append((START + dt.timedelta(days=day), f"o{o}", "c", status, None, None, None, arrived, estimates[o]))
        feed.append(rows + rows[:2] + [(START + dt.timedelta(days=day), None, "c", "created", None, None, None, None, START)])
    return feed


def by_plain_loop(feed):
    current, found = {}, {}
    for rows in feed:
        now = rows[0][0]
        current |= {r[1]: r for r in rows if r[1]}
        for order, r in current.items():
            open_ = r[7] is None and (r[3] or "").strip().lower() not in alerts.ENDED
            overdue = open_ and r[8] is not None and r[8].date() < now.date()
            if overdue and order not in found:
                found[order] = [r[8].date(), now, None]
            elif not overdue and order in found and found[order][2] is None:
                found[order][2] = now
    return {(o, *values) for o, values in found.items()}


def write(spark, folder, feed, first=0):
    for i, rows in enumerate(feed, first):
        path = f"{folder}/e{i:03d}"
        spark.createDataFrame(rows, ORDER_EXTRACTS_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() - 1000 + i,) * 2)


@pytest.mark.parametrize("per_batch", [1, 2, 4])
def test_equals_a_plain_loop_also_after_a_restart(spark, tmp_path, per_batch):
    feed, (source, target, checkpoint) = made_up_feed(), (str(tmp_path / n) for n in "stc")
    write(spark, source, feed[:5])
    found = alerts.run_overdue_alerts(spark, source, target, checkpoint, per_batch, compact_after=3)
    assert {tuple(r[c] for c in ("order_id", "estimated_date", "alert_ts", "cleared_ts")) for r in found.collect()} == by_plain_loop(feed[:5])
    write(spark, source, feed[5:], 5)
    found = alerts.run_overdue_alerts(spark, source, target, checkpoint, per_batch, compact_after=3)
    expected = by_plain_loop(feed)
    assert {tuple(r) for r in found.collect()} == expected and sum(e[3] is not None for e in expected) > 5


def test_conflicting_rows_in_two_files_and_late_extracts_stop_the_stream(spark, tmp_path):
    row = (START, "a", "c", "created", None, None, None, None, START)
    for name, second in (("conflict", [(*row[:3], "shipped", *row[4:])]), ("late", [(START - dt.timedelta(days=1), *row[1:])])):
        source, target, checkpoint = (str(tmp_path / name / n) for n in "stc")
        write(spark, source, [[row], second])
        with pytest.raises(Exception, match="different rows|arrived after"):
            alerts.run_overdue_alerts(spark, source, target, checkpoint)
