"""The daily batch end to end from CSV extracts of the made-up golden tables."""

import csv
import datetime as dt
import os

from marketmart.plans import pipeline
from marketmart.sources.tables import RAW_SCHEMAS
from tests.golden import GOLDEN


def write_landing(folder, tables):
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(RAW_SCHEMAS[name].fieldNames())
            for r in rows:
                w.writerow(["" if v is None else
                            v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v
                            for v in r])


def outputs(df):
    return {r.name: (r.layer, r.status, r.row_count) for r in df.collect()}


def test_two_daily_runs_from_csv(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    write_landing(landing, GOLDEN)
    first = outputs(pipeline.daily_batch(spark, landing, wh, "2024-01-01 06:00:00"))
    assert len(first) == 23
    assert all(s == "built" for _, s, _ in first.values())
    assert first["raw_orders"] == ("raw", "built", 4)
    assert first["fct_orders"] == ("marts", "built", 4)
    assert first["orders_snapshot"] == ("snapshots", "built", 4)
    # the next day one order is delivered: the history gains a version
    changed = dict(GOLDEN)
    o3 = list(changed["raw_orders"][2])
    o3[2], o3[6] = "delivered", dt.datetime(2018, 2, 8, 10)
    changed["raw_orders"] = [changed["raw_orders"][0], changed["raw_orders"][1], tuple(o3),
                             changed["raw_orders"][3]]
    write_landing(landing, changed)
    second = outputs(pipeline.daily_batch(spark, landing, wh, "2024-01-02 06:00:00"))
    assert second["raw_orders"] == ("raw", "built", 4)
    assert second["orders_snapshot"] == ("snapshots", "built", 5)
    # on the third day one extract does not come
    os.remove(f"{landing}/raw_sellers.csv")
    third = outputs(pipeline.daily_batch(spark, landing, wh, "2024-01-03 06:00:00"))
    assert {n for n, (_, s, _) in third.items() if s == "skipped"} == {"raw_sellers", "stg_sellers", "dim_sellers"}


def test_bad_source_blocks_only_its_outputs(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    bad = dict(GOLDEN)
    # made-up fault: two sellers without an id
    bad["raw_sellers"] = GOLDEN["raw_sellers"] + [(None, "1", "x", "y"), (None, "2", "x", "y")]
    write_landing(landing, bad)
    out = outputs(pipeline.daily_batch(spark, landing, wh, "2024-01-01 06:00:00"))
    skipped = {n for n, (_, s, _) in out.items() if s == "skipped"}
    assert skipped == {"stg_sellers", "dim_sellers"}
    assert out["raw_sellers"] == ("raw", "built", 5)
