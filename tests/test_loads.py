"""Tolerant CSV loading, the file ledger and replace loads, on small files built here."""

import gzip
import os
import time

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketmart.sources.csv_load import list_stage
from marketmart.sources.raw_store import RawTableStore

SCHEMA = StructType([StructField("a", StringType()), StructField("b", LongType()),
                     StructField("c", StringType())])

# Dirty records made up for the test: ragged, badly typed, null tokens,
# quoted line break with doubled quotes, outer spaces and a trailing backslash.
RECORDS = [
    'ok,1,x', 'short,2', 'long,3,x,y', 'bad,zz,x', 'n1,\\N,NULL', 'n2,,""',
    'ml,4,"l1\nl2, ""q"""', 'sp,5," y "', 'bs,6,"end\\"',
]
EXPECTED = {
    ("ok", 1, "x"), ("short", 2, None), ("long", 3, "x"), ("n1", None, None), ("n2", None, None),
    ("ml", 4, 'l1\nl2, "q"'), ("sp", 5, " y "), ("bs", 6, "end\\"),
}


def write(folder, name, records, compress=False):
    os.makedirs(folder, exist_ok=True)
    text = "a,b,c\n" + "\n".join(records) + "\n"
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def rows(store):
    return {tuple(r) for r in store.read().collect()}


@pytest.mark.parametrize("name,compress", [("t.csv", False), ("t.csv.gz", True)])
def test_tolerant_load_keeps_good_rows_and_sets_aside_bad_ones(spark, tmp_path, name, compress):
    landing = str(tmp_path / "landing")
    write(landing, name, RECORDS, compress)
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    report = store.load(landing, r"^t\.csv", mode="append").collect()
    assert [(r.status, r.rows_parsed, r.rows_loaded, r.rows_rejected) for r in report] == \
        [("LOADED", 9, 8, 1)]
    assert rows(store) == EXPECTED
    bad = store.rejected().collect()
    assert [(r.a, r.b, r.c, r.record) for r in bad] == [("bad", "zz", "x", 4)]
    assert bad[0].file.endswith(name)


def test_rerun_skips_loaded_file_and_rewrite_appends(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write(landing, "t.csv", RECORDS)
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    store.load(landing, r"^t\.csv$")
    again = store.load(landing, r"^t\.csv$").collect()
    assert [r.status for r in again] == ["SKIPPED"]
    assert store.read().count() == 8
    time.sleep(1.1)  # a rewrite gets a new modification time
    write(landing, "t.csv", RECORDS + ["new,7,z"])
    store.load(landing, r"^t\.csv$")
    assert store.read().count() == 17
    # a new store object (a restarted job) reads the same ledger
    fresh = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    assert [r.status for r in fresh.load(landing, r"^t\.csv$").collect()] == ["SKIPPED"]
    fresh.load(landing, r"^t\.csv$", mode="replace")
    assert fresh.read().count() == 9
    fresh.load(landing, r"^t\.csv$", mode="replace")
    assert fresh.read().count() == 9


def test_stop_between_rows_and_ledger_does_not_duplicate(spark, tmp_path):
    landing = str(tmp_path / "landing")
    path = write(landing, "t.csv", RECORDS)
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    from marketmart.sources.fs import list_files
    from marketmart.sources.raw_store import batch_id
    files = list_files(spark, landing)
    store._load_files(store.generation(), {p: batch_id(p, s, m) for p, s, m in files}, True)
    restarted = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    restarted.load(landing, r"^t\.csv$")
    assert restarted.read().count() == 8
    assert os.path.exists(path)


def test_empty_file_is_reported_not_silent(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write(landing, "t.csv", [])
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    report = store.load(landing, r"^t\.csv$").collect()
    assert [(r.status, r.rows_parsed) for r in report] == [("LOAD_FAILED", 0)]


def test_stage_listing_includes_empty_files_and_subfolders(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "sub").mkdir(parents=True)
    (landing / "a.csv").write_text("x\n1\n")
    (landing / "sub" / "empty.csv").write_text("")
    got = {os.path.basename(r.path): r.size for r in list_stage(spark, str(landing)).collect()}
    assert got == {"a.csv": 4, "empty.csv": 0}


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_files_without_records_alone_and_beside_others(spark, tmp_path, mode):
    landing = str(tmp_path / "landing")
    write(landing, "t1.csv", [])
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    store.load(landing, r"^t", mode)
    assert store.read().count() == 0 and store.rejected().count() == 0
    write(landing, "t2.csv", RECORDS)
    got = {r.file: (r.status, r.rows_loaded) for r in store.load(landing, r"^t", mode).collect()}
    assert got == {"t1.csv": ("LOAD_FAILED", 0), "t2.csv": ("LOADED", 8)}
    assert rows(store) == EXPECTED
    assert store.ledger().count() == 2


def test_odd_file_names_load_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    names = ["t 1.csv", "t+2.csv", "t%203.csv", "t;4.csv", "té.csv"]
    for name in names:
        write(landing, name, [f"{name.split('.')[0]},1,x"])
    write(landing, "_t.csv", ["hidden,1,x"])
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    assert {r.status for r in store.load(landing, r"t.*csv$").collect()} == {"LOADED"}
    assert {r.status for r in store.load(landing, r"t.*csv$").collect()} == {"SKIPPED"}
    assert sorted(r.a for r in store.read().collect()) == sorted(n.split(".")[0] for n in names)
    listed = {os.path.basename(r.path) for r in list_stage(spark, landing).collect()}
    assert listed == {*names, "_t.csv"}


def test_rows_of_a_stopped_load_stay_hidden_after_a_rewrite(spark, tmp_path):
    from marketmart.sources.fs import list_files
    from marketmart.sources.raw_store import batch_id
    landing = str(tmp_path / "landing")
    write(landing, "t.csv", ["old,1,x"])
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    ids = {p: batch_id(p, s, m) for p, s, m in list_files(spark, landing)}
    store._load_files(store.generation(), ids, True)
    write(landing, "t.csv", ["old,1,x", "new,2,y"])
    store.load(landing, r"^t\.csv$")
    assert sorted(r.a for r in store.read().collect()) == ["new", "old"]


def test_replacing_without_a_file_keeps_the_table(spark, tmp_path):
    landing = str(tmp_path / "landing")
    path = write(landing, "t.csv", RECORDS)
    store = RawTableStore(spark, str(tmp_path / "wh"), "t", SCHEMA)
    store.load(landing, r"^t\.csv$", mode="replace")
    os.rename(path, path + ".gone")
    assert store.load(landing, r"^t\.csv$", mode="replace").count() == 0
    assert rows(store) == EXPECTED
