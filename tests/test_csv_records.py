"""Large CSV files are read in splits, with the same records as when read whole."""

import random

import pytest

from marketmart.sources.csv_load import read_csv
from marketmart.sources.tables import RAW_SCHEMAS

SCHEMA = RAW_SCHEMAS["raw_order_payments"]
# Made-up fields: quoted line breaks, doubled and stray quotes, text after a closing quote.
FIELDS = ['a', '', '""', '"b,c"', '"x\ny"', '"\n\n"', '"say ""hi"""', '5" wide', '"q" r', '"one\n""two"",\n3"', ' "s"', 'é']


@pytest.mark.parametrize("end,header", [("\n", '"h1\nh2",b'), ("\r\n", '"h1\nh2",b'), ("\r\n", "a,b")])
def test_splits_give_the_records_of_the_whole_file(spark, tmp_path, end, header):
    rng = random.Random(5)
    rows = [",".join(rng.choice(FIELDS) for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    path = tmp_path / "file one+two.csv"
    path.write_bytes((end.join([header, *rows]) + end).encode())
    whole = read_csv(spark, str(path), SCHEMA).collect()
    first = min(r["_pos"] for r in whole)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        split = read_csv(spark, str(path), SCHEMA)
        assert split.rdd.getNumPartitions() > 10
        got = sorted(split.collect(), key=lambda r: r["_pos"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r)[:-1] for r in got] == [tuple(r)[:-1] for r in whole]
    assert [r["_pos"] - 1 for r in got] == [r["_pos"] - first for r in whole]
