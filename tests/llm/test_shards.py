from collections import defaultdict

from marketmart.llm import shards
from tests.llm.helpers import docs_of, prose


def dealt(df, count):
    found = defaultdict(list)
    for r in shards.deal_into_shards(df, count).collect():
        found[r.shard].append(r)
    return found


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    texts = [prose(i, 1 + i % 90) for i in range(2000)] + ["copy " * 40] * 1000 + [None, "", "é"]
    found = dealt(docs_of(spark, texts), 8)
    sizes = [sum(r["size"] for r in rows) for rows in found.values()]
    assert len(found) == 8 and sum(sizes) == sum(len((t or "").encode()) + 1 for t in texts)
    assert max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) + 1 for t in texts) + 0.002 * sum(sizes) / 8
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in found.values())


def test_few_rows_one_shard_and_empty_table(spark):
    assert sum(map(len, dealt(docs_of(spark, ["a", None]), 8).values())) == 2
    assert list(dealt(docs_of(spark, ["a", "b"]), 1)) == [0]
    assert not dealt(docs_of(spark, ["a"]).limit(0), 8)


def test_rows_that_cannot_be_told_apart_stay_together(spark):
    assert [len(x) for x in dealt(docs_of(spark, [(1, "same")] * 50), 4).values()] == [50]


def test_written_shards_are_folders(spark, tmp_path):
    path = str(tmp_path / "out")
    shards.write_shards(shards.deal_into_shards(docs_of(spark, [prose(i) for i in range(40)]), 2), path)
    assert {r.shard for r in spark.read.parquet(path).select("shard").distinct().collect()} == {0, 1}
