import math
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from marketmart.llm import bpe, decontaminate, inner_products
from tests.llm.helpers import docs_of, prose

ENCODER = bpe.Encoder(bpe._rank_lines(None))
REFERENCE = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ENCODER.ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.text() | st.text("ab 'st\n", max_size=60))
def test_ids_equal_the_public_tokenizer_and_decode_to_the_text(text):
    ids = ENCODER.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == REFERENCE.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


def test_documents_round_trip(spark):
    texts = ["Hello  world", "", None, "a" * 30_000, "漢字 é\r\n"]
    rows = bpe.decode(bpe.encode(docs_of(spark, texts))).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]


def plain_best(vectors, queries, k):
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return found


def test_largest_products_match_a_plain_search(spark):
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 1 + i % 3) for _ in range(6)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(9)]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (None, rows[0][1]), (2004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = inner_products.largest_products(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    assert [tuple(r) for r in found] == plain_best(whole, [i for i in sorted(whole) if i % 50 == 0], 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in inner_products.largest_products(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, -65536)]
    assert inner_products.largest_products(table.limit(0), table, 5).count() == 0


def test_a_partner_in_several_rows_takes_one_place(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [9.0, 0.0])] * 5, *[(2, [8.0, float(i)]) for i in range(5)], (3, [7.0, 0.0]), (4, [6.0, 0.0]), (5, [5.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_products.largest_products(table, table.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, (10 - i) * 65536) for i in range(1, 6)]


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() <= docs.count()
    assert tokens.where("n_tokens * 4 <> octet_length(tokens)").count() == 0
    assert tokens.where("decodes_to_text").count() == tokens.count()


def test_pipeline_keeps_one_of_many_copies(spark, tmp_path):
    notice = "please read this notice before you go on"
    page = [notice, *(prose(i, 12) for i in range(9))]
    mixed = [prose(0, 12), prose(1, 12), prose(20, 12), prose(21, 12), *(prose(i, 12) for i in range(30, 33))]
    near = [[*page[:5], prose(100 + i, 2), *page[5:]] for i in range(6)]
    texts = [f"{notice}\n{prose(50, 40)}", *["\n".join(page)] * 5, *map("\n".join, near), *["\n".join(mixed)] * 5, *[notice] * 5, *[prose(60, 30)] * 5]
    docs_of(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [1, 2, 13, 18, 23]
    assert all(r.n_tokens for r in rows)


def test_a_benchmark_item_never_survives_in_part(spark, tmp_path):
    item = [prose(i, 8) for i in range(6)]
    texts = ["\n".join([prose(20, 80), *item[:2]]), "\n".join([prose(21, 80), *item]), prose(22, 80)]
    docs_of(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "\n".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.drop_recurring_lines(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).orderBy("doc_id").collect()] == [1, 3]


def test_leaks_equal_a_comparison_of_all_windows_with_all_items():
    pick = random.Random(3)
    items = [(i, " ".join(pick.choices("abcdefgh", k=pick.randrange(4, 30)))) for i in range(60)]
    index = decontaminate.ItemIndex(items)
    text = " ".join(items[3][1].split() + pick.choices("abcdefgh", k=40) + items[17][1].split() + ["z"] + items[30][1].split()[1:])
    hashes = decontaminate.shingles(text.encode().split(), index.known)
    expected = set()
    for i, item in items:
        own = decontaminate.shingles(item.encode().split(), index.known)
        windows = range(max(len(hashes) - len(own), 0) + 1)
        if len(own) and any(decontaminate.similarity(hashes[w:w + len(own)], own) >= 0.8 for w in windows):
            expected.add(i)
    assert {r["item_id"] for r in index.search(text)} == expected >= {3, 17}
