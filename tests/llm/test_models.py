import zlib

import numpy as np
from pyspark.sql import functions as F

from marketmart.llm import language, quality
from tests.llm.helpers import docs_of, prose


def test_junk_scores_lower_than_prose(spark):
    docs = docs_of(spark, [prose(i, 80) if i % 2 else " | ".join(prose(i, 80).split()) for i in range(400)], start=0)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    rows = [r for r in quality.score(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.quality_score >= 0.3) == bool(r.doc_id % 2) for r in rows) >= 0.95 * len(rows)
    kept = quality.keep_good(docs_of(spark, [None, "", prose(1, 90)]), model)
    assert kept.columns == docs.columns and 3 in {r.doc_id for r in kept.collect()}


def test_without_both_classes_every_text_gets_the_share_of_good_labels(spark):
    docs = docs_of(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.quality_score for r in quality.score(docs, quality.train(docs, none)).collect()} == {0.5}
    assert quality.score(docs.limit(0), quality.train(docs, none)).count() == 0


TEXTS = {"en": "the weather is nice and they went with their friends to that house ",
         "de": "das wetter ist schön und sie gingen mit ihren freunden zu diesem haus ",
         "ru": "погода хорошая и они пошли со своими друзьями в этот дом "}


def test_spans_of_a_text_that_mixes_languages(spark):
    model = language.fit({name: [text] * 3 for name, text in TEXTS.items()} | {"empty": ["123"]})
    mixed = TEXTS["en"] * 2 + TEXTS["de"] + TEXTS["ru"]
    docs = docs_of(spark, [mixed, TEXTS["de"], "123 !?", "", None, "дом"])
    rows = language.identify(docs, model).select("doc_id", "language.*").orderBy("doc_id").collect()
    assert [r.language for r in rows] == ["en", "de", "und", "und", "und", "ru"]
    assert [s.language for s in rows[0].spans] == ["en", "de", "ru"]
    assert [mixed[s.start:s.end] for s in rows[0].spans] == [(TEXTS["en"] * 2).strip(), TEXTS["de"].strip(), TEXTS["ru"].strip()]
    assert 0 < rows[0].share < 1 and rows[1].share == 1 and rows[2].share == 0


def test_two_short_stretches_that_pay_only_together():
    first, second = [0.0, -6.0, -2.0], [-6.0, 0.0, -2.0]
    assert language.best_path(np.array([first] * 4 + [second] * 4), 12.0).tolist() == [0] * 4 + [1] * 4


def test_no_known_language(spark):
    docs = docs_of(spark, ["some words"])
    assert language.identify(docs, language.train(docs)).first()["language"]["language"] == "und"
