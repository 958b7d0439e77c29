"""Find licence notices in texts by diagonal voting.

Templates are cut into overlapping word pairs and joined with all word pairs of
the texts. A pair at word p of a text and at word q of a template votes for the
diagonal p - q, the place where the template would start. Votes of neighbouring
diagonals are merged, so a notice with a word added or missing is still one
place, and a place counts if enough of the template's pairs are there, among
them all that tell the licence from others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # all of ASCII but letters and digits
MOST_PAIRS = 63
NOTICE_SHARE = 0.7
PAIRS_PER_SHIFT = 8

# Phrases that must stand word for word, and the licence each one names.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Well-known notices, found even with small changes. Neighbouring words in capitals, and
# numbers, tell a licence from its relatives and must stand as they are.
NOTICES = [
    ("agpl", "GNU AFFERO GENERAL PUBLIC LICENSE"),
    ("apache-2.0", "licensed under the APACHE LICENSE VERSION 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "nor the names of its contributors may be used to ENDORSE OR PROMOTE products derived from this software"),
    ("bsl-1.0", "permission is hereby granted free of charge to any PERSON OR ORGANIZATION obtaining a copy of the software"),
    ("cc-by-4.0", "ATTRIBUTION 4 0 INTERNATIONAL"),
    ("cc-by-nc-4.0", "ATTRIBUTION NONCOMMERCIAL 4 0 INTERNATIONAL"),
    ("cc-by-sa-4.0", "ATTRIBUTION SHAREALIKE 4 0 INTERNATIONAL"),
    ("cc0-1.0", "CC0 1 0 UNIVERSAL"),
    ("epl-2.0", "ECLIPSE PUBLIC LICENSE 2 0"),
    ("epl-2.0", "ECLIPSE PUBLIC LICENSE V 2 0"),
    ("gpl-2.0", "GNU GENERAL PUBLIC LICENSE VERSION 2"),
    ("gpl-2.0", "GNU GENERAL public license as published by the free software foundation either VERSION 2 of the license"),
    ("gpl-3.0", "GNU GENERAL PUBLIC LICENSE VERSION 3"),
    ("gpl-3.0", "GNU GENERAL public license as published by the free software foundation either VERSION 3 of the license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose WITH OR WITHOUT FEE is hereby granted"),
    ("lgpl", "GNU LESSER GENERAL PUBLIC LICENSE"),
    ("mit", "permission is hereby granted free of charge to any PERSON OBTAINING a copy of this software"),
    ("mit", "under the MIT LICENSE"),
    ("mpl-2.0", "this source code form is subject to the terms of the MOZILLA PUBLIC LICENSE V 2 0"),
    ("unlicense", "this is free and UNENCUMBERED SOFTWARE released into the public domain"),
    ("zlib", "in no event will the AUTHORS BE HELD LIABLE for any damages arising from the use of this software"),
]
# Identifiers that source files declare in one line; each is its own label.
IDENTIFIERS = ["agpl-3.0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "cc-by-4.0", "cc0-1.0", "epl-2.0", "gpl-2.0",
               "gpl-3.0", "isc", "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense", "zlib"]
NOTICES += [(name, f"SPDX LICENSE IDENTIFIER {name.upper().replace('-', ' ').replace('.', ' ')}") for name in IDENTIFIERS]


def words(text: Column) -> Column:
    """The words of a text; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1), "")


def template_pairs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each template: hash, both words, position, and what a place needs to count.

    ``sure`` has a bit for each pair that must be there.
    """
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for label, text in templates:
            parts = text.split()
            pairs = len(parts) - 1
            if not 1 <= pairs <= MOST_PAIRS:
                raise ValueError(f"a template needs 2 to {MOST_PAIRS + 1} words: {text!r}")
            needed = pairs if exact else max(1, round(NOTICE_SHARE * pairs))
            fixed = [part == part.upper() for part in parts]
            sure = sum(1 << i for i in range(pairs) if fixed[i] and fixed[i + 1])
            shift = 0 if exact else pairs // PAIRS_PER_SHIFT + 1
            rows.append(F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                                 F.lit(pairs).alias("pairs"), F.lit(needed).alias("needed"),
                                 F.lit(sure).cast("long").alias("sure"), F.lit(shift).alias("shift")))
    templates = spark.range(1).select(F.inline(F.array(*rows))).withColumn("parts", F.split(F.lower("template"), " "))
    return (templates.select("*", F.posexplode("parts").alias("at", "first")).where("at < pairs")
            .withColumn("second", F.get("parts", F.col("at") + 1)).drop("parts")
            .withColumn("pair_hash", F.xxhash64("first", "second")))


def notice_places(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Every place of a template: ``doc_id``, ``row_hash``, label, exact, first word, and share of pairs found."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), words(F.translate("text", UPPER, LOWER)).alias("words"))
    pairs = (rows.select("doc_id", "row_hash", "words", F.posexplode("words").alias("place", "word"))
             .withColumn("following", F.get("words", F.col("place") + 1))
             .withColumn("pair_hash", F.xxhash64("word", "following")))
    found = pairs.drop("words").join(template_pairs(docs.sparkSession, phrases, notices), "pair_hash")
    same = (F.col("word") == F.col("first")) & (F.col("following") == F.col("second"))
    template = ["doc_id", "row_hash", "template", "label", "exact", "pairs", "needed", "sure", "shift"]
    votes = (found.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or(F.when(same, F.expr("shiftleft(1L, at)")).otherwise(F.lit(0).cast("long"))).alias("votes")))
    along = Window.partitionBy("doc_id", "row_hash", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("shift")
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("place", F.sum("apart").over(along)))
    return (merged.groupBy(*template, "place")
            .agg(F.bit_or("votes").alias("votes"), F.min("diagonal").alias("diagonal"))
            .withColumn("found", F.bit_count("votes"))
            .where((F.col("found") >= F.col("needed")) & (F.col("votes").bitwiseAND(F.col("sure")) == F.col("sure")))
            .select("doc_id", "row_hash", "label", "exact", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word"),
                    (F.col("found") / F.col("pairs")).alias("share")))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its licence phrases and notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count exact
    phrases only; ``labels`` adds those of notices. ``score`` is the largest
    share of a template found, 0 where none counts. NULL and empty texts have
    no words. Repeated rows each get the same result.
    """
    exact = F.col("exact")
    label_list = [F.array_join(F.array_sort(F.collect_set(x)), ",").alias(name)
                  for x, name in ((F.when(exact, F.col("label")), "base_labels"), (F.col("label"), "labels"))]
    found = (notice_places(docs, phrases, notices).groupBy(F.col("doc_id").alias("id"), "row_hash")
             .agg(F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
                  F.max(F.when(exact, F.col("first_word"))).alias("last_word"), *label_list, F.max("share").alias("score")))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("row_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
