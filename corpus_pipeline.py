"""Turn raw documents into clean, tokenised training data.

Five stages run one after another. Each one's result is written as Parquet and
read back before the next begins, so a stopped run loses one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import bpe, decontaminate, lines, near_duplicates, quality
from marketmart.llm.tables import read_table
from marketmart.session import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text looks more like the texts labelled good than like those labelled bad."""
    model = quality.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document has too; ``n_chars`` follows the text.

    Copies of whole documents are left for the next stage to judge.
    """
    cleaned = lines.drop_recurring_lines(docs, keep_copies=True)
    changed = F.size("dropped_lines") > 0
    return (cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that has 80 % of its five-word runs in common."""
    return near_duplicates.keep_one_of_each(docs, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, neither now nor before they lost recurring lines."""
    items = read_table(spark, folder, "benchmark")
    leaks = stored(decontaminate.find_leaks(read_table(spark, folder, "documents"), items).select("doc_id").distinct(), "leaking-documents")
    return decontaminate.drop_contaminated(docs, items).join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit), their number, and whether they decode to its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return bpe.decode(bpe.encode(docs)).select(
        "doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens",
        (F.col("decoded") == text).alias("decodes_to_text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_recurring_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
