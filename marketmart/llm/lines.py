"""Drop lines that recur across documents, such as notices, menus and shared passages.

Lines are parsed like log messages, by a tree of fixed depth: first by their
number of words, then by their leading words, last by the template that is left
once variable fields (words holding a digit: dates, amounts, addresses,
numbers) are replaced. Lines with too little fixed text for that, such as table
rows, are templates of their own. Lines that end in the same leaf are one template. The
first document that has a template keeps its lines; all others lose them.

A line that names someone or something has a second path, on which the names
are fields too: "Posted by Ann in Rome ..." and "Posted by Bob in Oslo ..." end in
one leaf there. Sentences may differ in a name by chance, and short lines may be
equal by chance, so both must recur in more documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from marketmart.llm.tables import read_table
from marketmart.session import stored

LEADING_WORDS = 3
FEWEST_WORDS = 5
MANY_DOCUMENTS = 10  # documents that must share a line of fewer words, or one that differs in names
FIELD = "<*>"
_PATH = ["words", "lead", "template", "any_name"]

has_digit = re.compile(r"\d").search
has_letter = re.compile(r"[^\W\d_]").search
# Scripts written without spaces: Chinese and Japanese; Thai, Lao, Burmese and Khmer.
_two_a_word = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]").findall
_four_a_word = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]").findall


def unspaced_words(text: str) -> int:
    """About how many words the characters of scripts without spaces make up."""
    return 0 if text.isascii() else len(_two_a_word(text)) // 2 + len(_four_a_word(text)) // 4


def parse_line(line: str) -> list[tuple[int, int, int, bool]]:
    """The line's paths in the template tree; none for short lines without a letter, which are layout."""
    words = line.split()
    size = len(words)
    if size < FEWEST_WORDS:
        size += unspaced_words(line)
        if size < FEWEST_WORDS and not has_letter(line):
            return []
    if has_digit(line):
        words = _generalised(words, [bool(has_digit(w)) and not unspaced_words(w) for w in words])
    named = _generalised(words, names(words))
    return [_path(size, words, False)] + ([_path(size, named, True)] if named != words else [])


def names(words: list[str]) -> list[bool]:
    """Which words look like names: a capital letter where no sentence begins."""
    return [False] + [word[:1].isupper() and before[-1] not in ".!?:" for before, word in zip(words, words[1:])]


def _generalised(words: list[str], variable: list[bool]) -> list[str]:
    """``words`` with a field for each variable one, if enough fixed words are left."""
    general = [FIELD if v else w for w, v in zip(words, variable)]
    return general if sum(1 for w in general if has_letter(w) and not has_digit(w)) >= FEWEST_WORDS else words


def _path(size: int, words: list[str], any_name: bool) -> tuple[int, int, int, bool]:
    lead, whole = (xxhash.xxh3_64_intdigest(" ".join(part).encode("utf-8", "replace")) for part in (words[:LEADING_WORDS], words))
    return size, _signed(lead), _signed(whole), any_name


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_PARSED = ArrayType(StructType().add("line", "integer").add("words", "integer").add("lead", "long")
                    .add("template", "long").add("any_name", "boolean").add("text_words", "long"))


@F.pandas_udf(_PARSED)
def parsed_lines(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text's lines (numbered from 0) that have a path in the template tree, with the words of all of them."""
    def parsed(text: str | None) -> list[dict]:
        paths = [(i, path) for i, line in enumerate((text or "").split("\n")) for path in parse_line(line)]
        total = sum(size for _, (size, _, _, any_name) in paths if not any_name)
        return [{"line": i, **dict(zip(_PATH, path)), "text_words": total} for i, path in paths]

    for texts in batches:
        yield pd.Series([parsed(t) for t in texts], dtype="object")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines whose numbers are given."""
    def rest(text: str, gone) -> str:
        numbers = set(gone)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)

    return pd.Series([t if d is None or t is None else rest(t, d) for t, d in zip(texts, dropped)], dtype="object")


def _except_copied(shared: DataFrame) -> DataFrame:
    """The lines to drop from each text, if a copy is to lose only what its source loses too.

    A text's source is the document that most of its words come from: itself or
    an earlier one. The source loses the lines that are older than itself. A line
    that recurs on both of its paths counts once among the words that are not the text's own.
    """
    parts = (shared.groupBy("doc_id", "text_hash", "first_doc")
             .agg(F.collect_set(F.struct("line", "words", "frequent")).alias("lines"), F.max("text_words").alias("text_words"))
             .withColumn("words", F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["words"])))
    texts = (parts.groupBy("doc_id", "text_hash")
             .agg(F.min(F.struct((-F.col("words")).alias("less"), "first_doc")).alias("source"), F.max("text_words").alias("text_words"),
                  F.collect_list(F.struct("first_doc", "lines")).alias("parts")))
    each = F.array_distinct(F.transform(F.flatten("parts.lines"), lambda x: F.struct(x["line"], x["words"])))
    own_words = F.col("text_words") - F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x["words"])
    source = F.when(-F.col("source.less") > own_words, F.col("source.first_doc")).otherwise(F.col("doc_id"))
    older = F.flatten(F.transform(F.filter("parts", lambda x: x["first_doc"] < F.col("source_doc")), lambda x: x["lines"]))
    dropped = F.array_distinct(F.transform(F.filter(older, lambda x: x["frequent"]), lambda x: x["line"]))
    return (texts.withColumn("source_doc", source).select("doc_id", "text_hash", F.sort_array(dropped).alias("dropped"))
            .where(F.size("dropped") > 0))


def recurring_lines(docs: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Lines to drop: ``doc_id``, ``text_hash`` and the sorted line numbers in ``dropped``.

    A template recurs if its smallest and largest document ids differ, so one
    aggregate with partial sums finds all of them whatever their frequency.
    Only for short lines and those with fields for names are the documents counted.
    """
    lines = stored(docs.where("doc_id is not null and text is not null")
                   .select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(parsed_lines("text"))),
                   "parsed-lines")
    by_chance = (F.col("words") < FEWEST_WORDS) | F.col("any_name")
    safe_ones = (lines.where(~by_chance).groupBy(*_PATH).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                 .where("first_doc < last_doc").select(*_PATH, "first_doc", F.lit(True).alias("frequent")))
    frequent = F.col("docs") >= MANY_DOCUMENTS
    counted = (lines.where(by_chance).select(*_PATH, "doc_id").distinct()
               .groupBy(*_PATH).agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("docs"))
               .where(frequent | (~F.col("any_name") & (F.col("docs") > 1))).select(*_PATH, "first_doc", frequent.alias("frequent")))
    recurring = stored(safe_ones.union(counted), "recurring-templates")
    shared = lines.join(recurring, _PATH).where("doc_id > first_doc")
    if keep_copies:
        return _except_copied(shared)
    return (shared.where("frequent").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped")))


def drop_recurring_lines(docs: DataFrame, keep_copies: bool = False) -> DataFrame:
    """``docs`` without the lines that an earlier document has too; no row is removed.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, and the
    line numbers removed are added as ``dropped_lines`` (replacing a column of
    that name). NULL texts and rows without an id stay as they are, as do lines that
    fewer than ten documents share if they have fewer than five words or differ in
    names. Rows with the same id count as one document. A text that loses all its
    lines becomes empty.

    With ``keep_copies``, a text that has more words from one earlier document
    than of its own keeps them and loses only the lines that are older than that
    document. Copies then still resemble their original, for a later search for
    near duplicates, and no text becomes empty.
    """
    found = recurring_lines(docs, keep_copies).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"),
                                         F.col("dropped").alias("_dropped"))
    rows = docs.drop("dropped_lines").join(
        found, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left")
    return (rows.withColumn("text", _without("text", "_dropped"))
            .withColumn("dropped_lines", F.coalesce("_dropped", F.array().cast("array<int>")))
            .drop("_doc_id", "_text_hash", "_dropped"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and which lines went."""
    return drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
