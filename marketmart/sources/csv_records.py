"""Records of large CSV files whose quoted fields may hold line breaks, read by many tasks.

Spark splits a text file at line breaks, but a line may begin inside a quoted
field. So each split is read twice. First it is followed to its end from both
possible beginnings, inside a quoted field and outside. Chained from the first
split on, this tells how every split begins and how many records come before
it. Then lines are put together to records.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sources.fs import read_start

# A quoted field up to its closing quote, and all complete fields of a line. A
# quote counts only at the beginning of a field; text after the closing one is kept.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+'
_OPENS = re.compile(rf'{_FIELDS}"{_QUOTED}\Z')
_STAYS_OPEN = re.compile(rf'{_QUOTED}(?:"[^,]*+,{_FIELDS}"{_QUOTED})?\Z')

ROWS_PER_FRAME = 10_000


def source_columns() -> list[Column]:
    """The path, size and modification time of the file that a scan reads."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
            F.unix_micros("_metadata.file_modification_time").alias("_modified_us")]


def open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, if one was (or not) at its beginning."""
    if '"' not in line:
        return is_open
    return (_STAYS_OPEN if is_open else _OPENS).match(line) is not None


def line_end(spark: SparkSession, path: str) -> str | None:
    """What ends the file's first line, or None if Spark can't split it there.

    That is so if the file is compressed or has carriage returns alone.
    """
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark.sparkContext._jsc.hadoopConfiguration())
    if codecs.getCodec(spark._jvm.org.apache.hadoop.fs.Path(path)) is not None:
        return None
    found = re.search(rb"\r?\n|\r", read_start(spark, path, 1 << 20) + b"\n")[0].decode()
    return None if found == "\r" else found


def _splits(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, Iterable[str]]]:
    """Each split's source and beginning, and its lines in order."""
    rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
    for key, lines in groupby(rows, key=lambda row: row[:4]):
        yield key, (row[4] for row in lines)


def _follow(frames: Iterator[pd.DataFrame], blank: str) -> Iterator[pd.DataFrame]:
    """Per split: how it ends and how many records begin in it, for both ways it may begin."""
    for (file, _, _, start), lines in _splits(frames):
        is_open, begun = [False, True], [0, 0]
        for line in lines:
            for i in (0, 1):
                begun[i] += not is_open[i] and line != blank
            after = open_after(line, is_open[0])
            is_open = [after, after if is_open[0] == is_open[1] else open_after(line, is_open[1])]
        yield pd.DataFrame([(file, start, *is_open, *begun)])


def _records(lines: Iterable[str], blank: str, is_open: bool, number: int) -> Iterator[tuple[int, str]]:
    """The records of a split with their numbers; the first and the last may be parts."""
    record = []
    for line in lines:
        if not is_open:
            if line == blank:
                continue
            number += 1
        record.append(line)
        is_open = open_after(line, is_open)
        if not is_open:
            yield number, "\n".join(record)
            record = []
    if record:
        yield number, "\n".join(record)


def read_records(spark: SparkSession, paths: list[str], end: str) -> DataFrame:
    """Each file's records after the header as text: ``record``, its number ``_pos`` and its source.

    ``end`` is what ends the files' lines (see :func:`line_end`); empty lines are no records.
    """
    blank = end[:-1]
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(*source_columns(), F.col("_metadata.file_block_start").alias("_start"), F.make_valid_utf8("value").alias("value")))
    ends = lines.mapInPandas(lambda frames: _follow(frames, blank), "file string, start long, end0 boolean, end1 boolean, n0 long, n1 long").collect()
    begins, parted, around = {}, set(), set()
    for file, splits in groupby(sorted(ends), key=lambda s: s["file"]):
        is_open, number, previous = False, -1, None
        for s in splits:
            begins[file, s["start"]] = is_open, number
            if is_open:
                parted.add((file, number))
                around |= {previous, s["start"]}
            number += s["n1"] if is_open else s["n0"]
            is_open, previous = s["end1"] if is_open else s["end0"], s["start"]

    def join_lines(want_parted: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for key, split in _splits(frames):
                rows = []
                for number, text in _records(split, blank, *begins[key[0], key[3]]):
                    if number > 0 and ((key[0], number) in parted) == want_parted:
                        rows.append((*key, number, text))
                    if len(rows) == ROWS_PER_FRAME:
                        yield pd.DataFrame(rows)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows)
        return run

    made = "_file string, _size long, _modified_us long, _start long, _pos long, record string"
    found = lines.mapInPandas(join_lines(False), made).drop("_start")
    if parted:
        source = ["_file", "_size", "_modified_us", "_pos"]
        parts = lines.where(F.col("_start").isin(*around)).mapInPandas(join_lines(True), made)
        found = found.unionByName(parts.groupBy(*source).agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("_start", "record")))["record"], "\n").alias("record")))
    return found.withColumn("record", F.regexp_replace("record", f"{blank}\\z", "")) if blank else found
