"""Raw tables loaded from landing files, with a ledger of loaded file versions.

Layout under ``<warehouse>/<table>``::

    _generations/<seq>.json        which generation is current (the highest seq)
    <generation>/rows/_batch=<id>/_status=ok/        loaded rows of one file version
    <generation>/rows/_batch=<id>/_status=rejected/  its records that failed conversion
    <generation>/_ledger/<run>.json  one record per file version loaded by a run

A file version is identified by path, size and modification time; its batch
id is a hash of the three. A load scans the pending files once and writes
each file's rows into its own batch folder with dynamic partition overwrite
(loaded and rejected records side by side), and only then appends the
ledger rows. A load stopped in between is simply rerun: the same batch
folders are overwritten, so nothing is duplicated and nothing is skipped.
A replace load starts a new, empty generation (the fixed schema, an empty
ledger) and switches to it; readers see the previous generation until then.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketmart.sources.csv_load import NULL_TOKENS, convert, read_csv
from marketmart.sources.fs import exists, list_files, write_json_records

# A ledger record as stored (JSON lines); ``modified_us`` is microseconds since 1970 UTC.
LEDGER_RECORD = StructType([
    StructField("table_name", StringType()), StructField("path", StringType()),
    StructField("file", StringType()), StructField("size", LongType()),
    StructField("modified_us", LongType()), StructField("batch", StringType()),
    StructField("run_id", StringType()), StructField("status", StringType()),
    StructField("rows_parsed", LongType()), StructField("rows_loaded", LongType()),
    StructField("rows_rejected", LongType()),
])

LEDGER_COLUMNS = ("table_name", "path", "file", "size", "modified", "batch", "run_id", "status",
                  "rows_parsed", "rows_loaded", "rows_rejected")

_EPOCH = dt.datetime(1970, 1, 1)

GENERATION_SCHEMA = StructType([StructField("seq", LongType()),
                                StructField("generation", StringType())])

REPORT_COLUMNS = ("table_name", "file", "status", "rows_parsed", "rows_loaded", "rows_rejected")


def micros(ts: dt.datetime) -> int:
    return (ts - _EPOCH) // dt.timedelta(microseconds=1)


def batch_id(path: str, size: int, modified) -> str:
    """Stable id of one file version (``modified`` a zone-less UTC datetime).

    Equal to :func:`batch_id_column` on the rows read from that file.
    """
    return "b" + hashlib.sha1(f"{path}|{size}|{micros(modified)}".encode()).hexdigest()[:20]


def batch_id_column() -> Column:
    """The batch id of each row's source file, from the columns that ``read_csv`` adds.

    The scan gives the path URL-encoded, where ``+`` stands for itself.
    """
    path = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    key = F.concat_ws("|", path, F.col("_size").cast("string"), F.col("_modified_us").cast("string"))
    return F.concat(F.lit("b"), F.substring(F.sha1(key), 1, 20))


def file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


class RawTableStore:
    """One raw table in ``warehouse``: its current generation, rows and ledger."""

    def __init__(self, spark: SparkSession, warehouse: str, table: str, schema: StructType):
        self.spark = spark
        self.table = table
        self.schema = schema
        self.root = f"{warehouse.rstrip('/')}/{table}"
        self._gen: str | None = None
        self._loaded: set | None = None

    # -- generations -------------------------------------------------------
    def _generations(self) -> list:
        folder = f"{self.root}/_generations"
        if not exists(self.spark, folder):
            return []
        rows = self.spark.read.schema(GENERATION_SCHEMA).json(folder).collect()
        return sorted(rows, key=lambda r: r["seq"])

    def generation(self) -> str:
        if self._gen is None:
            gens = self._generations()
            self._gen = gens[-1]["generation"] if gens else self.recreate()
        return self._gen

    def recreate(self) -> str:
        """Start a new, empty generation of the table (an empty ledger) and make it current."""
        gen = self._new_generation()
        self._publish(gen)
        return gen

    def _new_generation(self) -> str:
        """A generation that readers don't see yet; an empty file gives its rows their schema."""
        gen = f"g-{uuid.uuid4().hex[:12]}"
        fields = [f for f in self._row_schema().fields if f.name not in ("_batch", "_status")]
        (self.spark.createDataFrame([], StructType(fields)).coalesce(1)
         .write.parquet(f"{self.root}/{gen}/rows/_batch=none/_status=ok"))
        return gen

    def _publish(self, gen: str) -> None:
        gens = self._generations()
        seq = gens[-1]["seq"] + 1 if gens else 0
        write_json_records(self.spark, f"{self.root}/_generations", f"{seq:06d}.json",
                           [{"seq": seq, "generation": gen}])
        self._gen = gen
        self._loaded = None

    def _row_schema(self) -> StructType:
        raw = [StructField(f"_raw_{c}", StringType()) for c in self.schema.fieldNames()]
        return StructType([*self.schema.fields, *raw, StructField("_file", StringType()),
                           StructField("_pos", LongType()), StructField("_batch", StringType()),
                           StructField("_status", StringType())])

    # -- reading -------------------------------------------------------------
    def read_batches(self) -> DataFrame:
        """All records of recorded loads with their ``_batch`` and ``_status``.

        A load that stopped before its ledger entry left files that no reader sees.
        """
        rows = (self.spark.read.schema(self._row_schema())
                .parquet(f"{self.root}/{self.generation()}/rows"))
        recorded = self._records().select(F.col("batch").alias("_batch")).distinct()
        return rows.join(recorded, "_batch", "left_semi").select(*self._row_schema().fieldNames())

    def read(self) -> DataFrame:
        """The table's rows: every loaded file version of the current generation."""
        return (self.read_batches().where(F.col("_status") == "ok")
                .select(*self.schema.fieldNames()))

    def rejected(self) -> DataFrame:
        """Rejected records as text, with their source file and 1-based record number.

        Record numbers count records after the header. They are known for
        ``multiline`` loads and NULL for others.
        """
        rows = self.read_batches()
        first = rows.groupBy("_batch").agg(F.min("_pos").alias("_first"))
        bad = rows.where(F.col("_status") == "rejected").join(first, "_batch")
        return bad.select(*[F.col(f"_raw_{c}").alias(c) for c in self.schema.fieldNames()],
                          F.col("_file").alias("file"),
                          (F.col("_pos") - F.col("_first") + 1).alias("record"))

    def _records(self) -> DataFrame:
        folder = f"{self.root}/{self.generation()}/_ledger"
        return (self.spark.read.schema(LEDGER_RECORD).json(folder) if exists(self.spark, folder)
                else self.spark.createDataFrame([], LEDGER_RECORD))

    def ledger(self) -> DataFrame:
        """One row per file version of the current generation: its most successful load."""
        best = F.max_by(F.struct(*[f.name for f in LEDGER_RECORD.fields]), "rows_loaded")
        rec = self._records().groupBy("batch").agg(best.alias("r")).select("r.*")
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return rec.withColumn("modified", F.timestamp_add("MICROSECOND", F.col("modified_us"),
                                                           epoch)).select(*LEDGER_COLUMNS)

    # -- loading -------------------------------------------------------------
    def load(self, uri: str, name_regex: str, mode: str = "append", multiline: bool = True
             ) -> DataFrame:
        """Load the files under ``uri`` whose name matches ``name_regex``.

        ``append`` loads file versions that no earlier run loaded, failed ones
        again. ``replace`` loads every file into a new generation, which readers
        see once all are in; without a file to load, the old one stays. Hidden
        files (names with a leading ``_`` or ``.``) are passed over, as Spark's
        readers do. Returns this run's per-file report (loaded, failed or skipped).
        """
        if mode not in ("append", "replace"):
            raise ValueError(f"unknown load mode {mode!r}")
        pattern = re.compile(name_regex)
        files = [f for f in list_files(self.spark, uri)
                 if pattern.search(file_name(f[0])) and file_name(f[0])[0] not in "_."]
        done = set() if mode == "replace" else self._done(files)
        pending = [f for f in files if f not in done]
        report = [(self.table, file_name(p), "SKIPPED", 0, 0, 0) for p, size, mod in files
                  if (p, size, mod) in done]
        if pending:
            gen = self._new_generation() if mode == "replace" else self.generation()
            run_id = uuid.uuid4().hex[:12]
            ids = {p: batch_id(p, size, mod) for p, size, mod in pending}
            counts = self._load_files(gen, ids, multiline)
            keys = [f.name for f in LEDGER_RECORD.fields]
            records = []
            for path, size, mod in pending:
                loaded, rejected = counts.get(ids[path], (0, 0))
                status = "LOADED" if loaded > 0 else "LOAD_FAILED"
                records.append(dict(zip(keys, (
                    self.table, path, file_name(path), size, micros(mod), ids[path], run_id,
                    status, loaded + rejected, loaded, rejected))))
            write_json_records(self.spark, f"{self.root}/{gen}/_ledger", f"{run_id}.json", records)
            if mode == "replace":
                self._publish(gen)
                self._loaded = set()
            self._loaded |= {f for f, r in zip(pending, records) if r["status"] == "LOADED"}
            report += [tuple(r[c] for c in REPORT_COLUMNS) for r in records]
        return self.spark.createDataFrame(report, _report_schema())

    def _done(self, files: list[tuple]) -> set[tuple]:
        """Which of ``files`` are loaded; the ledger is joined once per store object."""
        if self._loaded is None:
            schema = "path string, size long, modified timestamp_ntz"
            loaded = self.ledger().where(F.col("status") == "LOADED").select("path", "size", "modified")
            here = self.spark.createDataFrame(files, schema)
            self._loaded = {tuple(r) for r in here.join(loaded, here.columns, "left_semi").collect()}
        return self._loaded

    def _load_files(self, gen: str, ids: dict[str, str], multiline: bool
                    ) -> dict[str, tuple[int, int]]:
        """One scan and one projection: typed rows and rejected records go to one
        dataset, split by status, each file version in its own batch folder."""
        names = self.schema.fieldNames()
        raw = read_csv(self.spark, sorted(ids), self.schema, multiline)
        text = {c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in names}
        typed = {f.name: convert(text[f.name], f.dataType) for f in self.schema.fields}
        bad = reduce(lambda a, b: a | b, [text[c].isNotNull() & typed[c].isNull() for c in names])
        out = raw.select(
            *[F.when(~bad, typed[c]).alias(c) for c in names],
            *[F.when(bad, text[c]).alias(f"_raw_{c}") for c in names],
            "_file", "_pos",
            # The batch id comes from each file's own metadata, so the plan is
            # the same on every run (no per-run literals to compile).
            batch_id_column().alias("_batch"),
            F.when(bad, F.lit("rejected")).otherwise(F.lit("ok")).alias("_status"))
        rows = f"{self.root}/{gen}/rows"
        out.write.option("partitionOverwriteMode", "dynamic").mode("overwrite") \
            .partitionBy("_batch", "_status").parquet(rows)
        # Files without records have no folder.
        written = [b for b in (f"{rows}/_batch={b}" for b in ids.values()) if exists(self.spark, b)]
        if not written:
            return {}
        found = (self.spark.read.schema(self._row_schema()).option("basePath", rows).parquet(*written)
                 .groupBy("_batch").agg(F.count_if(F.col("_status") == "ok"),
                                        F.count_if(F.col("_status") == "rejected")).collect())
        return {b: (ok, bad) for b, ok, bad in found}


def _report_schema() -> StructType:
    return StructType([
        StructField("table_name", StringType()), StructField("file", StringType()),
        StructField("status", StringType()), StructField("rows_parsed", LongType()),
        StructField("rows_loaded", LongType()), StructField("rows_rejected", LongType())])


def load_report(stores: list[RawTableStore]) -> DataFrame:
    """Per file version: table, file, status and row counts, from the ledgers."""
    parts = [s.ledger().select(*REPORT_COLUMNS) for s in stores]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
