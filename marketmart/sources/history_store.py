"""A stored version history: append-only segments plus a ledger of committed runs.

Layout under ``root``::

    segments/<seq>/      versions a run opened or closed (Parquet)
    _ledger/<seq>.json   one record: seq, kind (base or delta), last run time

A run writes its segment first and its ledger entry last, so readers, who
only read segments named in the ledger, see the previous history until the
new one is complete; a run stopped half-way leaves an unlisted segment that
the retry overwrites. A run rewrites only the versions it changes. Reading
resolves each version ``(order_id, valid_from)`` to its copy from the newest
segment (a closed copy supersedes the open one); :meth:`compact` folds
everything into one base segment when the deltas pile up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from marketmart.operators.history import HISTORY_COLUMNS
from marketmart.sources.fs import exists, write_json_records

# One ledger record per commit, with the times of its runs in microseconds since 1970 UTC.
LEDGER_RECORD = StructType([
    StructField("seq", LongType()), StructField("kind", StringType()),
    StructField("last_run_us", LongType()), StructField("runs_us", ArrayType(LongType())),
])
_EPOCH = dt.datetime(1970, 1, 1)


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _segment(self, seq: int) -> str:
        return f"{self.root}/segments/{seq:09d}"

    def ledger(self) -> list:
        """Committed runs, oldest first (one small record per run, read on the driver)."""
        folder = f"{self.root}/_ledger"
        if not exists(self.spark, folder):
            return []
        rows = self.spark.read.schema(LEDGER_RECORD).json(folder).collect()
        out = [{"seq": r["seq"], "kind": r["kind"],
                "last_run_ts": None if r["last_run_us"] is None
                else _EPOCH + dt.timedelta(microseconds=r["last_run_us"]),
                "runs": [_EPOCH + dt.timedelta(microseconds=us) for us in r["runs_us"] or []]}
               for r in rows]
        return sorted(out, key=lambda r: r["seq"])

    def last_run_ts(self):
        entries = self.ledger()
        return entries[-1]["last_run_ts"] if entries else None

    def applied_runs(self) -> set:
        """Times of all runs since the history last started over."""
        runs: set = set()
        for entry in self.ledger():
            if entry["kind"] == "base" and entry["last_run_ts"] is None:
                runs.clear()
            runs.update(entry["runs"])
        return runs

    def read(self, orders: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        """The current history, or ``None`` before the first run.

        With ``orders`` (a table of ``order_id``) only theirs; with ``before``
        the history as it was until that commit. A version stored with
        ``valid_to`` equal to ``valid_from`` was removed by a repair.
        """
        entries = [e for e in self.ledger() if before is None or e["seq"] < before]
        if not entries:
            return None
        start = max((i for i, e in enumerate(entries) if e["kind"] == "base"), default=0)
        live = entries[start:]
        parts = [self.spark.read.parquet(self._segment(e["seq"]))
                 .withColumn("_seq", F.lit(e["seq"])) for e in live]
        allv = parts[0]
        for p in parts[1:]:
            allv = allv.unionByName(p)
        if orders is not None:
            allv = allv.join(orders, "order_id", "left_semi")
        if len(parts) == 1:
            return allv.select(*HISTORY_COLUMNS)
        newest = F.max(F.struct(F.col("_seq"), *[F.col(c) for c in HISTORY_COLUMNS]))
        resolved = allv.groupBy("order_id", "valid_from").agg(newest.alias("_v"))
        return (resolved.select(*[F.col(f"_v.{c}").alias(c) for c in HISTORY_COLUMNS])
                .where("valid_to is null or valid_to > valid_from"))

    def repair_log(self, run_ts) -> DataFrame:
        """Versions that the repair for the late extract at ``run_ts`` added, removed or altered.

        It is derived from the stored segments, so it can be read again after a
        stop. Empty if that extract came in time or never.
        """
        seq = None
        for entry in self.ledger():
            if entry["kind"] == "base" and entry["last_run_ts"] is None:
                seq = None
            elif entry["runs"] == [run_ts] and entry["last_run_ts"] > run_ts:
                seq = entry["seq"]
        stored = self.spark.createDataFrame([], _history_schema()) if seq is None else self.spark.read.parquet(self._segment(seq))
        old = stored if seq is None else self.read(stored.select("order_id").distinct(), before=seq)
        old = old.select("order_id", "valid_from", F.col("valid_to").alias("old_valid_to"), F.lit(True).alias("existed"))
        removed = F.col("valid_to").eqNullSafe(F.col("valid_from"))
        change = F.when(removed, "removed").when(F.col("existed"), "altered").otherwise("added")
        return (stored.join(old, ["order_id", "valid_from"], "left")
                .select("order_id", "valid_from", change.alias("change"), "order_status",
                        F.when(removed, F.col("old_valid_to")).otherwise(F.col("valid_to")).alias("valid_to")))

    def table(self) -> DataFrame:
        """The current history; an empty table with the history's columns before any run."""
        current = self.read()
        return current if current is not None else self.spark.createDataFrame(
            [], _history_schema())

    def commit(self, versions: DataFrame, last_run_ts, kind: str = "delta", runs: list | None = None) -> None:
        """Write a segment, then record it and the ``runs`` it applied (one at ``last_run_ts`` if not given)."""
        entries = self.ledger()
        seq = entries[-1]["seq"] + 1 if entries else 0
        versions.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(self._segment(seq))
        if runs is None:
            runs = [last_run_ts] if kind == "delta" and last_run_ts is not None else []
        last_us, *runs_us = (None if t is None else (t - _EPOCH) // dt.timedelta(microseconds=1) for t in (last_run_ts, *runs))
        write_json_records(self.spark, f"{self.root}/_ledger", f"{seq:09d}.json",
                           [{"seq": seq, "kind": kind, "last_run_us": last_us, "runs_us": runs_us}])

    def deltas_since_base(self) -> int:
        entries = self.ledger()
        bases = [i for i, e in enumerate(entries) if e["kind"] == "base"]
        return len(entries) - (bases[-1] + 1 if bases else 0)

    def compact(self) -> None:
        """Fold all committed segments into one base segment."""
        current = self.read()
        if current is not None:
            self.commit(current, self.last_run_ts(), kind="base")

    def reset(self) -> None:
        """Start over: a new base segment with no versions."""
        empty = self.spark.createDataFrame([], _history_schema())
        self.commit(empty, None, kind="base")


def _history_schema() -> StructType:
    from marketmart.sources.tables import RAW_SCHEMAS
    ts = TimestampNTZType()
    return StructType(list(RAW_SCHEMAS["raw_orders"].fields) + [
        StructField("scd_id", StringType()), StructField("updated_at", ts),
        StructField("valid_from", ts), StructField("valid_to", ts)])
