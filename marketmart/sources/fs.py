"""Small metadata I/O through the Hadoop FileSystem API (any URI Spark can read).

Used for file listings and for the tiny JSON records of ledgers and
pointers, where a Spark job per record would cost more than the record.
Data itself is always read and written by Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

_EPOCH = dt.datetime(1970, 1, 1)


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, uri: str) -> list[tuple]:
    """``(path, size, modified)`` of every regular file under ``uri``, sub-folders included.

    ``modified`` is the file system's modification time in UTC, zone-less.
    Every name is listed, also hidden and empty files. Only metadata is read.
    """
    root, fs = _fs(spark, uri)
    if not fs.exists(root):
        return []
    it = fs.listFiles(root, True)
    out = []
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), status.getLen(),
                    _EPOCH + dt.timedelta(milliseconds=status.getModificationTime())))
    return sorted(out)


def read_start(spark: SparkSession, uri: str, length: int) -> bytes:
    """The first ``length`` bytes of a file, or all of a shorter one."""
    path, fs = _fs(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def write_json_records(spark: SparkSession, folder: str, name: str, records: list[dict]) -> str:
    """Write ``records`` as one new JSON-lines file ``folder/name`` atomically.

    The file is written under a hidden name and renamed into place, so
    readers (which skip hidden names) never see a partial file. ``name``
    must be new: an existing file is never replaced.
    """
    jvm = spark.sparkContext._jvm
    target, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/.{name}.{uuid.uuid4().hex}")
    text = "".join(json.dumps(r, default=_iso) + "\n" for r in records)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {target}")
    return target.toString()


def _iso(v):
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    raise TypeError(type(v))


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists (a file or a folder)."""
    path, fs = _fs(spark, uri)
    return bool(fs.exists(path))


def list_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the immediate sub-folders of ``uri`` (empty when it does not exist)."""
    root, fs = _fs(spark, uri)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())
