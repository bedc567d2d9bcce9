"""Versioned folders: each committed micro-batch writes ``<root>/v=<batch_id>``.

A version is committed when its ``_SUCCESS`` marker exists. A replayed batch
rewrites its own version from the last committed version before it, so a
restart neither loses nor applies a batch twice.
"""

from __future__ import annotations

import json
import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_running = threading.local()  # id of the streaming query whose batch this thread works on


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    fs, marker, _ = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def batch_of(spark: SparkSession, checkpoint: str):
    """Work on a micro-batch of the query with this checkpoint."""
    _running.query = json.loads(_read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
    try:
        yield
    finally:
        _running.query = None


def claim(spark: SparkSession, folder: str) -> None:
    """Refuse a folder that another checkpoint's batches were written to.

    Batches are numbered from 0 again with a new checkpoint; in an old folder they
    would be taken for batches that were written already.
    """
    query = getattr(_running, "query", None)
    if query is None:
        return
    owner = _read_text(spark, f"{folder.rstrip('/')}/_owner")
    if owner is None:
        fs, p, _ = _fs(spark, f"{folder.rstrip('/')}/_owner")
        out = fs.create(p)
        try:
            out.write(bytearray(query.encode()))
        finally:
            out.close()
    elif owner != query:
        raise ValueError(f"{folder} holds the output of another checkpoint; use a new folder, or its checkpoint")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a version of ``root``, unless an earlier attempt of the same batch did."""
    path = version_path(root, version)
    claim(df.sparkSession, root)
    if not committed(df.sparkSession, path):
        w = df.write.mode("overwrite")
        (w.partitionBy(*partition_by) if partition_by else w).parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))
