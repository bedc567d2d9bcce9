"""Session helpers: a configured SparkSession and a shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library relies on: UTC times, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and must be a shared file
    system; without it an error is raised. Only a local session gets a fresh
    local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="rillet-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]):
    """Set session settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """Shuffle settings for a stateful streaming run: one state partition per core.

    A streaming query fixes its number of state partitions at its first
    start (the checkpoint keeps it); the cluster's parallelism is a size that
    neither idles cores nor opens a state store per small shuffle partition.
    """
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


def keep_repeated_fields(spark: SparkSession) -> None:
    """Let a JSON field given twice keep its last value.

    Spark otherwise reads an object with a repeated field as null. The setting
    acts when a query runs, so it stays set on the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
