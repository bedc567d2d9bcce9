"""Queries answered by running a streaming job to the end of the stored records.

Each call starts the job with ``availableNow`` on the stored record table,
writes into a fresh folder under the session's checkpoint root and returns the
job's output read back. Restarting the same job on the same checkpoint resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import cdc
from rillet.plans.tables import load, table_path
from rillet.session import session_conf, state_partitions, work_dir
from rillet.sources.records import RECORD_COLUMNS, topic_stream
from rillet.streaming import jobs, overdue
from rillet.streaming.incremental import run_until_caught_up

MIRROR_TOPIC = "depot.mirror"
ONCE = {"availableNow": True}


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return topic_stream(spark, table_path(data_dir, name))


def topic_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All change records copied once into a stored raw table by a streaming job."""
    w = work_dir(spark, "ingest")
    with session_conf(spark, state_partitions(spark)):
        run_until_caught_up(jobs.ingest(_stream(spark, data_dir, "change_records"),
                                        f"{w}/table", f"{w}/ckpt", ONCE))
    return spark.read.parquet(f"{w}/table").select(*RECORD_COLUMNS)


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change records mirrored once each to the mirror topic by a streaming job."""
    w = work_dir(spark, "mirror")
    with session_conf(spark, state_partitions(spark)):
        run_until_caught_up(jobs.mirror(_stream(spark, data_dir, "change_records"), MIRROR_TOPIC,
                                        f"{w}/topic", f"{w}/ckpt", ONCE))
    return spark.read.parquet(f"{w}/topic").select("topic", "key", "value")


def cdc_table_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock_levels replica kept by the streaming merge job."""
    schemas = cdc.declared_columns(load(spark, data_dir, "source_columns"))
    w = work_dir(spark, "replica")
    with session_conf(spark, state_partitions(spark)):
        run_until_caught_up(jobs.replica(_stream(spark, data_dir, "change_records"), schemas,
                                         f"{w}/state", f"{w}/rejects", f"{w}/ckpt", ONCE))
    rep = jobs.read_replica(spark, f"{w}/state", "stock_levels", schemas["stock_levels"])
    if rep is None:
        return spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t, _ in
                                                  schemas["stock_levels"]))
    return rep


def shipment_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments that stayed, or still are, in one status before delivery for more than an hour."""
    w = work_dir(spark, "overdue")
    with session_conf(spark, state_partitions(spark)):
        run_until_caught_up(overdue.overdue_alerts(_stream(spark, data_dir, "change_records"),
                                                   f"{w}/work", f"{w}/ckpt", trigger=ONCE))
    return overdue.current_alerts(spark, f"{w}/work")


def word_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts kept in the state store by a streaming job; the final table."""
    w = work_dir(spark, "wordcount")
    with session_conf(spark, state_partitions(spark)):
        run_until_caught_up(jobs.word_count_total(_stream(spark, data_dir, "text_records"),
                                                  f"{w}/out", f"{w}/ckpt", ONCE))
    out = spark.read.parquet(f"{w}/out")
    last = out.agg(F.max("batch_id")).first()[0]
    return out.where(F.col("batch_id") == last).select("word", "count")
