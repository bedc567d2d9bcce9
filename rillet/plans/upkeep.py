"""Queries that repair, compare and watch captured tables and the jobs that read them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import batch_sql, cdc, connectors, history, repair, snapshots, summaries
from rillet.plans.tables import load, table_path
from rillet.session import session_conf, state_partitions, work_dir
from rillet.sources.records import topic_stream
from rillet.streaming import jobs
from rillet.streaming.incremental import run_until_caught_up

# The period that cdc_undo_period takes back.
UNDO_FROM = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
UNDO_TO = dt.datetime(2026, 3, 2, 10, 15, tzinfo=dt.timezone.utc)


def cdc_sql_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the registered queries' current results that appeared or vanished at each refresh."""
    return snapshots.refreshed_results(load(spark, data_dir, "change_records"),
                                       batch_sql.registered_queries(load(spark, data_dir, "query_registry")),
                                       cdc.declared_columns(load(spark, data_dir, "source_columns")))


def cdc_undo_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change that restores each row altered from 10:00 to 10:15, such as by a faulty import."""
    return repair.undo_period(load(spark, data_dir, "change_records"), UNDO_FROM, UNDO_TO)


def cdc_erase_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change history, written anew without the contents of deleted rows."""
    out = f"{work_dir(spark, 'erased')}/history"
    repair.erase_deleted(load(spark, data_dir, "change_records")).write.parquet(out)
    return spark.read.parquet(out)


def cdc_test_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred current shipments with their couriers, to try out queries on."""
    return repair.extract(load(spark, data_dir, "change_records"), "shipments", "couriers", "courier_id")


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that had arrived but were not yet read, per topic partition and minute."""
    return history.consumer_lag(load(spark, data_dir, "change_records"), load(spark, data_dir, "batch_log"))


def warehouse_stock_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's stock and reservations as they stood every ten minutes."""
    return snapshots.stock_timeline(load(spark, data_dir, "change_records"))


def connector_capture_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored connectors that would capture the same table of the same database."""
    return connectors.capture_overlap(load(spark, data_dir, "connectors"))


def word_range_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, variety and frequent words of every time range, from stored 10-minute summaries."""
    w = work_dir(spark, "word-summaries")
    with session_conf(spark, state_partitions(spark)):
        run_until_caught_up(jobs.word_summaries(topic_stream(spark, table_path(data_dir, "text_records")),
                                                f"{w}/summaries", f"{w}/ckpt", {"availableNow": True}))
    return summaries.ranges(spark.read.parquet(f"{w}/summaries"))
