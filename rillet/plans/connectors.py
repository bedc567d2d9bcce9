"""Queries over the connector administration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import cdc, connectors as C
from rillet.plans.tables import load
from rillet.sinks.topics import publish_rows

LISTING_TOPIC = "ops.connector-listing"


def _conn(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "connectors").select("name", "config")


def _reqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "connector_requests")


def _running(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "running_connectors")


def json_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored config with the connector class and slot name set."""
    return C.json_overlay(_conn(spark, data_dir))


def connector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector table after the add requests."""
    return C.apply_adds(_conn(spark, data_dir), _reqs(spark, data_dir))


def connector_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector table after the update requests (last update per name wins)."""
    return C.apply_updates(_conn(spark, data_dir), _reqs(spark, data_dir))


def connector_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector table after the delete requests."""
    return C.apply_deletes(_conn(spark, data_dir), _reqs(spark, data_dir))


def connector_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds for desired connectors that do not run, deletes for running ones not desired."""
    return C.sync(_conn(spark, data_dir), _running(spark, data_dir))


def connector_force_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every running connector (phase 1), then add every desired one (phase 2)."""
    return C.force_sync(_conn(spark, data_dir), _running(spark, data_dir))


def connector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each desired connector runs and in which state; running ones nobody asked for."""
    return C.health(_conn(spark, data_dir), _running(spark, data_dir))


def connector_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names stored more than once, or equal up to case and surrounding spaces."""
    return C.duplicate_names(_conn(spark, data_dir))


def connector_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of each stored config: null, unparsable, missing database setting, non-string value."""
    return C.config_problems(_conn(spark, data_dir))


def connector_config_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per setting of each stored config."""
    return C.config_settings(_conn(spark, data_dir))


def connector_service_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The body posted to the connector service for each stored connector."""
    return C.service_payload(_conn(spark, data_dir))


def connector_requests_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector table after replaying the whole request log in order."""
    return C.replay_requests(_conn(spark, data_dir), _reqs(spark, data_dir))[0]


def connector_requests_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the log that change nothing, with the reason."""
    return C.ignored_requests(_conn(spark, data_dir), _reqs(spark, data_dir))


def cdc_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector table as snapshot change events keyed by name."""
    return cdc.encode_changes(_conn(spark, data_dir), "connectors", ["name"], "r")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-connector listing as keyless JSON messages on the listing topic."""
    return publish_rows(_running(spark, data_dir), LISTING_TOPIC).select(
        "topic", "key", F.col("value").cast("string").alias("value"))
