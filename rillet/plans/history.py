"""Queries on the history of captured rows and of the jobs that read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.time import floor_time
from rillet.operators import batch_sql, cdc, history, scanner
from rillet.plans.cdc import STOCK, current_rows
from rillet.plans.tables import load


def cdc_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the captured tables: old and new value of every changed field."""
    return history.field_audit(load(spark, data_dir, "change_records"))


def cdc_replica_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the replicated rows with the batch that produced it."""
    return history.replica_versions(load(spark, data_dir, "change_records"),
                                    load(spark, data_dir, "batch_log"))


def cdc_sql_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of the live SQL job that received changes after they were run."""
    return history.late_windows(load(spark, data_dir, "change_records"),
                                load(spark, data_dir, "batch_log"),
                                load(spark, data_dir, "query_registry"))


def cdc_sql_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered query on the current contents of the captured tables."""
    schemas = cdc.declared_columns(load(spark, data_dir, "source_columns"))
    queries = batch_sql.registered_queries(load(spark, data_dir, "query_registry"))
    records = load(spark, data_dir, "change_records")
    return batch_sql.current_sql(
        spark, {t: current_rows(records, t, cols) for t, cols in schemas.items()}, queries)


def json_device_battery_trend(spark: SparkSession, data_dir: str,
                              threshold: float = 0.2) -> DataFrame:
    """Lowest battery level per scanner and hour, and whether it fell below ``threshold``."""
    msgs = scanner.messages(load(spark, data_dir, "json_records")).where("is_object")
    levels = msgs.select(J.string_or_null(F.col("m.device")).alias("device"),
                         floor_time("timestamp", 3600).alias("hour"),
                         scanner.number_or_null(F.col("m.battery")).alias("battery"))
    return (levels.where(F.col("device").isNotNull() & F.col("battery").isNotNull())
            .groupBy("device", "hour").agg(F.min("battery").alias("min_battery"))
            .withColumn("low", F.col("min_battery") < threshold))


def warehouse_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes beside scanner activity per warehouse and hour.

    Shows stock that moves without scans, and scanners that fail.
    """
    def units(image: str) -> Column:
        return F.try_variant_get(image, "$.qty", "bigint")
    hour = floor_time("timestamp", 3600).alias("hour")
    moves = cdc.valid_changes(load(spark, data_dir, "change_records"), [
        "op", hour, F.try_variant_get("after", "$.warehouse", "string").alias("warehouse"),
        F.coalesce(F.abs(units("after") - units("before")), F.lit(0)).alias("units")], [STOCK])
    stock = (moves.where(F.col("op") == "u").groupBy("warehouse", "hour")
             .agg(F.count(F.lit(1)).alias("stock_changes"), F.sum("units").alias("units_moved")))
    msgs = scanner.messages(load(spark, data_dir, "json_records")).where("is_object")
    failed = ((F.schema_of_variant("m.ok") == "BOOLEAN")
              & ~F.try_variant_get("m.ok", "$", "boolean"))
    scans = (msgs.select(hour, failed.alias("failed"), J.string_or_null(
        F.try_variant_get("m.loc", "$.wh", "variant")).alias("warehouse"))
        .groupBy("warehouse", "hour")
        .agg(F.count(F.lit(1)).alias("scans"), F.count_if("failed").alias("failed_scans")))
    counts = ["stock_changes", "units_moved", "scans", "failed_scans"]
    return (stock.where(F.col("warehouse").isNotNull())
            .join(scans.where(F.col("warehouse").isNotNull()), ["warehouse", "hour"], "full")
            .select("warehouse", "hour", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))
