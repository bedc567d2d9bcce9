"""Queries over the job configuration: registered queries and declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.tables import load


def query_registry_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's query list in registration order; a text registered again is ignored."""
    reg = load(spark, data_dir, "query_registry")
    order = F.struct("registered_at", "query_id")
    first = (reg.groupBy("table_name", "query_text")
             .agg(F.min_by("query_id", order).alias("query_id"), F.min(order).alias("o")))
    w = Window.partitionBy("table_name").orderBy("o")
    return first.select("table_name", F.row_number().over(w).cast("int").alias("position"),
                        F.col("query_id").cast("int"), "query_text")


def query_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered tables that are not declared, and declared tables without a query."""
    reg = load(spark, data_dir, "query_registry").select("table_name").distinct()
    dec = load(spark, data_dir, "source_columns").select("table_name").distinct()
    undeclared = reg.join(dec, "table_name", "left_anti").withColumn("issue", F.lit("undeclared_table"))
    no_query = dec.join(reg, "table_name", "left_anti").withColumn("issue", F.lit("no_query"))
    return undeclared.unionByName(no_query)
