"""Loading stored tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import keep_repeated_fields
from rillet.sources.records import read_records

RECORD_TABLES = {"change_records", "text_records", "json_records"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in RECORD_TABLES:
        return read_records(spark, table_path(data_dir, name))
    keep_repeated_fields(spark)
    return spark.read.parquet(table_path(data_dir, name))
