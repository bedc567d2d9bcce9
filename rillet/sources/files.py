"""Text, CSV and JDBC table readers, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line (``value``). Lines end at \\n, \\r\\n or \\r; terminators are dropped.

    As a stream, each new file in the folder is read once.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def csv_scan(spark: SparkSession, path: str, schema: str, sep: str = ";",
             header: bool = False, streaming: bool = False) -> DataFrame:
    """Typed rows of separated text files; a UTF-8 byte-order mark is not part of the data.

    An empty field reads as null. As a stream, each new file is read once.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(path))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole database table, read by ``num_partitions`` tasks over a numeric column range.

    Without a partition column the read is one task. Credentials come from
    ``properties`` given by the caller.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
