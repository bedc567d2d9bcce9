"""Publishing rows as topic messages, from the executors.

A sink endpoint is ``kafka://host:port`` (needs the Kafka connector on the
classpath) or a folder, where messages are stored as Parquet with key, value
and topic (a folder assigns no partitions or offsets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.records import KAFKA_PREFIX

# JSON text of rows: nulls written, times in UTC ISO-8601 with microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def publish_rows(df: DataFrame, topic: str) -> DataFrame:
    """One keyless message per row: value is the row as a JSON object."""
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
                     .cast("binary").alias("value"))


def as_messages(df: DataFrame, topic: str) -> DataFrame:
    """Messages addressed to ``topic``: keeps key and value, drops any source topic."""
    key = F.col("key") if "key" in df.columns else F.lit(None)
    return df.select(F.lit(topic).alias("topic"), key.cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"))


def write_messages(messages: DataFrame, endpoint: str, mode: str = "append",
                   options: dict[str, str] | None = None) -> None:
    """Batch write of (topic, key, value) messages; tasks write their own rows."""
    if endpoint.startswith(KAFKA_PREFIX):
        opts = {"kafka.bootstrap.servers": endpoint[len(KAFKA_PREFIX):], **(options or {})}
        messages.write.format("kafka").options(**opts).save()
    else:
        messages.write.mode(mode).parquet(endpoint)


def stream_messages(messages: DataFrame, endpoint: str, checkpoint: str,
                    trigger: dict | None = None, options: dict[str, str] | None = None):
    """Continuous write of a message stream; a checkpoint and a topic column are required."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    if "topic" not in messages.columns:
        raise ValueError("messages need an output topic column")
    w = messages.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if endpoint.startswith(KAFKA_PREFIX):
        opts = {"kafka.bootstrap.servers": endpoint[len(KAFKA_PREFIX):], **(options or {})}
        return w.format("kafka").options(**opts).start()
    return w.format("parquet").option("path", endpoint).start()

