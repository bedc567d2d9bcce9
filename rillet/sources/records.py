"""Topic records, read from a broker or from stored record tables.

Every record DataFrame has the broker's record shape (``RECORD_SCHEMA``). A
source is either ``kafka://host:port,host:port`` (needs the Kafka connector on
the classpath) or a folder / file of Parquet record tables with that shape, which
is how stored topics and tests feed the same operators.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import keep_repeated_fields

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Columns that identify one record; redelivered copies repeat them.
RECORD_ID = ["topic", "partition", "offset"]

KAFKA_PREFIX = "kafka://"


def kafka_options(bootstrap: str, *, topics: list[str] | str | None = None,
                  pattern: str | None = None, starting_offsets: str = "earliest",
                  ending_offsets: str | None = None, tls: dict[str, str] | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``format("kafka")`` built in one place.

    ``tls`` takes keystore/truststore settings given by the caller (for mutual
    TLS: ``keystore.location``, ``keystore.password``, ``key.password``,
    ``truststore.location``, ``truststore.password``); they are passed with the
    ``kafka.ssl.`` prefix and host-name verification stays on.
    """
    opts: dict[str, str] = {"kafka.bootstrap.servers": bootstrap,
                            "startingOffsets": starting_offsets}
    if pattern:
        opts["subscribePattern"] = pattern
    elif topics:
        opts["subscribe"] = topics if isinstance(topics, str) else ",".join(topics)
    else:
        raise ValueError("a topic list or a pattern is required")
    if ending_offsets:
        opts["endingOffsets"] = ending_offsets
    return opts | tls_options(tls) | (extra or {})


def tls_options(tls: dict[str, str] | None) -> dict[str, str]:
    """Keystore and truststore settings as broker options, for reading and writing alike."""
    if not tls:
        return {}
    return {"kafka.security.protocol": "SSL", **{f"kafka.ssl.{k}": v for k, v in tls.items()}}


def broker_bounds(topic: str, start: dict[int, int] | None = None,
                  end: dict[int, int] | None = None) -> dict[str, str]:
    """Broker options that read ``topic`` between offsets per partition, both included.

    The broker reads only these records. A partition named in one of the two starts
    at its earliest or ends at its latest offset by default; all partitions of the
    topic must be named when any is.
    """
    partitions = sorted({*(start or {}), *(end or {})})
    if not partitions:
        return {"startingOffsets": "earliest", "endingOffsets": "latest"}
    first = {str(p): (start or {}).get(p, -2) for p in partitions}  # -2: earliest
    last = {str(p): end[p] + 1 if p in (end or {}) else -1 for p in partitions}  # -1: latest; ends are exclusive
    return {"startingOffsets": json.dumps({topic: first}), "endingOffsets": json.dumps({topic: last})}


def _parquet_reader(spark: SparkSession, source: str, streaming: bool):
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(RECORD_SCHEMA)
    path = source
    if not streaming and os.path.isfile(source):
        return reader, path
    if streaming and source.endswith(".parquet") and os.path.isfile(source):
        # A stream watches a folder; restrict it to the one named file.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        path = os.path.dirname(source) or "."
    return reader, path


def read_records(spark: SparkSession, source: str, topics: list[str] | None = None,
                 options: dict[str, str] | None = None, tls: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of topic records (a replay), in the record shape.

    ``broker_bounds`` gives the ``options`` for a part of a topic.
    """
    keep_repeated_fields(spark)
    if source.startswith(KAFKA_PREFIX):
        opts = kafka_options(source[len(KAFKA_PREFIX):], topics=topics,
                             ending_offsets="latest", tls=tls, extra=options)
        df = spark.read.format("kafka").options(**opts).load()
    else:
        reader, path = _parquet_reader(spark, source, streaming=False)
        df = reader.options(**(options or {})).parquet(path)
    df = df.select(*RECORD_COLUMNS)
    if topics and not source.startswith(KAFKA_PREFIX):
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def topic_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                 options: dict[str, str] | None = None, tls: dict[str, str] | None = None) -> DataFrame:
    """Unbounded read of topic records as a streaming DataFrame.

    For a broker the stream starts at the earliest offset unless
    ``startingOffsets`` is given; the position is kept by the checkpoint of
    the query that consumes the stream. For stored records, new files in the
    folder become new micro-batches (``maxFilesPerTrigger`` bounds their size).
    """
    keep_repeated_fields(spark)
    if source.startswith(KAFKA_PREFIX):
        extra = dict(options or {})
        start = extra.pop("startingOffsets", "earliest")
        opts = kafka_options(source[len(KAFKA_PREFIX):], topics=topics,
                             starting_offsets=start, tls=tls, extra=extra)
        df = spark.readStream.format("kafka").options(**opts).load()
    else:
        reader, path = _parquet_reader(spark, source, streaming=True)
        df = reader.options(**(options or {})).parquet(path)
    df = df.select(*RECORD_COLUMNS)
    if topics and not source.startswith(KAFKA_PREFIX):
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def topic_replay(records: DataFrame, topic: str,
                 start: dict[int, int] | None = None,
                 end: dict[int, int] | None = None) -> DataFrame:
    """Records of one topic between per-partition start and end offsets (inclusive).

    Missing bounds mean the earliest and the latest offset present. Redelivered
    copies count once. When reading from a broker, give ``read_records`` the same
    bounds (``broker_bounds``), so that other records are not sent at all.
    """
    df = records.where(F.col("topic") == topic)
    if start:
        cond = F.lit(False)
        for p, o in start.items():
            cond = cond | ((F.col("partition") == p) & (F.col("offset") >= o))
        df = df.where(cond)
    if end:
        cond = F.lit(False)
        for p, o in end.items():
            cond = cond | ((F.col("partition") == p) & (F.col("offset") <= o))
        df = df.where(cond)
    return (df.dropDuplicates(RECORD_ID)
            .select("key", "value", "partition", "offset", "timestamp"))


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are the same record.

    Copies repeat the whole row, so which copy survives does not matter. The
    shuffle is keyed on the record id, which is spread evenly whatever the
    topic or key skew.
    """
    return records.dropDuplicates(RECORD_ID)
