"""Streaming jobs over topic records. Each takes a record stream (``topic_stream``)
and a checkpoint location, and returns the started ``StreamingQuery``.

Redelivered records are recognised by their offsets, however late they come, and a
first delivery is never dropped for being late (``once`` of ``incremental_run``).
Merges that give the same result when a record is applied twice skip this step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.time import batch_start, floor_time
from rillet.operators import batch_sql, cdc, ordered, scanner, snapshots, summaries, words
from rillet.sinks.topics import as_messages, publish_rows, write_messages
from rillet.sources.records import KAFKA_PREFIX, RECORD_ID
from rillet.streaming import buckets as keyed_buckets
from rillet.streaming import progress, tables
from rillet.streaming.incremental import console_preview, incremental_run, stream_tee, write_batch



# --- raw copies -------------------------------------------------------------

def ingest(stream: DataFrame, table_path: str, checkpoint: str,
           trigger: dict | None = None) -> StreamingQuery:
    """Copy every record once into a stored raw table: the record columns, by ``batch_id``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def mirror(stream: DataFrame, topic: str, endpoint: str, checkpoint: str,
           trigger: dict | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Write each record once to ``topic``, keeping key and value (tombstones included)."""
    if not topic:
        raise ValueError("an output topic is required")

    def process(batch: DataFrame, batch_id: int) -> None:
        send_batch(as_messages(batch, topic), endpoint, batch_id, options)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def send_batch(messages: DataFrame, endpoint: str, batch_id: int,
               options: dict[str, str] | None = None) -> None:
    """Publish one micro-batch of messages to a broker or a folder.

    A folder keeps one copy of a batch that runs again. A broker may get such a
    batch twice; it takes messages without looking at earlier ones.
    """
    if endpoint.startswith(KAFKA_PREFIX):
        write_messages(messages, endpoint, options=options)
    else:
        write_batch(messages, endpoint, batch_id)


# --- registered SQL per batch ---------------------------------------------

PENDING_COLUMNS = ["topic", "partition", "offset", "timestamp", "batch_start", "table_name",
                   "op", "after"]


Queries = dict[str, list[tuple[int, str]]]


def cdc_sql(stream: DataFrame, queries: Queries | Callable[[], Queries],
            schemas: dict[str, list[tuple[str, str, bool]]], out_dir: str,
            rejects_dir: str, checkpoint: str, trigger: dict | None = None,
            pending_dir: str | None = None, lateness_s: int = 60, idle_s: int = 3600,
            topic: str | None = None, endpoint: str | None = None,
            options: dict[str, str] | None = None) -> StreamingQuery:
    """Run every registered query on each 4-second batch of its table's new row images.

    Per micro-batch: invalid records go to ``rejects_dir/batch_id=N`` with the
    reason; each query's results go to ``out_dir/batch_id=N/query_id=Q``. The
    envelope is parsed once per micro-batch whatever the number of queries.

    A 4-second window can straddle micro-batches. With ``pending_dir``, a window
    is run once and whole: when every topic partition has passed its end by
    ``lateness_s``. Partitions that are silent for ``idle_s`` are not waited for.
    Rows of later windows are kept in ``pending_dir/v=N`` and join the next
    micro-batch; ``open_windows_sql`` shows what is left after a stop. Changes of
    a window that was run (from a partition nobody knew of, or a silent one) are
    listed in ``pending_dir/late`` and give no second result. Without
    ``pending_dir`` each micro-batch's windows run as they are.

    ``queries`` may be a function, called for every micro-batch, so that newly
    registered queries run from the next one on. With ``topic`` and ``endpoint``
    (a broker or a folder) every result row is also published as a message.
    """
    def due(batch: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        """The rows of windows that are complete now; the rest is stored."""
        spark = batch.sparkSession
        before, passed = progress.advance(batch, batch_id, f"{pending_dir}/progress", idle_s)
        slack = dt.timedelta(seconds=lateness_s)
        end = F.col("batch_start") + F.expr("INTERVAL 4 SECONDS")
        if before:
            over = end <= F.lit(before - slack)
            write_batch(changes.where(over), f"{pending_dir}/late", batch_id)
            changes = changes.where(~over)
        prev = tables.latest_version(spark, pending_dir, before=batch_id)
        if prev is not None:
            changes = changes.unionByName(spark.read.parquet(tables.version_path(pending_dir, prev)))
        complete = end <= F.lit(passed - slack)
        tables.write_version(changes.where(~complete), pending_dir, batch_id)
        return changes.where(complete)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = cdc.parse_changes(batch).persist()
        try:
            write_batch(parsed.where(~F.col("valid")).select(
                "topic", "partition", "offset", "timestamp", cdc.reject_reason().alias("reason"),
                F.col("text").alias("raw")), rejects_dir, batch_id)
            changes = (parsed.where(F.col("valid") & F.col("op").isin(cdc.ROW_IMAGE_OPS)
                                    & F.col("table_name").isin(list(schemas)))
                       .select(*PENDING_COLUMNS))
            # Every query of the batch reads the same ready rows: keep them once.
            ready = (due(batch, changes, batch_id) if pending_dir else changes).persist()
            try:
                now = queries() if callable(queries) else queries
                write_batch(batch_sql.cdc_sql(ready, now, schemas), out_dir, batch_id,
                            ["query_id"])
                if topic and endpoint:
                    # Published from the stored results: a repeated batch sends the same rows.
                    res = (spark.read.schema("query_id int, batch_start timestamp, result string")
                           .parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}"))
                    send_batch(batch_sql.result_messages(res, topic), endpoint, batch_id, options)
            finally:
                ready.unpersist()
        finally:
            parsed.unpersist()
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def open_windows_sql(spark: SparkSession, queries: Queries,
                     schemas: dict[str, list[tuple[str, str, bool]]],
                     pending_dir: str) -> DataFrame:
    """Results so far of the windows that a stopped job still holds back.

    The rows stay held: when the job resumes, it runs these windows once they
    are complete. At the end of a bounded replay these results are final.
    """
    last = tables.latest_version(spark, pending_dir)
    if last is None:
        return spark.createDataFrame([], "query_id int, batch_start timestamp, result string")
    rows = spark.read.parquet(tables.version_path(pending_dir, last))
    return batch_sql.cdc_sql(rows, queries, schemas)


# --- replicas -----------------------------------------------------------------

REPLICA_VALUES = ["lsn", "topic", "partition", "offset", "op", "after"]


def merge_changes(batch: DataFrame, batch_id: int, declared: list[str], state_dir: str,
                  rejects_dir: str, buckets: int = 16) -> DataFrame:
    """Merge one micro-batch of records into the replica state; returns the state after it.

    The state keeps, per table and key, the last change by (lsn, topic,
    partition, offset), deletes included, so a late older change never
    overwrites a newer one or revives a deleted row. It is stored in
    ``buckets`` per table; only those with changed keys are read and written.
    """
    parsed = cdc.parse_changes(batch)
    write_batch(parsed.where(~F.col("valid")).dropDuplicates(RECORD_ID).select(
        *RECORD_ID, cdc.reject_reason().alias("reason"), F.col("text").alias("raw")), rejects_dir, batch_id)
    ch = cdc.with_row_key(parsed.where(F.col("valid") & F.col("table_name").isin(declared)))

    def last(changes: DataFrame) -> DataFrame:
        return ordered.latest_per_key(changes, ["table_name", "id"], cdc.CHANGE_ORDER, REPLICA_VALUES)

    changed = last(ch.where(F.col("id").isNotNull()))
    state = keyed_buckets.merge(changed, last, state_dir, batch_id, buckets)
    return changed.limit(0) if state is None else state


def replica(stream: DataFrame, schemas: dict[str, list[tuple[str, str, bool]]],
            state_dir: str, rejects_dir: str, checkpoint: str,
            trigger: dict | None = None, buckets: int = 16) -> StreamingQuery:
    """Merge each micro-batch's changes into the stored replicas of the captured tables.

    A batch rewrites only the buckets of keys that it changes (see ``merge_changes``).
    """
    declared = list(schemas)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, batch_id, declared, state_dir, rejects_dir, buckets)
    return incremental_run(stream, process, checkpoint, trigger)


def live_status_counts(stream: DataFrame, state_dir: str, out_dir: str, rejects_dir: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Current shipments and exact declared value per status, rewritten after each batch.

    The current rows live in the replica state (see ``merge_changes``); each
    micro-batch merges its changes, then writes the per-status totals of the
    new state to ``out_dir/batch_id=N``.
    """
    cols = [("status", "string", False), ("declared_value", "decimal(18,2)", False)]

    def process(batch: DataFrame, batch_id: int) -> None:
        state = merge_changes(batch, batch_id, ["shipments"], state_dir, rejects_dir)
        cur = (state.where(F.col("op") != "d")
               .select(*cdc.typed_image("after", cols)))
        totals = (cur.groupBy("status")
                  .agg(F.count(F.lit(1)).alias("shipments"),
                       F.sum("declared_value").cast("decimal(38,2)").alias("declared_total")))
        write_batch(totals, out_dir, batch_id)
    return incremental_run(stream, process, checkpoint, trigger)


def read_replica(spark: SparkSession, state_dir: str, table: str,
                 columns: list[tuple[str, str, bool]]) -> DataFrame | None:
    """The current rows of one table as of the last merged batch."""
    held = [p for p in keyed_buckets.parts(spark, state_dir) if p.table_name == table]
    state = keyed_buckets.read_parts(spark, state_dir, held)
    if state is None:
        return None
    return (state.where(F.col("op") != "d")
            .select(*cdc.typed_image("after", columns)))


def result_changes(stream: DataFrame, queries: Queries | Callable[[], Queries],
                   schemas: dict[str, list[tuple[str, str, bool]]], work_dir: str, checkpoint: str,
                   topic: str, endpoint: str, trigger: dict | None = None,
                   options: dict[str, str] | None = None) -> StreamingQuery:
    """Keep the registered queries' results on current tables, and publish what changes.

    Each micro-batch is a refresh: its changes are merged into the replicas, the queries
    run on them, and the rows that appeared or vanished since the last refresh go to
    ``topic`` as messages of query_id, refresh, result and copies. A consumer that adds
    up the copies holds the exact results. Queries that cannot run are listed with the
    reason in ``work_dir/problems``. Replicas, results and changes are stored per refresh,
    so a stop in between neither loses nor repeats a change.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = merge_changes(batch, batch_id, list(schemas), f"{work_dir}/state",
                              f"{work_dir}/rejects").where("op <> 'd'")
        rows = {t: state.where(F.col("table_name") == t).select(*cdc.typed_image("after", cols))
                for t, cols in schemas.items()}
        problems: list[tuple[int, str]] = []
        results = batch_sql.current_sql(spark, rows, queries() if callable(queries) else queries, problems)
        now = spark.read.parquet(tables.write_version(results, f"{work_dir}/results", batch_id)).withColumn("at", F.lit(1))
        prev = tables.latest_version(spark, f"{work_dir}/results", before=batch_id)
        if prev is not None:
            now = now.unionByName(spark.read.parquet(tables.version_path(f"{work_dir}/results", prev))
                                  .withColumn("at", F.lit(0)))
        changed = (snapshots.result_changes(now, "at", 1).where("at = 1")
                   .select("query_id", F.lit(batch_id).alias("refresh"), "result", "copies"))
        write_batch(changed, f"{work_dir}/changes", batch_id)
        write_batch(spark.createDataFrame(problems, "query_id int, reason string"), f"{work_dir}/problems", batch_id)
        stored = spark.read.schema(changed.schema).parquet(f"{work_dir}/changes/batch_id={batch_id}")
        send_batch(publish_rows(stored, topic), endpoint, batch_id, options)
    return incremental_run(stream, process, checkpoint, trigger)


# --- text -------------------------------------------------------------------

def _tokens(records: DataFrame) -> DataFrame:
    """Tokens of each record's text with the 4-second batch they arrived in."""
    lines = words.record_values(records, dedup=False).select(batch_start("timestamp").alias("batch_start"), "value")
    return words.split_words(lines, keep=["batch_start"], with_pos=False)


def word_count_total(stream: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running word counts over the whole stream; each batch writes the updated table.

    Counts live in the state store (one row per distinct word), so each
    micro-batch only reads its own new lines.
    """
    lines = words.record_values(stream.dropDuplicates(RECORD_ID), dedup=False)
    toks = words.split_words(lines.select("value"), keep=[], with_pos=False)
    counts = words.word_counts(toks)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)
    w = (counts.writeStream.outputMode("complete").foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()


def word_summaries(stream: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Add summaries of each micro-batch's messages, by block of time (see ``summaries``).

    Earlier messages and summaries are not read again; ``summaries.ranges`` merges them.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = words.record_values(batch, dedup=False).select("timestamp", "value")
        write_batch(summaries.summarize(lines), out_dir, batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def words_view(stream: DataFrame, out_dir: str, checkpoint: str,
               trigger: dict | None = None, show_rows: int = 20) -> StreamingQuery:
    """Tokens of each batch exposed as the view ``words``; ``SELECT * FROM words`` is
    shown (up to ``show_rows`` rows) and stored per micro-batch."""
    preview = console_preview(show_rows)

    def process(batch: DataFrame, batch_id: int) -> None:
        res = batch_sql.batch_sql(_tokens(batch), "words", "SELECT * FROM words")
        preview(res, batch_id)
        write_batch(res, out_dir, batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def split_stamp_publish(stream: DataFrame, topic: str, endpoint: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Each token as a keyless message stamped with its 4-second batch time, written by tasks."""
    stamped = F.concat("word", F.lit(" @ "), F.date_format("batch_start", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))

    def process(batch: DataFrame, batch_id: int) -> None:
        send_batch(as_messages(_tokens(batch).select(stamped.alias("value")), topic), endpoint, batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def expr_chain(stream: DataFrame, steps: list, topic: str, endpoint: str, checkpoint: str,
               trigger: dict | None = None, echo_rows: int = 20,
               options: dict[str, str] | None = None) -> StreamingQuery:
    """Echo raw records to the console and write the expression chain's output to ``topic``.

    One read of the source feeds both outputs (``stream_tee``); the result is
    published per micro-batch to a broker or a folder (see ``send_batch``).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        send_batch(as_messages(words.expr_chain(batch, steps), topic), endpoint, batch_id, options)
    return stream_tee(stream, [console_preview(echo_rows), publish], checkpoint, trigger, once=True)


# --- change-derived outputs -----------------------------------------------

def stock_alerts(stream: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Continuously write an alert for each stock change with more reserved than on hand."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(cdc.stock_alerts(cdc.parse_changes(batch).where("valid")), out_dir, batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


WINDOW = ["table_name", "window_start"]


def windowed_changes(stream: DataFrame, out_dir: str, checkpoint: str, lateness_min: int = 10,
                     trigger: dict | None = None, idle_s: int = 3600) -> StreamingQuery:
    """Changes per table and one-minute window of commit time, each window given once.

    A change counts when it arrives at most ``lateness_min`` minutes after its
    window ends, otherwise it is dropped. A window is final, and written to
    ``out_dir/final``, once every topic partition has passed that limit. Dropped
    changes are written to ``out_dir/late`` when they arrive, also after their
    window; so are changes that would have counted but come from a partition that
    was silent or unknown when the window was given. Only open windows are kept
    (``out_dir/open``). ``window_totals`` adds up all three.
    """
    span = F.expr(f"INTERVAL {1 + lateness_min} MINUTES")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, passed = progress.advance(batch, batch_id, f"{out_dir}/progress", idle_s)
        limit = F.col("window_start") + span
        # Tasks count their own changes before the counts meet.
        counts = (cdc.parse_changes(batch).where("valid")
                  .select("table_name", "timestamp",
                          floor_time(F.timestamp_millis("ts_ms"), 60).alias("window_start"))
                  .groupBy(*WINDOW, (F.col("timestamp") > limit).alias("dropped"))
                  .agg(F.count(F.lit(1)).alias("n")))
        given = limit < F.lit(before) if before else F.lit(False)
        write_batch(counts.where(F.col("dropped") | given), f"{out_dir}/late", batch_id)
        windows = counts.where(~F.col("dropped") & ~given).select(*WINDOW, "n")
        prev = tables.latest_version(spark, f"{out_dir}/open", before=batch_id)
        if prev is not None:
            windows = windows.unionByName(spark.read.parquet(tables.version_path(f"{out_dir}/open", prev)))
        windows = windows.groupBy(*WINDOW).agg(F.sum("n").alias("n"))
        final = limit < F.lit(passed)
        write_batch(windows.where(final), f"{out_dir}/final", batch_id)
        tables.write_version(windows.where(~final), f"{out_dir}/open", batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counted and dropped changes of every window so far, from all that the job has written."""
    counted = [spark.read.parquet(f"{out_dir}/final").select(*WINDOW, "n", F.lit(False).alias("dropped")),
               tables.read_latest(spark, f"{out_dir}/open").select(*WINDOW, "n", F.lit(False).alias("dropped"))]
    parts = spark.read.parquet(f"{out_dir}/late").select(*WINDOW, "n", "dropped")
    for part in counted:
        parts = parts.unionByName(part)
    return (parts.groupBy(*WINDOW).agg(F.sum(F.when(~F.col("dropped"), F.col("n")).otherwise(0)).alias("n"),
                                       F.sum(F.when(F.col("dropped"), F.col("n")).otherwise(0)).alias("dropped"))
            .where("n > 0"))


# --- JSON messages ------------------------------------------------------------

def json_table(stream: DataFrame, out_dir: str, rejects_dir: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Typed scanner readings per micro-batch, with non-object messages set aside.

    Readings go to ``out_dir/batch_id=N``; records whose value is no JSON
    object go to ``rejects_dir/batch_id=N`` with the reason (null, empty,
    malformed, not_object) and the raw text.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = scanner.messages(batch).persist()
        try:
            write_batch(scanner.typed_readings(msgs), out_dir, batch_id)
            write_batch(msgs.where(~F.col("is_object")).select(
                "partition", "offset", scanner.reject_reason().alias("reason"),
                F.col("text").alias("raw")), rejects_dir, batch_id)
        finally:
            msgs.unpersist()
    return incremental_run(stream, process, checkpoint, trigger, once=True)
