"""Queries over the change stream of the depot database (``change_records``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import decode_utf8
from rillet.functions.time import floor_time, millis_between
from rillet.operators import batch_sql, cdc, ordered, words
from rillet.operators.sequence import neighbors, running
from rillet.plans.tables import load
from rillet.session import checkpoint_root
from rillet.sources.records import RECORD_ID, dedup_records
from rillet.sources.records import topic_replay as _replay


SHIPMENTS = "shipments"
STOCK = "stock_levels"
COURIERS = "couriers"


def _after(field: str, dtype: str) -> Column:
    """One typed field of the new row image."""
    return F.try_variant_get("after", f"$.{field}", dtype).alias(field)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "change_records")


def cdc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered query on each 4-second batch of its table's new row images."""
    schemas = cdc.declared_columns(load(spark, data_dir, "source_columns"))
    queries = batch_sql.registered_queries(load(spark, data_dir, "query_registry"))
    return batch_sql.cdc_sql(row_images(spark, data_dir, schemas), queries, schemas)


def row_images(spark: SparkSession, data_dir: str,
               schemas: dict[str, list[tuple[str, str, bool]]]) -> DataFrame:
    """New row images of the declared tables with their 4-second batch."""
    changes = cdc.valid_changes(_changes(spark, data_dir),
                                ["batch_start", "table_name", "op", "after"], list(schemas))
    # Every query reads the same parsed row images: write them once to the
    # checkpoint folder instead of parsing the records again per query.
    changes = changes.where(F.col("op").isin(cdc.ROW_IMAGE_OPS))
    checkpoint_root(spark)
    return changes.checkpoint()


def cdc_flagship_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 4-second batch and shipment status: changes and exact declared value total."""
    ch = cdc.valid_changes(_changes(spark, data_dir), [
        "batch_start", "op", _after("status", "string"),
        _after("declared_value", "decimal(18,2)").alias("v")], [SHIPMENTS])
    return (ch.where(F.col("op").isin(cdc.ROW_IMAGE_OPS)).groupBy("batch_start", "status")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("v").cast("double").alias("declared_total")))


# --- records and routing ----------------------------------------------------


def cdc_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change record once, however often it was delivered."""
    return (dedup_records(_changes(spark, data_dir))
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def record_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the change topics with key and value as text."""
    return words.record_metadata(dedup_records(_changes(spark, data_dir)))


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source table and kind of change of each record; unusable records flagged."""
    return cdc.route(_changes(spark, data_dir))


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that are no usable change event, with the reason."""
    return cdc.rejects(_changes(spark, data_dir))


def cdc_after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed new row images of shipments, one per c/u/r change, with record position."""
    schemas = cdc.declared_columns(load(spark, data_dir, "source_columns"))
    ch = cdc.valid_changes(_changes(spark, data_dir), ["table_name", "op", "after"],
                           [SHIPMENTS])
    return cdc.after_image(ch, SHIPMENTS, schemas[SHIPMENTS], keep=["partition", "offset"])


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The couriers topic from its earliest to its latest offsets, each record once."""
    return _replay(_changes(spark, data_dir), "depot.public.couriers")


# --- counts -------------------------------------------------------------------

def cdc_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes per 4-second batch, table and kind of change."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["batch_start", "table_name", "op"])
    return ch.groupBy("batch_start", "table_name", "op").agg(F.count(F.lit(1)).alias("n"))


def cdc_change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes by table, op and hour, with per-table subtotals and a grand total."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["timestamp", "table_name", "op"])
    hourly = ch.select("table_name", "op", floor_time("timestamp", 3600).alias("hour"))
    return (hourly.rollup("table_name", "op", "hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.grouping_id("table_name", "op", "hour").alias("__g"))
            .where(F.col("__g").isin(0, 3, 7))
            .select("table_name", "op", "hour",
                    F.when(F.col("__g") == 0, 0).when(F.col("__g") == 3, 1)
                    .otherwise(2).cast("int").alias("level"), "n"))


def cdc_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of arrival lag per table and hour."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["timestamp", "table_name", "ts_ms"])
    lag = ch.select("table_name", floor_time("timestamp", 3600).alias("hour"),
                    millis_between(F.col("timestamp"), F.col("ts_ms")).alias("lag_ms"))
    q = ordered.approx_quantile_row("lag_ms", [0.5, 0.95, 0.99])
    return (lag.groupBy("table_name", "hour")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("table_name", "hour", "n",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def _keyed(spark: SparkSession, data_dir: str, extra: list[str | Column],
           tables: list[str] | None = None) -> DataFrame:
    return cdc.valid_changes(_changes(spark, data_dir), ["table_name", "id", "op", *extra], tables)


def cdc_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct changed rows per table and hour, with the exact change count."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["table_name", "id", "timestamp"])
    return (ch.groupBy("table_name", floor_time("timestamp", 3600).alias("hour"))
            .agg(F.approx_count_distinct("id", 0.01).alias("keys"),
                 F.count(F.lit(1)).alias("changes")))


def cdc_hot_keys_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most often changed rows of each table."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["table_name", "id"])
    counts = (ch.groupBy("table_name", "id")
              .agg(F.count(F.lit(1)).alias("n")))
    top = ordered.top_k_per_group(counts, ["table_name"],
                                  [F.col("n").desc(), F.col("id").asc_nulls_last()], 10,
                                  salt_on=["id"])
    return top.select("table_name", F.col("rank").cast("int"), "id", "n")


def cdc_partition_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, record and delivery counts and last arrival per topic partition."""
    recs = _changes(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    per_offset = (recs.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("d"), F.max("timestamp").alias("t")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"), F.sum("d").alias("deliveries"),
                 F.max("t").alias("last_arrival"))
            .select("topic", "partition", "first_offset", "last_offset",
                    (F.col("last_offset") + 1).alias("next_offset"),
                    "records", "deliveries", "last_arrival"))


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets within each topic partition."""
    recs = _changes(spark, data_dir).select("topic", "partition", "offset")
    return ordered.missing_runs(recs, ["topic", "partition"], "offset")


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last batch, and count, of each top-level field of each table's after images."""
    names = F.map_keys(F.try_variant_get("after", "$", "map<string,variant>"))
    ch = cdc.valid_changes(_changes(spark, data_dir),
                           ["batch_start", "table_name", names.alias("fields")])
    fields = ch.select("table_name", "batch_start", F.explode("fields").alias("field"))
    return (fields.groupBy("table_name", "field")
            .agg(F.min("batch_start").alias("first_batch"),
                 F.max("batch_start").alias("last_batch"),
                 F.count(F.lit(1)).alias("changes")))


def cdc_windowed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per table and minute of commit time; arrivals over 10 min after the window are dropped."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["timestamp", "table_name", "ts_ms"])
    w = ch.select("table_name", "timestamp",
                  floor_time(F.timestamp_millis("ts_ms"), 60).alias("window_start"))
    late = F.col("timestamp") > F.col("window_start") + F.expr("INTERVAL 11 MINUTES")
    return (w.groupBy("table_name", "window_start")
            .agg(F.count(F.when(~late, 1)).alias("n"), F.count(F.when(late, 1)).alias("dropped"))
            .where(F.col("n") > 0))


def cdc_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes that leave more units reserved than on hand."""
    ch = cdc.valid_changes(_changes(spark, data_dir), ["table_name", "op", "after", "lsn", "ts_ms"],
                           [STOCK])
    return cdc.stock_alerts(ch)


# --- current state from the whole history ----------------------------------

def current_rows(records: DataFrame, table: str,
                 columns: list[tuple[str, str, bool]]) -> DataFrame:
    """Current rows of one table: each key's last change unless it is a delete.

    The last change is the same however often a record was delivered, so this
    is one aggregation of the typed columns, without a dedup before it.
    """
    ch = cdc.keyed_changes(records, [table]).select(
        "id", *cdc.CHANGE_ORDER, "op", F.struct(*cdc.typed_image("after", columns)).alias("row"))
    last = ordered.latest_per_key(ch, ["id"], cdc.CHANGE_ORDER, ["op", "row"])
    return last.where(F.col("op") != "d").select("row.*")


def cdc_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of shipments rebuilt from the whole change history."""
    schemas = cdc.declared_columns(load(spark, data_dir, "source_columns"))
    return current_rows(_changes(spark, data_dir), SHIPMENTS, schemas[SHIPMENTS])


def cdc_live_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments and their exact declared value per status."""
    cols = [("status", "string", False), ("declared_value", "decimal(18,2)", False)]
    cur = current_rows(_changes(spark, data_dir), SHIPMENTS, cols)
    return (cur.groupBy("status")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum("declared_value").cast("decimal(38,2)").alias("declared_total")))


def cdc_courier_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments per courier and status, with the courier's current name."""
    ch = _changes(spark, data_dir)
    ships = current_rows(ch, SHIPMENTS, [("courier_id", "bigint", False),
                                         ("status", "string", False)])
    couriers = current_rows(ch, COURIERS, [("id", "bigint", True), ("name", "string", False)])
    counts = (ships.where(F.col("courier_id").isNotNull())
              .groupBy("courier_id", "status").agg(F.count(F.lit(1)).alias("shipments")))
    names = couriers.where(F.col("id").isNotNull()).select(
        F.col("id").alias("courier_id"), F.col("name").alias("courier_name"))
    # One current row per courier id; a plain left join keeps counts whole.
    return counts.join(names, "courier_id", "left")


# --- per-key sequences ------------------------------------------------------

def cdc_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of stock_levels rows: one version per c/u/r change."""
    seq = _keyed(spark, data_dir, ["lsn", _after("qty", "int"), _after("reserved", "int"),
                                   F.timestamp_millis("ts_ms").alias("valid_from")], [STOCK])
    seq = neighbors(seq, ["table_name", "id"], cdc.CHANGE_ORDER, ["valid_from"])
    return (seq.where(F.col("op") != "d")
            .select("id", "lsn", "valid_from", F.col("next_valid_from").alias("valid_to"),
                    "qty", "reserved", F.col("next_valid_from").isNull().alias("is_current")))


def cdc_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often shipments move from one status to another over the whole history."""
    seq = _keyed(spark, data_dir, ["lsn", _after("status", "string")], [SHIPMENTS])
    seq = neighbors(seq, ["table_name", "id"], cdc.CHANGE_ORDER, ["op", "status"])
    moves = seq.where((F.col("op") != "d") & (F.col("prev_op") != "d")
                      & ~F.col("status").eqNullSafe(F.col("prev_status")))
    return (moves.groupBy(F.col("prev_status").alias("from_status"),
                          F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n")))


def cdc_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived after a newer change (greater lsn) of the same row."""
    ch = _keyed(spark, data_dir, ["lsn", "ts_ms", "timestamp"])
    seq = running(ch, ["table_name", "id"], cdc.CHANGE_ORDER, "timestamp", "__later_min",
                  how="min", following=True, inclusive=False)
    return (seq.where(F.col("__later_min") < F.col("timestamp"))
            .select("table_name", "id", "lsn", F.col("timestamp").alias("arrived"),
                    millis_between(F.col("timestamp"), F.col("ts_ms")).alias("delay_ms")))


def cdc_shipment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of changes per shipment separated by 30 minutes or more of quiet."""
    ev = cdc.valid_changes(_changes(spark, data_dir),
                           ["id", F.timestamp_millis("ts_ms").alias("t")], [SHIPMENTS])
    order = ["t", "topic", "partition", "offset"]
    ev = neighbors(ev, ["id"], order, ["t"])
    gap = F.col("t") - F.col("prev_t")
    starts = ev.withColumn("__start", F.when(
        F.col("prev_t").isNull() | (gap >= F.expr("INTERVAL 30 MINUTES")), F.col("t")))
    sess = running(starts.drop("prev_t", "next_t"), ["id"], order, "__start", "session_start")
    return (sess.groupBy("id", "session_start")
            .agg(F.max("t").alias("session_end"), F.count(F.lit(1)).alias("changes")))


def cdc_courier_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment change with the courier row as of the change's source position."""
    ch = _keyed(spark, data_dir, ["lsn", *[_after(f, t) for f, t in (
        ("courier_id", "bigint"), ("name", "string"), ("region", "string"))]],
        [SHIPMENTS, COURIERS])
    images = ch.where(F.col("op").isin(cdc.ROW_IMAGE_OPS))
    ships = (images.where(F.col("table_name") == SHIPMENTS)
             .select(F.col("id").alias("ship_id"), "lsn", "topic", "partition", "offset",
                     "courier_id")
             .where(F.col("courier_id").isNotNull()))
    cour = (images.where(F.col("table_name") == COURIERS)
            .select(F.col("id").alias("courier_id"), "lsn", "topic", "partition", "offset",
                    F.col("name").alias("courier_name"), F.col("region").alias("courier_region")))
    return asof_join(ships, cour)


def asof_join(ships: DataFrame, cour: DataFrame) -> DataFrame:
    """Latest courier version with lsn not above each shipment change's lsn.

    Both sides are put in one sequence per courier id, ordered by lsn with
    courier versions before shipment changes at an equal lsn, and the latest
    courier version is carried forward (``running``), so a courier with a
    large share of shipments is spread over several tasks.
    """
    version = F.struct("courier_name", "courier_region")
    left = ships.select("courier_id", "lsn", F.lit(1).alias("__side"), "topic", "partition",
                        "offset", "ship_id", F.lit(None)
                        .cast("struct<courier_name: string, courier_region: string>").alias("__c"))
    right = cour.select("courier_id", "lsn", F.lit(0).alias("__side"), "topic", "partition",
                        "offset", F.lit(None).cast("bigint").alias("ship_id"),
                        version.alias("__c"))
    both = left.unionByName(right)
    filled = running(both, ["courier_id"], ["lsn", "__side", "topic", "partition", "offset"],
                     "__c", "__cur")
    return (filled.where(F.col("__side") == 1)
            .select(F.col("ship_id").alias("id"), "lsn", "courier_id",
                    "__cur.courier_name", "__cur.courier_region"))


def cdc_tombstone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes without a following tombstone and tombstones without a preceding delete."""
    parsed = cdc.parse_changes(_changes(spark, data_dir)).select(
        "topic", "partition", "offset", "key",
        (F.col("valid") & (F.col("op") == "d")).alias("is_delete"),
        F.lit(False).alias("is_tomb"))
    tombs = (_changes(spark, data_dir).where(F.col("value").isNull())
             .select("topic", "partition", "offset", "key",
                     F.lit(False).alias("is_delete"), F.lit(True).alias("is_tomb")))
    recs = (parsed.unionByName(tombs).dropDuplicates(RECORD_ID)
            .withColumn("key_text", decode_utf8("key")).drop("key"))
    # A delete without a record key can never be paired.
    keyless = (recs.where(F.col("key_text").isNull() & F.col("is_delete"))
               .withColumn("issue", F.lit("delete_without_tombstone")))
    seq = neighbors(recs.where(F.col("key_text").isNotNull()),
                    ["topic", "partition", "key_text"], ["offset"], ["is_tomb", "is_delete"])
    dels = (seq.where(F.col("is_delete") & ~F.coalesce(F.col("next_is_tomb"), F.lit(False)))
            .withColumn("issue", F.lit("delete_without_tombstone")))
    orphans = (seq.where(F.col("is_tomb") & ~F.coalesce(F.col("prev_is_delete"), F.lit(False)))
               .withColumn("issue", F.lit("tombstone_without_delete")))
    cols = ["topic", "partition", "offset", "key_text", "issue"]
    return (dels.select(*cols).unionByName(orphans.select(*cols))
            .unionByName(keyless.select(*cols))
            .withColumnRenamed("key_text", "key"))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topics as log compaction leaves them: latest record per key and partition."""
    # Copies of a record are equal, so the latest offset needs no dedup first.
    recs = _changes(spark, data_dir).where(F.col("key").isNotNull())
    last = ordered.latest_per_key(recs, ["topic", "partition", "key"], ["offset"],
                                  ["offset", "value", "timestamp"])
    return (last.where(F.col("value").isNotNull())
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


# --- monitoring ---------------------------------------------------------------

def cdc_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured table: changes, last commit, last arrival and worst arrival lag.

    A replication health view: a table whose last commit falls behind, or whose
    lag grows, points at a stalled connector or consumer.
    """
    ch = cdc.valid_changes(_changes(spark, data_dir), ["timestamp", "table_name", "ts_ms"])
    return (ch.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.timestamp_millis(F.max("ts_ms")).alias("last_commit"),
                 F.max("timestamp").alias("last_arrival"),
                 F.max(millis_between(F.col("timestamp"), F.col("ts_ms"))).alias("max_lag_ms")))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, value bytes and tombstones per topic and minute of arrival (each record once)."""
    recs = dedup_records(_changes(spark, data_dir))
    return (recs.groupBy("topic", floor_time("timestamp", 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones")))
