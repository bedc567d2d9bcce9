"""A live job that raises an alert for each shipment that stays in one status too long.

Time is the newest commit time of the stream, so an alert comes as soon as any change
shows that the limit has passed, also for a shipment of which nothing more is heard.

Stored per micro-batch in the work folder: ``changes`` (every status change, four
numbers and the status), ``standing`` (one row a shipment: the change that began its
present stay, and its newest change), ``clock`` and ``alerts``. A batch sorts only the
shipments it touches. For these the standing row is enough, unless a change came late:
then the shipment's stored changes are read again, and alerts that it disproves are
withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import cdc, stays
from rillet.streaming import tables
from rillet.streaming.incremental import incremental_run, write_batch

STAY = ["id", *cdc.CHANGE_ORDER]  # the change that began a stay names it
ALERT = [*STAY, "status", "ts_ms", "left_ms"]


def overdue_alerts(stream: DataFrame, work_dir: str, checkpoint: str, limit_s: int = 3600,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write the alerts that each micro-batch raises, changes or withdraws to ``work_dir/alerts``.

    ``event`` is ``raised``, ``left`` (an alert's stay now has another end) or
    ``withdrawn``. ``current_alerts`` gives what holds after the last batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(stays.status_changes(batch), f"{work_dir}/changes", batch_id)
        every = spark.read.parquet(f"{work_dir}/changes")
        new = every.where(F.col("batch_id") == batch_id).select(*stays.CHANGE)
        earlier = every.where(F.col("batch_id") < batch_id).select(*stays.CHANGE)
        rank = F.struct(*cdc.CHANGE_ORDER)

        before = _clock(spark, work_dir, batch_id)
        now = max(filter(None, [before, new.agg(F.max("ts_ms")).first()[0]]), default=None)
        new = new.where("id is not null")
        version = tables.latest_version(spark, f"{work_dir}/standing", before=batch_id)
        standing = (new.withColumn("newest", rank).limit(0) if version is None
                    else spark.read.parquet(tables.version_path(f"{work_dir}/standing", version)))

        touched = new.groupBy("id").agg(F.min(rank).alias("oldest"), F.max(rank).alias("latest"))
        met = standing.join(touched, "id").checkpoint()
        late = met.where(F.col("oldest") < F.col("newest")).select("id")
        known = met.where(F.col("oldest") >= F.col("newest")).select(*stays.CHANGE)
        if not late.isEmpty():
            known = known.unionByName(earlier.join(late, "id", "left_semi"))
        old, found = stays.stays(known), stays.stays(known.unionByName(new))

        quiet = standing.join(touched, "id", "left_anti")
        silent = quiet.withColumns({"left": F.lit(False), "left_ms": F.lit(None).cast("long")})
        raised = stays.overdue(silent, now, limit_s)
        if before is not None:
            raised = raised.where(before - F.col("ts_ms") <= limit_s * 1000)
        events = _events(stays.overdue(old, before, limit_s), stays.overdue(found, now, limit_s))
        write_batch(events.unionByName(raised.select(*ALERT, F.lit("raised").alias("event"))),
                    f"{work_dir}/alerts", batch_id)

        newest = touched.select("id", "latest").join(met.select("id", "newest"), "id", "left").select(
            "id", F.greatest("latest", "newest").alias("newest"))
        present = found.where("not left").select(*stays.CHANGE).join(newest, "id")
        tables.write_version(present.unionByName(quiet), f"{work_dir}/standing", batch_id)
        tables.write_version(spark.createDataFrame([(now,)], "now long").coalesce(1), f"{work_dir}/clock", batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=True)


def _clock(spark: SparkSession, work_dir: str, batch_id: int) -> int | None:
    version = tables.latest_version(spark, f"{work_dir}/clock", before=batch_id)
    return None if version is None else spark.read.parquet(tables.version_path(f"{work_dir}/clock", version)).first()[0]


def _events(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of the alerts of the same shipments from one batch to the next."""
    a, b = old.select(F.struct(*ALERT).alias("a")), new.select(F.struct(*ALERT).alias("b"))
    same = F.lit(True)
    for c in STAY:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    event = (F.when(F.col("b").isNull(), "withdrawn").when(F.col("a").isNull(), "raised")
             .when(~F.col("a.left_ms").eqNullSafe(F.col("b.left_ms")), "left"))
    return (a.join(b, same, "full").select(F.coalesce("b", "a").alias("alert"), event.alias("event"))
            .where("event is not null").select("alert.*", "event"))


def current_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts that hold: shipment, lsn of the change that began the stay, status, begin and end."""
    last = spark.read.parquet(f"{work_dir}/alerts").groupBy(*STAY).agg(
        F.max_by(F.struct("status", "ts_ms", "left_ms", "event"), "batch_id").alias("last"))
    return last.where("last.event <> 'withdrawn'").select(
        "id", "lsn", "last.status", F.timestamp_millis("last.ts_ms").alias("entered_at"),
        F.timestamp_millis("last.left_ms").alias("left_at"))
