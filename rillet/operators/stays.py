"""How long rows of a captured table stay in a status, and which stay too long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators import cdc
from rillet.operators.sequence import neighbors

IN_DELIVERY = ("CREATED", "PICKED", "IN_TRANSIT")
CHANGE = ["id", *cdc.CHANGE_ORDER, "status", "ts_ms"]


def status_changes(records: DataFrame, table: str = "shipments", watched: tuple[str, ...] = IN_DELIVERY) -> DataFrame:
    """The watched status that each change of ``table`` puts its row in; empty for any other and for deletes.

    Redelivered copies are kept. Changes without a row id are too: they still tell the time.
    """
    status = F.try_variant_get("after", "$.status", "string")
    return cdc.keyed_changes(records, [table]).withColumn(
        "status", F.when((F.col("op") != "d") & status.isin(*watched), status).otherwise("")).select(*CHANGE)


def stays(changes: DataFrame) -> DataFrame:
    """The change that begins each stay, with ``left`` and ``left_ms``, the time of the change that ends it."""
    begins = neighbors(changes, ["id"], cdc.CHANGE_ORDER, ["status"]).where(
        ~F.col("status").eqNullSafe(F.col("prev_status"))).select(*CHANGE)
    return neighbors(begins, ["id"], cdc.CHANGE_ORDER, ["status", "ts_ms"]).select(
        *CHANGE, F.col("next_status").isNotNull().alias("left"), F.col("next_ts_ms").alias("left_ms"))


def overdue(found: DataFrame, now_ms: int | None, limit_s: int) -> DataFrame:
    """Stays in a watched status for more than ``limit_s``; those not left last until ``now_ms``.

    A stay whose begin or end has no time is never overdue.
    """
    end = F.when(F.col("left"), F.col("left_ms")).otherwise(F.lit(now_ms).cast("long"))
    return found.where((F.col("status") != "") & (end - F.col("ts_ms") > limit_s * 1000))
