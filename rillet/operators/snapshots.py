"""Tables as they stood at regular moments, and what changed in results between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators import batch_sql, cdc

ROW = ["table_name", "id"]


def next_moment(time: Column, seconds: int) -> Column:
    """Number of the first full ``seconds`` (since the epoch) after a time."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000)) + 1


def moment_time(number: Column | str, seconds: int) -> Column:
    return F.timestamp_seconds((F.col(number) if isinstance(number, str) else number) * seconds)


def at_moments(changes: DataFrame, keys: list[str], order: list[str], values: list[str], last: int,
               moment: str = "moment") -> DataFrame:
    """The last change of each key at each moment up to ``last``, repeated while it stands.

    ``moment`` holds the number of the first moment that sees a change. Of the changes
    between two moments only the greatest in ``order`` is kept before keys are put in
    order, so a constantly changing key has one row a moment there.
    """
    rank = F.struct(*order)
    per = changes.groupBy(*keys, moment).agg(F.max(rank).alias("__rank"),
                                             F.max_by(F.struct(*values), rank).alias("__values"))
    w = Window.partitionBy(*keys).orderBy(moment)
    newest = F.max("__rank").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    standing = per.withColumn("__newest", newest).where(F.col("__rank") == F.col("__newest"))
    until = F.coalesce(F.lead(moment).over(w) - 1, F.lit(last))
    return (standing.withColumn("__until", until)
            .select(*keys, F.explode(F.sequence(moment, "__until")).alias(moment), "__values.*"))


def result_changes(results: DataFrame, order: str, last: int) -> DataFrame:
    """Rows that appeared (copies > 0) or vanished (< 0) from one value of ``order`` to the next.

    ``results`` has query_id, result and ``order``, an integer up to ``last``. Each
    row counts where it is and, negated, in the next one; what does not cancel out changed.
    Added up, the changes give the current result.
    """
    return (results.groupBy("query_id", "result", order).agg(F.count("*").alias("n"))
            .select("query_id", "result", F.explode(F.array(
                F.struct(F.col(order).alias("at"), F.col("n").alias("n")),
                F.struct((F.col(order) + 1).alias("at"), (-F.col("n")).alias("n")))).alias("c"))
            .where(F.col("c.at") <= F.lit(last)).groupBy("query_id", "result", F.col("c.at").alias(order))
            .agg(F.sum("c.n").alias("copies")).where("copies <> 0"))


def refreshed_results(records: DataFrame, queries: dict[str, list[tuple[int, str]]],
                      schemas: dict[str, list[tuple[str, str, bool]]], seconds: int = 600) -> DataFrame:
    """What each refresh of the registered queries' results on current tables changes.

    A refresh every ``seconds`` sees the records stamped before it.
    """
    spark: SparkSession = records.sparkSession
    ends = records.agg(next_moment(F.min("timestamp"), seconds), next_moment(F.max("timestamp"), seconds)).first()
    if ends[0] is None:
        return spark.createDataFrame([], "query_id int, refreshed_at timestamp, result string, copies bigint")
    ch = cdc.keyed_changes(records, list(schemas)).where("id is not null").withColumn(
        "moment", next_moment(F.col("timestamp"), seconds))
    rows = at_moments(ch, ROW, cdc.CHANGE_ORDER, ["op", "after"], ends[1])
    moments = spark.range(ends[0], ends[1] + 1).select(F.col("id").alias("moment"))
    results = batch_sql.cdc_sql(rows, queries, schemas, "moment", moments)
    return result_changes(results, "moment", ends[1]).select(
        "query_id", moment_time("moment", seconds).alias("refreshed_at"), "result", "copies")


def stock_timeline(records: DataFrame, seconds: int = 600) -> DataFrame:
    """Each warehouse's stock as it stood at every full ``seconds`` of commit time.

    ``oversold`` counts the items with more reserved than on hand. Missing numbers add 0.
    """
    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("after", f"$.{name}", kind).alias(name)

    ch = cdc.keyed_changes(records, ["stock_levels"]).where("id is not null and ts_ms is not null").select(
        *ROW, *cdc.CHANGE_ORDER, "op", next_moment(F.timestamp_millis("ts_ms"), seconds).alias("moment"),
        field("warehouse", "string"), field("qty", "bigint"), field("reserved", "bigint"))
    last = ch.agg(F.max("moment")).first()[0] or 0
    rows = at_moments(ch, ROW, cdc.CHANGE_ORDER, ["op", "warehouse", "qty", "reserved"], last)
    return (rows.where("op <> 'd' and warehouse is not null").groupBy("warehouse", "moment")
            .agg(F.count("*").alias("items"), F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"),
                 F.coalesce(F.sum("reserved"), F.lit(0)).alias("reserved"),
                 F.count_if(F.col("reserved") > F.col("qty")).alias("oversold"))
            .withColumn("moment", moment_time("moment", seconds)))
