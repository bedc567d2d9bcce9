"""Registered SQL over micro-batches.

A registered query is plain Spark SQL over a table name. Within one batch the
table name is bound to the new row images of that table in the batch. To run a
query for every batch of a replay in one distributed plan, the query text is
left as written and wrapped in a ``LATERAL`` subquery whose common table
expressions bind each table name to the rows of the outer batch; Spark
decorrelates this into joins and aggregations keyed by the batch, so all
batches are computed together instead of one job per batch.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rillet.operators import cdc
from rillet.session import checkpoint_root, work_dir

# Result rows as JSON: nulls written, times with microseconds and UTC offset.
JSON_OPTS = ("map('ignoreNullFields', 'false', "
             "'timestampFormat', 'yyyy-MM-dd''T''HH:mm:ss.SSSSSSXXX')")
ROW_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

log = logging.getLogger(__name__)


def batch_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Expose one batch as ``view`` and run ``sql`` on it, in the batch's own session."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def registered_queries(registry: DataFrame) -> dict[str, list[tuple[int, str]]]:
    """Queries per table in query_id order; a text registered again for a table is ignored.

    The registry is job configuration (one row per registered query); it is
    read on the driver, where the texts are needed to plan the queries.
    """
    first = (first_registrations(registry)
             .orderBy("table_name", "query_id").collect())
    out: dict[str, list[tuple[int, str]]] = {}
    for r in first:
        out.setdefault(r.table_name, []).append((int(r.query_id), r.query_text))
    return out


def first_registrations(registry: DataFrame, by: tuple[str, ...] = ("query_id",)) -> DataFrame:
    """The registration of each text and table that is least in ``by``; others are ignored."""
    rest = [c for c in registry.columns if c not in ("table_name", "query_text")]
    return (registry.groupBy("table_name", "query_text")
            .agg(F.min_by(F.struct(*rest), F.struct(*by)).alias("__first"))
            .select("table_name", "query_text", "__first.*"))


def result_messages(results: DataFrame, topic: str) -> DataFrame:
    """One keyless message per result row: an object of query_id, batch_ms and row."""
    value = F.concat(F.lit('{"query_id":'), F.col("query_id").cast("string"),
                     F.lit(',"batch_ms":'), F.unix_millis("batch_start").cast("string"),
                     F.lit(',"row":'), F.col("result"), F.lit("}"))
    return results.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                          value.alias("value"))


def service_results(changes: DataFrame, registry: DataFrame,
                    schemas: dict[str, list[tuple[str, str, bool]]]) -> DataFrame:
    """Results of a running service: each query runs on the batches that end after it
    was registered (``registered_at``)."""
    first = first_registrations(registry, ("registered_at", "query_id"))
    results = cdc_sql(changes, registered_queries(first), schemas)
    ends = F.col("batch_start") + F.expr("INTERVAL 4 SECONDS")
    return (results.join(first.select("query_id", "registered_at"), "query_id")
            .where(F.col("registered_at") < ends).select(*results.columns))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _clean(sql: str) -> str:
    return sql.strip().rstrip(";").strip()


def per_batch_query(spark: SparkSession, views: dict[str, DataFrame], table: str,
                    sql: str, batch_col: str = "batch_start",
                    batches: DataFrame | None = None) -> DataFrame:
    """Run ``sql`` once per batch of ``views[table]``; rows (batch, result JSON text).

    ``views`` maps each table name to its rows of all batches with a
    ``batch_col`` column. Every table in ``views`` is visible to the query,
    restricted to the same batch. ``batches`` lists the batches to run; without it,
    those where ``table`` has no row are skipped.

    The query runs as one decorrelated plan when Spark can decorrelate it;
    otherwise (e.g. an outer join between two tables of the batch) it runs
    batch by batch, see ``_batch_by_batch``.
    """
    tag = uuid.uuid4().hex[:10]
    names = {}
    for t, df in views.items():
        names[t] = f"__rillet_{tag}_{len(names)}"
        # Fresh attribute ids: the outer batch list and the per-batch rows come
        # from the same plan, and the decorrelated join needs them distinct.
        df.select(*[F.col(c).alias(c) for c in df.columns]).createOrReplaceTempView(names[t])
    runs = names[table] if batches is None else f"__rillet_{tag}_runs"
    if batches is not None:
        batches.select(F.col(batch_col).alias(batch_col)).createOrReplaceTempView(runs)
    try:
        ctes = []
        for t, df in views.items():
            cols = ", ".join(_quote(c) for c in df.columns if c != batch_col)
            ctes.append(
                f"{_quote(t)} AS (SELECT {cols} FROM {names[t]} "
                f"WHERE {names[t]}.{batch_col} = __b.{batch_col})")
        text = f"""
            SELECT __b.{batch_col} AS {batch_col},
                   to_json(struct(__r.*), {JSON_OPTS}) AS result
            FROM (SELECT DISTINCT {batch_col} FROM {runs}) __b,
            LATERAL (WITH {", ".join(ctes)} SELECT * FROM ({_clean(sql)}) __q) __r"""
        try:
            return spark.sql(text)
        except AnalysisException:
            return _batch_by_batch(spark, views, names, runs, sql, batch_col)
    finally:
        for n in {*names.values(), runs}:
            spark.catalog.dropTempView(n)


BATCHES_PER_JOB = 64


def _batch_by_batch(spark: SparkSession, views: dict[str, DataFrame], names: dict[str, str],
                    runs: str, sql: str, batch_col: str) -> DataFrame:
    """Fallback for queries Spark cannot decorrelate: one plan per batch.

    Only the batch keys (one value per batch) reach the driver. The rows are first
    written by batch to a work folder under the checkpoint root, so each plan reads
    its own batch only. Batches run ``BATCHES_PER_JOB`` at a time as a union, whose
    results are written too and read back as one table.
    """
    keys = spark.sql(f"SELECT DISTINCT {batch_col} FROM {runs} ORDER BY {batch_col}")
    kind = keys.schema[0].dataType.simpleString()
    schema = f"{batch_col} {kind}, result string"
    number = F.unix_micros(batch_col) if kind == "timestamp" else F.col(batch_col)
    keys = [r[0] for r in keys.select(number.cast("bigint")).collect()]
    if not keys:
        return spark.createDataFrame([], schema)
    out, rows = work_dir(spark, "per-batch-sql"), work_dir(spark, "per-batch-rows")
    for t, name in names.items():
        by_batch = spark.table(name).withColumn("__run", number.cast("bigint")).drop(batch_col)
        by_batch.repartition("__run").write.partitionBy("__run").parquet(f"{rows}/{name}")
    for i in range(0, len(keys), BATCHES_PER_JOB):
        parts = []
        for k in keys[i:i + BATCHES_PER_JOB]:
            here = {t: f"{name}_{k}".replace("-", "m") for t, name in names.items()}
            for t, name in names.items():
                columns = views[t].drop(batch_col).schema
                path = f"{rows}/{name}/__run={k}"
                batch = (spark.read.schema(columns).parquet(path) if _exists(spark, path)
                         else spark.createDataFrame([], columns))
                batch.createOrReplaceTempView(here[t])
            ctes = ", ".join(f"{_quote(t)} AS (SELECT * FROM {n})" for t, n in here.items())
            q = spark.sql(f"WITH {ctes} SELECT * FROM ({_clean(sql)}) __q")
            key = F.timestamp_micros(F.lit(k)) if kind == "timestamp" else F.lit(k).cast(kind)
            parts.append(q.select(key.alias(batch_col), F.to_json(F.struct(*[F.col(c) for c in q.columns]),
                                                                  ROW_JSON).alias("result")))
            for n in here.values():
                spark.catalog.dropTempView(n)
        chunk = parts[0]
        for p in parts[1:]:
            chunk = chunk.unionByName(p)
        chunk.write.parquet(f"{out}/chunk={i // BATCHES_PER_JOB}")
    return spark.read.schema(schema).parquet(out).select(batch_col, "result")


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder))


def cdc_sql(changes: DataFrame, queries: dict[str, list[tuple[int, str]]],
            schemas: dict[str, list[tuple[str, str, bool]]],
            batch_col: str = "batch_start", batches: DataFrame | None = None) -> DataFrame:
    """Every registered query on every batch of its table's new row images.

    With ``batches``, also on those of them where its table has no row.

    ``changes`` are valid, deduplicated change events with ``batch_col``.
    Output: query_id, batch_col, result (one JSON object text per result row).
    Tables without a query, and queries of tables that are not declared, give
    no rows.
    """
    spark = changes.sparkSession
    views = {t: cdc.after_image(changes, t, cols, keep=[batch_col])
             for t, cols in schemas.items()}
    parts = []
    for table, entries in queries.items():
        if table not in views:
            continue
        for qid, text in entries:
            try:
                res = per_batch_query(spark, views, table, text, batch_col, batches)
            except AnalysisException as err:
                # A query that does not analyze (unknown column, bad syntax)
                # is reported and skipped; the other queries still run.
                log.error("registered query %s on %s skipped: %s", qid, table, err)
                continue
            parts.append(res.select(F.lit(qid).cast("int").alias("query_id"),
                                    batch_col, "result"))
    if not parts:
        kind = changes.schema[batch_col].dataType.simpleString()
        return spark.createDataFrame([], f"query_id int, {batch_col} {kind}, result string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_sql(spark: SparkSession, tables: dict[str, DataFrame], queries: dict[str, list[tuple[int, str]]],
                problems: list[tuple[int, str]] | None = None) -> DataFrame:
    """Every registered query on whole tables: query_id, result (one JSON text per row).

    Every table is visible to every query. Queries of tables that are not
    given, and queries that do not analyze, give no rows; the latter are logged and
    added to ``problems`` with the reason.
    """
    checkpoint_root(spark)
    tag = uuid.uuid4().hex[:10]
    names = {t: f"__rillet_{tag}_{i}" for i, t in enumerate(tables)}
    for t, df in tables.items():
        # Read by every query: written once to the shared checkpoint folder.
        df.checkpoint().createOrReplaceTempView(names[t])
    views = ", ".join(f"{_quote(t)} AS (SELECT * FROM {n})" for t, n in names.items())
    out = spark.createDataFrame([], "query_id int, result string")
    try:
        for qid, text in [q for t in tables for q in queries.get(t, [])]:
            try:
                rows = spark.sql(f"WITH {views} SELECT * FROM ({_clean(text)}) __q")
            except AnalysisException as err:
                log.error("registered query %s skipped: %s", qid, err)
                if problems is not None:
                    problems.append((qid, str(err)))
                continue
            out = out.unionByName(rows.select(
                F.lit(qid).cast("int").alias("query_id"),
                F.to_json(F.struct("*"), ROW_JSON).alias("result")))
    finally:
        for n in names.values():
            spark.catalog.dropTempView(n)
    return out
