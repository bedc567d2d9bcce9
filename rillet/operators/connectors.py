"""Connector definitions kept by the admin service: overlays, requests, checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.operators import keyed

# Settings the admin service forces into every stored connector config.
CONNECTOR_CLASS = "io.debezium.connector.postgresql.PostgresConnector"
CLASS_KEY = "connector.class"
SLOT_KEY = "slot.name"

# Database settings every connector config must carry.
REQUIRED_SETTINGS = ["database.hostname", "database.port", "database.user",
                     "database.password", "database.dbname"]


def is_object(text: Column) -> Column:
    return F.coalesce(J.json_map(text).isNotNull(), F.lit(False))


def overlay_config(config: Column, name: Column) -> Column:
    """Config with the connector class and slot name set (null if not a JSON object)."""
    return J.overlay(config, {CLASS_KEY: F.lit(CONNECTOR_CLASS), SLOT_KEY: name})


def json_overlay(connectors: DataFrame) -> DataFrame:
    return connectors.select("name", overlay_config(F.col("config"), F.col("name")).alias("config"))


def requests(log: DataFrame) -> DataFrame:
    """The request log with retried posts (same request_id) counted once."""
    return log.dropDuplicates(["request_id"])


def add_requests(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted add rows, set-aside add requests with a reason)."""
    adds = requests(log).where(F.col("action") == "add")
    ok = F.col("name").isNotNull() & is_object(F.col("config"))
    accepted = adds.where(ok).select(
        "name", overlay_config(F.col("config"), F.col("name")).alias("config"))
    reason = F.when(F.col("name").isNull(), "null_name").otherwise("invalid_config")
    rejected = adds.where(~ok).select("request_id", "action", "name", reason.alias("reason"))
    return accepted, rejected


def apply_adds(connectors: DataFrame, log: DataFrame) -> DataFrame:
    return keyed.keyed_insert(connectors.select("name", "config"), add_requests(log)[0])


def latest_updates(log: DataFrame) -> DataFrame:
    """The winning update per name: greatest requested_at, ties by greatest request_id."""
    ups = (requests(log)
           .where((F.col("action") == "update") & F.col("name").isNotNull()
                  & is_object(F.col("config"))))
    rank = F.struct("requested_at", "request_id")
    return (ups.groupBy("name")
            .agg(F.max_by(F.struct("config"), rank).alias("w"))
            .select("name", overlay_config(F.col("w.config"), F.col("name")).alias("config")))


def apply_updates(connectors: DataFrame, log: DataFrame) -> DataFrame:
    return keyed.keyed_update(connectors.select("name", "config"), latest_updates(log), ["name"])


def apply_deletes(connectors: DataFrame, log: DataFrame) -> DataFrame:
    dels = requests(log).where((F.col("action") == "delete") & F.col("name").isNotNull())
    return keyed.keyed_delete(connectors.select("name", "config"), dels.select("name"), ["name"])


def sync(connectors: DataFrame, running: DataFrame) -> DataFrame:
    """Add desired names that do not run (one row per name), delete running names not desired."""
    desired = (connectors.groupBy("name").agg(F.max_by("config", F.col("config").isNotNull())
                                              .alias("config")))
    plan = keyed.reconcile(desired, running.select("name"), ["name"])
    cfg = F.when(F.col("action") == "add",
                 J.overlay(F.col("config"), {CLASS_KEY: F.lit(CONNECTOR_CLASS)}))
    return plan.select("action", "name", cfg.alias("config"))


def force_sync(connectors: DataFrame, running: DataFrame) -> DataFrame:
    return keyed.rebuild(connectors.select("name", "config"), running.select("name"), ["name"]) \
        .select(F.col("phase").cast("int"), "action", "name", "config")


def health(connectors: DataFrame, running: DataFrame) -> DataFrame:
    desired = connectors.select("name").distinct().withColumn("desired", F.lit(True))
    run = running.select("name", "state", "worker_id", "tasks_running")
    return (desired.join(run, "name", "full")
            .select("name", F.coalesce("desired", F.lit(False)).alias("desired"),
                    F.coalesce("state", F.lit("MISSING")).alias("state"),
                    "worker_id", "tasks_running"))


def duplicate_names(connectors: DataFrame) -> DataFrame:
    norm = F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))
    return (connectors.groupBy(norm.alias("norm_name"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("name").alias("variants"))
            .where(F.col("rows") >= 2))


def config_problems(connectors: DataFrame) -> DataFrame:
    """One row per problem of each stored config: null, unparsable, missing key, non-string value."""
    base = connectors.select("name", "config", J.object_entries(F.col("config")).alias("e"))
    null_cfg = base.where(F.col("config").isNull()).select(
        "name", F.lit("null_config").alias("problem"), F.lit(None).cast("string").alias("setting"))
    bad = base.where(F.col("config").isNotNull() & F.col("e").isNull()).select(
        "name", F.lit("unparsable").alias("problem"), F.lit(None).cast("string").alias("setting"))
    objs = base.where(F.col("e").isNotNull())
    keys = F.transform("e", lambda x: x["key"])
    missing = objs.select("name", F.explode(F.array_except(
        F.array(*[F.lit(k) for k in REQUIRED_SETTINGS]), keys)).alias("setting")) \
        .select("name", F.lit("missing").alias("problem"), "setting")
    kinds = objs.select("name", F.explode("e").alias("x")).select(
        "name", F.col("x.key").alias("setting"),
        J.variant_kind(F.col("x.value"), F.col("x.raw")).alias("kind"))
    not_str = kinds.where(~F.col("kind").isin("string", "object")).select(
        "name", F.lit("not_string").alias("problem"), "setting")
    return null_cfg.unionByName(bad).unionByName(missing).unionByName(not_str)


def config_settings(connectors: DataFrame) -> DataFrame:
    """One row per top-level setting of each object config: name, setting, value text.

    Numbers keep the digits they were written with.
    """
    config = F.when(is_object(F.col("config")), F.col("config"))
    entries = F.map_entries(F.from_json(J.mark_scalars(config), "map<string,string>"))
    return (connectors.select("name", F.explode(J.last_wins(entries, J.TEXT_ENTRY)).alias("e"))
            .select("name", F.col("e.key").alias("setting"),
                    J.as_written(F.col("e.value")).alias("value")))


def service_payload(connectors: DataFrame) -> DataFrame:
    """Body for the connector service: name, settings, nested config lifted (inner wins)."""
    body = J.lift(F.col("config"), "config", {"name": F.col("name")})
    return connectors.select("name", body.alias("body")).where(F.col("body").isNotNull())


def replay_requests(connectors: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the whole request log in (requested_at, request_id) order.

    Requests of different names are independent, so the replay is a set of
    per-name rules instead of a sequential loop:

    * rows alive at the end are the stored rows (if the name was never
      deleted) and the rows added after the name's last delete;
    * a row's final config is the name's last valid update if that update
      came after the row was added, else the row's own config.

    Returns (final rows, ignored requests with a reason).
    """
    req = requests(log).where(F.col("name").isNotNull())
    order = F.struct("requested_at", "request_id")
    last_del = (req.where(F.col("action") == "delete").groupBy("name")
                .agg(F.max(order).alias("last_del")))
    valid_update = (F.col("action") == "update") & is_object(F.col("config"))
    last_upd = (req.where(valid_update).groupBy("name")
                .agg(F.max_by(F.struct("config"), order).alias("u"), F.max(order).alias("last_upd")))
    stored = connectors.select("name", "config", F.lit(None).cast(
        "struct<requested_at:timestamp,request_id:bigint>").alias("born"))
    adds = (req.where((F.col("action") == "add") & is_object(F.col("config")))
            .select("name", overlay_config(F.col("config"), F.col("name")).alias("config"),
                    order.alias("born")))
    rows = (stored.unionByName(adds).join(last_del, "name", "left")
            .where(F.col("last_del").isNull()
                   | (F.col("born").isNotNull() & (F.col("born") > F.col("last_del")))))
    final = (rows.join(last_upd, "name", "left")
             .select("name", F.when(
                 F.col("last_upd").isNotNull()
                 & (F.col("born").isNull() | (F.col("last_upd") > F.col("born"))),
                 overlay_config(F.col("u.config"), F.col("name")))
                 .otherwise(F.col("config")).alias("config")))
    return final, ignored_requests(connectors, log)


def ignored_requests(connectors: DataFrame, log: DataFrame) -> DataFrame:
    """Requests that change nothing, with the reason.

    Whether a name has rows when an update or delete arrives is a running
    count per name over its requests (stored rows count from the start).
    """
    req = requests(log)
    named = req.where(F.col("name").isNotNull())
    stored = connectors.groupBy("name").agg(F.count(F.lit(1)).alias("__stored"))
    w = Window.partitionBy("name").orderBy("requested_at", "request_id")
    add_ok = (F.col("action") == "add") & is_object(F.col("config"))
    seq = (named.join(stored, "name", "left")
           .withColumn("__del_before", F.max(F.when(F.col("action") == "delete", order_of()))
                       .over(w.rowsBetween(Window.unboundedPreceding, -1))))
    # Rows alive before this request: stored rows unless deleted before, plus
    # adds after the last earlier delete.
    adds_after = F.sum(F.when(add_ok, 1).otherwise(0)).over(
        Window.partitionBy("name", "__epoch").orderBy("requested_at", "request_id")
        .rowsBetween(Window.unboundedPreceding, -1))
    seq = seq.withColumn("__epoch", F.col("__del_before").cast("string"))
    seq = seq.withColumn("__adds_epoch", adds_after)
    alive = F.when(F.col("__del_before").isNull(),
                   F.coalesce("__stored", F.lit(0)) + F.coalesce("__adds_epoch", F.lit(0))) \
        .otherwise(F.coalesce("__adds_epoch", F.lit(0)))
    reason = (F.when((F.col("action") == "add") & ~is_object(F.col("config")), "invalid_config")
              .when((F.col("action") == "update") & F.col("config").isNull(), "null_config")
              .when((F.col("action") == "update") & ~is_object(F.col("config")), "invalid_config")
              .when(F.col("action").isin("update", "delete") & (alive == 0), "unknown_name"))
    named_ign = seq.select("request_id", "requested_at", "action", "name",
                           reason.alias("reason")).where(F.col("reason").isNotNull())
    null_named = req.where(F.col("name").isNull()).select(
        "request_id", "requested_at", "action", "name", F.lit("null_name").alias("reason"))
    return named_ign.unionByName(null_named)


def order_of() -> Column:
    return F.struct("requested_at", "request_id")


def invalid_rows(connectors: DataFrame) -> DataFrame:
    """Stored connector rows with a config problem (row by row), for quarantine.

    Adds ``problems``: the problem names of the row (null_config,
    unparsable, missing, not_string).
    """
    e = J.object_entries(F.col("config"))
    keys = F.transform(e, lambda x: x["key"])
    required = F.array(*[F.lit(k) for k in REQUIRED_SETTINGS])
    bad_value = F.exists(e, lambda x: ~J.variant_kind(x["value"], x["raw"]).isin("string", "object"))
    problems = F.filter(F.array(
        F.when(F.col("config").isNull(), F.lit("null_config")),
        F.when(F.col("config").isNotNull() & e.isNull(), F.lit("unparsable")),
        F.when(F.size(F.array_except(required, keys)) > 0, F.lit("missing")),
        F.when(bad_value, F.lit("not_string"))), lambda p: p.isNotNull())
    return (connectors.withColumn("problems", problems)
            .where(F.size("problems") > 0))


def write_table(df: DataFrame, path: str) -> None:
    """Write a resulting connector table (or quarantine) to a new location.

    An existing path is an error: the stored table is never replaced in place.
    """
    df.write.mode("errorifexists").parquet(path)


DATABASE = ["database.hostname", "database.port", "database.dbname"]


def capture_overlap(connectors: DataFrame) -> DataFrame:
    """Pairs of stored connectors that would capture the same table of the same database.

    ``tables`` lists the common names, or those of one side if the other captures all
    tables; null if both do. Settings of a nested ``config`` object replace equal ones.
    """
    outer = J.json_map(F.col("config"))
    inner = F.try_variant_get(outer["config"], "$", "map<string,variant>")

    def setting(name: str) -> Column:
        value = F.when(F.map_contains_key(inner, name), inner[name]).otherwise(outer[name])
        return F.try_variant_get(value, "$", "string")

    names = F.array_distinct(F.filter(F.transform(F.split(setting("table.include.list"), ","), lambda t: F.trim(t)), lambda t: t != ""))
    stored = (connectors.where(is_object(F.col("config")))
              .select("name", *[setting(d).alias(d.split(".")[1]) for d in DATABASE], names.alias("tables")).dropna(
                  subset=["hostname", "port", "dbname"]))
    # Rows that are equal pair up alike: one of them is compared and the pairs are repeated.
    rows = stored.groupBy(*stored.columns).agg(F.count("*").alias("copies")).withColumn("whole", F.col("tables").isNull())
    place = ["hostname", "port", "dbname"]
    a, b = [rows.select(*place, *[F.col(c).alias(f"{c}_{s}") for c in ("name", "tables", "copies", "whole")]) for s in "ab"]
    # Connectors with table lists meet on each common table, those that capture all on the database.
    listed = (a.where("not whole_a").withColumn("table", F.explode("tables_a"))
              .join(b.where("not whole_b").withColumn("table", F.explode("tables_b")), [*place, "table"])
              .where("name_a < name_b").drop("table").distinct())
    others = a.join(b, place).where("name_a < name_b and (whole_a or whole_b)")
    both = listed.unionByName(others.select(*listed.columns))
    tables = F.when(F.col("whole_a"), F.col("tables_b")).when(F.col("whole_b"), F.col("tables_a")).otherwise(
        F.array_intersect("tables_a", "tables_b"))
    return (both.withColumn("tables", F.array_sort(tables)).where("tables is null or size(tables) > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies_a") * F.col("copies_b"))))
            .select("name_a", "name_b", *place, "tables"))
