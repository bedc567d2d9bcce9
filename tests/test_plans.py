"""Plan-shape checks: pruning at the scan, one parse per record, no per-key windows."""

import re

from rillet.operators import cdc as change_ops
from rillet.plans import cdc, connectors, upkeep
from rillet.plans.tables import load


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_counts_prune_columns_and_parse_once(spark, sf001):
    plan = physical(cdc.cdc_change_counts(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema and "key:" not in schema.group(1) and "timestampType" not in schema.group(1)
    assert plan.count("from_json(") == 1


def test_sequence_queries_do_not_window_by_key(spark, sf001):
    for q in (cdc.cdc_key_history, cdc.cdc_status_transitions, cdc.cdc_out_of_order,
              cdc.cdc_shipment_sessions, cdc.cdc_courier_asof_join, cdc.cdc_tombstone_check):
        plan = physical(q(spark, sf001))
        windows = [line for line in plan.split("\n") if "Window [" in line]
        # Rows are windowed per slice, before the checkpoint. The windows left run
        # over one summary row per slice, in the order of the slices.
        assert all(re.search(r"\[__slice#\d+ ASC NULLS FIRST\]", line) for line in windows), \
            (q.__name__, windows)
        assert "Python" not in plan and "Pandas" not in plan


def test_encoded_connectors_unwrap_to_the_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/connectors.parquet").select("name", "config")
    events = connectors.cdc_encode(spark, sf001)
    back = change_ops.decode_changes(events, [("name", "string", True), ("config", "string", False)])
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_undoing_a_period_compares_only_touched_rows(spark, sf001):
    plan = physical(upkeep.cdc_undo_period(spark, sf001))
    above, below = plan.split("SortMergeJoin", 1)
    assert "Broadcast" not in plan and "sha2(" in above and "sha2(" not in below
