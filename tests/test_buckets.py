"""Stored replicas: a batch rewrites only the buckets of the keys it changes."""

import os

import pytest

from rillet.streaming import jobs, tables
from tests.helpers import change, rec, records

COLUMNS = [("id", "bigint", True), ("qty", "int", False)]
TABLES = ["stock_levels", "couriers"]


def merge(spark, tmp_dir, batch_id, changes):
    rows = [rec(change(t, op, {"id": i, "qty": lsn}, {"id": i, "qty": 0}, lsn=lsn), n)
            for n, (t, op, i, lsn) in enumerate(changes)]
    jobs.merge_changes(records(spark, rows), batch_id, TABLES, f"{tmp_dir}/state", f"{tmp_dir}/bad", buckets=8)


def written(tmp_dir, version):
    return {(t, b) for t in os.listdir(f"{tmp_dir}/state/v={version}") if t.startswith("table_name=")
            for b in os.listdir(f"{tmp_dir}/state/v={version}/{t}") if b.startswith("bucket=")}


def current(spark, tmp_dir, table="stock_levels"):
    return {r.id: r.qty for r in jobs.read_replica(spark, f"{tmp_dir}/state", table, COLUMNS).collect()}


def test_a_batch_writes_only_buckets_of_its_keys(spark, tmp_dir):
    merge(spark, tmp_dir, 0, [(t, "c", i, 1) for t in TABLES for i in range(40)])
    assert len(written(tmp_dir, 0)) > 8
    merge(spark, tmp_dir, 1, [("stock_levels", "u", 7, 5)])
    assert len(written(tmp_dir, 1)) == 1
    merge(spark, tmp_dir, 2, [])
    merge(spark, tmp_dir, 3, [("stock_levels", "u", 7, 3), ("stock_levels", "d", 8, 4)])  # the first is an old change
    assert current(spark, tmp_dir) == {i: 5 if i == 7 else 1 for i in range(40) if i != 8}
    assert current(spark, tmp_dir, "couriers") == dict.fromkeys(range(40), 1)


def test_a_batch_that_stopped_halfway_is_not_seen_and_runs_again(spark, tmp_dir, monkeypatch):
    merge(spark, tmp_dir, 0, [("stock_levels", "c", i, 1) for i in range(5)])
    write = tables.write_version

    def stop(df, root, *args):
        if root.endswith("/parts"):
            raise OSError("stopped")
        return write(df, root, *args)
    with monkeypatch.context() as m:
        m.setattr(tables, "write_version", stop)  # the rows are written, the batch does not count yet
        with pytest.raises(OSError):
            merge(spark, tmp_dir, 1, [("stock_levels", "u", 2, 9)])
    assert current(spark, tmp_dir) == dict.fromkeys(range(5), 1)
    for _ in range(2):
        merge(spark, tmp_dir, 1, [("stock_levels", "u", 2, 9)])
        assert current(spark, tmp_dir) == {i: 9 if i == 2 else 1 for i in range(5)}


def test_a_state_without_buckets_is_refused(spark, tmp_dir):
    spark.range(1).write.parquet(f"{tmp_dir}/state/v=0")
    with pytest.raises(ValueError, match="without buckets"):
        merge(spark, tmp_dir, 1, [("stock_levels", "c", 1, 1)])
