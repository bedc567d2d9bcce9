"""Shared test helpers: record rows built by hand."""

import datetime as dt
import json
from decimal import Decimal

from rillet.sources.records import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def to_json(value):
    """JSON text in which Decimal values keep every digit."""
    marks = {}

    def swap(v):
        if isinstance(v, Decimal):
            marks[f"__dec{len(marks)}__"] = str(v)
            return f"__dec{len(marks) - 1}__"
        if isinstance(v, dict):
            return {k: swap(x) for k, x in v.items()}
        if isinstance(v, list):
            return [swap(x) for x in v]
        return v
    text = json.dumps(swap(value))
    for m, d in marks.items():
        text = text.replace(f'"{m}"', d)
    return text


def rec(value, offset, *, key=None, topic="t", partition=0, ts=None):
    """One topic record; ``value`` may be str, bytes, a dict (sent as JSON) or None."""
    if isinstance(value, dict):
        value = to_json(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    return (key, value, topic, partition, offset, ts or T0, 0)


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def change(table, op, after=None, before=None, lsn=0, ts_ms=0):
    return {"schema": {"type": "struct"},
            "payload": {"before": before, "after": after, "op": op,
                        "source": {"table": table, "lsn": lsn, "ts_ms": ts_ms}}}


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)
