"""Alerts for shipments that stay too long in a status, after every batch of a stream with late changes."""

import datetime as dt
import os
import random
from collections import Counter

from rillet.sources.records import RECORD_SCHEMA, topic_stream
from rillet.streaming.incremental import run_until_caught_up
from rillet.streaming.overdue import current_alerts, overdue_alerts
from tests.helpers import change, rec

HOUR = 3_600_000
WATCHED = {"CREATED", "PICKED", "IN_TRANSIT"}


def plain_alerts(changes):
    """The same from all changes (id, lsn, op, status, ms) in plain Python."""
    now, rows, out = max(c[4] for c in changes), {}, set()
    for c in sorted((c for c in changes if c[0] is not None), key=lambda c: c[1]):
        rows.setdefault(c[0], []).append(c)
    for own in rows.values():
        begun = None
        for c in [*own, None]:
            status = c and (c[3] if c[2] != "d" else None)
            if begun and (c is None or status != begun[3]):
                if (c[4] if c else now) - begun[4] > HOUR:
                    out.add((begun[0], begun[1], begun[3], begun[4], c and c[4]))
                begun = None
            if status in WATCHED and not begun:
                begun = c
    return out


def ms(t):
    return t and int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_alerts_after_every_batch(spark, tmp_dir):
    # Changes made up for the test: shipment 0 has a third of them, some come late or twice, some have no id or status.
    rng, rows = random.Random(5), []
    for i in range(240):
        key = rng.choice([0, 0, 0, 1, 2, 3, 4, 5, None])
        rows.append((key, i, rng.choice("cuuuud"), rng.choice([*WATCHED, "CREATED", "DELIVERED", None]), i * HOUR // 12))
    rows[30] = (77, 30, "c", "PICKED", rows[30][4])  # never heard of again
    order = sorted(rows, key=lambda r: r[1] + (rng.choice([0, 0, 0, 60])))
    seen, events = [], Counter()
    for n in range(6):
        part = order[40 * n:40 * n + 40]
        seen += part
        made = [rec(change("shipments", op, None if op == "d" else {"id": k, "status": s}, {"id": k}, lsn=i, ts_ms=t), i)
                for k, i, op, s, t in part + seen[:3]]
        path = f"{tmp_dir}/src/{n}"
        spark.createDataFrame(made, RECORD_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_000_000 + n, 1_000_000 + n))
        stream = topic_stream(spark, f"{tmp_dir}/src/*", options={"pathGlobFilter": "*.parquet"})
        run_until_caught_up(overdue_alerts(stream, f"{tmp_dir}/work", f"{tmp_dir}/ck", trigger={"availableNow": True}))
        got = {(r.id, r.lsn, r.status, ms(r.entered_at), ms(r.left_at)) for r in current_alerts(spark, f"{tmp_dir}/work").collect()}
        assert got == plain_alerts(seen)
    assert (77, 30, "PICKED", rows[30][4], None) in got
    for r in spark.read.parquet(f"{tmp_dir}/work/alerts").collect():
        events[r.event] += 1
    assert set(events) == {"raised", "left", "withdrawn"}
