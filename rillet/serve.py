"""Run a live job on a topic until stopped.

    python -m rillet.serve sql SOURCE OUT_DIR --config CONFIG_DIR [options]
    python -m rillet.serve words SOURCE OUT_DIR [options]

``sql`` runs the registered queries on each 4-second batch of a change stream and
publishes their results; CONFIG_DIR holds ``query_registry.parquet``, read again for
every micro-batch so that new queries run without a restart, and
``source_columns.parquet``. ``words`` splits text messages into words and shows and
stores them per batch.

SOURCE is ``kafka://host:port`` or a folder of stored records. Results of ``sql`` go
to the topic of ``--target``, a broker or a folder (default: OUT_DIR/messages).
``--tls FILE`` names a properties file with the keystore and truststore settings of
the brokers (``keystore.location=...``), which keeps passwords out of the command line.
OUT_DIR receives everything the job stores; started again with the same OUT_DIR, it
goes on where it stopped.
"""

from __future__ import annotations

import argparse

from rillet.operators import batch_sql, cdc
from rillet.plans.tables import load
from rillet.session import build_session
from rillet.sources.records import tls_options, topic_stream
from rillet.streaming import jobs


def properties(path: str | None) -> dict[str, str]:
    """``name=value`` lines of a file; empty lines and those with a leading # are skipped."""
    if not path:
        return {}
    with open(path, encoding="utf-8") as f:
        lines = [x.strip() for x in f]
    return {k.strip(): v.strip() for k, _, v in (x.partition("=") for x in lines if x and not x.startswith("#"))}


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="python -m rillet.serve", description=__doc__.split("\n")[0])
    ap.add_argument("job", choices=["sql", "words"])
    ap.add_argument("source")
    ap.add_argument("out_dir")
    ap.add_argument("--config", help="folder with the registered queries and declared columns (sql)")
    ap.add_argument("--source-topics", nargs="*", help="topics to read (needed for a broker)")
    ap.add_argument("--topic", default="query-results", help="topic of the result messages")
    ap.add_argument("--target", help="broker or folder that gets the result messages")
    ap.add_argument("--tls", help="properties file with the brokers' TLS settings")
    ap.add_argument("--once", action="store_true", help="stop when caught up")
    ap.add_argument("--master", default=None)
    return ap


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.job == "sql" and not args.config:
        raise SystemExit("the sql job needs --config")
    spark = build_session(args.master)
    out, tls = args.out_dir.rstrip("/"), properties(args.tls)
    trigger = {"availableNow": True} if args.once else {"processingTime": "4 seconds"}
    stream = topic_stream(spark, args.source, args.source_topics, tls=tls)
    if args.job == "words":
        query = jobs.words_view(stream, f"{out}/words", f"{out}/checkpoint", trigger)
    else:
        query = jobs.cdc_sql(
            stream, lambda: batch_sql.registered_queries(load(spark, args.config, "query_registry")),
            cdc.declared_columns(load(spark, args.config, "source_columns")),
            f"{out}/results", f"{out}/rejects", f"{out}/checkpoint", trigger, pending_dir=f"{out}/held",
            topic=args.topic, endpoint=args.target or f"{out}/messages", options=tls_options(tls))
    query.awaitTermination()


if __name__ == "__main__":
    main()
