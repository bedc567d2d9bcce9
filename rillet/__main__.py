"""Run one query over a data folder and write its result as Parquet.

    python -m rillet QUERY DATA_DIR OUT_DIR [--master local[8]]

QUERY is the name of a function in ``rillet.plans`` (for example ``cdc_sql``
or ``word_top_k_per_hour``); DATA_DIR holds the stored tables as
``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["cdc", "text", "scanner", "connectors", "registry", "streams", "history"]


def find_query(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"rillet.plans.{m}")
        f = getattr(mod, name, None)
        if callable(f) and not name.startswith("_"):
            return f
    raise SystemExit(f"no query named {name!r}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.split("\n")[0])
    ap.add_argument("query")
    ap.add_argument("data_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    from rillet.session import build_session
    spark = build_session(args.master)
    find_query(args.query)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
