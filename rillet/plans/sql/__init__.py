"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file computes one query's result directly from the stored tables,
registered as views under their table names. Tests compare the Spark queries
with these. The files assume record values that are valid UTF-8 and JSON
objects without repeated keys.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
