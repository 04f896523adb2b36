"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

The statements read the raw tables under their stored names and are used by
the tests to cross-check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_queries() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    prelude = (SQL_DIR / "_warehouse.sql").read_text() if (SQL_DIR / "_warehouse.sql").exists() else ""
    out = {}
    for p in sorted(SQL_DIR.glob("[!_]*.sql")):
        body = p.read_text()
        out[p.stem] = body.replace("-- @warehouse", prelude.strip().rstrip(",")) if "-- @warehouse" in body else body
    return out
