"""Reference SQL kept beside each query, as plain DuckDB-dialect text.

Each ``<query>.sql`` file in a plans subpackage states in SQL what the
query of the same name returns over the same tables; the tests run it in
DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources

DOMAINS = ("ledger", "idle", "responses", "repos", "trending")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every query that has one."""
    out: dict[str, str] = {}
    for domain in DOMAINS:
        try:
            folder = resources.files(f"pollwise.plans.{domain}")
        except ModuleNotFoundError:
            continue
        for item in folder.iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
