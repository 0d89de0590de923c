"""DuckDB statements that state what a query returns, for testing the Spark plans.

Each statement reads the input tables registered as views under their own
names (order_feed, rate_feed, currencies, order_result_store, care_links).
They live as `.sql` files beside the plans, named after the query.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("tempora.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out


ORACLE_SQL = _load()
