"""All reference SQL by query name (DuckDB dialect, tables as views named after them)."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from dealvault.jobs import feed_sql, load_sql, rule_sql, vault_sql, warehouse_sql

    out: dict[str, str] = {}
    for module in (rule_sql, feed_sql, load_sql, vault_sql, warehouse_sql):
        out.update(module.REFERENCE)
    return out
