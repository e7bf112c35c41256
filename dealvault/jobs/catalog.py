"""Every job by name: ``JOBS[name](spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from dealvault.jobs import feed_jobs, load_jobs, rule_jobs, stream_jobs, vault_jobs, warehouse_jobs

JOBS = {
    "change_stream_read": stream_jobs.change_stream_read,
    "cdc_decode": feed_jobs.cdc_decode,
    "cdc_route": feed_jobs.cdc_route,
    "validate_required": feed_jobs.validate_required,
    "validate_types": feed_jobs.validate_types,
    "feed_outcomes": feed_jobs.feed_outcomes,
    "quarantine_report": feed_jobs.quarantine_report,
    "cdc_change_record": feed_jobs.cdc_change_record,
    "cdc_delete_record": feed_jobs.cdc_delete_record,
    "batch_dedup": feed_jobs.batch_dedup,
    "stream_dedup": stream_jobs.stream_dedup,
    "version_rank": vault_jobs.version_rank,
    "next_version": vault_jobs.next_version,
    "sat_product_history": vault_jobs.sat_product_history,
    "satellite_collapse": vault_jobs.satellite_collapse,
    "current_state": vault_jobs.current_state,
    "apply_deletes": vault_jobs.apply_deletes,
    "product_state_as_of": vault_jobs.product_state_as_of,
    "price_changes": vault_jobs.price_changes,
    "table_rebuild": vault_jobs.table_rebuild,
    "initial_load": load_jobs.initial_load,
    "cdc_ingest": stream_jobs.cdc_ingest,
    "vault_refresh": vault_jobs.vault_refresh,
    "change_log_capture": stream_jobs.change_log_capture,
    "change_publish": load_jobs.change_publish,
    "change_log_poll": load_jobs.change_log_poll,
    "bulk_load": load_jobs.bulk_load,
    "deal_backfill_named": load_jobs.deal_backfill_named,
    "snapshot_handover": load_jobs.snapshot_handover,
    "deal_mart": vault_jobs.deal_mart,
    "product_hash_key": load_jobs.product_hash_key,
    "deal_hash_key": load_jobs.deal_hash_key,
    "link_hash_key": load_jobs.link_hash_key,
    "product_hash_diff": load_jobs.product_hash_diff,
    "revenue_hash_diff": load_jobs.revenue_hash_diff,
    "record_fingerprint": load_jobs.record_fingerprint,
    "hash_key_collisions": load_jobs.hash_key_collisions,
    "existing_deals": load_jobs.existing_deals,
    "new_deals": load_jobs.new_deals,
    "clustered_write": load_jobs.clustered_write,
    "vault_integrity": vault_jobs.vault_integrity,
    "deal_exits": vault_jobs.deal_exits,
    "top_products_per_deal": vault_jobs.top_products_per_deal,
    "distinct_products_per_deal_approx": vault_jobs.distinct_products_per_deal_approx,
    "rule_near_misses": rule_jobs.rule_near_misses,
    "busiest_products": feed_jobs.busiest_products,
    "rule_table_load": rule_jobs.rule_table_load,
    "rule_check": rule_jobs.rule_check,
    "rule_equals": rule_jobs.rule_equals,
    "rule_contains": rule_jobs.rule_contains,
    "rule_starts_with": rule_jobs.rule_starts_with,
    "rule_ends_with": rule_jobs.rule_ends_with,
    "rule_greater_than": rule_jobs.rule_greater_than,
    "rule_less_than": rule_jobs.rule_less_than,
    "rule_between": rule_jobs.rule_between,
    "rule_in": rule_jobs.rule_in,
    "microbatch_commit": stream_jobs.microbatch_commit,
    "processed_ledger": stream_jobs.processed_ledger,
    "rule_refresh": stream_jobs.rule_refresh,
    "feed_offset_stats": feed_jobs.feed_offset_stats,
    "feed_backlog": feed_jobs.feed_backlog,
    "changes_per_operation": feed_jobs.changes_per_operation,
    "stream_rows_per_deal": stream_jobs.stream_rows_per_deal,
    "late_change_report": feed_jobs.late_change_report,
    "feed_latency_percentiles": feed_jobs.feed_latency_percentiles,
    "feed_rate_per_window": stream_jobs.feed_rate_per_window,
    "rule_set_filter": rule_jobs.rule_set_filter,
    "rule_or_logic": rule_jobs.rule_or_logic,
    "rule_casefold_match": rule_jobs.rule_casefold_match,
    "deal_tagging": rule_jobs.deal_tagging,
    "deal_fanout": rule_jobs.deal_fanout,
    "lineage_stamp": load_jobs.lineage_stamp,
    "source_extract": rule_jobs.source_extract,
    "source_latest_version": rule_jobs.source_latest_version,
    "rows_per_deal": vault_jobs.rows_per_deal,
    "deal_overlap": rule_jobs.deal_overlap,
    "stg_product": vault_jobs.stg_product,
    "stg_product_deals": vault_jobs.stg_product_deals,
    "hub_product": vault_jobs.hub_product,
    "hub_deal": vault_jobs.hub_deal,
    "link_product_deal": vault_jobs.link_product_deal,
    "sat_product": vault_jobs.sat_product,
    "sat_product_deal": vault_jobs.sat_product_deal,
    "incremental_materialize": vault_jobs.incremental_materialize,
    "staging_append": load_jobs.staging_append,
    "vault_row_counts": vault_jobs.vault_row_counts,
    "deal_entries_per_month": vault_jobs.deal_entries_per_month,
    "feed_freshness": feed_jobs.feed_freshness,
    "warehouse_resume": warehouse_jobs.warehouse_resume,
    "live_warehouse": warehouse_jobs.live_warehouse,
    "membership_audit": warehouse_jobs.membership_audit,
    "source_replica": warehouse_jobs.source_replica,
    "brand_market_share": warehouse_jobs.brand_market_share,
    "deal_onboarding": warehouse_jobs.deal_onboarding,
    "deal_membership_changes": warehouse_jobs.deal_membership_changes,
    "dim_product_deals": warehouse_jobs.dim_product_deals,
    "deal_monthly_growth": warehouse_jobs.deal_monthly_growth,
    "vault_drift": warehouse_jobs.vault_drift,
    "source_change_sync": warehouse_jobs.source_change_sync,
}
