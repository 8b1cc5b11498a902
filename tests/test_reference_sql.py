"""Each job against its DuckDB reference SQL, on a full scale and on the odd tables."""

import pytest

from cargobay.plans import events, files, inventory, monitoring, tables, users
from cargobay.streaming import alarms, catalog
from frames import assert_same, data_dir, duck

CASES = [
    (inventory.daily_inventory_refresh, inventory.INVENTORY_LAST_SEEN_SQL),
    (catalog.daily_inventory_refresh, inventory.INVENTORY_LAST_SEEN_SQL),
    (inventory.inventory_scan_summary, inventory.SCAN_SUMMARY_SQL),
    (inventory.object_listing_normalize, inventory.LATEST_OBJECTS_SQL),
    (inventory.recent_files, inventory.RECENT_FILES_SQL),
    (inventory.storage_usage_by_prefix, inventory.STORAGE_USAGE_SQL),
    (inventory.vanished_objects, inventory.VANISHED_OBJECTS_SQL),
    (events.flatten_object_events, events.FLATTENED_EVENTS_SQL),
    (events.match_object_events, events.MATCHED_EVENTS_SQL),
    (events.match_blob_events, events.MATCHED_BLOB_EVENTS_SQL),
    (events.dead_letter_routing, events.EVENT_DEAD_LETTERS_SQL),
    (events.blob_dead_letter_routing, events.BLOB_DEAD_LETTERS_SQL),
    (events.file_metadata_items, events.FILE_ITEMS_SQL),
    (events.object_catalog, events.OBJECT_CATALOG_SQL),
    (catalog.object_catalog_stream, events.OBJECT_CATALOG_SQL),
    (events.blob_catalog, events.BLOB_DOCUMENTS_SQL),
    (catalog.blob_catalog_stream, events.BLOB_DOCUMENTS_SQL),
    (monitoring.access_log_search, monitoring.ACCESS_SEARCH_SQL),
    (monitoring.api_error_rate_hourly, monitoring.HOURLY_ERROR_RATE_SQL),
    (monitoring.top_api_keys_daily, monitoring.TOP_KEYS_DAILY_SQL),
    (monitoring.daily_api_usage, monitoring.DAILY_USAGE_SQL),
    (monitoring.status_breakdown, monitoring.STATUS_LAST_HOUR_SQL),
    (monitoring.app_log_search, monitoring.APP_LOG_SEARCH_SQL),
    (monitoring.latest_log_rows, monitoring.LATEST_LINES_SQL),
    (monitoring.log_retention_split, monitoring.RETENTION_DAYS_SQL),
    (monitoring.function_duration_stats, monitoring.DURATION_STATS_SQL),
    (monitoring.error_log_metric, monitoring.ERROR_METRIC_SQL),
    (monitoring.log_error_alarm, monitoring.ERROR_ALARM_SQL),
    (monitoring.metric_statistics, monitoring.METRIC_PERIODS_SQL),
    (monitoring.alarm_evaluation, monitoring.ALARM_STATES_SQL),
    (alarms.alarm_stream, monitoring.ALARM_STATES_SQL),
    (monitoring.alarm_transitions, monitoring.ALARM_TRANSITIONS_SQL),
    (users.user_upsert, users.UPSERT_WINNERS_SQL),
    (users.users_snapshot_as_of, users.SNAPSHOT_SQL),
    (users.users_by_status, users.USERS_STATUS_INDEX_SQL),
    (users.user_ttl_split, users.TTL_SPLIT_SQL),
    (users.user_change_feed, users.CHANGE_FEED_SQL),
    (inventory.lifecycle_plan, inventory.LIFECYCLE_PLAN_SQL),
    (inventory.list_prefix, inventory.PREFIX_LISTING_SQL),
    (inventory.search_files, inventory.KEY_SEARCH_SQL),
    (inventory.inventory_change_feed, inventory.SCAN_CHANGES_SQL),
    (events.event_enrichment, events.ENRICHED_EVENTS_SQL),
    (users.users_by_email, users.EMAIL_INDEX_SQL),
    (users.mutation_target_lookup, users.MUTATION_TARGETS_SQL),
    (tables.table_row_counts, tables.ROW_COUNTS_SQL),
    (files.select_process_files, files.PROCESS_FLAGS_SQL),
    (monitoring.access_log_ingest, monitoring.REQUEST_TABLE_SQL),
    (inventory.bucket_growth_daily, inventory.BUCKET_GROWTH_SQL),
    (monitoring.function_error_rate_hourly, monitoring.FUNCTION_ERROR_RATE_SQL),
    (monitoring.failed_invocation_traces, monitoring.FAILED_TRACES_SQL),
    (monitoring.daily_cost_report, monitoring.DAILY_COSTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql)
