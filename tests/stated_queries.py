"""Maps every query with an exact, deterministic result to its reference SQL."""

from meterlake.plans.billing import check_sql as billing_sql
from meterlake.plans.billing import queries as billing
from meterlake.plans.configuration import check_sql as configuration_sql
from meterlake.plans.configuration import queries as configuration
from meterlake.plans.dashboards import check_sql as dashboards_sql
from meterlake.plans.dashboards import queries as dashboards
from meterlake.plans.ingest import check_sql as ingest_sql
from meterlake.plans.ingest import queries as ingest
from meterlake.plans.insights import check_sql as insights_sql
from meterlake.plans.insights import queries as insights
from meterlake.plans.maintenance import check_sql as maintenance_sql
from meterlake.plans.maintenance import queries as maintenance
from meterlake.plans.operations import check_sql as operations_sql
from meterlake.plans.operations import queries as operations
from meterlake.plans.quality import check_sql as quality_sql
from meterlake.plans.quality import queries as quality
from meterlake.sources import check_sql as sources_sql
from meterlake.sources import queries as sources
from meterlake.streaming import check_sql as streaming_sql
from meterlake.streaming import queries as streaming

REFERENCE_SQL_BY_QUERY = {
    sources.scan_daily_csv: sources_sql.TYPED_DAY_ROWS_SQL,
    sources.scan_bootstrap_csv: sources_sql.TYPED_HISTORY_SQL,
    sources.csv_file_profile: sources_sql.FILE_PROFILE_SQL,
    sources.scan_mappings: sources_sql.TYPED_MAPPINGS_SQL,
    sources.parse_probe_log: sources_sql.LOG_EVENTS_SQL,
    sources.explode_run_readings: sources_sql.RUN_READINGS_SQL,
    sources.explode_bulk_day: sources_sql.BULK_ROWS_SQL,
    sources.expand_poll_plan: sources_sql.POLL_PLAN_SQL,
    sources.decode_registers: sources_sql.REGISTER_VALUES_SQL,
    ingest.import_daily_csv: ingest_sql.IMPORTED_DAY_ROWS_SQL,
    ingest.import_bootstrap_csv: ingest_sql.IMPORTED_HISTORY_SQL,
    ingest.ingest_runs: ingest_sql.INGESTED_RUN_READINGS_SQL,
    ingest.ingest_run_log: ingest_sql.RUN_RECEIPTS_SQL,
    ingest.ingest_bulk_day: ingest_sql.BULK_RECEIPTS_SQL,
    ingest.daily_reconcile: ingest_sql.RECONCILED_DAYS_SQL,
    ingest.ingest_register_polls: ingest_sql.INGESTED_POLLS_SQL,
    ingest.ingest_all_sources: ingest_sql.READINGS_BY_ORIGIN_SQL,
    ingest.discover_gateways: ingest_sql.DISCOVERED_GATEWAYS_SQL,
    ingest.collector_cycle: ingest_sql.RUN_CONTENTS_SQL,
    ingest.collector_run_logs: ingest_sql.RUN_LOGS_SQL,
    ingest.probe_csv_export: ingest_sql.DAY_FILE_LINES_SQL,
    configuration.seed_topology: configuration_sql.METER_GRID_SQL,
    configuration.import_meter_config: configuration_sql.MERGED_METERS_SQL,
    configuration.apply_meter_edits: configuration_sql.EDITED_METERS_SQL,
    configuration.upsert_pricing: configuration_sql.SAVED_PRICES_SQL,
    configuration.config_summary: configuration_sql.METERS_PER_GATEWAY_SQL,
    configuration.meter_address_history: configuration_sql.STAYS_SQL,
    configuration.meter_list: configuration_sql.METERS_BY_ADDRESS_SQL,
    configuration.export_match_keys: configuration_sql.MATCH_KEYS_SQL,
    maintenance.publish_readings_by_day: maintenance_sql.DAY_MANIFEST_SQL,
    maintenance.relink_readings: maintenance_sql.NEW_LINKS_SQL,
    maintenance.incremental_day_load: maintenance_sql.DAY_LOADS_SQL,
    billing.monthly_invoices: billing_sql.MONTHLY_INVOICES_SQL,
    billing.invoice_daily_breakdown: billing_sql.DAILY_BREAKDOWN_SQL,
    billing.invoice_period_lines: billing_sql.PERIOD_LINES_SQL,
    billing.invoice_span_check: billing_sql.SPAN_CHECK_SQL,
    billing.invoicing_meter_list: billing_sql.PRINT_ORDER_SQL,
    billing.invoice_quotes: billing_sql.QUOTES_SQL,
    billing.invoice_records: billing_sql.INVOICE_RECORDS_SQL,
    billing.billing_deltas: billing_sql.BILLABLE_STEPS_SQL,
    billing.tariff_calendar: billing_sql.TARIFF_CALENDAR_SQL,
    billing.consumption_summary: billing_sql.CONSUMPTION_SQL,
    billing.slot_invoices: billing_sql.SLOT_INVOICES_SQL,
    billing.month_close_check: billing_sql.MONTH_CLOSE_SQL,
    billing.month_end_billing_run: billing_sql.REVIEWED_SLOT_INVOICES_SQL,
    billing.rebill_after_backfill: billing_sql.CORRECTIONS_SQL,
    billing.unbilled_energy: billing_sql.UNBILLED_ENERGY_SQL,
    billing.gateway_peak_demand: billing_sql.PEAK_DEMAND_SQL,
    billing.prorated_period_energy: billing_sql.PRORATED_ENERGY_SQL,
    dashboards.energy_query: dashboards_sql.QUARTER_HOUR_ENERGY_SQL,
    dashboards.energy_matrix_daily: dashboards_sql.DAILY_MATRIX_SQL,
    dashboards.dashboard_hourly: dashboards_sql.HOURLY_CHART_SQL,
    dashboards.dashboard_kpis: dashboards_sql.HEADLINE_FIGURES_SQL,
    dashboards.hourly_counter_bounds: dashboards_sql.HOURLY_BOUNDS_SQL,
    dashboards.slot_ranking: dashboards_sql.SLOT_RANKING_SQL,
    dashboards.drill_down: dashboards_sql.READINGS_UNDER_HIGHEST_BARS_SQL,
    dashboards.browse_chart_bars: dashboards_sql.BAR_PAGES_SQL,
    dashboards.fleet_power_15m: dashboards_sql.FLEET_POWER_SQL,
    dashboards.file_dashboard_stacked_hourly: dashboards_sql.STACKED_HOURS_SQL,
    dashboards.readings_latest: dashboards_sql.LATEST_READINGS_SQL,
    dashboards.readings_pages: dashboards_sql.PAGED_READINGS_SQL,
    quality.missing_intervals: quality_sql.POLLING_GAPS_SQL,
    quality.silent_addresses: quality_sql.SILENT_ADDRESSES_SQL,
    quality.counter_resets: quality_sql.COUNTER_RESETS_SQL,
    quality.inconsistent_deltas: quality_sql.INCONSISTENT_MONTHS_SQL,
    quality.unmapped_active: quality_sql.UNMAPPED_CONSUMERS_SQL,
    quality.unmapped_list: quality_sql.UNMAPPED_REPORTERS_SQL,
    quality.mapping_conflicts: quality_sql.MAPPING_CONFLICTS_SQL,
    quality.decode_serials: quality_sql.SERIAL_FINDINGS_SQL,
    quality.validation_panel: quality_sql.VALIDATION_COUNTS_SQL,
    quality.import_check: quality_sql.STORE_COUNTS_SQL,
    operations.gateway_status: operations_sql.GATEWAY_STATUS_SQL,
    operations.exec_log_list: operations_sql.LATEST_RUNS_SQL,
    operations.run_failure_counts: operations_sql.FAILURE_COUNTS_SQL,
    operations.collector_daily_health: operations_sql.DAILY_HEALTH_SQL,
    operations.log_catalog: operations_sql.LOG_CATALOG_SQL,
    operations.log_tail: operations_sql.LOG_TAILS_SQL,
    operations.gateway_error_profile: operations_sql.ERROR_PROFILE_SQL,
    operations.gateway_outages: operations_sql.OUTAGES_SQL,
    operations.meter_latest_state: operations_sql.METER_STATES_SQL,
    insights.charging_sessions: insights_sql.CHARGING_SESSIONS_SQL,
    insights.meter_identity_groups: insights_sql.IDENTITY_GROUPS_SQL,
    streaming.stream_csv_ingest: streaming_sql.INSERTED_LINES_SQL,
    streaming.stream_run_ingest: streaming_sql.POST_RECEIPTS_SQL,
    streaming.stream_fleet_power_15m: dashboards_sql.FLEET_POWER_SQL,
    streaming.stream_counter_deltas: streaming_sql.LIVE_ENERGY_SQL,
    streaming.stream_late_readings: streaming_sql.DAYS_TO_RECOMPUTE_SQL,
    streaming.stream_collector_state: streaming_sql.GATEWAY_STATES_SQL,
    streaming.stream_month_to_date_cost: streaming_sql.RUNNING_BILLS_SQL,
}
