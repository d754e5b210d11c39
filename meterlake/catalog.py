"""Registry of all store tables and streaming jobs, keyed by name."""

from meterlake.plans.billing import corrections, counter_ends, invoices, month_end
from meterlake.plans.configuration import requests, templates
from meterlake.plans.ingest import all_routes, files, loader, posted, registers
from meterlake.plans.insights import forecast, phases, profiles
from meterlake.plans.maintenance import day_cache
from meterlake.plans.quality import panel
from meterlake.sources import growing_files
from meterlake.streaming import arrivals, collectors, ingest, power, running_bills
from meterlake.tables import SHARED_TABLES

TABLES = {
    table.name: table
    for table in (
        *SHARED_TABLES,
        loader.REJECTED_ROWS,
        all_routes.READING_ORIGINS,
        posted.POST_RECEIPTS,
        files.RECONCILED_DAYS,
        growing_files.FILE_OFFSETS,
        registers.POLLER_STATE,
        requests.REJECTED_REQUESTS,
        templates.REJECTED_TEMPLATE_LINES,
        day_cache.CACHED_ROWS,
        day_cache.CACHED_DAYS,
        invoices.INVOICES,
        corrections.CORRECTIONS,
        counter_ends.COUNTER_ENDS,
        month_end.SLOT_GAPS,
        month_end.CLOSE_FINDINGS,
        panel.UNMAPPED_FINDINGS,
        panel.GAP_FINDINGS,
        panel.INCONSISTENT_FINDINGS,
        panel.RESET_FINDINGS,
        forecast.LOAD_MODEL,
        forecast.FORECAST_ERRORS,
        profiles.MEAN_PROFILES,
        phases.PHASE_ACCURACY,
        ingest.INSERTED_LINES,
        power.POWER_BUCKETS,
        power.COUNTED_CHARGERS,
        arrivals.DAILY_ENERGY,
        arrivals.LAST_COUNTERS,
        arrivals.LATE_READINGS,
        arrivals.GATEWAY_WATERMARKS,
        collectors.GATEWAY_STATES,
        collectors.LATEST_RUNS,
        running_bills.RUNNING_BILLS,
        running_bills.DAY_SUMMARIES,
        running_bills.LIVE_COUNTERS,
    )
}

STREAM_JOBS = {
    job.name: job
    for job in (
        ingest.DAY_FILE_INGEST,
        ingest.POST_INGEST,
        power.FLEET_POWER,
        arrivals.LIVE_ENERGY,
        arrivals.LATE_ARRIVALS,
        collectors.COLLECTOR_STATUS,
        running_bills.MONTH_TO_DATE,
    )
}
