"""Jobs that compare each reading with earlier arrivals to track live energy and late readings.

State is persisted between batches in a table with one row per key, which the next batch treats as
that key's earliest arrival. Unlike a per-key state function, this spreads a hot key across tasks.
Batches must arrive in ``reading_id`` order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from meterlake.functions import clock
from meterlake.operators.series import with_max_so_far
from meterlake.operators.sizing import compute_partition_count
from meterlake.operators.slices import assign_slices_by_reading_id
from meterlake.plans.dimensions import has_address
from meterlake.session import checkpoint_reliably, run_concurrently
from meterlake.sources.store import Store, collect_partitions
from meterlake.streaming.day_tables import migrate_to_daily_partitions
from meterlake.streaming.runner import StreamJob
from meterlake.tables import ADDRESS_KEY, READING_ORDER, READINGS, Table

LAST_COUNTERS = Table(
    "live_last_counters",
    """gateway_id bigint, unit_id int,
    newest struct<ts_utc: timestamp_ntz, seniority: bigint, kwh_import: decimal(14,2)>""",
)
DAILY_ENERGY = Table(
    "live_daily_energy",
    """gateway_id bigint, unit_id int, utc_day date, kwh decimal(26,2), steps bigint, falls bigint,
    late_rows bigint""",
    time_column="utc_day",
)
GATEWAY_WATERMARKS = Table(
    "live_gateway_clocks", "gateway_id bigint, newest timestamp_ntz"
)
LATE_READINGS = Table(
    "late_readings",
    "reading_id bigint, ts_utc timestamp_ntz, gateway_id bigint, unit_id int, lag_sec bigint",
)

# A reading is late if it lags its gateway's watermark by more than this.
LATE_AFTER_SECONDS = clock.HOUR


def _with_prior_watermark(
    rows: DataFrame, prior_state: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``before`` column with the maximum ``newest`` of earlier arrivals for the same key."""
    # State rows have a null reading_id, so they sort first.
    slices = assign_slices_by_reading_id(
        rows.unionByName(prior_state, allowMissingColumns=True), keys
    )
    num_partitions = compute_partition_count(rows)
    watermarked_rows = with_max_so_far(
        slices, keys, ["reading_id"], "newest", "before", num_partitions
    )
    return watermarked_rows.filter(col("reading_id").isNotNull())


def _save_watermarks(
    store: Store, table: Table, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Persist the maximum ``newest`` per key for the next batch."""
    candidates = store.read(table).unionByName(rows.select(*keys, "newest"))
    store.replace(table, candidates.groupBy(*keys).agg(F.max("newest").alias("newest")))


def _update_daily_energy(store: Store, readings: DataFrame) -> None:
    # The last on-time reading has the latest timestamp, with ties broken by earliest arrival.
    counter_state = struct(
        "ts_utc", bitwise_not("reading_id").alias("seniority"), "kwh_import"
    )
    rows = readings.filter(has_address()).select(
        *ADDRESS_KEY, "reading_id", counter_state.alias("newest")
    )
    is_late = col("newest.ts_utc") <= col("before.ts_utc")
    kwh_delta = when(~is_late, col("newest.kwh_import") - col("before.kwh_import"))
    metrics = {
        "kwh": F.sum(greatest(kwh_delta, lit(0))),
        "steps": count_if(kwh_delta >= 0),
        "falls": count_if(kwh_delta < 0),
        "late_rows": count_if(is_late),
    }
    batch_totals = checkpoint_reliably(
        _with_prior_watermark(rows, store.read(LAST_COUNTERS), ADDRESS_KEY)
        .groupBy(*ADDRESS_KEY, clock.utc_day("newest.ts_utc").alias("utc_day"))
        .agg(
            F.max("newest").alias("newest"),
            *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    migrate_to_daily_partitions(store, DAILY_ENERGY)
    affected_days = collect_partitions(DAILY_ENERGY, batch_totals)
    totals = (
        store.read(DAILY_ENERGY, affected_days)
        .unionByName(batch_totals.drop("newest"))
        .groupBy(*ADDRESS_KEY, "utc_day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(DAILY_ENERGY, totals, affected_days),
        lambda: _save_watermarks(store, LAST_COUNTERS, batch_totals, ADDRESS_KEY),
    )


def _record_late_readings(store: Store, readings: DataFrame) -> None:
    rows = readings.filter(col("gateway_id").isNotNull())
    rows = rows.select(*ADDRESS_KEY, *READING_ORDER, col("ts_utc").alias("newest"))
    lag = col("before") - col("ts_utc")
    late_readings = (
        _with_prior_watermark(rows, store.read(GATEWAY_WATERMARKS), ["gateway_id"])
        .filter(lag > clock.interval_seconds(LATE_AFTER_SECONDS))
        .withColumn("lag_sec", lag.cast("bigint"))
    )
    run_concurrently(
        store.spark,
        lambda: store.append(LATE_READINGS, late_readings),
        lambda: _save_watermarks(store, GATEWAY_WATERMARKS, rows, ["gateway_id"]),
    )


def find_days_to_recompute(late_readings: DataFrame) -> DataFrame:
    """Summarize late readings by gateway and UTC day."""
    return late_readings.groupBy("gateway_id", clock.utc_day().alias("utc_day")).agg(
        count("*").alias("late_rows"),
        F.min("ts_utc").alias("earliest_ts"),
        F.max("lag_sec").alias("max_lag_sec"),
    )


LIVE_ENERGY = StreamJob("live_energy", READINGS, _update_daily_energy)
LATE_ARRIVALS = StreamJob("late_arrivals", READINGS, _record_late_readings)
