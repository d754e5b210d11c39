"""Streaming tests across micro-batches, restarts and redelivery. Lines and posts are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from meterlake import Store
from meterlake.streaming import (
    arrivals,
    collectors,
    day_tables,
    ingest,
    power,
    runner,
    running_bills,
)
from meterlake.tables import EXEC_LOGS, GATEWAYS, METERS, READINGS
from tests.rows import (
    make_arrow_table,
    make_daily_csv_line,
    make_file_lines,
    make_df,
    gateway,
    meter,
    make_meters_df,
    reading,
    make_readings_df,
    make_run_payload,
    make_store,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands one file, restarts the job from its checkpoint and drains it."""
    poll_plan = [{"collector": "site", "gateway_spec": "gw"}]
    root = make_store(spark, tmp_path, meters=[meter()], collectors=poll_plan).root
    landing_dir = tmp_path / "landing"
    file_numbers = count()
    landing_dir.mkdir()

    def land_and_process(job, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(job.source, rows),
                landing_dir / f"{next(file_numbers)}.parquet",
            )
        runner.start(
            job, Store.open(spark, root), landing_dir, drain=True
        ).awaitTermination()
        return Store.open(spark, root)

    return land_and_process


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    deliver, monkeypatch, committed
):
    original_commit = Store._commit

    def fail_commit(store):
        if committed:
            original_commit(store)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_commit", fail_commit)
        deliver(power.FLEET_POWER, reading("2026-04-06 10:00", power_kw=3))
    store = deliver(power.FLEET_POWER, reading("2026-04-06 10:05", power_kw=4))
    assert values(store.read(power.POWER_BUCKETS)) == [
        (datetime(2026, 4, 6, 10), 7, 2, 1)
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    store = make_store(spark, tmp_path, meters=[meter()])
    landing_dir = tmp_path / "backlog"
    landing_dir.mkdir()
    for file_no in range(3):
        rows = [reading(f"2026-04-06 10:0{file_no}", power_kw=2)]
        pq.write_table(
            make_arrow_table(READINGS, rows), landing_dir / f"{file_no}.parquet"
        )
    runner.start(
        power.FLEET_POWER, store, landing_dir, drain=True, batch_bytes=1
    ).awaitTermination()
    assert store.mark("last_batch_of_fleet_power") == 2
    assert values(store.read(power.POWER_BUCKETS)) == [
        (datetime(2026, 4, 6, 10), 6, 3, 1)
    ]


def test_file_split_across_batches_is_ingested_without_duplicates(deliver):
    old_line = make_daily_csv_line("10:00", 2).replace("2026", "2019")
    raw_lines = [
        make_daily_csv_line("10:15", 1),
        make_daily_csv_line("10:15", 9),
        old_line,
    ]
    lines = [
        {**line, "line_id": line["line_no"]} for line in make_file_lines(*raw_lines)
    ]
    deliver(ingest.DAY_FILE_INGEST, lines[0])
    store = deliver(ingest.DAY_FILE_INGEST, *lines[1:])
    assert values(store.read(READINGS), "kwh_import") == [1, 2]
    assert values(store.read(ingest.INSERTED_LINES), "line_id") == [1, 3]


def test_redelivered_run_is_logged_once(deliver):
    post = make_run_payload("10:00", {"unit": 1})
    deliver(ingest.POST_INGEST, post)
    store = deliver(ingest.POST_INGEST, {**post, "post_id": 2})
    assert store.read(READINGS).count() == store.read(EXEC_LOGS).count() == 1


def test_last_counter_state_persists_across_batches_even_when_null(deliver):
    hours_and_counters = [
        (1, 10),
        (2, 12),
        (3, None),
        (3, 99),
        (4, 15),
        (5, 14),
        (0, 0),
        (6, 20),
    ]
    readings = [
        reading(datetime(2026, 4, 6, hour), kwh, reading_id=reading_id)
        for reading_id, (hour, kwh) in enumerate(hours_and_counters)
    ]
    for batch in (readings[:3], readings[3:6], readings[6:]):
        store = deliver(arrivals.LIVE_ENERGY, *batch)
    assert values(store.read(arrivals.DAILY_ENERGY)) == [
        (1, 1, date(2026, 4, 6), 8, 2, 1, 2)
    ]


def test_late_arrivals_use_per_gateway_watermark(deliver):
    deliver(arrivals.LATE_ARRIVALS, reading("2026-04-06 12:00"))
    store = deliver(
        arrivals.LATE_ARRIVALS,
        reading("2026-04-06 11:00", reading_id=2),
        reading("2026-04-06 10:59:59.5", reading_id=3),
        reading("2026-04-01 00:00", reading_id=4, gateway_id=2),
    )
    assert values(store.read(arrivals.LATE_READINGS), "reading_id", "lag_sec") == [
        (3, 3600)
    ]


def test_out_of_order_run_does_not_overwrite_gateway_status(deliver):
    latest_run = {
        "collector": "site",
        "run_start_utc": "2026-04-06 10:00",
        "exit_code": 1,
    }
    deliver(collectors.COLLECTOR_STATUS, latest_run)
    older_run = {
        **latest_run,
        "run_id": 2,
        "run_start_utc": "2026-04-06 09:00",
        "exit_code": 0,
    }
    store = deliver(collectors.COLLECTOR_STATUS, older_run)
    status = values(
        store.read(collectors.GATEWAY_STATES), "gateway", "ok", "last_run_start_utc"
    )
    assert status == [("gw:502", False, datetime(2026, 4, 6, 10))]


def test_late_reading_reallocates_energy_to_earlier_month(deliver):
    def process_and_get_bills(*readings):
        store = deliver(running_bills.MONTH_TO_DATE, *readings)
        return values(
            running_bills.get_current_bills(store), "bill_month", "energy_kwh"
        )

    assert process_and_get_bills(
        reading("2026-01-10", 10), reading("2026-03-10", 20)
    ) == [(3, 10)]
    assert process_and_get_bills(reading("2026-01-10 12:00", 13, reading_id=3)) == [
        (1, 3),
        (3, 7),
    ]
    assert process_and_get_bills(reading("2026-02-10", 25, reading_id=4)) == [
        (1, 3),
        (2, 12),
    ]


def test_new_month_baseline_is_first_reading_when_all_prior_timestamps_tie(deliver):
    deliver(
        running_bills.MONTH_TO_DATE,
        reading("2026-01-10", 10),
        reading("2026-01-10", 18),
    )
    store = deliver(
        running_bills.MONTH_TO_DATE, reading("2026-03-10", 20, reading_id=3)
    )
    january_folder, _ = store.live_folders(running_bills.RUNNING_BILLS)
    assert values(
        running_bills.get_current_bills(store), "bill_month", "energy_kwh"
    ) == [(3, 10)]

    store = deliver(
        running_bills.MONTH_TO_DATE, reading("2026-03-11", 21, reading_id=4)
    )
    assert values(
        running_bills.get_current_bills(store), "bill_month", "energy_kwh"
    ) == [(3, 11)]
    assert january_folder in store.live_folders(running_bills.RUNNING_BILLS)


def test_text_ingest_tails_files_and_links_newly_added_meters(spark, store, tmp_path):
    site_dir = tmp_path / "landing" / "site"
    site_dir.mkdir(parents=True)
    (site_dir / "1.csv").write_text(
        f"timestamp_utc,gateway\n{make_daily_csv_line('10:00', 1)}\n"
    )
    runner.start(
        ingest.DAY_FILE_INGEST, store, site_dir, drain=True, text=True
    ).awaitTermination()

    Store.open(spark, store.root).replace(METERS, make_meters_df(spark))
    (site_dir / "2.csv").write_text(
        f"{make_daily_csv_line('10:00', 9)}\n{make_daily_csv_line('10:15', 2)}\n"
    )
    with (site_dir / "1.csv").open("a") as csv_file:
        csv_file.write(f"{make_daily_csv_line('10:30', 3)}\n")
    runner.start(
        ingest.DAY_FILE_INGEST, store, site_dir, drain=True, text=True
    ).awaitTermination()
    assert values(store.read(READINGS), "kwh_import", "meter_id") == [
        (1, None),
        (2, 1),
        (3, 1),
    ]


def test_text_file_post_ids_increase_across_batches(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    row = {"timestamp_utc": "2026-04-06T10:15:00Z", "gateway": "gw:502", "unit_id": "2"}
    bodies = {
        "run.json": make_run_payload("10:00", {"unit": 1})["body"],
        "bulk_day.json": json.dumps({"rows": [row]}),
    }
    for file_name, body in bodies.items():
        (landing_dir / file_name).write_text(body)
        runner.start(
            ingest.POST_INGEST, store, landing_dir, drain=True, text=True
        ).awaitTermination()
    assert values(store.read(READINGS), "unit_id") == [1, 2]
    with pytest.raises(ValueError, match="only Parquet"):
        runner.start(power.FLEET_POWER, store, landing_dir, text=True)


def test_ingestion_passes_only_new_readings_to_downstream_jobs(spark, deliver):
    job = ingest.DAY_FILE_INGEST.feeding(power.FLEET_POWER, arrivals.LIVE_ENERGY)
    deliver(job).append(GATEWAYS, make_df(spark, GATEWAYS, [gateway()]))
    store = deliver(
        job,
        *make_file_lines(
            make_daily_csv_line("10:00", 1), *[make_daily_csv_line("10:05", 4)] * 2
        ),
    )
    assert values(store.read(power.POWER_BUCKETS), "readings") == [2]
    assert values(store.read(arrivals.DAILY_ENERGY), "kwh", "late_rows") == [(3, 0)]
    with pytest.raises(ValueError, match="only an ingestion job"):
        power.FLEET_POWER.feeding(arrivals.LIVE_ENERGY)


@pytest.mark.parametrize(
    "job, tables",
    [
        (power.FLEET_POWER, [power.POWER_BUCKETS, power.COUNTED_CHARGERS]),
        (arrivals.LIVE_ENERGY, [arrivals.DAILY_ENERGY]),
        (running_bills.MONTH_TO_DATE, [running_bills.DAY_SUMMARIES]),
    ],
)
def test_batch_modifies_only_affected_day_partitions(deliver, job, tables):
    store_before = deliver(
        job, *(reading(f"2026-04-0{day} 10:00", day, power_kw=3) for day in (1, 2))
    )
    store_after = deliver(job, reading("2026-04-02 11:00", 5, power_kw=3, reading_id=3))
    for table in tables:
        changed_folders = set(store_before.live_folders(table)) ^ set(
            store_after.live_folders(table)
        )
        assert {folder[-14:] for folder in changed_folders} == {"day=2026-04-02"}


def test_append_and_compact_limits_folders_per_partition(spark, store):
    for _ in range(day_tables.MAX_FOLDERS_PER_DAY + 2):
        day_tables.append_and_compact(
            store, READINGS, make_readings_df(spark, reading("2026-04-06"))
        )
    assert len(store.live_folders(READINGS)) == 2
    assert store.read(READINGS).count() == day_tables.MAX_FOLDERS_PER_DAY + 2


def test_month_partitioned_live_table_accepts_daily_updates(deliver):
    store = deliver(power.FLEET_POWER, reading("2026-04-06 10:00", power_kw=3))
    store.replace(
        replace(power.POWER_BUCKETS, grain="month"), store.read(power.POWER_BUCKETS)
    )
    store = deliver(power.FLEET_POWER, reading("2026-04-06 10:05", power_kw=4))
    assert values(store.read(power.POWER_BUCKETS), "power_kw") == [7]


def test_batch_is_retried_on_write_conflict(spark, deliver):
    conflicting_dfs = [make_readings_df(spark, reading("2026-04-06 10:00", 1))]

    def append_with_concurrent_write(store, batch_df):
        store.append(READINGS, batch_df)
        if conflicting_dfs:
            Store.open(spark, store.root).append(READINGS, conflicting_dfs.pop())

    job = runner.StreamJob("copy", READINGS, append_with_concurrent_write)
    store = deliver(job, reading("2026-04-06 10:15", 2))
    assert values(store.read(READINGS), "kwh_import") == [1, 2]


def test_running_bill_baseline_lookback_is_unbounded(deliver):
    other_meter_readings = [
        reading(f"2026-0{month}-10", month, meter_id=2) for month in (2, 3)
    ]
    deliver(
        running_bills.MONTH_TO_DATE, reading("2025-11-10", 10), *other_meter_readings
    )
    store = deliver(
        running_bills.MONTH_TO_DATE, reading("2026-04-10", 25, reading_id=4)
    )
    assert values(
        running_bills.get_current_bills(store), "bill_month", "energy_kwh"
    ) == [(4, 15)]


@pytest.mark.parametrize(
    "rows, expected", [(0, []), (1, [[1]]), (9, [[1, 2, 3], [4, 5, 6], [7, 8, 9]])]
)
def test_replay_preserves_order_without_partitioned_write(
    spark, store, monkeypatch, rows, expected
):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    batches = []
    job = runner.StreamJob(
        "ids", READINGS, lambda _, df: batches.append(values(df, "reading_id"))
    )
    runner.replay(job, store, make_readings_df(spark, *[reading("2026-04-06")] * rows))
    assert batches == expected
