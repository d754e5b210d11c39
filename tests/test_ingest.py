"""Tests for ingestion into the store. All lines and posts, even malformed ones, are synthetic."""

import json
from datetime import date, datetime

import pytest

from meterlake import Store
from meterlake.plans.ingest import all_routes, collector, files, posted, registers
from meterlake.plans.ingest.loader import REJECTED_ROWS
from meterlake.plans.ingest.run_logs import extract_run_logs
from meterlake.plans.maintenance import day_cache
from meterlake.plans.operations import queries as operations
from meterlake.sources.daily_csv import HEADER, parse_daily_rows
from meterlake.sources.growing_files import consume_new_lines
from meterlake.sources.posts import posts_from_lines
from meterlake.sources.text_files import read_lines
from meterlake.tables import (
    COLLECTORS,
    EXEC_LOGS,
    GATEWAYS,
    INGEST_POSTS,
    MEASURES,
    READINGS,
    REGISTER_READS,
)
from tests.rows import (
    make_daily_csv_line,
    make_df,
    gateway,
    make_csv_lines_df,
    meter,
    reading,
    make_run_payload,
    make_store,
    values,
)


@pytest.fixture
def site(spark, tmp_path):
    """A store with two meters at one address and a reading that references deleted gateway 8."""
    return make_store(
        spark,
        tmp_path,
        gateways=[gateway()],
        meters=[meter(), meter(device_uid="007")],
        readings=[
            reading("2026-04-06 10:00", 1),
            reading("2026-04-06 10:15", 2, gateway_id=8),
        ],
    )


def poll(second, **overrides):
    """Build the register reads for one poll, with every measure defaulting to 5."""
    key = {
        "ts_utc": datetime(2026, 4, 6, 11, 0, second),
        "host": "gw",
        "port": 502,
        "unit_id": 1,
    }
    defaults = {**key, "word_type": "u16", "words": [5, 0, 0x17]}
    field_names = ("serial", *MEASURES)
    return [
        {**defaults, "field_name": name, **overrides.get(name, {})}
        for name in field_names
    ]


def test_folder_import_is_idempotent_keeps_first_write_and_stores_rejects(
    site, tmp_path
):
    folder = tmp_path / "files"
    folder.mkdir()
    lines = [
        make_daily_csv_line("10:00", 9),
        make_daily_csv_line("10:30", 3),
        make_daily_csv_line("10:30", 9),
    ]
    lines += [
        make_daily_csv_line("10:15", 4, gateway="new:1"),
        make_daily_csv_line("10:45", 9, unit=0),
    ]
    (folder / "readings_20260406.csv").write_text("\n".join(lines))

    count_columns = ["inserted", "duplicates", "rejected"]
    assert values(files.import_day_folder(site, folder), *count_columns) == [(2, 2, 1)]
    assert values(files.import_day_folder(site, folder), *count_columns) == [(0, 4, 1)]

    stored = values(
        site.read(READINGS), "reading_id", "kwh_import", "gateway_id", "meter_id"
    )
    assert [row[1:] for row in stored] == [
        (1, 1, 1),
        (2, 8, 1),
        (3, 1, 1),
        (4, 9, None),
    ]
    assert len({row[0] for row in stored}) == 4
    assert values(site.read(GATEWAYS), "gateway_id", "label") == [
        (1, "gw"),
        (9, "new:1"),
    ]
    assert values(
        site.read(REJECTED_ROWS), "route", "source", "position", "reject_reason"
    ) == [("daily_csv", "files/readings_20260406.csv", 5, "gateway_down")]
    assert (
        json.loads(site.read(REJECTED_ROWS).first().content)["line_text"] == lines[-1]
    )


def test_import_can_be_retried_after_failure_before_commit(spark, site, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped before the commit")

    lines_df = make_csv_lines_df(
        spark, make_daily_csv_line("10:30", 3, gateway="new:1")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("meterlake.sources.folders.Folders.publish_text", fail_publish)
        files.import_day_files(site, lines_df)
    reopened_store = Store.open(spark, site.root)
    files.import_day_files(reopened_store, lines_df)
    assert values(reopened_store.read(READINGS), "kwh_import") == [1, 2, 3]
    assert values(reopened_store.read(GATEWAYS), "host") == ["gw", "new"]


def test_history_import_orders_by_file_name_and_links_max_meter_id_of_known_gateway(
    site, tmp_path
):
    folder = tmp_path / "history"
    assert files.import_history_folder(site, folder).isEmpty()
    folder.mkdir()
    header = "ts_utc,gateway_host,unit_id,kwh_import\n"
    (folder / "b.csv").write_text(
        f"{header}2025-01-01 00:00:00,gw,1,9\n2025-01-01 00:00:00,x,1,9"
    )
    (folder / "a.csv").write_text(f"{header}2025-01-01T00:00:00+02:00,gw,1,0.5")

    report = files.import_history_folder(site, folder)
    assert values(report, "file_name", "inserted", "rejected") == [
        ("a.csv", 1, 0),
        ("b.csv", 0, 1),
    ]
    assert values(
        site.read(READINGS, [date(2025, 1, 1)]), "kwh_import", "meter_id"
    ) == [(0.5, 2)]
    assert site.read(GATEWAYS).count() == 1


def test_post_ingestion_is_idempotent_links_by_serial_and_logs_each_run_once(
    spark, site
):
    failure = {"gateway": "gw:502", "unit": 4, "error": None}
    items = [{"device_uid": "007"}, {"device_uid": "999", "unit": 1}]
    post = make_run_payload(
        "10:30", *items, gateway_failures=[failure], log_text="done"
    )
    posts_df = make_df(
        spark,
        INGEST_POSTS,
        [post, post, make_run_payload("10:45"), {**post, "body": '{"cut'}],
    )

    receipts = posted.ingest_posts(site, posts_df).receipts
    assert values(receipts, "post_id", "inserted", "duplicates", "logged") == [
        (1, 2, 0, True),
        (2, 1, 1, False),
        (3, 0, 0, True),
    ]
    reopened_store = Store.open(spark, site.root)
    assert posted.ingest_posts(reopened_store, posts_df).receipts.isEmpty()

    inserted_df = reopened_store.read(READINGS).filter("reading_id > 2")
    assert values(inserted_df, "unit_id", "meter_id") == [
        (None, 2),
        (None, 2),
        (1, None),
    ]
    first_run, empty_run = reopened_store.read(EXEC_LOGS).orderBy("run_id").collect()
    assert json.loads(first_run.gateway_failures_json) == [failure]
    assert (first_run.inserted_count, first_run.log_text) == (2, "done")
    assert (empty_run.readings_count, empty_run.gateway_failures_json) == (0, "[]")
    malformed_df = reopened_store.read(posted.POST_RECEIPTS).filter("NOT readable")
    assert values(malformed_df, "unreadable_body") == ['{"cut']


def test_reconcile_groups_by_reading_date_and_backfills_once(spark, site):
    next_day_line = make_daily_csv_line("00:00", 5).replace("04-06", "04-07")
    lines_df = make_csv_lines_df(
        spark,
        make_daily_csv_line("10:00", 9),
        *[make_daily_csv_line("10:30", 3)] * 2,
        next_day_line,
    )
    columns = ["file_rows", "already_stored", "repaired", "repeated"]
    assert values(files.reconcile(site, lines_df, [date(2026, 4, 6)]), *columns) == [
        (3, 1, 1, 1)
    ]
    assert values(files.reconcile(site, lines_df), *columns) == [
        (1, 0, 1, 0),
        (3, 3, 0, 0),
    ]
    assert site.read(files.RECONCILED_DAYS).count() == 3


def test_ingest_all_routes_deduplicates_in_route_order_and_is_idempotent(spark, site):
    inputs = (
        make_df(
            spark,
            INGEST_POSTS,
            [make_run_payload("11:00", {"unit": 1, "kwh_import": 3})],
        ),
        make_csv_lines_df(
            spark, make_daily_csv_line("11:00", 9), make_daily_csv_line("11:15", 4)
        ),
        make_df(spark, REGISTER_READS, poll(0) + poll(1)),
    )
    expected = [
        ("daily_csv", 4),
        ("registers", 5),
        ("run", 3),
        ("stored", 1),
        ("stored", 2),
    ]
    for inserted_polls in (1, 0):
        store = Store.open(spark, site.root)
        summary = all_routes.ingest_all_routes(store, *inputs)
        assert values(summary, "origin", "counter_sum") == expected
        state = values(store.read(registers.POLLER_STATE))
        assert state == [(datetime(2026, 4, 6, 11, 0, 1), inserted_polls)]
        origins = values(store.read(all_routes.READING_ORIGINS), "utc_day", "origin")
        assert origins == [
            (date(2026, 4, 6), route) for route in ("daily_csv", "registers", "run")
        ]


def test_origins_are_resolved_from_daily_id_ranges_or_legacy_mark(spark, store):
    readings = [
        reading(f"2026-04-0{day} 10:00", kwh)
        for kwh, day in enumerate([5, 5, 6, 6, 7], 1)
    ]
    id_ranges = [
        {"utc_day": date(2026, 4, 5), "origin": "run", "first_id": 2, "last_id": 3},
        {"utc_day": date(2026, 4, 6), "origin": "run", "first_id": 2, "last_id": 3},
        {
            "utc_day": date(2026, 4, 6),
            "origin": "bulk_day",
            "first_id": 4,
            "last_id": 4,
        },
    ]
    store.append(READINGS, make_df(spark, READINGS, readings))
    store.append(
        all_routes.READING_ORIGINS,
        make_df(spark, all_routes.READING_ORIGINS, id_ranges),
    )
    store.set_mark("reading_ids_by_route", [["bootstrap", 1, 1]])
    actual = values(all_routes.count_readings_by_origin(store), "counter_sum", "origin")
    assert actual == [
        (1, "bootstrap"),
        (2, "run"),
        (3, "run"),
        (4, "bulk_day"),
        (5, "stored"),
    ]


def test_exported_polls_round_trip_without_duplicates(spark, store, tmp_path):
    folder = tmp_path / "days"
    reads = poll(0) + poll(1, pf={"words": None, "error": ' said "no", twice'})
    registers.export_polls(make_df(spark, REGISTER_READS, reads), folder)
    lines_df = registers.export_polls(
        make_df(spark, REGISTER_READS, reads + poll(2)), folder
    )

    csv_files = [
        path.read_text().splitlines() for path in folder.glob("readings_20260406*.csv")
    ]
    assert {file[0] for file in csv_files} == {",".join(HEADER)}
    assert sorted(line for file in csv_files for line in file[1:]) == values(
        lines_df, "line_text"
    )
    assert values(lines_df, "line_text")[:2] == [
        "2026-04-06T11:00:00Z,gw:502,1,000500000017,5.000,5.000,5.000,5.000,5.000,5.00,True,",
        '2026-04-06T11:00:01Z,gw:502,1,000500000017,,,,,,,False," said ""no"", twice"',
    ]
    parsed_df = parse_daily_rows(read_lines(spark, folder))
    assert values(parsed_df, "ok", "kwh_import") == [(0, None), (1, 5), (1, 5)]

    day = date(2026, 4, 6)
    cache_report = day_cache.load_folder(store, folder, day, day)
    assert values(cache_report) == [(day, "loaded", 2, 3)]


@pytest.fixture
def collector_inputs(spark):
    markers = [
        f"=== RUN 2026-04-06T{time}.25+00:00 ===" for time in ("11:00:00", "11:30:00")
    ]
    lines = [
        make_daily_csv_line("10:59", 9),
        *(make_daily_csv_line(f"11:{20 - n:02d}", n) for n in range(21)),
    ]
    config_df = make_df(
        spark, COLLECTORS, [{"collector": "site", "gateway_spec": "gw,other:1"}]
    )
    return (
        make_csv_lines_df(spark, *markers),
        make_csv_lines_df(spark, *lines),
        config_df,
    )


def test_run_payloads_are_valid_posts(spark, store, tmp_path, collector_inputs):
    runs_df = collector.write_run_posts(*collector_inputs, tmp_path / "posts").counts
    counts = values(runs_df, "failed", "readings_count", "failure_count")
    assert counts == [(False, 21, 0), (True, 2, 2)]

    result = posted.ingest_posts(
        store, posts_from_lines(read_lines(spark, tmp_path / "posts"))
    )
    receipts = values(result.receipts, "exit_code", "inserted", "failure_count")
    assert receipts == [(0, 21, 0), (1, 2, 2)]
    inserted_df = result.readings.inserted
    expected_in_line_order = [(n + 1, n) for n in range(21)]
    assert (
        values(inserted_df.filter("ok = 1"), "item_no", "kwh_import")
        == expected_in_line_order
    )
    assert (
        values(inserted_df.filter("ok = 0"), "error")
        == ["collector_timeout_or_error"] * 2
    )


def test_large_run_produces_single_post_with_counts_failures_and_log(
    spark, store, tmp_path
):
    marker = "=== RUN 2026-04-06T11:00:00 ==="
    ok_template = make_daily_csv_line("11:00", 1, unit=777).replace("777", "%d")
    failed_line = make_daily_csv_line("11:00", 1, "down:502").replace("True", "False")
    lines_df = spark.range(1, 150_001).selectExpr(
        "id AS line_id",
        "'site' AS collector",
        "'daily' AS folder",
        "'readings_20260406.csv' AS file_name",
        "int(id) AS line_no",
        f"if(id < 150000, format_string('{ok_template}', id), '{failed_line}') AS line_text",
    )
    folder = tmp_path / "posts"
    collector.write_run_posts(
        make_csv_lines_df(spark, marker), lines_df, store.read(COLLECTORS), folder
    )
    posted.ingest_posts(store, posts_from_lines(read_lines(spark, folder)))
    assert values(store.read(EXEC_LOGS), "readings_count", "log_text") == [
        (150_000, marker + "\n")
    ]
    status = values(operations.gateway_status(spark, store.root), "gateway", "ok")
    assert status == [("down:502", False), ("gw:502", True)]


def test_run_log_spans_last_marker_to_next_boundary(any_spark):
    first, second, third = (
        f"=== RUN 2026-04-06T11:{m}:00 ===" for m in ("00", "15", "30")
    )
    lines = [
        "early",
        first,
        "lost",
        first,
        " a ",
        "",
        " a ",
        " ",
        "[ingest] status=201 resp={}",
    ]
    lines += ["nobody's", second, "[collector] ERROR: x", "[ingest] status=500 resp="]
    logs_df = extract_run_logs(make_csv_lines_df(any_spark, *lines, third, "z", ""))
    assert values(logs_df, "log_text", "line_count", "http_status") == [
        (f"{first}\n a \n\n a \n", 4, 201),
        (f"{second}\n", 1, None),
        (f"{third}\nz\n", 2, None),
    ]


def test_same_named_files_in_different_subfolders_use_their_own_headers(site, tmp_path):
    layouts = [(5, "volt_v,kwh_import", "231,7"), (6, "kwh_import,volt_v", "7,231")]
    for unit, columns, fields in layouts:
        folder = tmp_path / "history" / str(unit) / "bootstrap"
        folder.mkdir(parents=True)
        header = f"ts_utc,gateway_host,unit_id,{columns}"
        (folder / "history.csv").write_text(
            f"{header}\n2025-01-01T00:00:00,gw,{unit},{fields}"
        )
    report = files.import_history_folder(site, tmp_path / "history")
    assert values(report, "collector", "inserted") == [
        ("5/bootstrap", 1),
        ("6/bootstrap", 1),
    ]
    imported_df = site.read(READINGS).filter("unit_id > 4")
    assert values(imported_df, "volt_v", "kwh_import") == [(231, 7)] * 2


def test_folder_import_ignores_log_files(store, tmp_path):
    (folder := tmp_path / "garage").mkdir()
    (folder / "readings_20260406.csv").write_text(make_daily_csv_line("10:00", 1))
    (folder / "probe_20260406.log").write_text("[GATEWAY OPEN] gw:502")
    counts = values(
        files.import_day_folder(store, folder), "collector", "inserted", "rejected"
    )
    assert counts == [("garage", 1, 0)]


def test_incremental_import_stores_new_lines_once_and_defers_partial_line(
    spark, store, tmp_path
):
    (folder := tmp_path / "garage").mkdir()
    next_line = make_daily_csv_line("10:15", 22)

    def append_and_import(text):
        with (folder / "readings_20260406.csv").open("a", encoding="utf-8") as file:
            file.write(text)
        report = files.import_day_folder_incrementally(
            Store.open(spark, store.root), folder
        )
        return values(
            report, "lines_taken", "inserted", "duplicates", "rejected", "waiting"
        )

    assert append_and_import(
        f"\ufeff{make_daily_csv_line('10:00', 1)}\nbroken\n{next_line[:-7]}"
    ) == [(2, 1, 0, 1, True)]
    assert append_and_import("") == [(0, 0, 0, 0, True)]
    assert append_and_import(f"{next_line[-7:]}\n") == [(1, 1, 0, 0, False)]
    store.refresh()
    assert values(store.read(READINGS), "kwh_import") == [1, 22]
    assert values(store.read(REJECTED_ROWS), "position") == [2]


def test_many_small_files_are_listed_and_read_with_bounded_task_count(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    folder = tmp_path / "files"
    # Make each file fill an input split; with the default open cost, that takes a few dozen files.
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    max_tasks = max(2 * sc.defaultParallelism, 16)
    for site in range(num_sites := 3 * max_tasks):
        (folder / f"site{site}").mkdir(parents=True)
        (folder / f"site{site}/readings_20260406.csv").write_text(
            f"first\nof site{site}\nhal"
        )
    store = Store.create(session, tmp_path / "store")
    sc.setLocalProperty("spark.jobGroup.id", "small-files")
    try:
        lines_df = consume_new_lines(store, str(folder)).lines
        actual = values(lines_df, "collector", "line_no", "line_text")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    names = sorted(f"site{site}" for site in range(num_sites))
    assert actual == [
        (name, *line) for name in names for line in [(1, "first"), (2, f"of {name}")]
    ]
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small-files"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= max_tasks
    assert (
        session.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
        == "10000"
    )
