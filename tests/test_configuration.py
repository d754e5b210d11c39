"""Tests for store updates by configuration and maintenance jobs. Requests and serials are fake."""

import re
from datetime import date

import pytest

from meterlake import Store
from meterlake.plans.configuration import listings, requests, stays, templates, topology
from meterlake.plans.maintenance import day_cache, readings, upgrade
from meterlake.sources.mappings import get_latest_by_address
from meterlake.sources.text_files import read_lines
from meterlake.tables import (
    ADMIN_REQUESTS,
    COLLECTORS,
    GATEWAYS,
    INVOICE_PRICING,
    METERS,
    READINGS,
)
from tests.rows import (
    make_daily_csv_line,
    make_df,
    gateway,
    make_csv_lines_df,
    meter,
    make_meters_df,
    get_physical_plan,
    reading,
    make_readings_df,
    make_store,
    values,
)


def test_reseed_assigns_new_ids_and_keeps_readings_by_default(spark, tmp_path):
    reading_rows = [reading("2026-04-06", meter_id=70)]
    store = make_store(
        spark, tmp_path, gateways=[gateway()], meters=[meter()], readings=reading_rows
    )
    lines_df = make_csv_lines_df(
        spark, "header", "gw,,1,A,,,", "gw,502,40,B,,,Inactivo", "other,502,1,C,,,"
    )

    topology.reseed(store, lines_df, store.read(GATEWAYS))
    assert values(store.read(METERS), "meter_id") == list(range(71, 71 + 33))
    mapped_df = store.read(METERS).filter("status <> 'Desactivado'")
    expected = [(1, "A", "Activo"), (40, "B", "Inactivo")]
    assert values(mapped_df, "unit_id", "slot_code", "status") == expected
    assert store.read(READINGS).count() == 1

    topology.reseed(store, lines_df, store.read(GATEWAYS), clear_readings=True)
    assert store.read(METERS).count() == 33 and store.read(READINGS).isEmpty()


def test_template_import_updates_moves_and_creates_meters(spark, tmp_path):
    meter_rows = [
        meter(device_id="007", phase="L1"),
        meter(unit_id=2),
        meter(unit_id=3, slot_code="kept"),
    ]
    store = make_store(spark, tmp_path, gateways=[gateway()], meters=meter_rows)
    lines = [
        "new,1,9,A,,,,,,,,007",
        "gw,502,2,B,,,,,,,no,",
        ",,,C,,,,,,,,008",
        "gw,,5,D,,,,,,,,",
    ]
    columns = [
        "meter_id",
        "gateway_id",
        "unit_id",
        "device_id",
        "slot_code",
        "phase",
        "is_active",
    ]
    for _ in range(2):
        templates.import_templates(store, make_csv_lines_df(spark, "header", *lines))
        assert values(store.read(METERS), *columns) == [
            (1, 2, 9, "007", "A", "L1", 1),
            (2, 1, 2, None, "B", None, 0),
            (3, 1, 3, None, "kept", None, 1),
            (4, None, None, None, "C", None, 1),
        ]
        assert values(store.read(GATEWAYS), "gateway_id", "host") == [
            (1, "gw"),
            (2, "new"),
        ]
        assert (
            values(store.read(templates.REJECTED_TEMPLATE_LINES), "line_text")
            == lines[3:]
        )


def test_meter_edits_update_only_specified_fields_and_are_idempotent(spark, tmp_path):
    store = make_store(
        spark, tmp_path, meters=[meter(slot_code="A", phase="L1", device_id="007")]
    )
    bodies = [
        '{"slot_code": "B", "multiplier": 2}',
        '{"slot_code": null, "is_active": null}',
    ]
    bodies += ['{"phase": "L3", "multiplier": "2"}', '{"phase": "L3"']
    request_rows = [
        {"request_kind": "edit_meter", "meter_id": 1, "body": body} for body in bodies
    ]
    request_rows.append({"request_kind": "edit_meter", "meter_id": 2, "body": "{}"})
    columns = ["slot_code", "phase", "multiplier", "is_active", "device_id"]
    for _ in range(2):
        requests.edit_meters(store, make_df(spark, ADMIN_REQUESTS, request_rows))
        assert values(store.read(METERS), *columns) == [(None, "L1", 2, 0, "007")]
        rejected_rows = values(
            store.read(requests.REJECTED_REQUESTS), "request_id", "refusal"
        )
        assert rejected_rows == [
            (3, "bad_multiplier"),
            (4, "unreadable_body"),
            (5, "unknown_meter"),
        ]


def test_pricing_upsert_preserves_ids_and_defaults_missing_amounts_to_zero(
    spark, tmp_path
):
    existing_row = {
        "pricing_id": 7,
        "bill_year": 2026,
        "bill_month": 3,
        "p1_price": 9,
        "admin_fee": 9,
    }
    store = make_store(spark, tmp_path, invoice_pricing=[existing_row])
    updates = [
        (3, '{"p1_price": 0.1234565}'),
        (3, '{"p1_price": null}'),
        (1, "{}"),
        (13, "{}"),
    ]
    request_rows = [
        {
            "request_kind": "save_pricing",
            "bill_year": 2026,
            "bill_month": month,
            "body": body,
        }
        for month, body in updates
    ]
    for _ in range(2):
        requests.save_prices(store, make_df(spark, ADMIN_REQUESTS, request_rows))
        pricing_df = store.read(INVOICE_PRICING)
        actual = values(pricing_df, "pricing_id", "bill_month", "p1_price", "admin_fee")
        assert actual == [(7, 3, 0.123457, 0), (8, 1, 0, 0)]
        rejected_df = store.read(requests.REJECTED_REQUESTS)
        assert values(rejected_df, "refusal") == ["bad_month", "bad_p1_price"]


def test_mapping_export_round_trips_with_gateway_collector(spark, tmp_path):
    same_address_meters = [
        meter(slot_code="old"),
        meter(slot_code='A, "é"', description="a\nb"),
    ]
    meters_df = make_meters_df(
        spark, *same_address_meters, meter(gateway_id=2), meter(gateway_id=3)
    )
    gateways_df = make_df(
        spark, GATEWAYS, [gateway(), gateway("other"), gateway("spare")]
    )
    gateway_by_collector = {"north": "gw", "south: 50% a+b/c": "other"}
    collectors_df = make_df(
        spark,
        COLLECTORS,
        [{"collector": c, "gateway_spec": g} for c, g in gateway_by_collector.items()],
    )
    listings.export_match_keys(gateways_df, meters_df, collectors_df, tmp_path / "out")
    lines_df = read_lines(spark, tmp_path / "out")
    assert values(
        get_latest_by_address(lines_df, "match_key", "collector", "slot_code")
    ) == [
        ("gw", 502, 1, "north", 'A, "é"'),
        ("other", 502, 1, "south: 50% a+b/c", None),
        ("spare", 502, 1, "unassigned", None),
    ]


def test_revisited_address_starts_new_interval_and_latest_fills_missing_address(
    any_spark, tmp_path
):
    days_and_units = [(1, 1), (1, 1), (3, 1), (3, 2), (3, 1), (9, 1)]
    reading_rows = [
        reading(f"2026-04-0{day}", unit_id=unit) for day, unit in days_and_units
    ]
    reading_rows += [
        reading("2026-04-02", unit_id=7, ok=0),
        reading("2026-04-02", meter_id=2),
    ]
    meter_rows = [meter(gateway_id=None, unit_id=5), meter(unit_id=9)]
    store = make_store(any_spark, tmp_path, readings=reading_rows, meters=meter_rows)
    for last_finding in ("completed", "as_configured"):
        actual = values(
            stays.fill_missing_addresses(store), "stay_no", "readings", "finding"
        )
        assert actual == [
            (1, 1, "elsewhere"),
            (1, 3, "past"),
            (2, 1, "past"),
            (3, 2, last_finding),
        ]
        assert values(store.read(METERS), "gateway_id", "unit_id") == [(1, 1), (1, 9)]


def test_relink_updates_only_unlinked_rows_and_their_partitions(spark, tmp_path):
    reading_rows = [
        reading("2026-04-06", n, meter_id=meter_id)
        for n, meter_id in enumerate([None, 99, 2])
    ]
    reading_rows += [reading("2026-04-07", 3, meter_id=None, unit_id=9)]
    store = make_store(
        spark, tmp_path, readings=reading_rows, meters=[meter(), meter()]
    )
    other_columns_before = values(store.read(READINGS).drop("meter_id"))

    assert values(readings.relink(store), "old_meter_id", "new_meter_id") == [
        (None, 1),
        (99, 1),
    ]
    assert readings.relink(store).isEmpty()
    links = values(store.read(READINGS), "reading_id", "meter_id")
    assert links == [(1, 1), (2, 1), (3, 2), (4, None)]
    assert values(store.read(READINGS).drop("meter_id")) == other_columns_before
    assert [partition[-10:] for partition in store.live_folders(READINGS)] == [
        "2026-04-06"
    ]


def test_publish_preserves_rows_and_can_overwrite_single_partition(spark, tmp_path):
    reading_rows = [
        reading("2026-04-06", 1),
        reading("2026-04-06", 1),
        reading("2026-04-07", ok=None),
    ]
    store = make_store(spark, tmp_path, readings=reading_rows)
    rows_before = values(store.read(READINGS))
    assert values(readings.publish_by_day(store), "readings", "counter_sum") == [
        (1, None),
        (2, 2),
    ]
    monday_partition, tuesday_partition = store.live_folders(READINGS)

    readings.publish_by_day(store, [date(2026, 4, 7)])
    assert values(store.read(READINGS)) == rows_before
    assert monday_partition in store.live_folders(
        READINGS
    ) and tuesday_partition not in store.live_folders(READINGS)


def test_upgrade_fills_missing_columns_and_preserves_nulls(spark, store, tmp_path):
    legacy_dir = str(tmp_path / "old")
    current_dir = str(tmp_path / "current")
    make_readings_df(spark, reading("2025-01-01", 1)).drop("ok", "error").write.parquet(
        legacy_dir
    )
    make_readings_df(
        spark, reading("2026-04-06", 2, ok=None, reading_id=2)
    ).write.parquet(current_dir)
    upgraded_df = upgrade.upgrade_readings(store, [legacy_dir, current_dir])
    assert values(upgraded_df, "kwh_import", "ok", "was_old") == [
        (1, 1, True),
        (2, None, False),
    ]
    assert values(
        upgrade.upgrade_readings(store, store.live_folders(READINGS))
    ) == values(upgraded_df)


def test_upgrade_preserves_existing_readings_and_handles_mixed_schemas(spark, tmp_path):
    store = make_store(
        spark, tmp_path, readings=[reading("2026-04-07", 3, reading_id=3)]
    )
    mixed_dir = str(tmp_path / "mixed")
    conflicting_dir = str(tmp_path / "clashing")
    make_readings_df(spark, reading("2025-01-01", 1)).drop("ok", "error").write.parquet(
        mixed_dir
    )
    current_df = make_readings_df(
        spark, reading("2026-04-06", 2, ok=None, reading_id=2)
    )
    current_df.write.parquet(mixed_dir, "append")
    upgraded_df = upgrade.upgrade_readings(store, [mixed_dir])
    actual = values(upgraded_df, "kwh_import", "ok", "error", "was_old")
    assert actual == [(1, 1, None, True), (2, None, None, False), (3, 1, None, False)]

    make_readings_df(spark, reading("2024-01-01", 9, reading_id=3)).write.parquet(
        conflicting_dir
    )
    with pytest.raises(ValueError, match="another reading"):
        upgrade.upgrade_readings(store, [conflicting_dir])


def test_upgrade_joins_full_rows_only_for_days_with_retained_readings(
    spark, tmp_path, monkeypatch
):
    reading_rows = [
        reading("2026-04-05", 1),
        reading("2026-04-06", 2),
        reading("2026-04-06 10:00", 3),
    ]
    store = make_store(spark, tmp_path, readings=reading_rows)
    legacy_dir = str(tmp_path / "old")
    make_readings_df(spark, *reading_rows[:2]).drop("ok", "error").write.parquet(
        legacy_dir
    )
    plans, original_replace = [], store.replace

    def spy_replace(table, df):
        plans.append(get_physical_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(store, "replace", spy_replace)
    upgraded_df = upgrade.upgrade_readings(store, [legacy_dir])
    assert values(upgraded_df, "kwh_import", "was_old") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert re.search("Filter .*2026-04-06", plans[0]) and "2026-04-05" not in plans[0]


def test_refresh_reloads_only_changed_days_and_clear_empties_cache(
    spark, store, tmp_path
):
    daily_dir = tmp_path / "files"
    monday = date(2026, 4, 6)
    tuesday = date(2026, 4, 7)
    daily_dir.mkdir()
    for day in (monday, tuesday):
        (daily_dir / f"readings_{day:%Y%m%d}.csv").write_text(
            make_daily_csv_line("10:00", 1)
        )
    day_cache.load_folder(store, daily_dir, monday, tuesday)
    monday_partition, _ = store.live_folders(day_cache.CACHED_ROWS)

    (daily_dir / "readings_20260407.csv").write_text(
        f"{make_daily_csv_line('10:00', 1)}\n{make_daily_csv_line('10:15', 2)}"
    )
    store = Store.open(spark, store.root)
    report = values(day_cache.refresh(store, daily_dir))
    assert report == [(monday, "cached", 1, 1), (tuesday, "reloaded", 2, 3)]
    assert monday_partition in store.live_folders(day_cache.CACHED_ROWS)

    day_cache.clear(store)
    assert store.read(day_cache.CACHED_ROWS).isEmpty()
    assert values(day_cache.refresh(store, daily_dir, tuesday)) == [
        (tuesday, "loaded", 2, 3)
    ]


def test_cached_day_is_not_reloaded_after_restart(spark, store, tmp_path):
    daily_dir = tmp_path / "files"
    monday = date(2026, 4, 6)
    tuesday = date(2026, 4, 7)
    daily_dir.mkdir()
    (daily_dir / "readings_20260406.csv").write_text(make_daily_csv_line("10:00", 1))
    first_report_df = day_cache.load_folder(store, daily_dir, monday, tuesday)
    assert values(first_report_df) == [
        (monday, "loaded", 1, 1),
        (tuesday, "no_file", 0, 0),
    ]

    for file_name in ("readings_20260406.csv", "readings_20260407 2.csv"):
        (daily_dir / file_name).write_text(
            "\n".join([make_daily_csv_line("10:00", 1)] * 3)
        )
    reopened_store = Store.open(spark, store.root)
    second_report_df = day_cache.load_folder(reopened_store, daily_dir, monday, tuesday)
    assert values(second_report_df) == [
        (monday, "cached", 0, 1),
        (tuesday, "loaded", 1, 3),
    ]
    third_report_df = day_cache.load_folder(reopened_store, daily_dir, monday, tuesday)
    assert values(third_report_df, "outcome") == ["cached", "cached"]
