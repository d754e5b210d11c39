"""Tests for dashboards, quality checks and operational reports against hand-computed results."""

from datetime import datetime

import pytest

from meterlake.plans.dashboards import browse, energy, hourly, power
from meterlake.plans.operations import failures, logs
from meterlake.plans.quality import gaps, panel
from meterlake.tables import EXEC_LOGS
from tests.rows import (
    make_df,
    make_csv_lines_df,
    meter,
    make_meters_df,
    reading,
    make_readings_df,
    make_store,
    values,
)


def at(time):
    return datetime.fromisoformat(f"2026-03-02 {time}")


def test_energy_series_skips_deltas_adjacent_to_null_counter(spark):
    counters = [10, 12, None, 15, 14, 20]
    readings_df = make_readings_df(
        spark, *(reading(at(f"0{n}:20"), kwh) for n, kwh in enumerate(counters))
    )
    energy_df = energy.compute_energy_by_bucket(
        readings_df, make_meters_df(spark), end=at("05:20"), granularity="other"
    )
    assert values(energy_df) == [(at("01:00"), "G1-U1", 2), (at("05:00"), "G1-U1", 6)]


def test_duplicate_series_labels_are_numbered_by_address(spark):
    rows = [
        reading(at(f"0{n}:00"), n * unit, unit_id=unit)
        for unit in (3, 2, 1)
        for n in (0, 1)
    ]
    meters = [meter(unit_id=1, slot_code="X", is_active=0)]
    meters += [meter(unit_id=unit, slot_code="X") for unit in (2, 3)]
    energy_df = energy.compute_energy_by_bucket(
        make_readings_df(spark, *rows), make_meters_df(spark, *meters)
    )
    assert values(energy.pivot_by_label(energy_df, ["X", "X (2)", "Y"])) == [
        (at("01:00"), 2, 3, 0)
    ]


def test_hourly_start_counter_is_last_value_of_first_eligible_minute(spark):
    counters = {"10:01": 1, "10:05:10": 2, "10:05:40": 3, "10:59": 9}
    readings_df = make_readings_df(
        spark, *(reading(at(time), kwh) for time, kwh in counters.items())
    )
    bounds_df = hourly.compute_counter_bounds(
        readings_df, make_meters_df(spark, meter(), meter(multiplier=2))
    )
    assert values(bounds_df, "first_kwh", "last_kwh", "kwh") == [(3, 9, 12)]

    chart = hourly.build_hourly_chart(
        readings_df, make_meters_df(spark), at("09:30"), at("12:00")
    )
    bars = values(chart, "hour_utc", "kwh")
    assert bars == [(at("09:00"), 0), (at("10:00"), 6), (at("11:00"), 0)]


def test_empty_time_range_raises_value_error(spark):
    readings_df = make_readings_df(spark)
    meters_df = make_meters_df(spark)
    with pytest.raises(ValueError, match="before"):
        hourly.build_hourly_chart(readings_df, meters_df, at("10:00"), at("10:00"))
    with pytest.raises(ValueError, match="before"):
        hourly.compute_headline_metrics(
            readings_df, meters_df, meters_df, at("11:00"), at("10:00")
        )


def test_repeated_poll_adds_power_without_double_counting_charger(spark):
    readings = [reading(at("10:00"), power_kw=3), reading(at("10:14:59"), power_kw=4)]
    readings += [
        reading(at("10:00"), power_kw=kw, unit_id=unit)
        for kw, unit in ((0.5, 2), (9, 3))
    ]
    meters_df = make_meters_df(spark, meter(), meter(), meter(unit_id=2))
    power_df = power.fleet_power(make_readings_df(spark, *readings), meters_df)
    assert values(power_df) == [(at("10:00"), 7.5, 3, 1)]


def test_cursor_pagination_matches_numbered_pages(spark):
    units = (2, None, None)
    rows = [
        reading(at(time), unit_id=unit) for time in ("11:00", "10:00") for unit in units
    ]
    readings_df = make_readings_df(spark, *rows)
    pages_df = browse.paginate_readings(readings_df, page_size=2)
    last_row = None
    for page_no in (1, 2, 3):
        page = browse.get_page_after(readings_df, last_row, page_size=2).collect()
        expected = values(
            pages_df.filter(f"page_no = {page_no}"), "row_in_page", "reading_id"
        )
        assert [row.reading_id for row in page] == [
            reading_id for _, reading_id in expected
        ]
        last_row = page[-1]
    assert browse.get_page_after(readings_df, last_row).isEmpty()


def test_gaps_include_range_boundaries_and_meters_without_readings(spark):
    readings = [
        reading(at("00:22:30")),
        reading(at("00:40"), ok=0),
        reading(at("01:00")),
    ]
    meters_df = make_meters_df(spark, meter(), meter(unit_id=2))
    gaps_df = gaps.find_polling_gaps(
        make_readings_df(spark, *readings), meters_df, at("00:00"), at("02:00")
    )
    assert values(gaps_df, "unit_id", "gap_start", "gap_end", "missing_polls") == [
        (1, at("00:22:30"), at("01:00"), 2),
        (1, at("01:00"), at("02:00"), 3),
        (2, at("00:00"), at("02:00"), 7),
    ]


def test_quality_panel_counts_and_persists_findings(spark, tmp_path):
    readings = [
        reading(at(f"0{n}:00"), kwh, unit_id=5) for n, kwh in enumerate([10, 12, 1])
    ]
    store = make_store(spark, tmp_path, readings=readings, meters=[meter()])
    assert values(panel.validate(store, at("00:00"), at("01:00"))) == [
        (1, 1, "gateway_id=1", False, 1, 3, 0, 0),
        (1, 5, "gateway_id=1", True, 0, 0, 1, 1),
    ]
    assert values(store.read(panel.RESET_FINDINGS), "before_kwh", "after_kwh") == [
        (12, 1)
    ]
    assert values(store.read(panel.INCONSISTENT_FINDINGS), "span_kwh", "steps_kwh") == [
        (-9, 2)
    ]


def test_outage_spans_days_and_ends_when_any_unit_succeeds(spark):
    days = [datetime(2026, 3, day) for day in (1, 2, 5, 6)]
    readings = [reading(day, ok=ok) for day, ok in zip(days, (1, 0, None, 0))]
    readings += [reading(days[2], ok=0, unit_id=2), reading(days[3], unit_id=2)]
    outages_df = failures.find_outages(make_readings_df(spark, *readings))
    assert values(outages_df) == [(1, days[1], days[2], 2, 3, days[0], days[3])]


def test_missing_log_file_falls_back_to_latest_run(spark):
    runs = [
        {
            "collector": "site",
            "run_start_utc": at(time),
            "log_file": path,
            "log_text": text,
        }
        for time, path, text in (
            ("11:00", "/var/gone.log", "one\ntwo\n\n"),
            ("10:00", "gone.log", "older"),
            ("12:00", "here.log", "stored"),
        )
    ]
    tables = make_csv_lines_df(spark, "a", "b", "c", name="here.log"), make_df(
        spark, EXEC_LOGS, runs
    )
    assert values(
        logs.get_log_tails(*tables, lines=2), "origin", "tail_no", "line_text"
    ) == [
        ("db", 1, "two"),
        ("db", 2, ""),
        ("file", 1, "b"),
        ("file", 2, "c"),
    ]
    assert values(logs.build_log_catalog(*tables, keep=1), "list_no", "log_path") == [
        (1, "/var/gone.log")
    ]
