"""Query tests on a small synthetic site, checked against hand-calculated results.

Meter 1 (slot A) has a multiplier of 2. Meter 2 (slot B) is inactive. Unit 3 is not mapped to a
meter. On Monday 2026-03-02, 07:00 UTC falls in tariff period P3 and 10:00 UTC in P2.
"""

import json
from datetime import date, datetime

import pytest

from meterlake import Store, commands
from meterlake.plans.billing import counter_ends, invoices, month_end
from meterlake.plans.billing import queries as billing
from meterlake.plans.configuration import queries as configuration
from meterlake.plans.dashboards import browse
from meterlake.plans.dashboards import queries as dashboards
from meterlake.plans.ingest import queries as ingest
from meterlake.plans.maintenance.readings import publish_by_day
from meterlake.plans.operations import queries as operations
from meterlake.sources import queries as sources
from meterlake.tables import MAPPING_LINES, READINGS
from tests.rows import (
    make_daily_csv_line,
    make_file_lines,
    gateway,
    make_csv_lines_df,
    meter,
    reading,
    make_readings_df,
    make_run_payload,
    values,
    write_tables,
)

POLLS = [
    reading("2026-02-27 12:00", 100),
    reading("2026-03-02 07:10", 101, power_kw=3),
    reading("2026-03-02 07:40", 102, power_kw=4),
    reading("2026-03-02 10:05", 105, power_kw=5),
    reading("2026-03-02 10:20", 104, power_kw=0.2),
    reading("2026-03-02 10:50", 108, power_kw=1),
    reading("2026-03-02 10:05", 10, power_kw=2, meter_id=2, unit_id=2),
    reading("2026-03-02 10:35", 11.5, power_kw=2, meter_id=2, unit_id=2),
    reading("2026-03-02 10:05", 50, power_kw=9, meter_id=None, unit_id=3),
    reading("2026-03-03 10:05", 57, meter_id=None, unit_id=3),
]
METERS = [
    meter(slot_code="A", multiplier=2),
    meter(slot_code="B", unit_id=2, is_active=0),
]
MARCH = {"bill_year": 2026, "bill_month": 3}
PRICES = {f"p{n}_price": 0 for n in range(1, 7)} | {
    "p2_price": 0.2,
    "p3_price": 0.10125,
}
PRICING = [{**MARCH, **PRICES, "capacity_fee": 3, "admin_fee": 1}]
FAILURES = [
    {"gateway": "down:502", "unit": unit, "error": "timeout"} for unit in (1, 2)
]
DAY_ROW = {"timestamp_utc": "2026-03-02T07:10:00Z", "gateway": "gw:502", "unit": "1"}


def make_quote_request(body: str, **overrides: object) -> dict:
    return {
        "request_kind": "quote_invoice",
        "meter_id": 1,
        **MARCH,
        "body": body,
        **overrides,
    }


def run(start_time: str, **overrides: object) -> dict:
    return {
        "collector": "site",
        "run_start_utc": f"2026-03-02 {start_time}",
        "exit_code": 0,
        **overrides,
    }


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    day_rows = [DAY_ROW, DAY_ROW | {"unit": "2"}, DAY_ROW | {"unit": "0"}]
    return write_tables(
        tmp_path_factory.mktemp("site"),
        readings=POLLS,
        meters=METERS,
        gateways=[gateway(), gateway("down")],
        invoice_pricing=PRICING,
        collectors=[
            {"collector": "site", "gateway_spec": "gw,down", "interval_sec": 1200}
        ],
        mapping_lines=make_file_lines("header", "1,gw:502|1,A,,", "2,gw:502|2,B,,"),
        csv_lines=make_file_lines(
            make_daily_csv_line("10:00", 1, "new:502"),
            make_daily_csv_line("10:00", 1, unit=9),
        ),
        ingest_posts=[{"endpoint": "bulk_day", "body": json.dumps({"rows": day_rows})}],
        exec_logs=[
            run("10:20", gateway_failures_json=json.dumps(FAILURES), readings_count=5),
            run("10:00", exit_code=1, log_file="/logs/old.log", log_text="a\nb\nc\n"),
        ],
        admin_requests=[
            make_quote_request('{"p2_price": 0.5, "capacity_fee": 0, "p3_price": "0"}'),
            make_quote_request('{"admin_fee": 1000000000}'),
            make_quote_request(
                '{"p3_price": 0.001249999999999999, "admin_fee": 0.0049999999}'
            ),
            make_quote_request('{"p3_price": -2000000000.00125}'),
            make_quote_request('{"p3_price": 1e30}'),
            make_quote_request("{}", meter_id=2),
            make_quote_request("{}", meter_id=9, bill_month=13),
            make_quote_request("{}", bill_month=13),
        ],
    )


@pytest.fixture
def by_day(spark, site, tmp_path):
    """Return a store seeded from the site, with readings partitioned by day."""
    store = Store.create(spark, tmp_path / "by-day", site)
    publish_by_day(store)
    return store


def get_scanned_day_partitions(df):
    return sorted(
        {path.split("day=")[1][:10] for path in df.inputFiles() if "day=" in path}
    )


def test_invoice_period_lines(spark, site):
    lines_df = billing.invoice_period_lines(spark, site).filter("energy_kwh > 0")
    # P2: (3 + 4) * 2 kWh, excluding the negative delta. P3: (1 + 1) * 2 kWh; cost 0.405 rounds up.
    actual = values(lines_df, "tariff_period", "energy_kwh", "max_power_kw", "cost")
    assert actual == [("P2", 14, 10, 2.8), ("P3", 4, 8, 0.41)]


def test_invoice_span_check(spark, site):
    assert values(billing.invoice_span_check(spark, site)) == [
        (1, 2026, 2, "first", 1, 0, 0, 0, 0),
        (1, 2026, 3, "previous", 5, 1, 16, 18, -2),
    ]


def test_quotes_accept_overrides_of_any_magnitude(spark, site):
    assert values(billing.invoice_quotes(spark, site)) == [
        (1, "ok", 18, 7.41, 8.41, 7.21),
        (2, "ok", 18, 3.21, 1_000_000_006.21, 7.21),
        (3, "ok", 18, 2.8, 5.8, 7.21),
        (4, "ok", 18, -7_999_999_997.21, -7_999_999_993.21, 7.21),
        (5, "ok", 18, 4e30, 4e30, 7.21),
        (6, "meter_inactive", None, None, None, None),
        (7, "meter_not_found", None, None, None, None),
        (8, "bad_month", None, None, None, None),
    ]


def test_quote_handles_max_counter_value_without_overflow(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        readings=[
            reading("2026-03-01 10:00", 0),
            reading("2026-03-01 11:00", 999_999_999_999),
        ],
        meters=[meter(multiplier=1000)],
        admin_requests=[make_quote_request('{"p6_price": 0.000015}')],
    )
    actual = values(
        billing.invoice_quotes(spark, data_dir), "energy_kwh", "invoice_total"
    )
    assert actual == [(999_999_999_999_000, 14_999_999_999.99)]


def test_all_parsers_treat_json_with_trailing_data_as_malformed(spark, tmp_path):
    trailing_data = ',"x":1'
    data_dir = write_tables(
        tmp_path,
        meters=METERS,
        invoice_pricing=PRICING,
        admin_requests=[
            make_quote_request('{"admin_fee":9}' + trailing_data),
            make_quote_request(
                '{"p1_price":0.2}' + trailing_data, request_kind="save_pricing"
            ),
            make_quote_request(
                '{"slot_code":"Z"}' + trailing_data, request_kind="edit_meter"
            ),
        ],
        ingest_posts=[
            {
                "endpoint": "run",
                "body": make_run_payload("10:00", {"unit": 1})["body"] + trailing_data,
            },
            {
                "endpoint": "bulk_day",
                "body": json.dumps({"rows": [DAY_ROW]}) + trailing_data,
            },
        ],
        exec_logs=[
            run("10:00", gateway_failures_json=json.dumps(FAILURES) + trailing_data)
        ],
    )
    assert values(billing.invoice_quotes(spark, data_dir), "invoice_total") == [4]
    assert values(
        configuration.upsert_pricing(spark, data_dir), "p1_price", "p2_price"
    ) == [(0, 0.2)]
    assert values(configuration.apply_meter_edits(spark, data_dir), "slot_code") == [
        "A",
        "B",
    ]
    for query in (sources.explode_run_readings, sources.explode_bulk_day):
        assert query(spark, data_dir).isEmpty()
    assert operations.run_failure_counts(spark, data_dir).isEmpty()


def test_show_invoice_returns_full_record_and_validates_arguments(by_day):
    invoice = commands.show_invoice(by_day, 1, 2026, 3, '{"p2_price": 0.5}').first()
    assert (invoice.meter.slot_code, invoice.previous_end_kwh, invoice.gap_kwh) == (
        "A",
        100,
        -2,
    )
    assert tuple(invoice.period_lines[1]) == ("P2", 14, 10, 0.5, 7)
    assert [day.total_kwh for day in invoice.days] == [0, 18] + [0] * 29
    assert invoice.invoice_total == 11.41
    for meter_id, month, message in [
        (2, 3, "inactive"),
        (9, 3, "unknown"),
        (1, 13, "1 to 12"),
    ]:
        with pytest.raises(ValueError, match=message):
            commands.show_invoice(by_day, meter_id, 2026, month)


def test_monthly_billing_prunes_older_partitions_and_detects_backfill(spark, by_day):
    assert values(invoices.bill(by_day, 2026, 3), "previous_end_kwh") == [100]
    march_df = counter_ends.read_billing_readings(by_day, date(2026, 3, 1))
    assert get_scanned_day_partitions(march_df) == ["2026-03-02", "2026-03-03"]

    _, march_folder = by_day.live_folders(counter_ends.COUNTER_ENDS)
    by_day.append(
        READINGS,
        make_readings_df(spark, reading("2026-02-28 22:59", 100.5, reading_id=99)),
    )
    invoices_df = invoices.bill(by_day, 2026, 3)
    assert values(invoices_df, "previous_end_kwh", "periods_kwh") == [(100.5, 17)]
    assert march_folder in by_day.live_folders(counter_ends.COUNTER_ENDS)


def test_month_close_check(spark, site):
    columns = (
        "slot_code",
        "previous_end_kwh",
        "energy_kwh",
        "jump_kwh",
        "energy_matches_jump",
    )
    actual = values(billing.month_close_check(spark, site), *columns)
    assert actual == [("A", None, 8, 7, False), ("B", None, 1.5, 1.5, True)]


def test_close_month_imports_bills_and_flags_for_review_idempotently(
    spark, by_day, tmp_path
):
    late_lines = [
        make_daily_csv_line("10:50", 12, unit=2),
        make_daily_csv_line("10:00", 9, unit=2),
    ]
    lines_df = make_csv_lines_df(
        spark,
        late_lines[0].replace("04-06", "03-02"),
        late_lines[1].replace("04-06", "01-05"),
    )
    for attempt in ("first", "second"):
        mappings_df = by_day.read(MAPPING_LINES)
        output_dir = tmp_path / attempt
        month_end.close_month(by_day, mappings_df, lines_df, output_dir, 2026, 3)
        exported_df = spark.read.csv(str(output_dir), header=True)
        # 30 minutes is only 1.5 polling intervals. Slot B's only gap starts in January.
        assert values(
            exported_df, "slot_code", "energy_kwh", "total_eur", "gaps", "needs_review"
        ) == [
            ("A", "8.00", "3.50", "2", "true"),
            ("B", "2.00", "2.40", "1", "false"),
        ]
        assert by_day.read(READINGS).count() == len(POLLS) + 2


def test_dashboard_kpis(spark, site):
    # Slot A has (1 + 3) * 2 kWh and B 1.5 kWh. At 10:00 they draw 5 + 2 kW; unit 3 is not mapped.
    assert values(dashboards.dashboard_kpis(spark, site)) == [(9.5, 7, 2, 2, 2, 1)]


def test_slot_ranking(spark, site):
    actual = values(
        dashboards.slot_ranking(spark, site), "slot_rank", "slot", "total_kwh"
    )
    assert actual == [(1, "A", 8), (2, "B", 1.5)]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "32"])
def test_drill_down(spark, site, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    actual = values(dashboards.drill_down(session, site), "reading_id", "bar_kwh")
    assert actual == [(4, 6), (5, 6), (6, 6), (7, 1.5), (8, 1.5)]


def test_chart_bar_readings_are_paginated(spark, site):
    pages_df = dashboards.browse_chart_bars(spark, site, page_size=2)
    actual = values(pages_df, "reading_ids", "page_no", "has_more")
    assert actual == [
        ([2, 3], 1, False),
        ([4, 5], 1, True),
        ([6], 2, False),
        ([7, 8], 1, False),
    ]


def test_bar_and_page_queries_prune_partitions(by_day):
    cursor = "2026-03-02T10:05,1,1,4"
    bar_df = commands.show_bar(by_day, "A", datetime(2026, 3, 2, 10), cursor)
    assert values(bar_df, "reading_id", "kwh_import") == [(5, 104), (6, 108)]
    page_df = browse.read_page(by_day, browse.parse_cursor(cursor), page_size=3)
    assert [row.reading_id for row in page_df.collect()] == [7, 9, 5]
    assert (
        get_scanned_day_partitions(bar_df)
        == get_scanned_day_partitions(page_df)
        == ["2026-03-02"]
    )
    assert commands.show_page(by_day).count() == len(POLLS)


def test_latest_readings_query_scans_only_required_partitions(spark, by_day):
    latest_df = dashboards.readings_latest(spark, by_day.root, limit=3)
    actual = values(latest_df, "list_no", "reading_id", "slot_code")
    assert actual == [(1, 10, None), (2, 6, "A"), (3, 8, "B")]
    assert get_scanned_day_partitions(latest_df) == ["2026-03-02", "2026-03-03"]
    assert dashboards.readings_latest(spark, by_day.root).count() == len(POLLS)


def test_daily_energy_matrix(spark, site):
    matrix_df = dashboards.energy_matrix_daily(spark, site)
    assert values(matrix_df.filter("kwh > 0"), "label", "kwh") == [
        ("A", 18),
        ("B", 1.5),
        ("G1-U3", 7),
    ]
    assert matrix_df.count() == 3 * 2


def test_show_gateway_prices_and_log(spark, site):
    store = Store.open(spark, site)
    assert values(commands.show_gateway(store, 1), "list_no", "slot_code") == [
        (1, "A"),
        (2, "B"),
    ]
    assert commands.show_gateway(store, 2).isEmpty()
    fees = [
        values(commands.show_prices(store, 2026, month), "admin_fee")
        for month in (3, 4)
    ]
    assert fees == [[1], [0]]
    assert values(commands.show_log(store, "site", "old.log", 2), "line_text") == [
        "b",
        "c",
    ]
    assert commands.show_log(store, "site", "d.log").isEmpty()


def test_gateway_status_uses_latest_run(spark, site):
    actual = values(operations.gateway_status(spark, site), "gateway", "ok")
    assert actual == [("down:502", False), ("gw:502", True)]


def test_new_gateways_get_sequential_ids(spark, site):
    gateways_df = ingest.discover_gateways(spark, site)
    actual = values(gateways_df, "gateway_id", "host", "is_new", "mentions")
    assert actual == [(1, "gw", False, 1), (2, "down", False, 0), (3, "new", True, 1)]


def test_bulk_day_ingest_inserts_only_new_readings(spark, site):
    receipts_df = ingest.ingest_bulk_day(spark, site)
    assert values(receipts_df, "inserted", "ignored_duplicates", "skipped") == [
        (1, 1, 1)
    ]


def test_unbilled_energy(spark, site):
    assert values(billing.unbilled_energy(spark, site)) == [
        (1, 2026, 3, 9, 1.5, 7, 17.5)
    ]


def test_peak_demand(spark, site):
    # At 10:00 the three units draw 5 * 2, 2 and 9 kW.
    peaks_df = billing.gateway_peak_demand(spark, site)
    assert values(
        peaks_df, "tariff_period", "peak_kw", "peak_bucket", "charging_units"
    ) == [
        ("P2", 21, datetime(2026, 3, 2, 10), 3),
        ("P3", 8, datetime(2026, 3, 2, 7, 30), 1),
    ]


def test_exec_log_list_and_failure_counts(spark, site):
    runs = values(
        operations.exec_log_list(spark, site), "list_no", "run_id", "gateway_failures"
    )
    assert runs == [
        (1, 1, [tuple(failure.values()) for failure in FAILURES]),
        (2, 2, []),
    ]
    counts = values(
        operations.run_failure_counts(spark, site), "unit_id", "runs", "last_error"
    )
    assert counts == [(1, 1, "timeout"), (2, 1, "timeout")]


def test_collector_daily_health(spark, site):
    # A day has 72 polling slots of 20 minutes.
    health_df = operations.collector_daily_health(spark, site)
    assert values(health_df, "runs", "failed_runs", "missed_slots", "failed_posts") == [
        (2, 1, 70, 0)
    ]
