"""Billing tests with hand-calculated expected values. Owners and markup are synthetic."""

import csv
import re
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from meterlake import Store
from meterlake.plans.billing import (
    analysis,
    corrections,
    deltas,
    documents,
    invoices,
    slots,
)
from meterlake.tables import FEES, INVOICE_PRICING, METERS, PRICES, READINGS
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import (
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


def make_pricing_row(month, price="0.1", fee=1):
    amounts = dict.fromkeys(PRICES, price) | dict.fromkeys(FEES, fee)
    return {"bill_year": 2026, "bill_month": month, **amounts}


def test_deltas_skip_null_counters_and_reset_baseline_on_decrease(spark):
    counters = [10, 12, None, 15, 14, 20]
    readings_df = make_readings_df(
        spark, *(reading(f"2026-01-05 0{n}:00", c) for n, c in enumerate(counters))
    )
    assert values(
        deltas.compute_billable_steps(readings_df, make_meters_df(spark)), "delta_kwh"
    ) == [2, 3, 6]


def test_deltas_ignore_duplicates_of_first_timestamp(spark):
    reading_rows = [reading("2026-01-05", 10), reading("2026-01-05", 50)]
    reading_rows += [reading("2026-01-07", 11), reading("2026-01-07", 13)]
    deltas_df = deltas.compute_billable_steps(
        make_readings_df(spark, *reading_rows),
        make_meters_df(spark, meter(multiplier=2)),
    )
    assert values(deltas_df, "reading_id", "delta_kwh") == [(3, 2), (4, 4)]


def test_billing_months_use_local_time_and_carry_forward_last_counter(spark):
    readings_df = make_readings_df(
        spark,
        reading("2026-01-31 22:59", 100),
        reading("2026-01-31 23:00", 101),
        reading("2026-03-15 12:00", meter_id=None),
        reading("2026-04-08 08:00", 111),
    )
    pricing_df = make_df(
        spark, INVOICE_PRICING, [make_pricing_row(2), make_pricing_row(3)]
    )
    invoices_df = invoices.invoices(
        readings_df, make_meters_df(spark, meter(), meter(is_active=0)), pricing_df
    )
    columns = [
        "previous_end_kwh",
        "baseline_kwh",
        "end_kwh",
        "p4_kwh",
        "p6_kwh",
        "invoice_total",
    ]
    assert values(invoices_df, "bill_month", *columns) == [
        (1, None, 100, 100, 0, 0, 0),
        (2, 100, 100, 101, 0, 1, 2.1),
        (3, 101, 101, None, 0, 0, 2),
        (4, 101, 101, 111, 10, 0, 0),
    ]


@pytest.mark.parametrize(
    "multiplier, price, cost", [(1, "0.5", 0.01), (0.9999, "0.500050", 0)]
)
def test_cost_has_no_intermediate_rounding(spark, multiplier, price, cost):
    readings_df = make_readings_df(
        spark, reading("2026-01-05 01:00", 1), reading("2026-01-05 02:00", 1.01)
    )
    pricing_df = make_df(spark, INVOICE_PRICING, [make_pricing_row(1, price)])
    invoices_df = invoices.invoices(
        readings_df, make_meters_df(spark, meter(multiplier=multiplier)), pricing_df
    )
    assert values(invoices_df, "periods_kwh", "energy_cost") == [(0.01, cost)]


def test_single_month_billing_matches_full_run_and_overwrites_one_partition(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, **generate_edge_case_tables(seed=2))
    all_invoices = values(invoices.bill(store))
    partitions_before = set(store.live_folders(invoices.INVOICES))
    assert set(values(invoices.bill(store, 2026, 3), "bill_month")) == {3}
    assert values(store.read(invoices.INVOICES)) == all_invoices
    (replaced_partition,) = partitions_before - set(
        store.live_folders(invoices.INVOICES)
    )
    assert replaced_partition.endswith("2026-03-01")


def test_proration_uses_elapsed_time_across_dst_transition(spark):
    readings_df = make_readings_df(
        spark, reading("2026-03-28 23:00", 0), reading("2026-03-30 08:30", 33.5)
    )
    prorated_df = analysis.compute_prorated_energy(readings_df, make_meters_df(spark))
    assert values(prorated_df, "tariff_period", "billed_kwh", "prorated_kwh") == [
        ("P2", 33.5, pytest.approx(0.5)),
        ("P3", 0, pytest.approx(2)),
        ("P6", 0, pytest.approx(23 + 8)),
    ]


def test_backfill_corrects_affected_and_next_month_idempotently(spark, tmp_path):
    reading_rows = [reading(f"2026-0{month}-10", month * 100) for month in (1, 2, 3)]
    pricing_rows = [make_pricing_row(month) for month in (1, 2, 3)]
    tables = {
        "gateways": [gateway()],
        "meters": [meter()],
        "invoice_pricing": pricing_rows,
    }
    store = make_store(spark, tmp_path, readings=reading_rows, **tables)
    lines = ["ts_utc,gateway_host,unit_id,kwh_import", "2026-01-20 00:00:00,gw,1,130"]
    backfill_df = make_csv_lines_df(spark, *lines, folder="bootstrap")

    corrections_df = corrections.backfill_and_rebill(store, backfill_df)
    assert values(corrections_df, "bill_month", "new_kwh", "correction_eur") == [
        (1, 30, 3),
        (2, 70, -3),
    ]
    assert corrections.backfill_and_rebill(store, backfill_df).isEmpty()
    assert values(store.read(invoices.INVOICES), "periods_kwh") == [30, 70, 100]
    assert values(store.read(corrections.CORRECTIONS)) == values(corrections_df)


def test_backfill_into_new_month_also_bills_unaffected_meters(spark, tmp_path):
    reading_rows = [
        reading(f"2026-0{m}-10", m * 100, meter_id=n) for m in (1, 3) for n in (1, 2)
    ]
    meter_rows = [meter(), meter(unit_id=2)]
    pricing_rows = [make_pricing_row(2)]
    tables = {
        "gateways": [gateway()],
        "meters": meter_rows,
        "invoice_pricing": pricing_rows,
    }
    store = make_store(spark, tmp_path, readings=reading_rows, **tables)
    lines = ["ts_utc,gateway_host,unit_id,kwh_import", "2026-02-20 00:00:00,gw,1,130"]

    corrections_df = corrections.backfill_and_rebill(
        store, make_csv_lines_df(spark, *lines, folder="bootstrap")
    )
    actual = values(
        corrections_df, "meter_id", "bill_month", "new_kwh", "correction_eur"
    )
    assert actual == [(1, 2, 30, 5), (1, 3, 170, 0), (2, 2, 0, 2)]
    recomputed_df = invoices.invoices(
        *store.read_all(READINGS, METERS, INVOICE_PRICING)
    )
    assert values(store.read(invoices.INVOICES)) == values(recomputed_df)


def test_slot_invoices_split_fees_equally_and_excess_cost_by_energy(spark, tmp_path):
    reading_rows = [
        reading(f"2026-{month}-10 0{hour}:00", hour * kwh, unit_id=unit)
        for unit, kwh in ((1, 1), (2, 3), (3, 0.49))
        for month in ("01", "02")
        for hour in (0, 1)
    ]
    excess_request = {
        "request_kind": "set_excess_power",
        "collector": "site",
        "bill_year": 2026,
    }
    excess_request |= {"bill_month": 1, "body": '{"p1_excess": 1, "p6_excess": 8}'}
    tables = {
        "gateways": [gateway()],
        "invoice_pricing": [make_pricing_row(1)],
        "admin_requests": [excess_request],
    }
    store = make_store(spark, tmp_path, readings=reading_rows, **tables)
    mapping_df = make_csv_lines_df(
        spark, "header", *(f"{n},gw:502|{n},S{n},," for n in (1, 2, 3))
    )

    slots.export_slot_invoices(store, mapping_df, tmp_path / "out", 2026, 1)
    lines_per_file = (
        path.read_text().splitlines() for path in (tmp_path / "out").glob("*.csv")
    )
    exported_rows = [row for lines in lines_per_file for row in csv.DictReader(lines)]
    columns = ["slot_code", "capacity_eur", "excess_eur", "total_eur"]
    assert sorted([row[name] for name in columns] for row in exported_rows) == [
        ["S1", "0.50", "2.50", "3.60"],
        ["S2", "0.50", "6.50", "7.80"],
    ]


def test_pricing_overrides_replace_only_specified_amounts(spark):
    pricing_df = make_df(spark, INVOICE_PRICING, [make_pricing_row(1)])
    january = date(2026, 1, 1)
    overridden_df = invoices.get_month_pricing(
        pricing_df, january, {"p1_price": Decimal(0)}
    )
    assert values(overridden_df, "bill_month", "p1_price", "p2_price") == [(1, 0, 0.1)]
    with pytest.raises(ValueError, match="p7_price"):
        invoices.get_month_pricing(pricing_df, january, {"p7_price": Decimal(1)})


def test_rendered_invoices_are_escaped_sorted_and_have_scaled_charts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "INVOICES_PER_FILE", 2)
    owner = "<script>\"Tom\" & 'Íñigo' 100% \\</script>"
    meter_rows = [
        meter(slot_code="C", owner_name=owner),
        meter(slot_code="B\n2"),
        meter(slot_code="A"),
    ]
    kwh_by_time = {"05 00:00": 0, "05 01:00": 1, "05 10:00": 4, "06 01:00": 6}
    readings_df = make_readings_df(
        spark, *(reading(f"2026-01-{time}", kwh) for time, kwh in kwh_by_time.items())
    )
    pricing_df = make_df(spark, INVOICE_PRICING, [make_pricing_row(1)])
    documents.print_invoices(
        readings_df, make_meters_df(spark, *meter_rows), pricing_df, tmp_path / "out"
    )

    pages = [path.read_text() for path in sorted((tmp_path / "out").glob("*/*.htm"))]
    assert len(pages) == 2 and all(page.startswith("<!DOCTYPE html>") for page in pages)
    markup = re.findall("<article>.*?</article>", "".join(pages))
    articles = list(map(ElementTree.fromstring, markup))
    assert [article.findtext("h1").split(":")[0] for article in articles] == [
        "A",
        "B 2",
        "C",
    ]
    assert articles[2].findtext("p") == f"Owner: {owner}"
    assert [cell.text for cell in articles[2].iter("strong")] == ["Amount due", "2.60"]
    assert len(articles[2].findall("table")[-1]) == 1 + 31
    segments = articles[2].findall("svg/rect[title]")
    bars = [(bar.get("class"), bar.get("y"), bar.get("height")) for bar in segments]
    assert bars == [
        ("P1", "77.5", "112.5"),
        ("P6", "40.0", "37.5"),
        ("P6", "115.0", "75.0"),
    ]


def test_every_invoice_is_rendered_with_its_total(spark, sample_dir, tmp_path):
    tables = Store.open(spark, sample_dir).read_all(READINGS, METERS, INVOICE_PRICING)
    rendered_df = documents.print_invoices(*tables, tmp_path / "out")
    columns = ["meter_id", "bill_year", "bill_month", "invoice_total"]
    assert values(rendered_df, *columns) == values(invoices.invoices(*tables), *columns)
    assert all(
        f"<strong>{row.invoice_total}</strong>" in row.html
        for row in rendered_df.collect()
    )


@pytest.mark.parametrize("units", [50, 100])
def test_peak_demand_partition_count_scales_with_input_size(small_task_spark, units):
    reading_rows = [
        reading(f"2026-04-06 {time}", unit_id=unit, power_kw=power)
        for unit in range(units)
        for time, power in [("10:00", 1), ("10:05", 2), ("10:15", 2)]
    ]
    meters_df = make_meters_df(small_task_spark, meter(multiplier=3))
    peaks_df = analysis.compute_peak_demand(
        make_readings_df(small_task_spark, *reading_rows), meters_df
    )
    shuffle_pattern = (
        rf"hashpartitioning\(gateway_id#\w+, day#\w+, {len(reading_rows) // 10 + 1}\)"
    )
    _, pre_shuffle_plan = re.split(shuffle_pattern, get_physical_plan(peaks_df))
    assert "partial_max(power_kw" not in pre_shuffle_plan
    actual_df = peaks_df.selectExpr("peak_kw", "string(peak_bucket)", "charging_units")
    assert values(actual_df) == [(2 * units + 4, "2026-04-06 10:00:00", units)]
