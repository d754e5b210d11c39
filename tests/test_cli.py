"""End-to-end CLI tests, from an empty store to rendered invoices. Site data is synthetic."""

import pytest

from meterlake import cli
from tests.rows import make_daily_csv_line, values


@pytest.fixture
def command(spark):
    parser = cli.build_parser()
    return lambda *args: cli.run(spark, parser.parse_args(list(map(str, args))))


def test_csv_import_to_invoices_end_to_end(spark, command, tmp_path):
    store_dir, daily_dir, mappings_dir = (
        tmp_path / name for name in ("store", "days", "mappings")
    )
    daily_dir.mkdir()
    mappings_dir.mkdir()
    (daily_dir / "readings_20260406.csv").write_text(
        f"{make_daily_csv_line('10:05', 1)}\n{make_daily_csv_line('10:35', 5)}\n"
    )
    (mappings_dir / "template.csv").write_text("header\ngw,502,1,P7,,,,2,Ana,,,\n")

    command("init", store_dir)
    assert values(
        command("import-days", store_dir, daily_dir), "inserted", "linked"
    ) == [(2, 0)]
    command("import-templates", store_dir, mappings_dir)
    assert command("relink", store_dir).count() == 2
    invoices_df = command("bill", store_dir, "--year", 2026, "--month", 4)
    assert values(invoices_df, "slot_code", "p4_kwh") == [("P7", 8)]
    price_args = ["--prices", "p4_price=0.25"]
    rendered_df = command(
        "print-invoices", store_dir, tmp_path / "html", 2026, 4, *price_args
    )
    assert values(rendered_df, "invoice_total") == [2]
    with pytest.raises(ValueError, match="unknown or inactive"):
        command(
            "print-invoices", store_dir, tmp_path / "one", 2026, 4, "--meter-ids", 1, 99
        )

    output_dir = tmp_path / "energy"
    command(
        "query",
        "energy_query",
        store_dir,
        "--granularity",
        "day",
        "--output",
        output_dir,
    )
    assert values(spark.read.parquet(str(output_dir)), "label", "kwh") == [("P7", 8)]


def test_site_setup_and_manual_edits(command, store, tmp_path):
    collectors_path = tmp_path / "collectors.csv"
    mapping_path = tmp_path / "topology.csv"
    collectors_path.write_text(
        'collector,gateway_spec,unit_spec,interval_sec\nsite,"a,b:1",1-4,\n'
    )
    mapping_path.write_text("header\na,502,1,P7,,,\n")
    gateways_df = command("import-collectors", store.root, collectors_path)
    assert values(gateways_df, "gateway_id", "label") == [(1, "a:502"), (2, "b:1")]
    assert command("reseed", store.root, mapping_path).count() == 64

    updated_meter_df = command("set-meter", store.root, 1, '{"owner_name": "Ana"}')
    assert values(updated_meter_df, "slot_code", "owner_name") == [("P7", "Ana")]
    with pytest.raises(ValueError, match="bad_multiplier"):
        command("set-meter", store.root, 1, '{"multiplier": "two"}')

    pricing_df = command(
        "set-prices", store.root, 2026, 4, "p1_price=0.123456", "admin_fee=3"
    )
    assert values(pricing_df, "p1_price", "p2_price", "admin_fee") == [(0.123456, 0, 3)]
    with pytest.raises(ValueError, match="p7_price"):
        command("set-prices", store.root, 2026, 4, "p7_price=1")


def test_chart_period_reads_from_cache(command, store, tmp_path):
    daily_dir = tmp_path / "days"
    mapping_path = tmp_path / "mapping.csv"
    daily_dir.mkdir()
    mapping_path.write_text("header\n1,gw:502|1,P7,,\n")
    for last_counter in (5, 99):
        lines = [
            make_daily_csv_line("10:05", 1),
            make_daily_csv_line("10:35", last_counter),
        ]
        (daily_dir / "readings_20260406.csv").write_text("\n".join(lines))
        chart_df = command(
            "chart-period",
            store.root,
            daily_dir,
            mapping_path,
            "2026-04-05",
            "2026-04-06",
        )
        assert values(chart_df, "slot", "kwh") == [("P7", 4)]
    assert values(command("show", store.root, "cached_days"), "cached_rows") == [2]
    with pytest.raises(ValueError, match="none of readings"):
        command("show", store.root, "reading")


def test_invalid_month_exits_with_error_message(store, capsys):
    with pytest.raises(SystemExit):
        cli.main(["bill", store.root, "--year", "2026", "--month", "13"], store.spark)
    assert "a month is 1 to 12" in capsys.readouterr().err
