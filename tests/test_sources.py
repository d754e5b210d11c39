"""Tests for the collector format parsers. All lines and posts, valid or not, are synthetic."""

import json

from meterlake.sources import (
    bootstrap_csv,
    daily_csv,
    mappings,
    poll_plan,
    posts,
    probe_log,
)
from meterlake.tables import COLLECTORS, INGEST_POSTS
from tests.rows import make_df, make_csv_lines_df, values

TIME = "2026-04-06T10:00:00Z"


def test_daily_csv_detects_layout_per_line_regardless_of_header(spark):
    lines_df = make_csv_lines_df(
        spark,
        "timestamp_utc,gateway,unit,device_uid,serial,v,a,kw,hz,pf,kwh,ok,error",
        f"{TIME},gw:502,1,230,1,0.2,50,0.9,11.11,True,",
        f"{TIME},gw:502,2,007,230,1,0.2,50,0.9,22.22,,\r",
        "\r",
        f'{TIME},gw:502,3,008,x,230,1,0.2,50,0.9,33.33,NO,"said ""busy"", left"',
    )
    columns = ["layout", "device_uid", "power_kw", "kwh_import", "ok", "error"]
    assert values(daily_csv.parse_daily_rows(lines_df), *columns) == [
        (11, None, 0.2, 11.11, 1, None),
        (12, "007", 0.2, 22.22, 1, None),
        (13, "008", 0.2, 33.33, 0, 'said "busy", left'),
    ]
    profile_df = daily_csv.profile_files(lines_df)
    assert values(profile_df, "total_lines", "header_fields", "drifted_rows") == [
        (5, 13, 2)
    ]


def test_rejected_line_reports_first_matching_reason(spark):
    prefixes = ["never,gw,0", f"{TIME},gw,0", f"{TIME},gw:502,0", f"{TIME},gw:502,-1"]
    lines_df = make_csv_lines_df(
        spark, *(f"{prefix},,,,,,,," for prefix in prefixes), f"{TIME},gw:5"
    )
    parsed_df = daily_csv.parse_daily_rows(lines_df)
    reasons = [reason for _, reason in values(parsed_df, "line_id", "reject_reason")]
    assert reasons == [
        "bad_time",
        "bad_gateway",
        "gateway_down",
        "bad_unit",
        "bad_layout",
    ]


def test_bootstrap_csv_maps_columns_by_header(spark):
    lines = [
        "kwh_import, unit_id ,ts_utc,gateway_host",
        f"7.5,3,{TIME},gw",
        f"x,3,{TIME}",
    ]
    parsed_df = bootstrap_csv.parse_bootstrap_rows(
        make_csv_lines_df(spark, *lines, name="OLD.CSV", folder="bootstrap")
    )
    assert values(
        parsed_df, "line_no", "host", "port", "kwh_import", "volt_v", "reject_reason"
    ) == [
        (2, "gw", 502, 7.5, None, None),
        (3, None, 502, None, None, "bad_gateway"),
    ]


def test_blank_port_defaults_to_502_only_in_topology_layout(spark):
    lines = [
        "header",
        "gw,,1,A,,,",
        "gw,,1,B,,,,,,,inactive,",
        "9, gw : 502|4,C,,",
        "9,gw|4:5,D,,",
    ]
    parsed_df = mappings.parse_mapping_rows(make_csv_lines_df(spark, *lines))
    assert values(
        parsed_df, "slot_code", "layout", "port", "unit_id", "is_active", "valid"
    ) == [
        ("A", "topology", 502, 1, None, True),
        ("B", "template", None, 1, 0, False),
        ("C", "match_key", 502, 4, None, True),
        ("D", "match_key", None, None, None, False),
    ]


def test_poll_plan_handles_reversed_ranges_duplicates_and_invalid_entries(spark):
    spec = {
        "collector": "c",
        "gateway_spec": "a, a:502,,b:x",
        "unit_spec": "3 - 1,2,10,all,7-256",
    }
    plan_df = poll_plan.get_planned_addresses(make_df(spark, COLLECTORS, [spec]))
    assert values(plan_df) == [("c", "a", 502, unit, 900) for unit in (1, 2, 3, 10)]


def test_log_lines_are_classified_by_pattern(spark):
    lines = [
        "[GATEWAY ERROR] gw:502 :: a :: b",
        "[ingest] status=503 resp=",
        "=== RUN soon ===",
    ]
    events_df = probe_log.parse_log_events(make_csv_lines_df(spark, *lines))
    assert values(events_df, "kind", "gateway", "http_status", "message") == [
        ("gateway_error", "gw:502", None, "a :: b"),
        ("ingest", None, 503, ""),
        ("other", None, None, "=== RUN soon ==="),
    ]


def test_run_readings_resolve_aliases_and_isolate_malformed_elements(spark):
    base_fields = {"timestamp_utc": TIME, "gateway": "gw:502"}
    items = [
        {**base_fields, "unit": "2", "ok": "OK", "power_kw": 0, "pow_kw": 5},
        {**base_fields, "deviceID": " ", "uid": " 007 ", "pow_kw": "5"},
        17,
        {**base_fields, "unit": 2.0, "ok": True},
    ]
    body = json.dumps({"readings": items})
    posts_df = make_df(
        spark, INGEST_POSTS, [{"endpoint": "run", "body": b} for b in (body, body[:-1])]
    )
    parsed_df = posts.parse_run_rows(posts.parse_post_documents(posts_df))
    assert values(
        parsed_df, "item_no", "unit_id", "device_uid", "power_kw", "ok", "reject_reason"
    ) == [
        (1, 2, None, 0, 1, None),
        (2, None, "007", 5, 0, None),
        (3, None, None, None, 0, "bad_time"),
        (4, None, None, None, 1, "bad_unit"),
    ]
