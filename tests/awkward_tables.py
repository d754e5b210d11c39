"""Small edge-case tables covering ties, nulls, DST transitions, duplicate keys and malformed input.

All hosts, names, serial numbers and corrupted strings are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from meterlake.tables import FEES, MEASURES, PRICES
from tests.rows import make_file_lines

# Both local DST transitions, the one in the test session's time zone, month and year boundaries,
# Good Friday, and the bounds of the default report ranges.
EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2025-09-01 00:00",
        "2025-10-26 01:00",
        "2025-12-31 23:00",
        "2026-02-23 00:00",
        "2026-02-24 09:00",
        "2026-03-08 02:00",
        "2026-03-29 01:00",
        "2026-03-31 22:00",
        "2026-04-03 08:00",
        "2026-04-07 00:00",
        "2026-04-07 12:00",
    )
]
SERIALS = ["000000000011", "000000000012", "000000000013", "", None]
GATEWAY_TEXTS = ["a:502"] * 6 + ["a:503", "b:+502", "A:502", "new:1"]
GATEWAY_TEXTS += ["a", "a:1:2", ":502", "a:x", ""]
TIME_TEXTS = [
    f"2026-04-0{day}T0{hour}:{minute}:00{suffix}"
    for day, suffix in ((6, "Z"), (7, "+02:00"), (8, ".5"))
    for hour in (0, 1)
    for minute in ("00", "15", "45")
] + [
    "2026-04-07 00:00:00",
    "2026-02-30T00:00:00Z",
    "2026-04-07T24:00:00",
    "2026-04-07",
    "",
]
UNIT_TEXTS = ["1", "1", "1", "2", "+2", "03", "0", "-1", "1.0", "u1", "", "2147483648"]
NUMBER_TEXTS = [
    "0",
    "1.0005",
    "-2.5",
    "7",
    "1e2",
    ".5",
    "12.",
    "nan",
    "",
    "99999999999999",
]
OK_TEXTS = ["True", "True", "FALSE", "no", "0", "1", "y", "ok", ""]


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        is_hot_key = rng.random() < 0.4
        offset_seconds = rng.choice(
            [0, 0, 1, 60, 119, 120, 130, 900, 1350, 1350.5, 2250, 2700, 5400]
        )
        timestamp = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=offset_seconds * rng.choice([1, 1, -1])
        )
        counter = (
            (timestamp - EDGE_CASE_TIMESTAMPS[0]).total_seconds() / 5000
            + 5
            + rng.choice([0, 0, 0.05, -3])
        )
        rows.append(
            {
                "ts_utc": timestamp,
                "gateway_id": 1 if is_hot_key else rng.choice([1, 2, 3, 9, None]),
                "unit_id": 1 if is_hot_key else rng.choice([1, 2, 3, None]),
                "meter_id": (
                    1 if is_hot_key else rng.choice([0, 2, 3, 4, 5, 6, 77, None])
                ),
                "volt_v": rng.choice([229.5, 230, 231.125, None]),
                "power_kw": rng.choice([0, 0.5, 0.501, 3.333, 7.4, 7.4, -2.001, None]),
                "kwh_import": rng.choice([round(counter, 2)] * 6 + [0, None]),
                "ok": rng.choice([1, 1, 1, 1, 0, None]),
                "error": rng.choice(
                    [None, "", " timed out ", "timed out", "Timed out"]
                ),
            }
        )
    # Simulate arrival order: mostly chronological, with some late readings.
    return sorted(
        rows, key=lambda row: row["ts_utc"] + timedelta(days=rng.choice([0] * 8 + [40]))
    )


def _meters(rng: Random) -> list[dict]:
    addresses = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 3)]
    addresses += [(9, 1), (None, 1), (1, None), (3, 30)]
    slots = ["P1", "P1", "P1", "P1 (2)", "", "é", None, "p1", " P1", "Z"]
    multipliers = [None, 1.0255, -0.5, 0, 20, 1, None, 1, 1, 1]
    return [
        {
            "gateway_id": gateway_id,
            "unit_id": unit_id,
            "device_id": rng.choice(SERIALS),
            "device_uid": rng.choice(SERIALS),
            "slot_code": slot_code,
            "status": rng.choice(["Activo"] * 4 + [None, None, "activo"]),
            "multiplier": multiplier,
            "owner_name": rng.choice(["<b>Ana</b>", None]),
            "is_active": int(i not in (4, 8)),
        }
        for i, ((gateway_id, unit_id), slot_code, multiplier) in enumerate(
            zip(addresses, slots, multipliers)
        )
    ]


def _generate_day_fields(rng: Random) -> dict[str, str]:
    return {
        "timestamp_utc": rng.choice(TIME_TEXTS),
        "gateway": rng.choice(GATEWAY_TEXTS),
        "unit": rng.choice(UNIT_TEXTS),
        **{name: rng.choice(NUMBER_TEXTS) for name in MEASURES},
        "ok": rng.choice(OK_TEXTS),
        "error": rng.choice(["", "", 'said "no", twice', "down"]),
    }


def _format_csv_line(rng: Random, fields: list[str]) -> str:
    def format_field(field: str) -> str:
        if "," in field or rng.random() < 0.02:
            return '"' + field.replace('"', '""') + '"'
        return f"\N{NO-BREAK SPACE}{field} " if rng.random() < 0.02 else field

    return ",".join(map(format_field, fields)) + rng.choice(["", "", "", "\r"])


def _generate_csv_lines(rng: Random) -> list[dict]:
    def generate_daily_line() -> str:
        fields = list(_generate_day_fields(rng).values())
        fields[3:3] = rng.choice([[], ["007"], ["007"], ["007", "x"], ["", "", ""]])
        return rng.choice(
            [_format_csv_line(rng, fields)] * 20
            + ["", " \r", "timestamp_utc,x", "2026-"]
        )

    def generate_history_line() -> str:
        timestamp = rng.choice(
            [*TIME_TEXTS, "2025-06-01T10:00:00", "2026-01-15T10:00:00Z"]
        )
        endpoint = [
            rng.choice(["a", "a", "b", "new", ""]),
            rng.choice(["502", "", "1", "x"]),
        ]
        fields = [
            rng.choice(UNIT_TEXTS),
            timestamp,
            *endpoint,
            rng.choice(NUMBER_TEXTS),
        ]
        return _format_csv_line(rng, fields[: rng.choice([5, 5, 5, 3])])

    header = ",".join(["timestamp_utc", *"abcdefghijk"])
    lines = make_file_lines(header, name="readings_20260409.csv")
    for collector, name, first_line in (
        ("one", "readings_20260406.csv", header),
        ("one", "readings_20260406 2.csv", header[:-2]),
        ("two", "readings_20260408.csv", generate_daily_line()),
        ("two", "READINGS_20260407.csv", header),
    ):
        data_lines = [generate_daily_line() for _ in range(150)]
        lines += make_file_lines(
            first_line, *data_lines, name=name, collector=collector
        )
    for name in ("z.csv", "A.CSV", "z.csv.bak"):
        history_lines = ["unit_id, ts_utc,gateway_host,gateway_port,kwh_import"]
        history_lines += [generate_history_line() for _ in range(120)]
        lines += make_file_lines(*history_lines, name=name, folder="bootstrap")
    return lines


def _generate_mapping_lines(rng: Random) -> list[dict]:
    def generate_line() -> str:
        host = rng.choice(["a", "a", "b", "new", ""])
        port = rng.choice(["502", "502", "503", "", "x"])
        unit = rng.choice(["1", "2", "3", "40", "x"])
        slot = rng.choice(["S1", "S2", "s1", ""])
        details = [slot, rng.choice(["", "left, top"]), rng.choice(["", "L1"])]
        topology = [host, port, unit, *details, rng.choice(["", "Inactivo"])]
        extras = [
            rng.choice(NUMBER_TEXTS),
            rng.choice(["", "Íñigo"]),
            "",
            rng.choice(OK_TEXTS),
        ]
        serial = rng.choice([*SERIALS[:4], "", "", "999"])
        key = rng.choice(
            [f"{host} :{port}| {unit}"] * 6 + [f"{host}|{unit}:{port}", host]
        )
        template = [*topology, *extras, serial]
        match_key = ["1", key, slot, "", ""]
        layouts = [topology, template, match_key, ["a note"], [""]]
        return _format_csv_line(rng, rng.choices(layouts, [3, 4, 5, 1, 1])[0])

    return [
        row
        for collector in ("one", "two")
        for row in make_file_lines(
            *(generate_line() for _ in range(90)), collector=collector
        )
    ]


def _generate_failures(rng: Random) -> list[dict]:
    entries = [
        {"gateway": "a:502", "unit": 1, "error": "down"},
        {"gateway": "a:502", "unit": 1},
        {"gateway": "b:502", "unit": 2, "error": None},
        {"gateway": "", "unit": 1},
        {"gateway": "a:503"},
    ]
    return rng.choices(entries, k=rng.randrange(4))


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    corrupted_variants = [
        text[:-1],
        text + " x",
        text + "}",
        f"[{text}]",
        "null",
        "",
        None,
    ]
    return rng.choice([text] * 14 + corrupted_variants)


def _generate_posts(rng: Random) -> list[dict]:
    def generate_run_reading() -> object:
        reading = _generate_day_fields(rng) | {
            "unit": rng.choice([1, 1, 2, "2", 0, None, 2.5, "u", True]),
            "ok": rng.choice([True, False, 1, "OK", "y", None]),
            "power_kw": rng.choice([0, 1.0005, None, "x"]),
            "pow_kw": rng.choice([None, 9]),
            rng.choice(["deviceID", "device_uid", "uid"]): rng.choice(
                [*SERIALS, " 5 ", " "]
            ),
        }
        return rng.choice([reading] * 30 + [None, 7, {}])

    def generate_bulk_row() -> dict:
        return _generate_day_fields(rng) | {"unit_id": rng.choice(["2", " 3 ", None])}

    posts = []
    for _ in range(70):
        payload = {
            "run_start_utc": rng.choice([*TIME_TEXTS, None]),
            "exit_code": rng.choice([0, 1, None, "x"]),
            "source": rng.choice(["one", "two", None]),
            "readings": rng.choice(
                [[generate_run_reading() for _ in range(9)]] * 9 + [None, {}, 3]
            ),
            "rows": rng.choice([[generate_bulk_row() for _ in range(9)]] * 9 + [None]),
            "gateway_failures": rng.choice([_generate_failures(rng), None]),
        }
        endpoint = rng.choice(["run", "run", "run", "bulk_day", "bulk_day", "other"])
        body = _maybe_corrupt(rng, json.dumps(payload))
        posts.append(
            {
                "received_at": EDGE_CASE_TIMESTAMPS[-1],
                "endpoint": endpoint,
                "body": body,
            }
        )
    return posts


def _generate_exec_logs(rng: Random) -> list[dict]:
    runs = []
    for _ in range(60):
        start = datetime(2026, 4, 7) + timedelta(
            seconds=rng.choice([-0.5, 0, 899.9, 900, 7000])
        )
        runs.append(
            {
                "run_start_utc": rng.choice([start] * 8 + [None]),
                "run_end_utc": rng.choice([start + timedelta(seconds=1.25), None]),
                "exit_code": rng.choice([0, 0, 0, 1, None]),
                "collector": rng.choice(["one", "one", "two", "unlisted", None]),
                "log_file": rng.choice(
                    [
                        "/x/a.log",
                        "a.log",
                        "b",
                        "c",
                        "x/",
                        " ",
                        "probe_20260407.log",
                        None,
                    ]
                ),
                "gateway_failures_json": _maybe_corrupt(
                    rng, json.dumps(_generate_failures(rng))
                ),
                "inserted_count": rng.choice([3, None]),
                "log_text": rng.choice(
                    ["", None, "\n", "x\n\n", "x\r\ny", "line\n" * 450]
                ),
            }
        )
    return runs


def _generate_log_lines() -> list[dict]:
    messages = [
        "=== RUN 2026-04-06T00:15:00.25+00:00 ===",
        "=== RUN 2026-04-06T00:15:00.75+00:00 ===",
        " === RUN 2026-04-07T00:20:00 === ",
        "=== RUN 2026-04-07T00:20:00Z ===",
        "=== RUN 2026-04-07T00:30:00Z ===",
        "=== RUN 2026-13-07T00:20:00Z ===",
        "[GATEWAY OPEN] a:502",
        "[GATEWAY OPEN] a b",
        "[GATEWAY ERROR] a:502 :: no :: route",
        "[DONE] ",
        "[DONE] all",
        "[ingest] status=200 resp=",
        "[ingest] status=503 resp=status=1 resp=x",
        "[ingest] status=1234567890 resp=x",
        "[finalize] 2026-04-07 23:59:00 status=200 resp={}",
        "[collector] ERROR: boom",
        "2026-04-07T00:00:00Z  a:502  u=07  ok",
        "2026-04-07T00:00:00Z  a:502  u=7  ",
        "",
    ]
    probe_lines = make_file_lines(
        *messages * 22, name="probe_20260407.log", collector="one"
    )
    return probe_lines + make_file_lines(
        *messages[2:], name="notes.txt", collector="two"
    )


def _generate_register_reads(rng: Random) -> list[dict]:
    integer_types = [
        "u16",
        "s16",
        "uint32_be",
        "uint32_le",
        "int32_be",
        "int32_le",
        "u16_scale_0p1",
    ]
    integer_types += ["u16_scale_0p001", "uint32_be_scale_0p01", "int32_be_scale_0p001"]
    valid_cases = [
        (word_type, words)
        for word_type in integer_types
        for words in ([0, 5], [65535, 65535], [32768, 1, 9])
    ]
    valid_cases += [
        ("float32_be", [0x3D80, 0]),
        ("float32_be", [0x8000, 1]),
        ("float32_le", [0x6643, 0]),
    ]
    invalid_cases = [
        ("U16", [1]),
        (None, [1]),
        ("u16", []),
        ("uint32_be", [1]),
        ("float32_be", [0x7F80, 0]),
    ]
    invalid_cases += [("u16", [None]), ("u16", [65536]), ("u16", None)]
    serial_cases = [
        ("bcd", [0, 0, last_word]) for last_word in (0x11, 0x12, 0x13, 0x99)
    ]
    reads = []
    for _ in range(60):
        poll = {
            "ts_utc": datetime(2026, 4, 7)
            + timedelta(seconds=rng.choice([0, 0.5, 60, 86400])),
            "host": rng.choice(["a", "b", "odd,host"]),
            "port": 502,
            "unit_id": rng.choice([0, 1, 2, 3]),
        }
        for name in ["serial", *MEASURES, "other"]:
            field_cases = serial_cases if name == "serial" else valid_cases
            word_type, words = rng.choice(
                invalid_cases if rng.random() < 0.1 else field_cases
            )
            error = rng.choice([None, "", 'a "b", c', " two\nlines "])
            response = {"word_type": word_type, "words": words, "error": error}
            reads.append({**poll, "field_name": name, **response})
    return [read for read in reads if rng.random() < 0.97]


def _generate_requests(rng: Random) -> list[dict]:
    amounts = [0, 0.1234565, 2, 0.005, -1.5] * 4 + [None, "3", True]
    edits = {
        "slot_code": ["X", "", None, None, 5],
        "phase": [" l1 ", None],
        "multiplier": [2, 1.00005, None, "2", 100000],
        "is_active": [True, False, None, 1],
        "unit_id": [9],
    }
    fields_by_kind = {
        "edit_meter": edits,
        "save_pricing": dict.fromkeys([*PRICES, *FEES], [*amounts, 1e12]),
        "quote_invoice": dict.fromkeys([*PRICES, *FEES], amounts),
        "set_excess_power": dict.fromkeys(
            [f"p{period}_excess" for period in range(1, 7)], amounts
        ),
    }
    requests = []
    for kind in list(fields_by_kind) * 50:
        field_options = fields_by_kind[kind].items()
        body = {
            key: rng.choice(options)
            for key, options in field_options
            if rng.random() < 0.5
        }
        requests.append(
            {
                "received_at": EDGE_CASE_TIMESTAMPS[-1],
                "request_kind": kind,
                "meter_id": rng.choice([1, 1, 2, 3, 4, 5, 77, None]),
                "collector": rng.choice(["one", "two", None]),
                "bill_year": rng.choice([2026] * 6 + [2025, 9999, 0, None]),
                "bill_month": rng.choice([1, 2, 2, 3, 3, 4, 4, 0, 13, None]),
                "body": _maybe_corrupt(rng, json.dumps(body)),
            }
        )
    return requests


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all shared tables, keyed by table name."""
    rng = Random(seed)
    prices = {
        name: f"0.{period}0{period}125" for period, name in enumerate(PRICES, start=1)
    }
    return {
        "readings": _generate_readings(rng),
        "gateways": [
            {"label": "yard", "host": host, "port": port}
            for host, port in (("a", 502), ("a", 503), ("b", 502), ("idle", 502))
        ],
        "meters": _meters(rng),
        "invoice_pricing": [
            dict(
                prices,
                bill_year=2026,
                bill_month=month,
                capacity_fee=10,
                admin_fee=1.01,
            )
            for month in (1, 2, 4, 7)
        ],
        "exec_logs": _generate_exec_logs(rng),
        "collectors": [
            {
                "collector": "one",
                "gateway_spec": "a, a:502 ,a : 503,,b:x,c",
                "unit_spec": "3 - 1,2,x,1-256,9",
            },
            {
                "collector": "two",
                "gateway_spec": "b",
                "unit_spec": " ",
                "interval_sec": 7000,
            },
            {
                "collector": "no units",
                "gateway_spec": "b",
                "unit_spec": "all",
                "interval_sec": 0,
            },
            {"collector": "no runs", "gateway_spec": "idle", "unit_spec": "0"},
            {"collector": "no gateways"},
        ],
        "csv_lines": _generate_csv_lines(rng),
        "mapping_lines": _generate_mapping_lines(rng),
        "probe_log_lines": _generate_log_lines(),
        "ingest_posts": _generate_posts(rng),
        "register_reads": _generate_register_reads(rng),
        "admin_requests": _generate_requests(rng),
    }
