"""Column expression tests with hand-calculated expected values. Malformed inputs are synthetic."""

import csv
import io
import math
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, lit

from meterlake.functions import clock, json_values, registers, tariff, text


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def check(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_non_blank_trims_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\t a b\N{IDEOGRAPHIC SPACE}\r"
    check(
        spark,
        text.non_blank,
        {padded: "a b", " \r": None, "": None, None: None, "é": "é"},
    )


def test_integer_parsing_requires_ascii_digits_and_int32_range(spark):
    invalid_inputs = [
        "1.0",
        "2147483648",
        " 1",
        "1\n",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
        "-",
    ]
    check(
        spark,
        text.whole_number,
        {"+07": 7, "-2147483648": -(2**31)} | dict.fromkeys(invalid_inputs),
    )


def test_decimal_parsing_rounds_half_up_and_returns_null_on_overflow(spark):
    valid_cases = {
        "1.0005": "1.001",
        "-1.0005": "-1.001",
        ".5": "0.5",
        "2.": "2",
        "1E2": "100",
    }
    invalid_inputs = [
        "1,5",
        "nan",
        "inf",
        "1e",
        ".",
        "99999.9995",
        "1e999999999",
        "0x10",
        "1d",
    ]
    expected = {raw: Decimal(value) for raw, value in valid_cases.items()}
    check(
        spark,
        lambda c: text.number(c, "decimal(8,3)"),
        expected | dict.fromkeys(invalid_inputs),
    )


def test_timestamp_parsing_ignores_utc_offset(spark):
    timestamp = datetime(2026, 3, 8, 2, 30)
    valid_inputs = [
        "2026-03-08T02:30:00Z",
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00.000-05:00",
    ]
    invalid_inputs = [
        "2026-02-30T00:00:00",
        "2026-03-08",
        "2026-03-08T24:00:00",
        "2026-03-08T02:30",
    ]
    invalid_inputs += [
        "2026-03-08T02:30:60",
        "2026-03-08T02:30:00.1234567",
        "0000-01-01T00:00:00",
    ]
    check(
        spark,
        text.iso_time,
        dict.fromkeys(valid_inputs, timestamp) | dict.fromkeys(invalid_inputs),
    )


def test_gateway_port_requires_host_port_format(spark):
    invalid_inputs = ["h", "h:", ":502", "h:1:2", "h:5x", "h: 502", "h:99999999999"]
    check(
        spark,
        text.gateway_port,
        {"h:502": 502, "h:+0502": 502} | dict.fromkeys(invalid_inputs),
    )


def test_csv_fields_parses_csv_writer_output(spark):
    rng = Random(3)
    records = [
        [
            "".join(rng.choices('a,"é ', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    actual = apply_column_function(
        spark, text.csv_fields, buffer.getvalue().splitlines()
    )
    assert actual == [[field.strip() for field in record] for record in records]


def test_csv_fields_handles_unterminated_quotes_and_long_fields(spark):
    long_field = '"' + 'x""' * 50_000 + '"'
    assert apply_column_function(
        spark, text.csv_fields, ['a,"cut, off', f"a,{long_field},", 'a,5" pipe']
    ) == [
        ["a", "cut, off"],
        ["a", 'x"' * 50_000, ""],
        ["a", '5" pipe'],
    ]


def test_fixed_point_has_no_thousands_separator_or_negative_zero(spark):
    expected = {12345.5: "12345.500", -0.0001: "0.000", 0.0625: "0.063", None: None}
    check(spark, lambda c: text.format_fixed_point(c, 3), expected, "double")


def test_parse_json_object_requires_single_complete_object(spark):
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        "[{}]",
        "null",
        "",
        None,
    ]
    expected = {" {} ": True, '{"a": [1]}': True} | dict.fromkeys(invalid_inputs, False)
    check(spark, lambda c: json_values.parse_json_object(c).isNotNull(), expected)


def test_json_type_distinguishes_missing_from_null(spark):
    def get_field_type(body):
        return json_values.json_type(
            json_values.member(json_values.parse_json_object(body), "a")
        )

    json_types = {
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        '"1"': "string",
        "true": "boolean",
    }
    json_types |= {"null": "null", "[]": "array", "{}": "object"}
    expected = {
        f'{{"a": {value}}}': json_type for value, json_type in json_types.items()
    }
    check(spark, get_field_type, expected | {"{}": None})


def test_local_time_matches_zoneinfo_around_dst_transitions(spark):
    transitions = [
        datetime(2026, 3, 29, 1),
        datetime(2025, 10, 26, 1),
        datetime(2026, 3, 8, 2),
    ]
    timestamps = [
        ts + timedelta(seconds=s)
        for ts in transitions
        for s in (-3600, -0.000001, 0, 1800.5)
    ]
    madrid = ZoneInfo("Europe/Madrid")
    expected = {
        ts: ts.replace(tzinfo=UTC).astimezone(madrid).replace(tzinfo=None)
        for ts in timestamps
    }
    check(spark, clock.local_time, expected, "timestamp_ntz")


def test_floor_time_ignores_session_time_zone_and_handles_pre_epoch_values(spark):
    expected = {
        datetime(2026, 3, 8, 2, 44, 59, 999999): datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23, 45),
    }
    check(
        spark,
        lambda c: clock.floor_time(c, clock.QUARTER_HOUR),
        expected,
        "timestamp_ntz",
    )


@pytest.mark.parametrize(
    "year, month", [(2026, 0), (2026, 13), (2026, None), (None, 3)]
)
def test_first_of_month_rejects_invalid_month(year, month):
    with pytest.raises(ValueError):
        clock.first_of_month(year, month)


def test_easter_sunday_matches_dateutil(spark):
    check(
        spark,
        tariff.easter_sunday,
        {year: easter(year) for year in range(1583, 4100)},
        "int",
    )


def test_is_holiday_flags_ten_days_per_year(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    flags = apply_column_function(spark, tariff.is_holiday, days, "date")
    holidays = " ".join(f"{day:%m-%d}" for day, flag in zip(days, flags) if flag)
    assert holidays == "01-01 01-06 03-29 05-01 08-15 10-12 11-01 12-06 12-08 12-25"


@pytest.mark.parametrize(
    "day, periods",
    [
        (date(2024, 1, 9), "666666662211112222111122"),
        (date(2024, 3, 28), "666666663322223333222233"),
        (date(2024, 9, 2), "666666664433334444333344"),
        (date(2024, 4, 10), "666666665544445555444455"),
        (date(2024, 3, 29), "6" * 24),
        (date(2024, 4, 13), "6" * 24),
    ],
)
def test_tariff_period_for_each_hour(spark, day, periods):
    actual = apply_column_function(
        spark, lambda hour: tariff.tariff_period(lit(day), hour), range(24), "int"
    )
    assert actual == [f"P{digit}" for digit in periods]


@pytest.mark.parametrize(
    "word_type, decode",
    {
        "u16": lambda raw: struct.unpack(">H", raw[:2])[0],
        "s16": lambda raw: struct.unpack(">h", raw[:2])[0],
        "uint32_be": lambda raw: struct.unpack(">I", raw)[0],
        "int32_le": lambda raw: struct.unpack(">i", raw[2:] + raw[:2])[0],
        "int32_be_scale_0p001": lambda raw: struct.unpack(">i", raw)[0] / 1000,
        "float32_be": lambda raw: struct.unpack(">f", raw)[0],
        "float32_le": lambda raw: struct.unpack("<f", raw[2:] + raw[:2])[0],
    }.items(),
)
def test_register_decoding_matches_struct_unpack(spark, word_type, decode):
    def decode_words(words):
        first_word = registers.word(words, 0)
        second_word = registers.word(words, 1)
        return registers.decode_register_value(lit(word_type), first_word, second_word)

    rng = Random(5)
    word_pairs = [[rng.randrange(65536), rng.randrange(65536)] for _ in range(500)]
    word_pairs += [
        [0, 0],
        [0, 1],
        [0x7F80, 0],
        [0x7F7F, 0xFFFF],
        [0xFFFF, 0xFFFF],
        [0x8000, 0],
    ]
    expected = [decode(struct.pack(">HH", *pair)) for pair in word_pairs]
    expected = [number if math.isfinite(number) else None for number in expected]
    assert (
        apply_column_function(spark, decode_words, word_pairs, "array<int>") == expected
    )


def test_packed_serial_preserves_leading_zeros_and_requires_bcd_digits(spark):
    words = [[113, 0, 4113, 7], [0, 0, 0x1A], [0, 0], [0, None, 0], [0, 0, 65536], None]
    actual = apply_column_function(spark, registers.packed_serial, words, "array<int>")
    assert actual == ["007100001011", None, None, None, None, None]
