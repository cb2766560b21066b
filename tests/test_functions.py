import base64
from datetime import UTC, date, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, expr, length, try_variant_get

from kickstand.functions import clock, json_values
from kickstand.functions.cursors import (
    InvalidCursor,
    decode_cursor,
    decode_time_cursor,
    encode_cursor,
)
from kickstand.functions.geo import distance_metres, place
from kickstand.months import Month
from kickstand.operators.frames import create_literal_df, with_parsed_json
from tests.builders import metres, rows_of, parse_utc, parse_naive


def evaluate_expression(spark, column, values: list, data_type: str) -> list:
    """Evaluate an expression over column `x` for each value, returning results in input order."""
    df = create_literal_df(spark, enumerate(values), f"number int, x {data_type}")
    return [result for _, result in rows_of(df.select("number", column))]


def test_duration_rounds_half_away_from_zero_and_ignores_dst(as_if_large):
    start = parse_naive("2025-03-09 01:30")
    end_times = [
        start + timedelta(seconds=seconds) for seconds in (90.499, 90.5, -90.5, 0, 7200)
    ]
    duration = clock.duration_seconds(expr("TIMESTAMP_NTZ '2025-03-09 01:30:00'"), "x")
    assert evaluate_expression(as_if_large, duration, end_times, "timestamp_ntz") == [
        90,
        91,
        -91,
        0,
        7200,
    ]


def test_ambiguous_and_nonexistent_times_use_offset_before_dst_transition(as_if_large):
    local_times = [
        parse_naive("2024-11-03 01:30"),
        parse_naive("2025-03-09 02:30"),
        parse_naive("1969-12-31 23:59:59.5"),
    ]
    expected = [
        time.replace(tzinfo=ZoneInfo(clock.CITY_ZONE)).astimezone(UTC)
        for time in local_times
    ]
    timestamp_col = clock.from_local_time("x", clock.CITY_ZONE)
    assert (
        evaluate_expression(as_if_large, timestamp_col, local_times, "timestamp_ntz")
        == expected
    )


def test_truncate_to_hour_ignores_session_timezone_dst_gap(as_if_large):
    hours = evaluate_expression(
        as_if_large,
        clock.truncate_to_hour("x"),
        [parse_naive("2024-10-06 02:15")],
        "timestamp_ntz",
    )
    assert hours == [parse_naive("2024-10-06 02:00")]


def test_format_iso_timestamp_matches_python_isoformat(as_if_large):
    timestamps = [
        parse_utc("2025-03-01"),
        parse_utc("2025-03-01 10:00:00.000120"),
        parse_utc("1969-12-31 23:59:59.5"),
    ]
    formatted = evaluate_expression(
        as_if_large, clock.format_iso_timestamp("x"), timestamps, "timestamp"
    )
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]


def test_parse_iso_timestamp_is_strict(as_if_large):
    cases = {
        "2025-03-01T10:00:00.25+02:00": parse_utc("2025-03-01 08:00:00.25"),
        "2025-03-01T10:00Z": parse_utc("2025-03-01 10:00"),
        "2025-03-01T10:00:00": parse_utc("2025-03-01 10:00"),
        "2025-02-30T10:00:00Z": None,
        "2025": None,
    }
    timestamp_col = clock.parse_iso_timestamp(col("x"))
    assert evaluate_expression(
        as_if_large, timestamp_col, list(cases), "string"
    ) == list(cases.values())


@pytest.mark.parametrize(
    "read, cases",
    [
        (
            json_values.as_int,
            {
                "5": 5,
                "100.0": 100,
                "5e1": 50,
                "-3": -3,
                "5.5": None,
                '"5"': None,
                "true": None,
                "2147483648": None,
            },
        ),
        (
            json_values.as_number,
            {"1.5": 1.5, "2": 2.0, "1e2": 100.0, '"1.5"': None, "null": None},
        ),
        (
            json_values.as_text,
            {
                '"a\\"b"': 'a"b',
                '""': "",
                "7": None,
                "null": None,
                '["a"]': None,
                '"a" "b"': None,
            },
        ),
        (
            json_values.is_truthy,
            dict.fromkeys(["true", "1", "2", "0.1", '"false"', '"0"', "[0]"], True),
        ),
        (
            json_values.is_truthy,
            dict.fromkeys(
                ["false", "0", "0.00", "-0e0", "null", '""', "[]", "{}"], False
            ),
        ),
    ],
)
def test_json_accessors_respect_value_types(spark, read, cases):
    parsed_df = with_parsed_json(
        create_literal_df(spark, [(text,) for text in cases], "text string"),
        "text",
        "x",
    )
    assert dict(rows_of(parsed_df.select("text", read(col("x"))))) == cases


def test_json_parsing_handles_very_long_field_names(spark):
    long_text = "n" * 60_000
    escaped_quotes = r"\"é" * 60_000
    expected_lengths = {
        f'{{"{long_text}": 1, "value": "ab"}}': 2,
        f'{{"value": "{long_text}", "more": [{{"{escaped_quotes}" : "{long_text}"}}]}}': 60_000,
        f'{{"value": "{escaped_quotes}\\": ", "{"🦩" * 30_000}": null}}': 120_003,
        f'{{"value": "ab", "{long_text}\\q": 1}}': None,
        f'{{"value": "ab", "{long_text}": 1}} 2': None,
        f'{{"value": "ab", "{escaped_quotes}': None,
    }
    json_df = create_literal_df(
        spark, enumerate(expected_lengths), "number int, text string"
    )
    value_length = length(try_variant_get("x", "$.value", "string"))
    actual = rows_of(
        with_parsed_json(json_df, "text", "x").select("number", value_length)
    )
    assert actual == list(enumerate(expected_lengths.values()))


def test_cursors_are_url_safe_base64_without_line_breaks(spark):
    texts = ["a", "???>>>", "Café " * 40]
    cursors = evaluate_expression(spark, encode_cursor(col("x")), texts, "string")
    assert cursors == [
        base64.urlsafe_b64encode(text.encode()).decode() for text in texts
    ]
    assert list(map(decode_cursor, cursors)) == texts


def test_empty_cursor_decodes_to_none():
    assert decode_cursor("") is None
    assert decode_time_cursor(None) is None


@pytest.mark.parametrize("cursor", ["not base64!", "YQ", "_w==", "bm8gdGltZQ=="])
def test_malformed_cursors_are_rejected(cursor):
    with pytest.raises(InvalidCursor):
        decode_time_cursor(cursor)


def test_distance_handles_antimeridian_and_is_null_for_invalid_coordinates(spark):
    pairs = [
        (40.0, -74.0, 40.003, -74.004),
        (10.0, 179.999, 10.0, -179.999),
        (0.0, 0.0, 0.0, 180.0),
    ]
    df = create_literal_df(
        spark, [*pairs, (91.0, 0.0, 0.0, 0.0)], "a double, b double, c double, d double"
    )
    distances = dict(
        rows_of(df.select("a", distance_metres(place("a", "b"), place("c", "d"))))
    )
    assert distances == {
        91.0: None,
        **{pair[0]: metres(pair[:2], pair[2:]) for pair in pairs},
    }


def test_month_bounds_handle_leap_years():
    assert Month(2024, 2).bounds() == (date(2024, 2, 1), date(2024, 2, 29))


@pytest.mark.parametrize("month", [Month(2012, 12), Month(2025, 0), Month(2025, 13)])
def test_out_of_range_months_are_rejected(month):
    with pytest.raises(ValueError, match="no month"):
        month.check()
