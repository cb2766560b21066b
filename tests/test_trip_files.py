"""Tests for reading and cleaning the trip archives. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from kickstand.months import Month
from kickstand.plans.trips.cleaning import clean_rides
from kickstand.plans.trips.loading import publish_months
from kickstand.sources.trip_files import CSV_COLUMNS, ArchiveLines, LandedFiles
from kickstand.storage.lake import TripLake
from tests.builders import (
    CSV_HEADER,
    make_csv_file,
    csv_line,
    rows_of,
    make_trip,
    collect_values,
    parse_naive,
)

JANUARY, FEBRUARY = Month(2025, 1), Month(2025, 2)

EDGE_CASE_LINES = [
    make_trip("quoted", start_station_name='"Pier 4, ""East"""', start_lat="4e1"),
    make_trip("spaced", start_station_name=" Pier ", start_lat="north"),
    make_trip("emptied", start_station_name='""', start_lat="NaN"),
    csv_line(make_trip("long", start_lat=-0.5)) + ",extra,cells",
    "short,classic_bike",
    "",
    CSV_HEADER,
]


def test_malformed_field_does_not_affect_other_fields(data):
    rides_df = ArchiveLines(
        data.add(trip_csv_lines=make_csv_file(1, *EDGE_CASE_LINES)).trip_lines
    ).rides()
    assert rows_of(
        rides_df, "ride_id", "start_station_name", "start_lat", "member_casual"
    ) == [
        ("emptied", None, None, "member"),
        ("long", None, -0.5, "member"),
        ("quoted", 'Pier 4, "East"', 40.0, "member"),
        ("ride_id", "start_station_name", None, "member_casual"),
        ("short", None, None, None),
        ("spaced", " Pier ", None, "member"),
    ]


def test_timestamps_require_one_to_three_fractional_digits_and_valid_date(data):
    valid = [
        "2025-01-10 08:00:00.5",
        "2025-01-10 08:00:00.123",
        "2025-03-09 02:30:00.000",
    ]
    invalid = [
        "2025-01-10 08:00:00",
        "2025-01-10 08:00:00.123456",
        "2025-02-30 08:00:00.000",
        "2025-01-10 24:00:00.000",
        "2025-01-10T08:00:00.000",
    ]
    lines = make_csv_file(
        1, *(make_trip(text, started_at=text) for text in valid + invalid)
    )
    rides_df = ArchiveLines(data.add(trip_csv_lines=lines).trip_lines).rides()
    expected = {text: parse_naive(text) for text in valid} | dict.fromkeys(invalid)
    assert dict(rows_of(rides_df, "ride_id", "started_at")) == expected


@pytest.fixture
def both_forms(spark, data, tmp_path):
    """Return a factory that builds file-backed and table-backed sources from the same CSV lines."""

    def make_sources(lines: list[dict]) -> tuple[LandedFiles, ArchiveLines]:
        for line in lines:
            path = tmp_path / "landed here" / line["file_name"]
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("a") as file:
                print(line["line_text"], file=file)
        file_source = LandedFiles(spark, str(tmp_path / "landed here"))
        return file_source, ArchiveLines(data.add(trip_csv_lines=lines).trip_lines)

    return make_sources


def test_header_must_match_expected_columns_exactly(both_forms):
    quoted_header = ",".join(f'"{name}"' for name in CSV_COLUMNS)
    headers = [
        quoted_header,
        f"{CSV_HEADER},bike_id",
        f"{CSV_HEADER},",
        CSV_HEADER + "," * 21_000,
        f" {CSV_HEADER}",
    ]
    lines = [
        row
        for n, text in enumerate(headers)
        for row in make_csv_file(1, name=f"{n}.csv", header=text)
    ]
    for source in both_forms(lines):
        assert [header_ok for _, header_ok in rows_of(source.headers())] == [True] + [
            False
        ] * 4


def test_very_wide_line_keeps_first_thirteen_fields(both_forms):
    commas = "," * 21_000
    wide_line = (
        csv_line(make_trip("wide", start_station_name='"Pier ""4"", East"')) + commas
    )
    lines = make_csv_file(
        1, wide_line, make_trip("long", start_station_name=f'"{commas}"'), commas
    )
    for source in both_forms(lines):
        assert rows_of(
            source.rides(), "ride_id", "start_station_name", "member_casual"
        ) == [
            (None, None, None),
            ("long", commas, "member"),
            ("wide", 'Pier "4", East', "member"),
        ]


def test_file_and_table_sources_return_same_results(both_forms):
    lines = [
        *make_csv_file(1, *EDGE_CASE_LINES),
        *make_csv_file(1, name="header-only.csv"),
        *make_csv_file(1, make_trip("ignored"), name="notes.txt"),
        *make_csv_file(
            2,
            make_trip("nested"),
            name="unpacked/rides.csv",
            header=",".join(CSV_COLUMNS[::-1]),
        ),
    ]
    file_source, table_source = both_forms(lines)
    assert file_source.months() == table_source.months() == [JANUARY, FEBRUARY]
    assert rows_of(file_source.rides().drop("file_name")) == rows_of(
        table_source.rides().drop("file_name")
    )
    assert collect_values(file_source.rides([FEBRUARY]), "ride_id") == ["nested"]
    for source in (file_source, table_source):
        assert [header_ok for _, header_ok in rows_of(source.headers())] == [
            True,
            True,
            False,
        ]


def test_validation_runs_before_deduplication(data):
    lines = make_csv_file(
        1,
        make_trip("twice", end_station_id=None),
        make_trip("twice", end_station_id="9"),
        make_trip("twice", end_station_id="10"),
        make_trip("mended", minutes=-1, end_station_id="0"),
        make_trip("mended"),
        make_trip("instant", minutes=0, rideable_type=None, end_station_id=None),
        make_trip("no rider", member_casual=None),
        make_trip(None),
    )
    cleaned_df = clean_rides(
        ArchiveLines(data.add(trip_csv_lines=lines).trip_lines).rides()
    )
    assert rows_of(cleaned_df, "ride_id", "end_station_id") == [
        ("instant", None),
        ("mended", "2"),
        ("twice", "10"),
    ]


def test_republishing_month_overwrites_only_its_partition(
    spark, data, tmp_path, caplog
):
    lake = TripLake(spark, str(tmp_path / "lake"))
    data.add(
        trip_csv_lines=make_csv_file(1, make_trip("a"), make_trip("b"))
        + make_csv_file(2, make_trip("a"), header="id")
    )
    months = [JANUARY, FEBRUARY]
    assert publish_months(ArchiveLines(data.trip_lines), lake, months) == {
        JANUARY: 2,
        FEBRUARY: 1,
    }
    assert "202502-rides.csv has an unexpected header" in caplog.text
    february_dir = Path(tmp_path, "lake/trips/year=2025/month=02")
    files_before = sorted(february_dir.iterdir())

    for last_line, expected_ids in [(2, ["a"]), (1, [])]:
        updated_source = ArchiveLines(data.trip_lines.filter(f"line_no <= {last_line}"))
        assert publish_months(updated_source, lake, [JANUARY]) == {
            JANUARY: len(expected_ids)
        }
        assert collect_values(lake.read([JANUARY]), "ride_id") == expected_ids
    assert sorted(february_dir.iterdir()) == files_before
