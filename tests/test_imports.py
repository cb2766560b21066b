"""Tests for write-time constraint enforcement."""

import pytest

from kickstand.plans.quality.imports import (
    ImportReport,
    import_checked,
    get_quarantine_layout,
)
from kickstand.plans.quality.queries import warehouse_checked_import
from kickstand.storage.warehouse import SOURCE_TABLE_SPECS, STATIONS
from tests.builders import (
    rows_of,
    make_snapshot,
    make_station,
    stopping_before,
    parse_utc,
    collect_values,
)

QUARANTINE = get_quarantine_layout(STATIONS)


@pytest.mark.parametrize("stop", [QUARANTINE, STATIONS], ids=lambda layout: layout.name)
def test_rows_are_stored_or_quarantined_exactly_once_after_crash(data, warehouse, stop):
    closed_version = make_station(4, "a", valid_to=parse_utc("2024-02-01"))
    inverted_range_version = make_station(5, "b", valid_to=parse_utc("2023-01-01"))
    data.add(
        stations=[
            make_station(1, "a"),
            make_station(2, "a"),
            make_station(3, "a", name=None),
            inverted_range_version,
        ]
    )
    stations_df = data.add(stations=[closed_version, closed_version]).stations
    with stopping_before(stop):
        import_checked(warehouse, STATIONS, stations_df, "first")
    assert import_checked(warehouse, STATIONS, stations_df, "first") == ImportReport(
        stored=2, refused=4
    )
    assert import_checked(warehouse, STATIONS, stations_df, "first") == ImportReport()

    assert collect_values(warehouse.read(STATIONS), "id") == [2, 4]
    assert rows_of(warehouse.read(QUARANTINE), "id", "outcome", "broken") == [
        (1, "unique", "one_open_row"),
        (3, "not_null", "name"),
        (4, "unique", "id"),
        (5, "check", "version_range"),
    ]


def test_existing_row_takes_precedence_over_conflicting_imports(data, warehouse):
    stations_df = data.add(
        stations=[make_station(1, "a"), make_station(9, "a"), make_station(8, "b")]
    ).stations
    import_checked(warehouse, STATIONS, stations_df.filter("id = 1"), "first")
    assert import_checked(warehouse, STATIONS, stations_df, "second") == ImportReport(
        stored=1, refused=2
    )
    assert collect_values(warehouse.read(STATIONS), "id") == [1, 8]


def test_imported_tables_are_queryable_by_name(spark, data):
    warehouse_checked_import(
        spark, data.add(station_status_snapshots=[make_snapshot("a")]).data_dir
    )
    assert [spark.table(layout.name).count() for layout in SOURCE_TABLE_SPECS] == [
        0,
        1,
        0,
        0,
        0,
        0,
    ]
    history_sql = "SELECT string(obs_date), tier FROM station_status_history"
    assert rows_of(spark.sql(history_sql)) == [("2025-03-01", "live")]
