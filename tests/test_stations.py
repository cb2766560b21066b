"""Tests for the station dimension, paginated lookups and snapshot retention."""

from datetime import timedelta

import pytest

from kickstand.functions.clock import datetime_to_micros
from kickstand.plans.stations import pages, queries
from kickstand.plans.status.retention import archive_old_days
from kickstand.sources.tables import Tables
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.warehouse import SNAPSHOT_ARCHIVE, SNAPSHOTS
from tests.builders import (
    at_minute,
    rows_of,
    make_snapshot,
    make_station,
    make_station_fetch,
    stopping_at_move,
    stopping_before,
    parse_utc,
    collect_values,
)


def fetch_all_pages(fetch_page, column: str) -> list[list]:
    all_pages, cursor = [], ""
    while cursor is not None:
        page = rows_of(fetch_page(cursor), "position", column, "next_cursor")
        all_pages.append([value for _, value, _ in page])
        (cursor,) = {next_cursor for *_, next_cursor in page}
    return all_pages


def test_station_pagination_follows_cursors_and_full_last_page_has_no_cursor(data):
    current_rows = [
        make_station(row_id, station_id) for row_id, station_id in enumerate("bÄaB")
    ]
    stations_df = data.add(
        stations=[*current_rows, make_station(9, "closed", valid_to=at_minute(0))]
    ).stations
    all_pages = fetch_all_pages(
        lambda cursor: pages.get_station_page(stations_df, cursor, 2), "station_id"
    )
    assert all_pages == [["B", "a"], ["b", "Ä"]]

    cursor = pages.get_station_page(stations_df, size=1).first().next_cursor
    remaining_df = pages.paginate_stations(stations_df, cursor, 2)
    assert rows_of(remaining_df, "page_no", "station_id") == [
        (1, "a"),
        (1, "b"),
        (2, "Ä"),
    ]


def test_history_pages_are_newest_first_with_microsecond_precision(data):
    timestamps = [at_minute(0) - timedelta(microseconds=offset) for offset in range(5)]
    data.add(
        stations=[make_station(1, "a")],
        station_status_snapshots=[
            make_snapshot("b"),
            *(make_snapshot("a", ts) for ts in timestamps),
        ],
    )

    def fetch_page(cursor: str):
        return pages.get_history_page(data.history, data.stations, "a", cursor, 2)

    assert fetch_all_pages(fetch_page, "observed_at") == [
        timestamps[:2],
        timestamps[2:4],
        timestamps[4:],
    ]


def test_station_without_current_version_raises_not_found_even_with_invalid_cursor(
    data,
):
    data.add(
        stations=[make_station(1, "a", valid_to=at_minute(0))],
        station_status_snapshots=[make_snapshot("a")],
    )
    with pytest.raises(pages.StationNotFound):
        pages.get_history_page(data.history, data.stations, "a", "unreadable!")


@pytest.mark.parametrize("size", [0, 201])
def test_rejects_out_of_range_page_size(data, size):
    with pytest.raises(ValueError, match="page size"):
        pages.get_station_page(data.stations, size=size)


OLD_TIMESTAMPS = [parse_utc("1970-01-01"), parse_utc("2025-01-29 23:59:59")]
RECENT_TIMESTAMPS = [parse_utc("2025-01-30"), parse_utc("2025-03-01")]


@pytest.fixture
def history(data, warehouse) -> StoredSnapshots:
    data.add(
        station_status_snapshots=[
            make_snapshot("a", ts) for ts in OLD_TIMESTAMPS + RECENT_TIMESTAMPS
        ]
    )
    data.add(stations=[make_station(1, "a")]).copy_into(warehouse, SNAPSHOTS)
    return StoredSnapshots(warehouse)


def test_interrupted_archive_run_does_not_lose_or_duplicate_rows(
    spark, warehouse, history
):
    with stopping_at_move(1):
        archive_old_days(warehouse)
    assert (
        collect_values(history.between(), "observed_at")
        == OLD_TIMESTAMPS + RECENT_TIMESTAMPS
    )

    assert archive_old_days(warehouse) == ["2025-01-29"]
    assert archive_old_days(warehouse) == []
    assert (
        collect_values(spark.read.parquet(history.archive.path), "observed_at")
        == OLD_TIMESTAMPS
    )
    assert (
        collect_values(spark.read.parquet(history.live.path), "observed_at")
        == RECENT_TIMESTAMPS
    )
    assert (
        collect_values(Tables(spark, warehouse.root).snapshots, "observed_at")
        == OLD_TIMESTAMPS + RECENT_TIMESTAMPS
    )


@pytest.mark.parametrize(
    "stop", [SNAPSHOT_ARCHIVE, SNAPSHOTS], ids=lambda spec: spec.name
)
def test_partition_left_in_both_tiers_by_interrupted_run_is_read_without_duplicates(
    data, warehouse, history, stop
):
    archive_old_days(warehouse)
    snapshots_df = data.add(
        station_status_snapshots=[make_snapshot("late", OLD_TIMESTAMPS[1])]
    ).snapshots
    history.live.write(snapshots_df.filter("station_id = 'late'"))
    with stopping_before(stop):
        archive_old_days(warehouse)
    assert rows_of(history.between()) == rows_of(data.snapshots)

    assert archive_old_days(warehouse) == ["2025-01-29"]
    assert archive_old_days(warehouse) == []
    assert collect_values(history.by_tier(), "tier") == ["archive"] * 3 + ["live"] * 2
    assert rows_of(history.archive.read().union(history.live.read())) == rows_of(
        data.snapshots
    )


def test_range_queries_and_pagination_include_archived_rows(data, warehouse, history):
    archive_old_days(warehouse)
    start = datetime_to_micros(OLD_TIMESTAMPS[1])
    end = datetime_to_micros(RECENT_TIMESTAMPS[1])
    assert collect_values(history.between(start, end), "observed_at") == [
        OLD_TIMESTAMPS[1],
        RECENT_TIMESTAMPS[0],
    ]
    assert (
        collect_values(history.between(start + 1), "observed_at") == RECENT_TIMESTAMPS
    )
    assert (
        collect_values(history.between(end=start), "observed_at") == OLD_TIMESTAMPS[:1]
    )

    cursor, timestamps = None, []
    while cursor or not timestamps:
        page_df = pages.get_history_page(history, data.stations, "a", cursor, 1)
        ((observed_at, cursor),) = rows_of(page_df, "observed_at", "next_cursor")
        timestamps.insert(0, observed_at)
    assert timestamps == OLD_TIMESTAMPS + RECENT_TIMESTAMPS
