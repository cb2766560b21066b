"""Cursor-based pagination of the station list and each station's status history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, isnull, lit, unix_micros

from kickstand.functions.clock import (
    floor_div,
    format_iso_timestamp,
    datetime_to_micros,
)
from kickstand.functions.cursors import decode_cursor, decode_time_cursor
from kickstand.operators.paging import (
    DEFAULT_PAGE_SIZE,
    paginate,
    check_page_size,
    get_first_page,
)
from kickstand.operators.ranking import with_global_row_number
from kickstand.operators.sequences import with_running_total
from kickstand.operators.skew import lookup_join
from kickstand.operators.temporal import SLICE_MICROS
from kickstand.plans.stations.dimension import current_stations
from kickstand.schemas import COUNT_COLUMNS, FLAG_COLUMNS, STATION_ATTRIBUTES
from kickstand.storage.snapshots import SnapshotHistory

_STATUS_COLUMNS = ("observed_at", *COUNT_COLUMNS, *FLAG_COLUMNS)


class StationNotFound(LookupError):
    """Raised when a station has no current version, even if it has snapshots."""


def get_station_page(
    stations: DataFrame, cursor: str | None = None, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of current stations after `cursor`, ordered by `station_id`."""
    return get_first_page(
        _get_stations_after(stations, cursor),
        asc("station_id"),
        col("station_id"),
        size,
    )


def paginate_stations(
    stations: DataFrame, cursor: str | None = None, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return all pages of current stations after `cursor`, as a paging client would get them."""
    numbered = with_global_row_number(
        _get_stations_after(stations, cursor), ["station_id"]
    )
    return paginate(numbered, [], col("station_id"), size)


def get_history_page(
    history: SnapshotHistory,
    stations: DataFrame,
    station_id: str,
    cursor: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a current station's snapshots older than `cursor`, newest first."""
    station_filter = col("station_id") == station_id
    if stations.filter(station_filter & isnull("valid_to")).isEmpty():
        raise StationNotFound(f"station not found: {station_id}")
    check_page_size(size)
    cursor_time = decode_time_cursor(cursor)
    end_micros = None if cursor_time is None else datetime_to_micros(cursor_time)
    return get_first_history_page(
        history.newest(station_filter, size + 1, end_micros), size
    )


def get_first_history_page(
    snapshots: DataFrame, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of the given snapshots, newest first."""
    statuses = snapshots.select("station_id", *_STATUS_COLUMNS)
    page = get_first_page(
        statuses, desc("observed_at"), format_iso_timestamp("observed_at"), size
    )
    return page.select("station_id", "position", *_STATUS_COLUMNS, "next_cursor")


def paginate_history(
    snapshots: DataFrame, stations: DataFrame, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return all history pages for every current station."""
    current = current_stations(stations).select("station_id")
    statuses = lookup_join(
        snapshots.select("station_id", *_STATUS_COLUMNS),
        current,
        ["station_id"],
        "left_semi",
    )
    sort_key = -unix_micros("observed_at")
    numbered = with_running_total(
        statuses,
        ["station_id"],
        floor_div(sort_key, SLICE_MICROS),
        [sort_key],
        lit(1),
        "position",
    )
    return paginate(numbered, ["station_id"], format_iso_timestamp("observed_at"), size)


def _get_stations_after(stations: DataFrame, cursor: str | None) -> DataFrame:
    current = current_stations(stations).select("station_id", *STATION_ATTRIBUTES)
    last_station_id = decode_cursor(cursor)
    return (
        current
        if last_station_id is None
        else current.filter(col("station_id") > last_station_id)
    )
