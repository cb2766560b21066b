"""Row builders with sensible defaults, so tests specify only the fields they care about.

All stations, rides and messages are synthetic.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand import schemas
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import CSV_COLUMNS
from kickstand.storage.files import Folder
from kickstand.storage.table import TableSpec, Table

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
CSV_HEADER = ",".join(CSV_COLUMNS)


def at_minute(number: float) -> datetime:
    """Return the timestamp `number` minutes after `NOON`."""
    return NOON + timedelta(minutes=number)


def parse_naive(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    return parse_naive(text).replace(tzinfo=UTC)


def metres(here: Sequence[float], there: Sequence[float]) -> int:
    """Return the great-circle distance between two (lat, lon) points, using the chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(*here), to_unit_vector(*there))
    return round(2 * 6_371_000 * math.asin(min(chord / 2, 1)))


def make_trip(
    ride_id: str, start: str = "2025-01-10 08:00", minutes: float = 10, **overrides
) -> dict:
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": parse_naive(start),
        "ended_at": parse_naive(start) + timedelta(minutes=minutes),
        "start_station_id": "1",
        "end_station_id": "2",
        "member_casual": "member",
        "loaded_at": NOON,
        **overrides,
    }


def csv_line(ride: dict) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "milliseconds")
        return "" if value is None else str(value)

    return ",".join(format_field(ride.get(name)) for name in CSV_COLUMNS)


def make_csv_file(
    month: int, *lines: dict | str, name: str = "rides.csv", header: str = CSV_HEADER
) -> list[dict]:
    """Build the `trip_csv_lines` rows for one file in the given month of 2025."""
    raw_lines = [
        header,
        *(line if isinstance(line, str) else csv_line(line) for line in lines),
    ]
    file_metadata = {
        "file_name": f"2025{month:02d}-{name}",
        "file_year": 2025,
        "file_month": month,
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]


def make_station(version_id: int, station_id: str, **overrides) -> dict:
    return {
        "id": version_id,
        "station_id": station_id,
        "name": station_id,
        "valid_from": parse_utc("2024-01-01"),
        **overrides,
    }


def make_status_record(
    station_id: str,
    timestamp: datetime = NOON,
    bikes: int = 5,
    docks: int = 5,
    **overrides,
) -> dict:
    """Build a station status record in the feed's format."""
    return {
        "station_id": station_id,
        "last_reported": int(timestamp.timestamp()),
        **dict.fromkeys(schemas.COUNT_COLUMNS, 0),
        **dict.fromkeys(schemas.FLAG_COLUMNS, True),
        "num_bikes_available": bikes,
        "num_docks_available": docks,
        **overrides,
    }


def make_snapshot(
    station_id: str,
    timestamp: datetime = NOON,
    bikes: int = 5,
    docks: int = 5,
    **overrides,
) -> dict:
    return {
        **make_status_record(station_id, timestamp, bikes, docks),
        "observed_at": timestamp,
        "ingested_at": timestamp,
        **overrides,
    }


def make_feed_body(records: Sequence[dict] | str | None) -> str | None:
    """Serialize `records` as a feed response body; return strings and None unchanged."""
    if records is None or isinstance(records, str):
        return records
    return json.dumps({"data": {"stations": list(records)}})


def make_poll(poll_id: int, records: Sequence[dict] | str | None, **overrides) -> dict:
    return {
        "poll_id": poll_id,
        "feed_id": 1,
        "polled_at": at_minute(poll_id),
        "http_status": 200,
        "body": make_feed_body(records),
        **overrides,
    }


def make_station_fetch(
    fetch_id: int, records: Sequence[dict] | str | None, **overrides
) -> dict:
    return {
        "fetch_id": fetch_id,
        "feed_id": 1,
        "fetched_at": at_minute(fetch_id),
        "body": make_feed_body(records),
        **overrides,
    }


def make_weather_fetch(
    fetch_id: int, times: list, temperatures: list, precipitation: list, **overrides
) -> dict:
    body = json.dumps(
        {
            "hourly": {
                "time": times,
                "temperature_2m": temperatures,
                "precipitation": precipitation,
            }
        }
    )
    return {
        "fetch_id": fetch_id,
        "fetch_year": 2025,
        "fetch_month": 1,
        "fetched_at": at_minute(fetch_id),
        "body": body,
        **overrides,
    }


def weather(
    observed_at: datetime,
    temperature: float | None = 1.0,
    precipitation: float | None = 0.0,
) -> dict:
    return {
        "observed_at": observed_at,
        "temperature_c": temperature,
        "precipitation_mm": precipitation,
        "loaded_at": NOON,
    }


def make_message(offset: int, value: dict | str | None, **overrides) -> dict:
    return {
        "log_offset": offset,
        "topic": schemas.STATUS_TOPIC,
        "logged_at": NOON + timedelta(seconds=offset),
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        **overrides,
    }


def task(task_id: int, **overrides) -> dict:
    return {
        "id": task_id,
        "idempotency_key": f"task-{task_id}",
        "station_id": "a",
        "action": "dropoff",
        "bike_count": 3,
        "status": "pending",
        "created_at": NOON,
        **overrides,
    }


def make_task_request(request_id: int, key: str | None, **overrides) -> dict:
    return {
        "request_id": request_id,
        "received_at": at_minute(request_id),
        "idempotency_key": key,
        "station_id": "a",
        "action": "pickup",
        "bike_count": 2,
        **overrides,
    }


def make_outbox_event(outbox_id: int, **overrides) -> dict:
    return {
        "id": outbox_id,
        "aggregate_type": "rebalance_task",
        "aggregate_id": outbox_id,
        "event_type": schemas.TASK_CREATED,
        "payload": '{"station_id": "a"}',
        "created_at": at_minute(outbox_id),
        **overrides,
    }


def van(van_id: int, depot_id: int = 1, **overrides) -> dict:
    shift = {"shift_start": NOON, "shift_end": at_minute(240)}
    return {
        "van_id": van_id,
        "depot_id": depot_id,
        "capacity": 20,
        **shift,
        **overrides,
    }


def depot(depot_id: int, lat: float | None = 40.0, lon: float = -74.0) -> dict:
    return {"depot_id": depot_id, "name": f"Yard {depot_id}", "lat": lat, "lon": lon}


class DataFolder(Tables):
    """A test data directory. Each `add` call appends one Parquet file to each given table."""

    def __init__(self, spark: SparkSession, path: Path):
        super().__init__(spark, str(path))
        self.add(**dict.fromkeys(schemas.TABLE_SCHEMAS, ()))

    def add(self, **tables: Sequence[dict]) -> "DataFolder":
        for name, rows in tables.items():
            table_dir = Path(self.data_dir) / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema), table_dir / "_landing"
            )
            (table_dir / "_landing").rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
        return self


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, nulls first, preserving time zones."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(frame: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(frame, column)]


@contextmanager
def stopping_before(layout: TableSpec, after: int = 0) -> Iterator[None]:
    """Simulate a crash just before a commit to the table, allowing `after` commits first."""
    original_publish = Table.publish
    commit_counter = count()

    def publish_or_fail(table: Table, *args, **kwargs) -> None:
        if table.layout.name == layout.name and next(commit_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_publish(table, *args, **kwargs)

    with patch.object(Table, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopping_at_move(number: int) -> Iterator[None]:
    """Simulate a crash just before the file rename with zero-based index `number`."""
    original_move, move_counter = Folder.move, count()

    def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if next(move_counter) >= number:
            raise RuntimeError("stopped by the test")
        original_move(folder, name, new_name)

    with patch.object(Folder, "move", move_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
