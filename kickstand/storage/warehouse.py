"""The warehouse directory and the specs of the six source tables that all others derive from."""

import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, trunc, unix_micros, when

from kickstand import schemas
from kickstand.functions.clock import HOUR, floor_div, month_start, utc_date
from kickstand.storage.table import TableSpec, PartitionSpec, Table


def partition_by_hour(time_col: str) -> PartitionSpec:
    """Partition by a timestamp column's hour since the Unix epoch."""
    return PartitionSpec("epoch_hour", lambda: floor_div(unix_micros(time_col), HOUR))


def partition_by_day(time_col: str, name: str = "day") -> PartitionSpec:
    """Partition by the UTC date of a timestamp column."""
    return PartitionSpec(name, lambda: utc_date(time_col), type="date")


def partition_by_week(local_time_col: str) -> PartitionSpec:
    """Partition by the calendar week of a local (wall-clock) time column."""
    return PartitionSpec(
        "week", lambda: trunc(col(local_time_col).cast("date"), "week"), lanes=2
    )


def partition_by_month(local_time_col: str) -> PartitionSpec:
    """Partition by the calendar month of a local (wall-clock) time column."""
    return PartitionSpec("month", lambda: month_start(local_time_col))


def partition_by_state(
    end_col: str, open_value: str, closed_value: str
) -> PartitionSpec:
    """Partition open rows, whose `end_col` is null, separately from the immutable history."""
    return PartitionSpec(
        "state", lambda: when(isnull(end_col), open_value).otherwise(closed_value)
    )


OPEN = "open"
PENDING = "pending"
ALL_MONTHS = "all"

# `loaded_month` identifies the archive (yyyymm) that last wrote a ride; it is null for imported
# rides. An archive overlaps both adjacent months, so with monthly partitioning each load would
# rewrite three partitions.
TRIPS = TableSpec(
    "trips",
    f"{schemas.TABLE_SCHEMAS['trips']}, loaded_month int",
    ("ride_id",),
    partition_by_week("started_at"),
)
SNAPSHOTS = TableSpec(
    "station_status_snapshots",
    schemas.TABLE_SCHEMAS["station_status_snapshots"],
    ("station_id", "observed_at"),
    partition_by_day("observed_at", "obs_date"),
    tracked=("ingested_at",),
)
SNAPSHOT_ARCHIVE = replace(SNAPSHOTS, name="station_status_archive", tracked=())
STATIONS = TableSpec(
    "stations",
    schemas.TABLE_SCHEMAS["stations"],
    ("station_id", "id"),
    partition_by_state("valid_to", OPEN, "closed"),
    tracked=("id",),
)
WEATHER = TableSpec(
    "weather_hourly", schemas.TABLE_SCHEMAS["weather_hourly"], ("observed_at",)
)
# `created_here` flags tasks that require an outbox event; it is null for imported tasks.
# `completed_at` is the timestamp of the report that confirmed a task.
TASKS = TableSpec(
    "rebalance_tasks",
    f"{schemas.TABLE_SCHEMAS['rebalance_tasks']}, created_here boolean, completed_at timestamp",
    ("idempotency_key",),
    tracked=("id",),
)
OUTBOX = TableSpec(
    "outbox",
    schemas.TABLE_SCHEMAS["outbox"],
    ("id",),
    partition_by_state("published_at", PENDING, "published"),
    tracked=("id", "aggregate_id"),
)

SOURCE_TABLE_SPECS = (TRIPS, SNAPSHOTS, STATIONS, WEATHER, TASKS, OUTBOX)


def bump_revisions(table: Table, months: Iterable[str]) -> dict[str, str]:
    """Return the `revisions` property with a new id for `months`, so the mart detects changes."""
    return table.notes().get("revisions", {}) | dict.fromkeys(months, uuid.uuid4().hex)


def build_import_properties(table: Table) -> dict:
    """Return the table properties an import must set to invalidate data derived from the table."""
    if table.layout not in (TRIPS, WEATHER):
        return {}
    return {"revisions": bump_revisions(table, [ALL_MONTHS]), "ride_index": None}


class Warehouse:
    """The tables under one root directory. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def copy_rows(self, spec: TableSpec, source_df: DataFrame) -> int:
        """Bootstrap a table as an exact, uncleaned copy of `source_df`. No-op if it exists."""
        table = self.table(spec)
        if table.exists():
            return 0
        aligned_df = table.read().unionByName(source_df, allowMissingColumns=True)
        staged = table.stage_scanned(aligned_df)
        table.publish(staged, **build_import_properties(table))
        return staged.row_count
