"""Read tables by name from a data directory.

Each table is stored either as a `<name>.parquet` export (one file or many) or as a warehouse
table of the same name, so every report can run against both exports and a live warehouse.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kickstand import schemas
from kickstand.parallel import run_concurrently
from kickstand.scratch import new_scratch_path
from kickstand.storage.files import Folder
from kickstand.storage.snapshots import (
    ExportedSnapshots,
    SnapshotHistory,
    StoredSnapshots,
)
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import SNAPSHOTS, SOURCE_TABLE_SPECS, Warehouse

_LAYOUTS = {spec.name: spec for spec in SOURCE_TABLE_SPECS}


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name))


class Tables:
    """Reads the tables in a data directory with their declared schemas."""

    trips = _table_property("trips")
    stations = _table_property("stations")
    snapshots = _table_property("station_status_snapshots")
    weather = _table_property("weather_hourly")
    tasks = _table_property("rebalance_tasks")
    outbox = _table_property("outbox")
    trip_lines = _table_property("trip_csv_lines")
    station_fetches = _table_property("station_info_fetches")
    weather_fetches = _table_property("weather_fetches")
    polls = _table_property("status_polls")
    messages = _table_property("topic_messages")
    task_requests = _table_property("task_requests")
    depots = _table_property("van_depots")
    vans = _table_property("vans")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read the named warehouse table, including any archive, or fall back to the export."""
        if not self._stores(name):
            reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[name])
            return reader.parquet(f"{self.data_dir}/{name}.parquet")
        if name == SNAPSHOTS.name:
            return self.history.between()
        return Warehouse(self.spark, self.data_dir).read(_LAYOUTS[name])

    @property
    def history(self) -> SnapshotHistory:
        """The snapshot history, for time-based queries."""
        if self._stores(SNAPSHOTS.name):
            return StoredSnapshots(Warehouse(self.spark, self.data_dir))
        return ExportedSnapshots(self.snapshots)

    def stream(self, name: str, max_batch_files: int | None = None) -> DataFrame:
        """Read an export as a stream. Files must arrive in record order."""
        if not Folder(self.spark, self.data_dir).exists(f"{name}.parquet"):
            raise FileNotFoundError(f"{self.data_dir} holds no {name}.parquet")
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        if max_batch_files:
            reader = reader.option("maxFilesPerTrigger", max_batch_files)
        # File streams require a directory or a glob; a one-alternative glob also matches a file.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.data_dir)
        return reader.parquet(f"{escaped_dir}/{{{name}}}.parquet")

    def trial_warehouse(self, *specs: TableSpec) -> Warehouse:
        """Create a warehouse in scratch storage, seeded with copies of the given tables.

        Jobs run against it to preview their results without modifying the data directory.
        """
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        self.copy_into(warehouse, *specs)
        return warehouse

    def copy_into(self, warehouse: Warehouse, *specs: TableSpec) -> list[int]:
        """Seed warehouse tables from this directory and return the rows copied per table."""
        copy_tasks = [
            partial(warehouse.copy_rows, spec, self.read(spec.name)) for spec in specs
        ]
        return run_concurrently(self.spark, *copy_tasks)

    def _stores(self, name: str) -> bool:
        return name in _LAYOUTS and Folder(self.spark, self.data_dir).exists(name)
