"""Secondary index from ride id to week partition, stored as a narrow table bucketed by ride id."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kickstand.storage.files import PARQUET_CODEC
from kickstand.storage.table import Table

# Every load sorts each bucket in a single task, so a bucket should fit in task memory.
_RIDES_PER_BUCKET = 2_000_000


class RideIndex:
    """Index that lets a load locate the rides it replaces while shuffling only the incoming ids.

    The index is append-only, and entries are written before their rides. A stale entry, left when a
    ride changes partition or a load fails, only makes a later load scan one extra week.
    """

    def __init__(self, trips: Table, name: str, place: dict):
        self.trips = trips
        self.name = name
        self.place = place

    def weeks_of(self, rides: DataFrame) -> DataFrame:
        """Return the `week` of every index entry that matches one of the given rides."""
        index_df = self.trips.spark.table(self.name)
        return index_df.join(rides.select("ride_id"), "ride_id", "left_semi").select(
            "week"
        )

    def add(self, rides: DataFrame) -> None:
        entries_df = rides.select("ride_id", self.trips.layout.partition_value())
        entries_df.repartition(self.place["buckets"], "ride_id").write.insertInto(
            self.name
        )


@contextmanager
def ride_index(trips: Table) -> Iterator[RideIndex]:
    """Open the index recorded in the `ride_index` table property, or build a new one."""
    spark = trips.spark
    name = f"ride_index_{uuid.uuid4().hex}"
    stored_config = trips.notes().get("ride_index")
    config = stored_config or {
        "folder": f"_index/{name}",
        "buckets": _get_bucket_count(trips),
    }
    location = f"{trips.root}/{config['folder']}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    # Spark only supports bucketing through the catalog. Dropping an external table keeps its files.
    spark.sql(
        f"""CREATE TABLE {name} (ride_id string, week string) USING parquet
        OPTIONS (compression '{PARQUET_CODEC}')
        CLUSTERED BY (ride_id) INTO {config["buckets"]} BUCKETS LOCATION '{location}'"""
    )
    try:
        index = RideIndex(trips, name, config)
        if not stored_config:
            index.add(trips.read())
        yield index
    finally:
        spark.sql(f"DROP TABLE {name}")


def _get_bucket_count(trips: Table) -> int:
    min_buckets = math.ceil(trips.read().count() / _RIDES_PER_BUCKET)
    return max(min_buckets, trips.spark.sparkContext.defaultParallelism)
