"""Load trips from the archives into the lake, and from the lake into the warehouse."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp, desc, isnull

from kickstand.functions.clock import month_start
from kickstand.months import Month
from kickstand.operators.merge import replace_by_key
from kickstand.operators.ranking import first_per_key
from kickstand.operators.sieve import split_by_bloom_filter
from kickstand.parallel import run_concurrently
from kickstand.plans.trips.cleaning import clean_rides
from kickstand.scratch import materialize_as_parquet
from kickstand.sources.trip_files import CSV_COLUMNS, TripArchives
from kickstand.storage.lake import TripLake
from kickstand.storage.ride_index import ride_index
from kickstand.storage.table import TableSpec, PartitionSpec, Table
from kickstand.storage.warehouse import TRIPS, Warehouse, bump_revisions

log = logging.getLogger(__name__)

QUARANTINED_RIDES_LAYOUT = TableSpec(
    "quarantined_rides",
    TRIPS.schema,
    ("loaded_month", "ride_id"),
    PartitionSpec("archive", lambda: col("loaded_month")),
)


class LoadReport(NamedTuple):
    """Counts of rides quarantined, rides written and existing rides replaced in a load."""

    set_aside: int = 0
    loaded: int = 0
    deleted: int = 0


def warn_on_header_mismatch(
    archives: TripArchives, months: Sequence[Month] | None = None
) -> None:
    """Warn about each file whose header differs from the schema, as its columns may be misread."""
    for file in archives.headers(months).filter(~col("header_ok")).toLocalIterator():
        log.warning(
            "%s has an unexpected header; its cells are read by position",
            file.file_name,
        )


def publish_months(
    archives: TripArchives, lake: TripLake, months: Sequence[Month]
) -> dict[Month, int]:
    """Clean the archives for `months`, write them to the lake and return ride counts per month."""
    ride_counts, _ = run_concurrently(
        lake.spark,
        lambda: lake.publish(clean_rides(archives.rides(months)), months),
        lambda: warn_on_header_mismatch(archives, months),
    )
    for month, ride_count in ride_counts.items():
        log.info("published %d rides of %s to the lake", ride_count, month)
    return ride_counts


def build_lake(archives: TripArchives, lake: TripLake) -> DataFrame:
    """Publish every month that has an archive and return those months' rides from the lake."""
    months = archives.months()
    publish_months(archives, lake, months)
    return lake.read(months).select("file_year", "file_month", *CSV_COLUMNS)


def load_months(
    lake: TripLake, warehouse: Warehouse, months: Sequence[Month]
) -> LoadReport:
    """Upsert rides from published months into the warehouse, keeping the latest month's version.

    Rides are matched by id, never by date, because an archive also contains rides from adjacent
    months. Rides without a bike type cannot be stored, so they are quarantined and replace nothing.
    """
    trips = warehouse.table(TRIPS)
    quarantine = warehouse.table(QUARANTINED_RIDES_LAYOUT)
    loaded_month = col("file_year") * 100 + col("file_month")
    now = current_timestamp()
    rides = lake.read(months).withColumn("loaded_month", loaded_month)
    invalid, valid = rides.filter(isnull("rideable_type")), rides.dropna(
        subset="rideable_type"
    )
    if len(months) > 1:
        valid = _get_latest_versions(valid)
    invalid, valid = invalid.withColumn("loaded_at", now), valid.withColumn(
        "loaded_at", now
    )
    archive_partitions = [str(month.year * 100 + month.month) for month in months]

    quarantined_count, upsert_counts = run_concurrently(
        warehouse.spark,
        lambda: quarantine.write(invalid, quarantine.read(archive_partitions)),
        lambda: _upsert_rides(trips, valid.select(*trips.schema.names)),
    )
    report = LoadReport(quarantined_count, *upsert_counts)
    log.info("loaded %s: %s", ", ".join(map(str, months)), report)
    return report


def _get_latest_versions(rides: DataFrame) -> DataFrame:
    """Keep each ride's row from its latest archive, shuffling full rows only for likely duplicates."""
    duplicate_ids = materialize_as_parquet(
        rides.groupBy("ride_id").count().filter("count > 1").select("ride_id")
    )
    unique_rides, candidates = split_by_bloom_filter(rides, duplicate_ids, TRIPS.key)
    # Materialize so that each step of the load does not recompute the ranking.
    latest = materialize_as_parquet(
        first_per_key(candidates, TRIPS.key, [desc("loaded_month")])
    )
    return unique_rides.unionByName(latest)


def _upsert_rides(trips: Table, rides: DataFrame) -> tuple[int, int]:
    """Upsert `rides` and return the loaded and replaced counts.

    Week partitions that contain a replaced ride are rewritten. A Bloom filter limits the shuffle
    of existing rides to possible matches, which are materialized once for the count and the merge.
    """
    loaded_count, loaded_months = _get_count_and_months(rides)
    with ride_index(trips) as index:
        weeks = [week for (week,) in index.weeks_of(rides).distinct().collect()]
        if None in weeks:
            raise ValueError("a stored ride without a start time cannot be replaced")
        existing = unchanged = candidates = trips.read(weeks)
        if weeks:
            unchanged, candidates = split_by_bloom_filter(
                existing, rides, TRIPS.key, wanted_count=loaded_count
            )
            candidates = materialize_as_parquet(candidates)
        merged = replace_by_key(candidates, rides, TRIPS.key)
        (deleted_count, deleted_months), staged, _ = run_concurrently(
            trips.spark,
            lambda: _get_count_and_months(
                candidates.join(rides, "ride_id", "left_semi")
            ),
            lambda: trips.stage_scanned(unchanged, merged, own_partitions=weeks),
            lambda: index.add(rides),
        )
    revisions = bump_revisions(trips, loaded_months + deleted_months)
    trips.publish(staged, existing, ride_index=index.place, revisions=revisions)
    return loaded_count, deleted_count


def _get_count_and_months(rides: DataFrame) -> tuple[int, list[str]]:
    """Return the ride count and the months in which the rides start or end."""
    month_columns = [
        month_start(name).cast("string") for name in ("started_at", "ended_at")
    ]
    count, start_months, end_months = rides.agg(
        F.count("*"), *map(collect_set, month_columns)
    ).first()
    return count, start_months + end_months
