"""Trip jobs and reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.parallel import run_concurrently
from kickstand.plans.trips import audits, loading, rides, routes
from kickstand.schemas import TRIP_COLUMNS
from kickstand.scratch import new_scratch_path
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import ArchiveLines
from kickstand.storage.lake import TripLake
from kickstand.storage.warehouse import TRIPS


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the trip files into a typed row, with null for unparseable fields.

    Nothing is filtered or deduplicated, which helps when debugging rides missing from a load. Files
    whose header differs from the schema are logged.
    """
    archives = ArchiveLines(Tables(spark, data_dir).trip_lines)
    loading.warn_on_header_mismatch(archives)
    return archives.rides().drop("file_name")


def trip_lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all archives, write them to a new lake and return its contents.

    The lake has one valid row per archive month and ride. It is partitioned by archive month rather
    than start month, so the same ride can appear in two partitions.
    """
    archives = ArchiveLines(Tables(spark, data_dir).trip_lines)
    return loading.build_lake(
        archives, TripLake(spark, new_scratch_path(spark, "lake"))
    )


def trip_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every cleaned month, oldest first, and return the resulting trips table.

    Rides are upserted by id, so reruns are idempotent and reissued archives add no duplicates.
    `loaded_month` identifies the archive that last wrote a ride, or is null if no load wrote it.
    """
    tables = Tables(spark, data_dir)
    archives = ArchiveLines(tables.trip_lines)
    warehouse = tables.trial_warehouse()
    lake = TripLake(spark, warehouse.path("lake"))
    months = archives.months()
    run_concurrently(
        spark,
        lambda: tables.copy_into(warehouse, TRIPS),
        lambda: loading.publish_months(archives, lake, months),
    )
    for month in months:
        loading.load_months(lake, warehouse, [month])
    return warehouse.read(TRIPS).select(*TRIP_COLUMNS, "loaded_month")


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and rejected row counts for each trip file, and whether its header matches.

    Returns one row per file, in which the four rejection counts and `valid_rows` sum to
    `data_rows`.
    """
    return audits.audit_files(ArchiveLines(Tables(spark, data_dir).trip_lines))


def duplicate_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ride ids duplicated in the files or already in the warehouse, flagging conflicts.

    Run this before a load to see which rides it would silently deduplicate or overwrite.
    """
    tables = Tables(spark, data_dir)
    return audits.find_duplicate_rides(
        ArchiveLines(tables.trip_lines).rides(), tables.trips
    )


def unmatched_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip station numbers that match no current station, or more than one.

    Their rides are dropped by every join between trips and live status. The `reason` is 'unknown',
    'former' or 'ambiguous'.
    """
    tables = Tables(spark, data_dir)
    return audits.find_unmatched_stations(tables.trips, tables.stations)


def trip_station_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trip station numbers that lost their trailing zeros to the matching stations."""
    tables = Tables(spark, data_dir)
    return audits.suggest_station_number_repairs(tables.trips, tables.stations)


def monthly_ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rides, ride time and never-docked bikes per month, bike type and rider type."""
    return rides.summarize_months(Tables(spark, data_dir).trips)


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ride durations per bike type, rider type and start hour."""
    return rides.estimate_duration_quantiles(Tables(spark, data_dir).trips)


def bikes_in_use_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides in each hour across the whole network.

    This is the minimum fleet size that could have served the rides. A ride that ends exactly when
    another starts does not overlap it.
    """
    return rides.count_bikes_in_use(Tables(spark, data_dir).trips)


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top three destinations with ride counts in the reverse direction.

    A large `net_outflow` indicates a route that needs rebalancing by van.
    """
    return routes.find_top_destinations(Tables(spark, data_dir).trips)


def rolling_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and routes per day, and distinct routes over the trailing week."""
    return routes.estimate_distinct_routes(Tables(spark, data_dir).trips)


def bike_drift_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's steady-state bike share without rebalancing to its departure share.

    A station whose `steady_share` exceeds its `departure_share` accumulates bikes over time.
    """
    return routes.compute_steady_state_shares(Tables(spark, data_dir).trips)
