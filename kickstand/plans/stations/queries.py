"""Station jobs, lookups and reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kickstand.operators.paging import DEFAULT_PAGE_SIZE
from kickstand.plans.stations import pages, reports
from kickstand.plans.stations.dimension import current_stations
from kickstand.sources.tables import Tables
from kickstand.storage.warehouse import STATIONS


def station_list_pages(
    spark: SparkSession,
    data_dir: str,
    cursor: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return all pages of current stations, as a client following each cursor would get them.

    Every row includes its `page_no` and the page's `next_cursor`, which is null on the last page.
    """
    return pages.paginate_stations(Tables(spark, data_dir).stations, cursor, size)


def station_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paginated status history of every current station, newest first."""
    tables = Tables(spark, data_dir)
    return pages.paginate_history(tables.snapshots, tables.stations)


def station_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the second history page, by cursor, of the station with the most snapshots."""
    tables = Tables(spark, data_dir)
    history = tables.history
    stations = tables.stations
    snapshots = history.between()
    busiest_station = (
        snapshots.groupBy("station_id")
        .count()
        .join(current_stations(stations), "station_id", "left_semi")
        .orderBy(desc("count"), "station_id")
        .first()
    )
    if busiest_station is None or busiest_station["count"] <= DEFAULT_PAGE_SIZE:
        return pages.get_first_history_page(snapshots.limit(0))
    cursor = (
        pages.get_history_page(history, stations, busiest_station.station_id)
        .first()
        .next_cursor
    )
    return pages.get_history_page(history, stations, busiest_station.station_id, cursor)


def station_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when stations were renamed, renumbered, moved, resized or reassigned.

    Returns one row per version that has a predecessor, listing the fields that changed.
    """
    return reports.build_change_log(Tables(spark, data_dir).stations)


def snapshot_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the station version that was valid when it was observed.

    Stations get resized and reassigned, so the current version would misstate past fill ratios.
    """
    tables = Tables(spark, data_dir)
    return reports.enrich_snapshots(tables.snapshots, tables.stations)


def capacity_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station versions whose reported bikes and docks do not sum to the listed capacity.

    A constant excess suggests an outdated station list; a varying one suggests a faulty counter.
    """
    tables = Tables(spark, data_dir)
    return reports.find_capacity_mismatches(tables.snapshots, tables.stations)


def station_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations linked by short walks into zones where they can substitute for each other.

    Returns one row per current station. The zone id is the zone's lowest station id, and a station
    without valid coordinates forms its own zone.
    """
    return reports.assign_service_zones(Tables(spark, data_dir).stations)
