"""Jobs and reports that run against the snapshots stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.clock import DAY
from kickstand.plans.demand.patterns import build_weekly_profile
from kickstand.plans.demand.sql_views import HISTORY_VIEW
from kickstand.plans.status import availability, freshness, retention, ridership, rollup
from kickstand.sources.tables import Tables
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.warehouse import SNAPSHOTS


def snapshot_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the hourly aggregate of bikes and docks per station.

    Dashboards read this small table instead of the snapshots.
    """
    tables = Tables(spark, data_dir)
    rollup_table = tables.trial_warehouse().table(rollup.HOURLY_ROLLUP_LAYOUT)
    rollup_table.overwrite(rollup.aggregate_hourly(tables.snapshots))
    return rollup.with_means(rollup_table.read())


def snapshot_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions older than 30 days and return a daily summary of each storage tier.

    This keeps the live table small. Partitions move whole, and each snapshot ends up in one tier.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse(SNAPSHOTS)
    retention.archive_old_days(warehouse)
    return retention.summarize_days_by_tier(warehouse)


def snapshot_range_read(
    spark: SparkSession,
    data_dir: str,
    days_ago: tuple[int | None, int | None] = (35, 21),
) -> DataFrame:
    """Archive old partitions, then read a time range of snapshots across both tiers.

    `days_ago` gives the start (inclusive) and end (exclusive) in days before the latest ingest; None
    leaves that side unbounded. Only partitions that overlap the range are read. Both tiers are also
    registered as a single SQL view.
    """
    warehouse = Tables(spark, data_dir).trial_warehouse(SNAPSHOTS)
    retention.archive_old_days(warehouse)
    history = StoredSnapshots(warehouse)
    history.by_tier().createOrReplaceTempView(HISTORY_VIEW)
    now = history.latest_ingest()
    return history.by_tier(
        *(None if days is None else now - days * DAY for days in days_ago)
    )


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current stations that have not reported for over 20 minutes and may be offline.

    Stations that have never reported are included, with nulls for their last report.
    """
    tables = Tables(spark, data_dir)
    return freshness.find_stale_stations(
        tables.snapshots, tables.stations, tables.history.latest_ingest()
    )


def recent_snapshots_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's 50 latest snapshots, with the change in bikes between them."""
    return freshness.get_latest_snapshots(Tables(spark, data_dir).snapshots)


def ingest_lag_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of ingest lag, the time from observation to ingestion.

    `late_rows` counts lags over five minutes. `early_rows` come from clocks that run ahead.
    """
    return freshness.compute_daily_lag(Tables(spark, data_dir).snapshots)


def station_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingest lag per station."""
    return freshness.estimate_lag_per_station(Tables(spark, data_dir).snapshots)


def dockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which an operating station had no bikes or no free docks.

    A snapshot is valid for at most 20 minutes, so a longer reporting gap ends an episode.
    """
    return availability.find_dockout_episodes(Tables(spark, data_dir).snapshots)


def station_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily time empty, full or closed, and its time-weighted stock.

    Stations report more often when they are busy, so counting snapshots would bias the result.
    `known_seconds` is the part of the day for which the state is known.
    """
    return availability.compute_daily_availability(Tables(spark, data_dir).snapshots)


def network_availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's bikes, docks and dock-outs at 15-minute intervals.

    Stations report only changes, so each one's latest snapshot is forward-filled until it is stale.
    """
    tables = Tables(spark, data_dir)
    return availability.build_regional_timeline(tables.snapshots, tables.stations)


def lost_departures_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the departures each station lost while empty, based on its average demand.

    Trips show only the demand that was met. Estimating unmet demand helps rank stations by how much
    they would benefit from rebalancing.
    """
    tables = Tables(spark, data_dir)
    dockouts = availability.find_dockout_episodes(tables.snapshots)
    return availability.estimate_lost_departures(
        dockouts, build_weekly_profile(tables.trips), tables.stations
    )


def trip_start_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its start station's stock at the time of departure.

    Trips whose station had not reported in the preceding 20 minutes are excluded.
    """
    tables = Tables(spark, data_dir)
    return ridership.get_stock_at_trip_start(
        tables.trips, tables.stations, tables.snapshots
    )


def unexplained_bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes that trips do not explain, such as van visits and counting errors."""
    tables = Tables(spark, data_dir)
    return ridership.find_unexplained_moves(
        tables.snapshots, tables.stations, tables.trips
    )
