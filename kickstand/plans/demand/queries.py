"""Queries that build demand models and reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.clock import CITY_ZONE
from kickstand.parallel import run_concurrently
from kickstand.plans.demand import mart, patterns, staging
from kickstand.plans.demand.stocking import compute_stock_targets
from kickstand.sources.tables import Tables


def staging_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three staging views and return the staged trips."""
    data = Tables(spark, data_dir)
    staging.register_views(
        staging.build_staging_models(data.trips, data.snapshots, data.weather)
    )
    return spark.table("stg_trips")


def hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate model of departures and arrivals per station and hour."""
    return mart.hourly_flow(staging.stage_trips(Tables(spark, data_dir).trips))


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mart of departures, arrivals and weather per station and hour.

    Only hours with a departure or an arrival have a row. The stored files are sorted by station
    and hour, so that one station's history is cheap to look up.
    """
    data = Tables(spark, data_dir)
    table = data.trial_warehouse().table(mart.DEMAND_LAYOUT)
    table.overwrite(mart.build_demand_mart(data.trips, data.weather))
    return table.read()


def station_demand_history(
    spark: SparkSession, data_dir: str, station_id: str | None = None
) -> DataFrame:
    """Return one station's hourly rows from the stored mart.

    Defaults to the station with the most departures.
    """
    trips = Tables(spark, data_dir).trips
    mart_df, selected_station_id = run_concurrently(
        spark,
        lambda: station_hourly_demand(spark, data_dir),
        lambda: (
            patterns.find_busiest_station(trips) if station_id is None else station_id
        ),
    )
    return mart.get_demand_history(mart_df, selected_station_id)


def station_demand_local_weather(
    spark: SparkSession, data_dir: str, zone: str = CITY_ZONE
) -> DataFrame:
    """Return the mart with weather joined on the UTC timestamp of each local hour."""
    data = Tables(spark, data_dir)
    return mart.build_local_time_demand_mart(data.trips, data.weather, zone)


def region_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures and arrivals per region and day, using point-in-time station versions.

    Movements at stations without a region are reported under '(none)', so the totals are complete.
    """
    data = Tables(spark, data_dir)
    return patterns.aggregate_demand_by_region(data.trips, data.stations)


def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's average departures and arrivals by weekday and hour.

    Means are taken over all service days of a weekday, so hours without rides count as zero.
    """
    return patterns.build_weekly_profile(Tables(spark, data_dir).trips)


def weather_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide demand by precipitation and temperature, relative to its baseline.

    A `demand_index` of 0.7 means 30% fewer rides than the average for those hours of the week.
    """
    data = Tables(spark, data_dir)
    return patterns.aggregate_demand_by_weather(data.trips, data.weather)


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and free docks each station needed at midnight to cover the day's demand.

    These come from the minimum and maximum of the day's running balance, which a daily net flow
    of zero can hide.
    """
    return patterns.compute_daily_imbalance(Tables(spark, data_dir).trips)


def station_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overnight bike stock targets, flagging stations where no stock level lasts the day."""
    data = Tables(spark, data_dir)
    return compute_stock_targets(
        patterns.compute_daily_imbalance(data.trips), data.stations
    )
