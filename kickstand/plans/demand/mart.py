"""The demand mart: departures, arrivals and weather per station and wall-clock hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnotnull, row_number

from kickstand.functions.clock import from_local_time, truncate_to_hour
from kickstand.plans.demand.staging import stage_trips, stage_weather
from kickstand.plans.trips.movements import flow_aggregates, to_movements, net_flow
from kickstand.plans.weather.hours import (
    MEASURE_COLUMNS,
    get_weather_by_local_hour,
    get_weather_by_utc_hour,
)
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import TRIPS, WEATHER, Warehouse, partition_by_month

GRAIN = ["station_id", "hour"]
VALUES = ["departures", "arrivals", "net_flow", *MEASURE_COLUMNS]

DEMAND_LAYOUT = TableSpec(
    "station_hourly_demand",
    """station_id string, hour timestamp_ntz, departures bigint, arrivals bigint, net_flow bigint,
    temperature_c double, precipitation_mm double""",
    tuple(GRAIN),
    partition_by_month("hour"),
    clustered=True,
)


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow of every station and hour that has any, in one shuffle."""
    hours = to_movements(trips).groupBy(
        "station_id", truncate_to_hour("moved_at").alias("hour")
    )
    return hours.agg(*flow_aggregates()).select("*", net_flow())


def compute_hourly_departures(trips: DataFrame) -> DataFrame:
    """The departures side of `hourly_flow` alone, which reads half as many columns."""
    return (
        trips.filter(isnotnull("start_station_id"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            truncate_to_hour("started_at").alias("hour"),
        )
        .agg(count("*").alias("departures"))
    )


def build_demand_mart(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """The mart's rows. A trip hour meets the UTC hour with the same number, without conversion.

    Existing consumers rely on that match; `demand_in_local_time` aligns the true instants.
    """
    flow = hourly_flow(stage_trips(trips))
    hours = get_weather_by_utc_hour(stage_weather(weather))
    return flow.join(hours, "hour", "left").select(*GRAIN, *VALUES)


def build_local_time_demand_mart(
    trips: DataFrame, weather: DataFrame, zone: str
) -> DataFrame:
    """The mart's rows with the weather at the true instant of each hour, read in `zone`."""
    joined = hourly_flow(trips).join(
        get_weather_by_local_hour(weather, zone), "hour", "left"
    )
    return joined.select(
        *GRAIN, from_local_time("hour", zone).alias("hour_utc"), *VALUES
    )


def rebuild_mart(warehouse: Warehouse) -> int:
    """Replace the stored mart, noting the revisions from which later refreshes continue."""
    revisions = get_source_revisions(warehouse)
    rows = build_demand_mart(warehouse.read(TRIPS), warehouse.read(WEATHER))
    return warehouse.table(DEMAND_LAYOUT).overwrite(rows, revisions=revisions)


def get_source_revisions(warehouse: Warehouse) -> dict[str, dict[str, str]]:
    """For trips and weather, the mark that the latest load has left on each month."""
    sources = map(warehouse.table, (TRIPS, WEATHER))
    return {table.layout.name: table.notes().get("revisions", {}) for table in sources}


def get_demand_history(mart: DataFrame, station_id: str | None) -> DataFrame:
    """One station's rows, numbered by hour. The filter reaches the files' min/max statistics."""
    position = row_number().over(Window.partitionBy("station_id").orderBy("hour"))
    return mart.filter(col("station_id") == station_id).withColumn("position", position)
