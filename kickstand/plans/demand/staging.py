"""Staging models: the warehouse sources without load metadata columns. No rows are filtered out."""

from pyspark.sql import DataFrame

from kickstand.functions.clock import duration_seconds
from kickstand.schemas import TRIP_COLUMNS


def stage_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a wall-clock `duration_seconds`, which is null on 32-bit overflow."""
    duration = (
        duration_seconds("started_at", "ended_at")
        .try_cast("int")
        .alias("duration_seconds")
    )
    insert_index = TRIP_COLUMNS.index("ended_at") + 1
    return trips.select(
        *TRIP_COLUMNS[:insert_index], duration, *TRIP_COLUMNS[insert_index:]
    )


def stage_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.drop("last_reported", "ingested_at")


def stage_weather(weather: DataFrame) -> DataFrame:
    return weather.drop("loaded_at")


def build_staging_models(
    trips: DataFrame, snapshots: DataFrame, weather: DataFrame
) -> dict[str, DataFrame]:
    """Return the three staging models, keyed by the names used to register and test them."""
    return {
        "stg_trips": stage_trips(trips),
        "stg_station_status_snapshots": stage_snapshots(snapshots),
        "stg_weather_hourly": stage_weather(weather),
    }


def register_views(models: dict[str, DataFrame]) -> None:
    """Register each model under its name as a temporary view for `spark.sql`."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)
