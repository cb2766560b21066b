"""Weather jobs and reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.weather.backfill import backfill_weather
from kickstand.plans.weather.hours import find_coverage_gaps
from kickstand.sources.tables import Tables
from kickstand.storage.warehouse import WEATHER


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather table after upserting all fetched responses.

    The weather archive revises its values, so the latest response takes precedence. Invalid
    responses are quarantined.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse(WEATHER)
    backfill_weather(warehouse, tables.weather_fetches)
    return warehouse.read(WEATHER)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges within loaded trip months that still need a weather backfill.

    `trips_affected` counts the trips whose mart rows lack weather because of a gap.
    """
    tables = Tables(spark, data_dir)
    return find_coverage_gaps(tables.trips, tables.weather)
