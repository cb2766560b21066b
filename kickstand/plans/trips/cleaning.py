"""Validation and deduplication of rides from the trip archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnull, when

from kickstand.operators.ranking import first_per_key
from kickstand.sources.trip_files import CSV_COLUMNS

REJECTION_REASONS = ("missing_id", "bad_time", "missing_rider", "end_before_start")


def rejection_reason() -> Column:
    """Return the first validation rule a ride fails, or null if it is valid.

    A missing end station is allowed: a ride is still valid if the bike was never docked again.
    """
    return (
        when(isnull("ride_id"), "missing_id")
        .when(isnull("started_at") | isnull("ended_at"), "bad_time")
        .when(isnull("member_casual"), "missing_rider")
        .when(col("ended_at") < col("started_at"), "end_before_start")
    )


def filter_valid_rides(rides: DataFrame) -> DataFrame:
    return rides.filter(rejection_reason().isNull())


def clean_rides(rides: DataFrame) -> DataFrame:
    """Drop invalid rides and deduplicate to one row per archive month and ride id.

    Validation runs first, so an invalid duplicate never displaces a valid row. Ties are broken by
    sorting on the remaining columns, which makes the result independent of file and line order.
    """
    tiebreakers = [asc_nulls_last(name) for name in CSV_COLUMNS if name != "ride_id"]
    valid = filter_valid_rides(rides).select("file_year", "file_month", *CSV_COLUMNS)
    return first_per_key(valid, ["ride_id", "file_year", "file_month"], tiebreakers)
