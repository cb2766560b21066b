"""Hourly weather lookups and coverage gap detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    last_day,
    lit,
    min_by,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from kickstand.functions.clock import (
    DAY,
    HOUR,
    floor_timestamp,
    from_local_time,
    month_start,
    add_micros,
    to_local_time,
    truncate_to_hour,
    local_to_micros,
)
from kickstand.operators.sequences import merge_spans

MEASURE_COLUMNS = ("temperature_c", "precipitation_mm")


def has_both_measures() -> Column:
    return isnotnull("temperature_c") & isnotnull("precipitation_mm")


def deduplicate_hourly_weather(weather: DataFrame) -> DataFrame:
    """Keep the earliest reading per `hour_utc`, so that joins on the hour never fan out."""
    grouped = weather.groupBy(floor_timestamp("observed_at", HOUR).alias("hour_utc"))
    return grouped.agg(
        *[min_by(name, "observed_at").alias(name) for name in MEASURE_COLUMNS]
    )


def get_weather_by_utc_hour(weather: DataFrame) -> DataFrame:
    """Return weather keyed by UTC wall-clock `hour`."""
    return deduplicate_hourly_weather(weather).select(
        to_local_time("hour_utc", "UTC").alias("hour"), *MEASURE_COLUMNS
    )


def get_weather_by_local_hour(weather: DataFrame, time_zone: str) -> DataFrame:
    """Return the earliest reading within each wall-clock `hour` of `time_zone`.

    An hour skipped by a DST transition resolves with the UTC offset from before the transition.
    Each reading therefore gets candidate hours from both the current and the previous day's
    offset, and is kept for every candidate that actually contains it.
    """
    local_time = to_local_time("observed_at", time_zone)
    prior_offset_time = to_local_time(
        add_micros("observed_at", -DAY), time_zone
    ) + expr("INTERVAL 1 DAY")
    candidate_hour = explode(
        array_distinct(
            array(truncate_to_hour(local_time), truncate_to_hour(prior_offset_time))
        )
    )
    micros_into_hour = unix_micros("observed_at") - unix_micros(
        from_local_time("hour", time_zone)
    )
    return (
        weather.withColumn("hour", candidate_hour)
        .filter(micros_into_hour.between(0, HOUR - 1))
        .groupBy("hour")
        .agg(*[min_by(name, "observed_at").alias(name) for name in MEASURE_COLUMNS])
    )


def find_coverage_gaps(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Find consecutive hours with missing or incomplete weather, in months in which trips start."""
    hourly_trips = trips.groupBy(truncate_to_hour("started_at").alias("hour")).agg(
        count("*").alias("trips")
    )
    months = hourly_trips.select(month_start("hour").alias("month")).distinct()
    first_hour = unix_date("month") * DAY
    last_hour = unix_date(last_day("month")) * DAY + (DAY - HOUR)
    expected_hours = months.withColumn(
        "start", explode(sequence(first_hour, last_hour, lit(HOUR)))
    )
    covered_hours = weather.filter(has_both_measures()).select(
        unix_micros(floor_timestamp("observed_at", HOUR)).alias("start")
    )
    missing_hours = (
        expected_hours.join(covered_hours, "start", "left_anti")
        .join(
            hourly_trips.select(local_to_micros("hour").alias("start"), "trips"),
            "start",
            "left",
        )
        .withColumn("end", col("start") + HOUR)
    )
    return merge_spans(
        missing_hours.fillna({"trips": 0}), ["month"], 0, {"trips": F.sum}
    ).select(
        timestamp_micros("start").alias("gap_start"),
        timestamp_micros("end").alias("gap_end"),
        ((col("end") - col("start")) / HOUR).cast("bigint").alias("gap_hours"),
        col("trips").alias("trips_affected"),
    )
